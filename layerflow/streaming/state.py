"""Tables that micro-batches change: logs, which they append to, and keyed tables.

In a keyed table, rows lie in buckets by key.  A batch rewrites only the buckets that it touches, under its own batch id, and
reads what batches before it wrote.  A batch that is repeated after a stop therefore reads the same rows and
writes the same result again, and nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_BUCKETS = 16

#: How to store raw writes.  Most records stay as they are from day to day; with a dictionary of up to 32 MB, a file holds each
#: text once, while Parquet's own limit of 1 MB is soon reached on large inputs, and texts are then stored with every write.
RAW_WRITE_FILES = {"compression": "zstd", "parquet.dictionary.page.size": 32 * 2**20}


class BatchLog:
    """``{path}/b000000000003/...``: the rows that batch 3 appended."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def read(self, first: int, last: int) -> DataFrame:
        """The rows of the batches from ``first`` to ``last``, as far as there are any."""
        root = self._Path(self.path)
        names = [s.getPath().getName() for s in self._fs.listStatus(root)] if self._fs.exists(root) else []
        paths = [f"{self.path}/{n}" for n in sorted(names) if n[1:].isdigit() and first <= int(n[1:]) <= last]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, batch: int, rows: DataFrame) -> None:
        """Append a batch's rows; a repeated batch replaces those that it wrote before."""
        (rows.select(*self.schema.fieldNames()).write.mode("overwrite").options(**RAW_WRITE_FILES)
             .parquet(f"{self.path}/b{batch:012d}"))


class BucketedTable:
    """``{path}/b000000000003/_bucket=7/...``: bucket 7 as batch 3 left it."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str], n_buckets: int = N_BUCKETS):
        self.spark, self.path, self.schema, self.key, self.n_buckets = spark, path.rstrip("/"), schema, key, n_buckets
        #: Batches that this object wrote, per bucket; what later ones replace goes again, the table at the start apart.
        self._written: dict[int, list[int]] = {}
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def bucket(self, *key) -> Column:
        """The bucket of a key, given as columns or names; by default, the table's own key columns."""
        return F.pmod(F.xxhash64(*(key or self.key)), F.lit(self.n_buckets)).cast("int")

    def _names(self, path: str, prefix: str) -> list[str]:
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))]
        return sorted(n for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())

    def batches(self) -> list[int]:
        """The batches that have written completely."""
        if not self._fs.exists(self._Path(self.path)):
            return []
        return [int(n[1:]) for n in self._names(self.path, "b")
                if self._fs.exists(self._Path(f"{self.path}/{n}/_SUCCESS"))]

    def touched_by(self, keys: DataFrame) -> list[int]:
        """The buckets of the keys in a table that has the key columns."""
        return sorted(r[0] for r in keys.select(self.bucket()).distinct().collect())

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The rows as the batches before ``before`` left them, of some buckets or all."""
        newest = {}
        for batch in self.batches():
            if before is None or batch < before:
                folder = f"{self.path}/b{batch:012d}"
                newest |= {int(n[8:]): f"{folder}/{n}" for n in self._names(folder, "_bucket=")}
        paths = [p for b, p in newest.items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema, T.StructField("_row", T.BooleanType())])
        return self.spark.read.schema(stored).parquet(*paths).filter("_row").drop("_row")

    def write(self, batch: int, rows: DataFrame, buckets: list[int]) -> None:
        """Replace the given buckets by ``rows``, which must lie in them."""
        # one marker for each bucket, so that a bucket that lost all its rows is written too
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
        markers = (self.spark.createDataFrame([(b,) for b in buckets], "_bucket int")
                       .select(*empty, F.lit(False).alias("_row"), "_bucket"))
        (rows.select(*self.schema.fieldNames(), F.lit(True).alias("_row"), self.bucket().alias("_bucket"))
             .unionByName(markers).hint("rebalance", "_bucket")
             .write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.path}/b{batch:012d}", compression="zstd"))
        for bucket in buckets:
            written = self._written.setdefault(bucket, [])
            for old in written[:-1]:  # a repeated batch still needs the version before it
                self._fs.delete(self._Path(f"{self.path}/b{old:012d}/_bucket={bucket}"), True)
            self._written[bucket] = [*written[-1:], batch] if batch else []
