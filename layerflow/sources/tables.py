"""Versioned Parquet tables.

Each write goes to a new folder ``<table>/v00000001``, ``v00000002``, ... and
readers take the newest folder holding Spark's ``_SUCCESS`` marker, so a write
that fails part way is never read and a plan never overwrites the path it
reads.  This is a naming convention for one writer at a time, as the daily job
runs; it is not a transaction log.

Schema handling on overwrite follows the three modes of the layered jobs:

============  =============  ==============  ================
Incoming      keep (default)  merge           replace
============  =============  ==============  ================
new column    error          appended        taken
lacks column  kept, null     kept, null      dropped
other type    error          error           taken
============  =============  ==============  ================

File-system calls go through Hadoop's FileSystem API, so the same code works
on local disks and cluster storage.  Only folder names and markers are listed
on the driver; rows never pass through it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v"
MARKER = "_SUCCESS"
DEFAULT_RETENTION_HOURS = 168
DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


class SchemaMismatch(ValueError):
    """The incoming rows do not fit the stored schema under the chosen mode."""


class TableMissing(FileNotFoundError):
    """No committed version exists at the path."""


def _widens(stored: T.DataType, incoming: T.DataType) -> bool:
    if stored == incoming or isinstance(incoming, T.NullType):
        return True
    order = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
    if type(stored) in order and type(incoming) in order:
        return order.index(type(incoming)) <= order.index(type(stored))
    return isinstance(stored, T.DoubleType) and isinstance(incoming, (T.FloatType, *[o for o in order]))


def conform(df: DataFrame, stored: T.StructType, mode: str = "keep") -> DataFrame:
    """Fit rows to a stored schema under ``mode`` ('keep', 'merge' or 'replace').

    Names match case-insensitively.  Raises :class:`SchemaMismatch` for a new
    column under 'keep' and for an incompatible type under 'keep' or 'merge'.
    """
    if mode == "replace":
        return df
    if mode not in ("keep", "merge"):
        raise ValueError(f"unknown schema mode {mode!r}")
    incoming = {f.name.lower(): f for f in df.schema.fields}
    stored_names = {f.name.lower() for f in stored.fields}
    extra = [f.name for f in df.schema.fields if f.name.lower() not in stored_names]
    if extra and mode == "keep":
        raise SchemaMismatch(f"columns {extra} are not in the stored schema")
    cols = []
    for f in stored.fields:
        src = incoming.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        if not _widens(f.dataType, src.dataType):
            raise SchemaMismatch(
                f"column {f.name} is {src.dataType.simpleString()}, stored as {f.dataType.simpleString()}")
        cols.append(F.col(src.name).cast(f.dataType).alias(f.name))
    cols += [F.col(n) for n in extra]
    return df.select(*cols)


@dataclass
class Version:
    number: int
    path: str
    committed: bool
    committed_at: datetime | None


class VersionedTable:
    """A Parquet table stored as numbered version folders under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ---------------------------------------------------------------- listing
    def versions(self) -> list[Version]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(VERSION_PREFIX) and name[1:].isdigit()):
                continue
            marker = self._Path(status.getPath(), MARKER)
            committed = self._fs.exists(marker)
            when = None
            if committed:
                millis = self._fs.getFileStatus(marker).getModificationTime()
                when = datetime.fromtimestamp(millis / 1000, tz=timezone.utc)
            found.append(Version(int(name[1:]), f"{self.path}/{name}", committed, when))
        return sorted(found, key=lambda v: v.number)

    def current(self) -> Version | None:
        committed = [v for v in self.versions() if v.committed]
        return committed[-1] if committed else None

    def exists(self) -> bool:
        return self.current() is not None

    def _next_path(self) -> str:
        versions = self.versions()
        number = (versions[-1].number if versions else 0) + 1
        return f"{self.path}/{VERSION_PREFIX}{number:08d}"

    # ---------------------------------------------------------------- reading
    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise TableMissing(f"no committed version at {self.path}")
        return self.spark.read.parquet(cur.path)

    def schema(self) -> T.StructType | None:
        cur = self.current()
        return self.spark.read.parquet(cur.path).schema if cur else None

    def file_stats(self) -> tuple[int, int]:
        """(number of data files, total bytes) of the current version."""
        cur = self.current()
        if cur is None:
            return 0, 0
        files = [s for s in self._fs.listStatus(self._Path(cur.path))
                 if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
        return len(files), sum(s.getLen() for s in files)

    # ---------------------------------------------------------------- writing
    def write(self, df: DataFrame, schema_mode: str = "keep") -> int:
        """Write rows as a new version; the previous version stays current until this one commits."""
        stored = self.schema()
        out = conform(df, stored, schema_mode) if stored is not None else df
        target = self._next_path()
        out.write.mode("errorifexists").parquet(target)
        return int(target.rsplit(VERSION_PREFIX, 1)[1])

    def create(self, df: DataFrame) -> int:
        """Create the table from rows, taking their schema; fails if a table already exists."""
        if self.exists():
            raise FileExistsError(f"a table already exists at {self.path}")
        return self.write(df, schema_mode="replace")

    def compact(self, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int | None:
        """Rewrite the current version as fewer, larger files; None when already well sized.

        The new version holds the same rows: a rebalance only moves them, and
        readers stay on the old version until the new one commits.
        """
        n_files, n_bytes = self.file_stats()
        wanted = max(1, math.ceil(n_bytes / target_file_bytes))
        if n_files <= wanted:
            return None
        rows = self.read().repartition(wanted)
        return self.write(rows, schema_mode="keep")

    # ---------------------------------------------------------------- retention
    def inventory(self) -> list[dict]:
        """Versions with commit state, write time and superseded time (next committed version's)."""
        versions = self.versions()
        out = []
        for i, v in enumerate(versions):
            later = [w for w in versions[i + 1:] if w.committed]
            modified = datetime.fromtimestamp(
                self._fs.getFileStatus(self._Path(v.path)).getModificationTime() / 1000, tz=timezone.utc)
            out.append({"version": v.number, "path": v.path, "committed": v.committed,
                        "written_at": v.committed_at or modified,
                        "superseded_at": later[0].committed_at if (v.committed and later) else None})
        return out

    def expired_versions(self, retention_hours: float = DEFAULT_RETENTION_HOURS,
                         now: datetime | None = None) -> list[dict]:
        """Versions older than the current one whose age passed the retention.

        Age counts from when a committed version was superseded, and from the
        write for an uncommitted one; the current version and newer ones are
        never listed.
        """
        now = now or datetime.now(tz=timezone.utc)
        limit = now - timedelta(hours=retention_hours)
        cur = self.current()
        if cur is None:
            return []
        expired = []
        for v in self.inventory():
            if v["version"] >= cur.number:
                continue
            age_from = v["superseded_at"] if v["committed"] else v["written_at"]
            if age_from is not None and age_from <= limit:
                expired.append(v)
        return expired

    def sweep(self, retention_hours: float = DEFAULT_RETENTION_HOURS, now: datetime | None = None) -> list[int]:
        """Delete expired versions: the completion marker first, so no reader picks a half-deleted one."""
        removed = []
        for v in self.expired_versions(retention_hours, now):
            folder = self._Path(v["path"])
            marker = self._Path(folder, MARKER)
            if self._fs.exists(marker):
                self._fs.delete(marker, False)
            self._fs.delete(folder, True)
            removed.append(v["version"])
        return removed


# ------------------------------------------------------------------ file listings as DataFrames


def current_versions(files: DataFrame) -> DataFrame:
    """Per table_path, the greatest version having a committed file."""
    return (files.filter(F.col("committed")).groupBy("table_path")
                 .agg(F.max("version").alias("current_version")))


def listing_clock_micros(files: DataFrame) -> int | None:
    """The listing's clock: its latest written_at, in epoch microseconds (one scalar aggregate)."""
    return files.agg(F.max(F.unix_micros("written_at"))).first()[0]


def expired_files(files: DataFrame, retention_hours: float = DEFAULT_RETENTION_HOURS,
                  layers: tuple = ("silver", "gold"), now_micros: int | None = None) -> DataFrame:
    """Files that retention removes from a file listing.

    ``now_micros`` defaults to the latest written_at in the listing.  A file
    goes when its version is below its table's current one and it was
    superseded (if committed) or written (if not) at least ``retention_hours``
    before now; files of the current version or newer are never listed.
    """
    if now_micros is None:
        now_micros = listing_clock_micros(files)  # every layer's files tell the time
    files = files.filter(F.col("layer").isin(*layers))
    if now_micros is None:
        return files.limit(0)
    limit = F.lit(int(now_micros - retention_hours * 3600 * 1_000_000))
    old = F.when(F.col("committed"), F.unix_micros("superseded_at") <= limit) \
           .otherwise(F.unix_micros("written_at") <= limit)
    return (files.join(current_versions(files), "table_path")
                 .filter((F.col("version") < F.col("current_version")) & F.coalesce(old, F.lit(False))))
