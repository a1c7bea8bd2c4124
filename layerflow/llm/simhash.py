"""Near-duplicate documents by SimHash fingerprints and a table of distances to reference fingerprints.

Every distinct fingerprint gets its Hamming distances to the references: zero, and 32 that have one pair of
neighbouring bits set.  By the triangle inequality, two fingerprints at distance d differ by at most d in
every column of that table.  More than that, each differing bit moves only one of the 32 columns against
the column of zero.  With the columns in ``BANDS`` groups, two fingerprints within the limit therefore agree
in all columns of ``BANDS - limit`` groups, and looking up those combinations finds every pair.  Pairs are
then dropped by their largest difference in any column, and what is left is compared bit by bit.

Combinations shared by many fingerprints (a text with thousands of slightly changed copies) are not paired
up.  There, fingerprints are linked through all fingerprints one bit away: two within 2 bits have one in
common.  This costs 65 rows for each fingerprint, however large the group.

Results for odd input: a null, empty or blank text has fingerprint zero and links like any other; a text of
fewer words than a shingle is one shingle; repeated rows share a component; rows without a doc_id link
others but never name a component, unless it holds nothing else; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.texts import read_documents
from layerflow.operators.components import link_components
from layerflow.session import shared_dir

SHINGLE_WORDS = 3
#: Links through neighbours hold for this distance alone.
MAX_DISTANCE = 2
SEED = 42
BANDS = 5
#: Fingerprints that may share a combination of columns before they are linked through their neighbours.
LARGE_GROUP = 32
SHINGLES_AT_ONCE = 1 << 14
PAIRS = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()  # both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:n].tolist(), ends[len(words) - n:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, n).astype(">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, n, SHINGLES_AT_ONCE):
        some = hashes[k:k + SHINGLES_AT_ONCE]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp, _text`` for every row; ``_text`` is a hash of the text."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "_text": batch["_text"],
                                "fp": np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.int64)})

    rows = docs.select("doc_id", "text", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("_text"))
    return rows.mapInPandas(compute, "doc_id long, _text long, fp long")


def reference_distances(fp: str) -> Column:
    """The row of the distance table for a fingerprint: to zero, then to each pair of bits."""
    references = [0, *(3 << 2 * k for k in range(PAIRS))]
    signed = [r - (1 << 64) if r >> 63 else r for r in references]
    return F.array(*[F.bit_count(F.col(fp).bitwiseXOR(F.lit(r).cast("long"))).cast("byte") for r in signed])


def near_links(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints ``fp`` within ``MAX_DISTANCE`` bits."""
    table = distinct.select("fp", reference_distances("fp").alias("distances"))
    # against the column of zero, column k tells how many bits of pair k are set
    groups = [range(band + 1, PAIRS + 1, BANDS) for band in range(BANDS)]
    columns = [F.concat(*[(F.col("distances")[0] - F.col("distances")[k]).cast("string") for k in g]) for g in groups]
    keys = [F.xxhash64(F.lit(i), *[columns[g] for g in agreeing])
            for i, agreeing in enumerate(combinations(range(BANDS), BANDS - MAX_DISTANCE))]
    keyed = table.select("fp", "distances", F.explode(F.array(*keys)).alias("key")).checkpoint()
    sizes = keyed.groupBy("key").count().filter(F.col("count") > 1).checkpoint()

    small = keyed.join(sizes.filter(F.col("count") <= LARGE_GROUP), "key")
    left = small.select("key", F.col("fp").alias("a"), F.col("distances").alias("da"))
    right = small.select("key", F.col("fp").alias("b"), F.col("distances").alias("db"))
    largest = F.array_max(F.zip_with("da", "db", lambda x, y: F.abs(x - y)))
    pairs = (left.join(right, "key").filter(F.col("a") < F.col("b"))
                 .filter(largest <= MAX_DISTANCE)
                 .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE).select("a", "b"))

    crowded = keyed.join(sizes.filter(F.col("count") > LARGE_GROUP), "key", "left_semi").select("fp").distinct()
    flips = F.array(*[F.lit(f).cast("long") for f in (0, *(1 << k for k in range(63)), -(1 << 63))])
    around = (crowded.select("fp", F.explode(flips).alias("flip"))
                     .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("via")))
    first = around.groupBy("via").agg(F.min("fp").alias("b"), F.count("*").alias("n")).filter(F.col("n") > 1)
    through = around.join(first, "via").select(F.col("fp").alias("a"), "b").filter(F.col("a") != F.col("b"))
    return pairs.unionByName(through)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, _text, fp, label, component_id`` for every row.

    ``label`` is a fingerprint that only the rows of one component have; ``component_id`` is the smallest
    doc_id reachable, which is null or shared with other components where doc_ids are missing or repeated.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("low")).checkpoint()
    labels = link_components(near_links(distinct.select("fp"))).withColumnRenamed("id", "fp")
    grouped = distinct.join(labels, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    lowest = grouped.groupBy("label").agg(F.min("low").alias("component_id"))
    components = grouped.join(lowest, "label").select("fp", "label", "component_id")
    return marked.join(components, "fp").select("doc_id", "_text", "fp", "label", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each component, with all its columns: the one with the smallest doc_id."""
    groups = near_duplicates(docs, shingle_words)
    row_id, text_id = F.coalesce("doc_id", F.lit(-(1 << 63))), F.coalesce(F.xxhash64("text"), F.lit(0))
    first = (groups.groupBy("label").agg(F.min(F.struct(row_id.alias("_id"), "_text")).alias("k"))
                   .select("k.*").distinct())
    # the row travels as one column, so that its names cannot meet those used here
    marked = docs.select(row_id.alias("row_id"), text_id.alias("text_id"), F.struct(*docs.columns).alias("row"))
    return (marked.join(first, (F.col("row_id") == F.col("_id")) & (F.col("text_id") == F.col("_text")), "left_semi")
                  .dropDuplicates(["row_id", "text_id"]).select("row.*"))


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return near_duplicates(read_documents(spark, source_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
