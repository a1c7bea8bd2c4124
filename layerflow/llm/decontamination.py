"""Benchmark passages in training documents, found by spaced seeds.

A seed is a mask over consecutive words: five of them are hashed, the others are ignored, so a changed word
under an ignored position does not hide a passage.  Hashes of the benchmark are joined with those of the
documents; each hit fixes how item and document line up.  Along that line the words are compared one by
one, and the pair counts as an overlap if some stretch of ``MIN_WORDS`` words agrees in at least
``MIN_SHARE`` of them.  A shorter item must be there as a whole, with one word changed at most if it has
``MIN_WORDS_CHANGED`` words or more, else unchanged.

The two masks miss no overlap: 13 words with two changed, or eight with one changed, hold either five words in
a row, or two words, a changed one and three more.

Only DataFrame functions are used.  Seeds of the benchmark are broadcast while they are few; a larger
benchmark is joined by shuffling.  Candidates are kept per distinct text, so copies cost nothing more.

Results for odd input: null and empty texts and items overlap with nothing, and so do items of fewer than
five words; repeated rows are each reported; a row without a doc_id is reported without one; if either
table is empty there are no overlaps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.texts import read_documents
from layerflow.session import shared_dir
from layerflow.sources.inputs import read_input

#: Words marked 1 are hashed, words marked 0 ignored.
MASKS = ("11111", "110111")
MIN_WORDS = 13
MIN_SHARE = 0.8
MIN_WORDS_CHANGED = 8
#: Seeds of a benchmark that are sent to every executor, about 40 bytes each.
MOST_BROADCAST_SEEDS = 1_000_000


def words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seed_at(number: int, mask: str) -> Callable[[Column], Column]:
    used = [i for i, c in enumerate(mask) if c == "1"]
    return lambda at: F.xxhash64(F.lit(number), *[F.get("h", at + k) for k in used])


def _seeds(texts: DataFrame, key: str) -> DataFrame:
    """``key, at, seed`` for every mask at every word of ``texts(key, text)``."""
    hashed = F.transform(words("text"), lambda w: F.xxhash64(w))
    # exploding a list of one keeps the optimizer from computing the words anew for every seed
    listed = texts.select(key, F.explode(F.array(hashed)).alias("h"))
    found = []
    for number, mask in enumerate(MASKS):
        last = F.size("h") - len(mask)
        found.append(F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), _seed_at(number, mask))))
    lists = listed.select(key, F.explode(F.array(*found)).alias("seeds"))
    return lists.select(key, F.posexplode("seeds").alias("at", "seed"))


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``text_key, item_id, shift, share, matched`` for each distinct text and item that overlap.

    ``text_key`` is ``xxhash64(text)``; ``shift`` is where the item would begin in the text, in words;
    ``share`` and ``matched`` describe the best stretch and all words that agree.
    """
    shared_dir(docs.sparkSession)
    items = benchmark.select("item_id", F.col("text").alias("text")).filter(F.col("text").isNotNull()).distinct()
    items = items.withColumn("item_key", F.xxhash64("item_id", "text"))
    item_seeds = _seeds(items, "item_key").withColumnRenamed("at", "item_at").checkpoint()
    texts = docs.select("text").filter(F.col("text").isNotNull()).withColumn("text_key", F.xxhash64("text"))
    looked_up = F.broadcast(item_seeds) if item_seeds.count() <= MOST_BROADCAST_SEEDS else item_seeds
    lines = (_seeds(texts, "text_key").join(looked_up, "seed")
             .select("text_key", "item_key", (F.col("at") - F.col("item_at")).alias("shift")).distinct().checkpoint())

    # copies are merged first, within each task before the shuffle, so that no key gathers them
    hit_texts = (texts.dropDuplicates(["text_key"]).join(lines.select("text_key").distinct(), "text_key", "left_semi")
                      .select("text_key", words("text").alias("w")))
    item_words = items.select("item_key", "item_id", words("text").alias("v"))
    pairs = lines.join(item_words, "item_key").join(hit_texts, "text_key")
    first = F.greatest(F.lit(0), -F.col("shift"))
    length = F.least(F.size("v"), F.size("w") - F.col("shift")) - first
    agree = F.zip_with(F.slice("v", first + 1, length), F.slice("w", first + F.col("shift") + 1, length),
                       lambda a, b: F.when(a == b, 1).otherwise(0))
    stretch = F.least(F.lit(MIN_WORDS), F.size("v"))
    compared = (pairs.select("text_key", "item_id", "shift", stretch.alias("stretch"),
                             F.explode(F.array(agree)).alias("agree")).filter(F.size("agree") >= F.col("stretch")))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, b: a + b)

    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("agree") - F.col("stretch") + 1),
                                   lambda i: total(F.slice("agree", i, F.col("stretch")))))
    changed = F.when(F.col("stretch") < MIN_WORDS_CHANGED, 0).when(F.col("stretch") < MIN_WORDS, 1).otherwise(
        int(MIN_WORDS * (1 - MIN_SHARE)))
    return (compared.withColumn("best", best).filter(F.col("best") >= F.col("stretch") - changed)
                    .withColumn("share", F.col("best") / F.col("stretch"))
                    .withColumn("matched", total(F.col("agree")))
                    .groupBy("text_key", "item_id")
                    .agg(F.max(F.struct("share", "matched", "shift")).alias("b")).select("text_key", "item_id", "b.*"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share, matched, shift``: every document with each benchmark item it overlaps."""
    found = overlaps(docs, benchmark).checkpoint()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return keyed.join(found, "text_key").drop("text_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that overlap with no benchmark item."""
    leaked = overlaps(docs, benchmark).select(F.col("text_key").alias("_leaked")).distinct().checkpoint()
    return docs.join(leaked, F.xxhash64(docs["text"]) == F.col("_leaked"), "left_anti")


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return contaminated_documents(read_documents(spark, source_dir), read_input(spark, source_dir, "benchmark"))
