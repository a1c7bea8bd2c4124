"""A training corpus from raw documents: filtered, deduplicated, mixed and written as token files in
training order.

Each stage takes the documents that the one before it kept and works on all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerflow.llm import decontamination, mixing, simhash, texts, token_files, toxicity
from layerflow.session import new_work_dir
from layerflow.sources.inputs import read_input


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_input(spark, source_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_input(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    place = "position"
    while place in docs.columns:
        place = f"_{place}"
    return mixing.mix(docs, position=place)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return token_files.token_digest(docs, order=(docs.columns[-1], "doc_id"))  # mixing adds the place in training last


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = texts.read_documents(spark, source_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
