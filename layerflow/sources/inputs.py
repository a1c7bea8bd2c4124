"""Reading the input tables of a dataset folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerflow.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet`` with the table's declared schema.

    Columns are selected by name, so a projection downstream reaches the
    Parquet scan and only the needed columns are read.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
