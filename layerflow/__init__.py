"""layerflow: layered (bronze, silver, gold) ingestion pipelines on Spark.

A paginated REST directory is listed and fetched as Spark tasks, landed as
date-partitioned JSON with a load log and a completeness gate (bronze),
curated into a keyed Parquet table by upsert (silver) and summarized into
grouped distinct counts (gold).  Every step is a DataFrame function so that
Catalyst plans it and the same code runs on a laptop or a large cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
