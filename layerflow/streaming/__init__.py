"""Structured Streaming versions of the raw dedup, fetch monitoring, load log and silver upsert."""
