"""Jobs and reports.  Each public job takes ``(spark, source_dir)`` and returns a DataFrame."""
