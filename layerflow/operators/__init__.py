"""DataFrame-to-DataFrame operators: dedup, merge, grouping, clustering, learning."""
