"""Feature sets, datasets, model jobs and per-query jobs of (spark, root)."""
