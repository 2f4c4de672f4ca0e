"""candlepath: price-series features and next-bar direction forecasts on Spark.

The library turns provider daily bars, exchange trades and landed CSV files
into cleaned bars, technical indicators, labelled feature datasets and
gradient-boosted direction forecasts.  Every operator is a DataFrame
function; the per-query jobs in ``candlepath.plans`` take
``(spark, root)`` where ``root`` is a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
