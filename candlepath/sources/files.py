"""Writing feature tables.

The feature table is overwritten as a whole on every build.  Parquet is the
format between jobs; CSV with a header row of column names is offered for
export.  The time key is an ordinary column, so it is always written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_features(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Overwrite ``path`` with ``df``; CSV gets one header row."""
    writer = df.write.mode("overwrite")
    if format == "csv":
        writer.option("header", True).csv(path)
    elif format == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown feature table format {format!r}")
