"""Table profiles: schema, row counts, missing values and label balance.

Each profile is one aggregate pass over the table (partial aggregation on
every partition, one small exchange), whatever the table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, lower-case type, row and column counts."""
    fields = df.schema.fields
    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
        )
        for i, f in enumerate(fields, start=1)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*entries)), "row_count").select(
        "position", "column_name", "data_type", "row_count",
        F.lit(len(fields)).alias("column_count"),
    )


def _is_missing(df: DataFrame, name: str):
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column; NaN counts as missing in floating columns."""
    counts = df.agg(*[
        F.count_if(_is_missing(df, name)).alias(name) for name in df.columns
    ])
    return counts.unpivot([], df.columns, "column_name", "missing")


def distinct_labels(df: DataFrame, label: str = "target") -> DataFrame:
    """Rows per distinct label value, missing as a value of its own."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def label_counts(df: DataFrame, label: str = "target") -> DataFrame:
    """Rows per non-missing label, ranked by count, ties by smaller label."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # The grouped result holds one row per label value, so a global rank is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(label)))
    return counts.withColumn("rank", rank)
