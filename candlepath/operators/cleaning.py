"""Cleaning of bar and feature columns: fences, clipping, gap filling.

Per-series statistics (quartiles, first values) are computed as window
aggregates over the whole series, so the values are attached to every row
without a join, on the same partitioning and sort as the indicators.  A
series holds one row per bar, so one window partition is bounded by the
series' calendar span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlepath.functions.arith import finite_or_null
from candlepath.operators.series import DAILY, Series

BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "volume")
FILL_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
# Interquartile-range multiple of the fences.
FENCE_K = 3.0
# Values that a quantile sketch keeps.  Groups of up to so many are exact; beyond, ranks are
# off by about a thousandth of the group.
SKETCH_VALUES = 4096


def quartiles(x: Column) -> Column:
    """[q1, q3] of the non-NULL values, exact with linear interpolation."""
    return F.percentile(x, F.array(F.lit(0.25), F.lit(0.75)))


def sketched_quartiles(sketch: Column) -> Column:
    """[q1, q3] from a quantile sketch: the values whose ranks are nearest to those of the exact quartiles."""
    # A sketch gives the first value that reaches a share of the group.  Where a quarter of the
    # group is a whole number, the value after that is nearer to the exact first quartile.
    shares = (0.25 + 1e-5, 0.75)
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.array(*[F.kll_sketch_get_quantile_double(sketch, F.lit(p)) for p in shares]))


def fences(q1: Column, q3: Column, k: float = FENCE_K) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def iqr_bounds(df: DataFrame, cols: Sequence[str] = BAR_VALUE_COLUMNS, keys: Sequence[str] = ("instrument_id",),
               k: float = FENCE_K, approx: bool = False) -> DataFrame:
    """Quartiles and fences per key and column: one row per (keys, column_name).

    All columns are aggregated in one grouped pass on the series key, so a
    frame already partitioned by that key is not shuffled again.
    """
    values = {c: F.col(c).cast("double") for c in cols}
    if approx:
        sketches = df.groupBy(*keys).agg(*[F.kll_sketch_agg_double(x, SKETCH_VALUES).alias(c) for c, x in values.items()])
        grouped = sketches.select(*keys, *[sketched_quartiles(F.col(c)).alias(c) for c in cols])
    else:
        grouped = df.groupBy(*keys).agg(*[quartiles(x).alias(c) for c, x in values.items()])
    long = grouped.unpivot(list(keys), list(cols), "column_name", "q")
    q1, q3 = F.col("q")[0], F.col("q")[1]
    lo, hi = fences(q1, q3, k)
    return long.select(*keys, "column_name", q1.alias("q1"), q3.alias("q3"),
                       lo.alias("lower_fence"), hi.alias("upper_fence"))


def clamp(x: Column, lo: Column, hi: Column) -> Column:
    """x moved into [lo, hi]; NULL stays NULL, and a NULL fence leaves x as it is."""
    return F.when(x.isNull(), x).otherwise(
        F.coalesce(F.least(F.greatest(x, lo), hi), x)
    )


def clip_outliers(df: DataFrame, cols: Sequence[str] = BAR_VALUE_COLUMNS, series: Series = DAILY,
                  k: float = FENCE_K) -> DataFrame:
    """Clamp each column into its per-series interquartile fences; every row is kept."""
    whole = series.whole()
    tmp = {f"__q_{c}": quartiles(F.col(c)).over(whole) for c in cols}
    out = df.withColumns(tmp)
    clipped = {}
    for c in cols:
        q = F.col(f"__q_{c}")
        lo, hi = fences(q[0], q[1], k)
        clipped[c] = clamp(F.col(c), lo, hi)
    return out.withColumns(clipped).drop(*tmp)


def fill_gaps(df: DataFrame, cols: Sequence[str] = FILL_COLUMNS, series: Series = DAILY) -> DataFrame:
    """Forward fill within each series, then back-fill the leading gap."""
    running = series.running()
    whole = series.window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns({
        c: F.coalesce(F.last(F.col(c), True).over(running), F.first(F.col(c), True).over(whole))
        for c in cols
    })


def clean_features(df: DataFrame, cols: Sequence[str], series: Series = DAILY,
                   k: float = FENCE_K) -> DataFrame:
    """Infinities to NULL, clamp into per-series fences, then fill gaps forward and back."""
    finite = df.withColumns({c: finite_or_null(F.col(c).cast("double")) for c in cols})
    return fill_gaps(clip_outliers(finite, cols, series, k), cols, series)
