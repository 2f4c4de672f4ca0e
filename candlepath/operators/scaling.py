"""Standard scaling with stored statistics, and input validation.

The scaler is one pooled aggregate (mean and population standard deviation
per feature) over all values: partial sums on every partition, one tiny
exchange.  Its result has one row per feature, so applying it turns the
statistics into literals of a projection that stays in generated code,
with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlepath.functions.arith import INF


def fit_scaler(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """position, feature, mean and scale (population std; 1 when it is 0).

    The values are aggregated as one long column, since an aggregate of all features side
    by side becomes a method too large for the JVM to compile.
    """
    long = df.select([F.col(f).cast("double").alias(f) for f in features]).unpivot([], list(features), "feature", "value")
    found = long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    # One row per feature, gathered into one map.
    stats = found.agg(F.map_from_entries(F.collect_list(F.struct("feature", F.struct("mean", "std")))).alias("found"))
    mean, std = (lambda f: F.col("found")[f]["mean"]), (lambda f: F.col("found")[f]["std"])
    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f).alias("feature"),
            mean(f).alias("mean"),
            F.when(std(f) == 0, F.lit(1.0)).otherwise(std(f)).alias("scale"),
        )
        for i, f in enumerate(features, start=1)
    ]
    return stats.select(F.inline(F.array(*entries)))


def scaler_values(stats: DataFrame) -> list[tuple[str, float, float]]:
    """The statistics as (feature, mean, scale) in position order.

    The table holds one row per feature, so it is bounded by the feature
    count, not by the data.
    """
    rows = stats.orderBy("position").collect()
    return [(r.feature, r.mean, r.scale) for r in rows]


def standardize(df: DataFrame, values: Sequence[tuple[str, float, float]]) -> DataFrame:
    """Replace each listed feature x by (x - mean) / scale."""
    out = {}
    for f, mean, scale in values:
        if mean is None or scale is None:
            out[f] = F.lit(None).cast("double")
        else:
            out[f] = (F.col(f) - F.lit(float(mean))) / F.lit(float(scale))
    return df.withColumns(out)


def complete_finite(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """The rows whose features are all present and finite."""
    return df.where(reduce(and_, [F.abs(F.col(f)) < F.lit(INF) for f in features]))


def validation_checks(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """(check, passed) rows: 'non_empty', then 'column:<name>' per required column."""
    present = set(df.columns)
    entries = [F.struct(F.lit("non_empty").alias("check"), F.col("__ok").alias("passed"))]
    entries += [
        F.struct(F.lit(f"column:{c}").alias("check"), F.lit(c in present).alias("passed"))
        for c in required
    ]
    probe = df.limit(1).agg((F.count(F.lit(1)) > 0).alias("__ok"))
    return probe.select(F.inline(F.array(*entries)))


def require_valid(df: DataFrame, required: Sequence[str]) -> None:
    """Raise ValueError naming every failed check."""
    failed = [r.check for r in validation_checks(df, required).collect() if not r.passed]
    if failed:
        raise ValueError(f"feature input failed checks: {', '.join(failed)}")
