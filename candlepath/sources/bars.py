"""Provider daily bars and their current version.

The provider table holds one row per fetch of one instrument-day.  A day can
be fetched many times: exact repeats and restatements with a later
``fetched_at``.  The current bar is the latest fetch of each day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlepath.functions.arith import nan_to_null

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_COLUMNS = (
    "instrument_id", "symbol", "bar_date", "open", "high", "low", "close",
    "adj_close", "volume", "fetched_at",
)
PAYLOAD_COLUMNS = tuple(c for c in BAR_COLUMNS if c not in ("instrument_id", "bar_date"))


def current_daily_bars(daily_bars: DataFrame, columns: Sequence[str] = PAYLOAD_COLUMNS,
                       with_fetch_count: bool = True, by_series: bool = True) -> DataFrame:
    """Latest fetch per (instrument_id, bar_date), NaN prices read as NULL.

    Rows that tie on ``fetched_at`` are identical, so any of them may win.
    ``n_fetches`` counts the distinct fetch times of the day.  ``columns``
    chooses the payload to carry, so a job that needs only closes scans
    only closes.

    Fetches are reduced where they are read, so an instrument that is fetched
    very often sends one row per day and task.  With ``by_series`` the current
    bars are then hash-partitioned by instrument for the per-series windows
    that follow; a series holds one row per day.
    """
    payload = [c for c in columns if c not in ("instrument_id", "bar_date", "fetched_at")]
    aggs = [F.max_by(F.struct(*payload, "fetched_at"), F.col("fetched_at")).alias("_bar")]
    if with_fetch_count:
        aggs.append(F.count_distinct("fetched_at").alias("n_fetches"))
    latest = daily_bars.groupBy("instrument_id", "bar_date").agg(*aggs)
    if by_series:
        latest = latest.repartition("instrument_id")
    out_cols = []
    for c in payload:
        v = F.col(f"_bar.{c}")
        out_cols.append((nan_to_null(v) if c in PRICE_COLUMNS else v).alias(c))
    if "fetched_at" in columns:
        out_cols.append(F.col("_bar.fetched_at").alias("fetched_at"))
    if with_fetch_count:
        out_cols.append(F.col("n_fetches"))
    return latest.select("instrument_id", "bar_date", *out_cols)


def latest_bars(daily_bars: DataFrame) -> DataFrame:
    """The current bar with the greatest bar_date of every instrument.

    One aggregate over the fetches, which leaves a row per instrument and task to shuffle.
    """
    payload = F.struct("bar_date", *PAYLOAD_COLUMNS)
    last = daily_bars.groupBy("instrument_id").agg(F.max_by(payload, F.struct("bar_date", "fetched_at")).alias("_bar"))
    out = [(nan_to_null(F.col(f"_bar.{c}")) if c in PRICE_COLUMNS else F.col(f"_bar.{c}")).alias(c) for c in PAYLOAD_COLUMNS]
    return last.select("instrument_id", F.col("_bar.bar_date").alias("bar_date"), *out)


def with_double_volume(bars: DataFrame) -> DataFrame:
    """Volume as DOUBLE, as the volume indicators and cleaning steps take it."""
    return bars.withColumn("volume", F.col("volume").cast("double"))
