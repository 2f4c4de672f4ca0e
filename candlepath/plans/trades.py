"""Jobs over the trade feed: bars, hourly indicators, feed quality and landing.

Each job takes ``(spark, root)`` with ``root`` a folder of Parquet tables.
The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.operators import indicators as ind
from candlepath.operators import resample as rs
from candlepath.operators.series import HOURLY
from candlepath.plans.daily import current_bars
from candlepath.plans.sqltext import CURRENT_BARS, full, gains, rsi
from candlepath.session import materialize, read_table, run_dir
from candlepath.streaming import trade_bars as tb

BAR_COLUMNS = ("instrument_id", "bar_ts", "open", "high", "low", "close", "volume", "trades")
#: The last day of arrival that the first run of the restarted stream reads.
STOP_AFTER = dt.date(2025, 6, 23)
CLEAN_COLUMNS = ("trade_id", "instrument_id", "symbol", "venue", "ts", "received_at", "price", "size",
                 "side", "trade_date")


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades")


def resample_trades_hourly(spark: SparkSession, root: str) -> DataFrame:
    """One OHLCV bar per instrument and clock hour of valid, distinct trades."""
    return rs.bars_from_trades(_trades(spark, root), "hour").select(*BAR_COLUMNS)


def resample_trades_daily(spark: SparkSession, root: str) -> DataFrame:
    """One OHLCV bar per instrument and UTC day of valid, distinct trades."""
    return rs.bars_from_trades(_trades(spark, root), "day").select(*BAR_COLUMNS)


def hourly_indicator_panel(spark: SparkSession, root: str) -> DataFrame:
    """Averages, bands, RSI and next-bar direction on hourly bars from trades.

    A series is one instrument's hourly bars; its length is bounded by the
    hours in the feed's span, so even the busiest instrument is one modest
    window partition.
    """
    bars = rs.bars_from_trades(_trades(spark, root), "hour").select("instrument_id", "bar_ts", "close")
    out = ind.sma(bars, (5,), series=HOURLY)
    out = ind.bollinger(out, series=HOURLY).withColumn("ma20", F.col("bb_mid"))
    out = ind.rsi(out, series=HOURLY)
    out = ind.direction_label(out, series=HOURLY)
    return out.select("instrument_id", "bar_ts", "close", "ma5", "ma20", "bb_upper", "bb_lower", "rsi", "target")


def trade_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repeats, late and early arrivals, bad prices and sizes, cancels, unmapped symbols."""
    return rs.feed_quality(_trades(spark, root))


def stream_late_trades(spark: SparkSession, root: str) -> DataFrame:
    """Valid trades per instrument and hour that arrive too late for the hourly-bar stream, and their size.

    The feed is read as a stream that keeps the counts in its state.  Lateness is
    judged for each trade by its own times, so the counts are the same however the
    feed is cut into batches, and add up with the stream's bars to all valid trades.
    """
    base = run_dir(spark, "late_trade_stream")
    checkpoint = os.path.join(base, "checkpoint")
    tb.run_to_end(tb.late_trades_stream(tb.read_feed(spark, os.path.join(root, "trades.parquet"))), os.path.join(base, "none"), checkpoint)
    return tb.late_trades(spark, checkpoint)


def reconcile_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars from trades beside the provider's, over the days that the trade feed spans.

    Days that only one source has stay, with a status that says which.
    """
    traded = rs.bars_from_trades(_trades(spark, root), "day").select(
        "instrument_id", F.to_date("bar_ts").alias("bar_date"), F.col("close").alias("trade_close"),
        F.col("volume").alias("trade_volume"), F.lit(True).alias("traded"))
    traded = materialize(traded, spark, "traded_days")
    first, last = traded.agg(F.min("bar_date"), F.max("bar_date")).first()
    provided = current_bars(spark, root, ("close", "volume"), by_series=False).where(F.col("bar_date").between(F.lit(first), F.lit(last)))
    provided = provided.select("instrument_id", "bar_date", F.col("close").alias("provider_close"),
                               F.col("volume").alias("provider_volume"), F.lit(True).alias("provided"))
    both = traded.join(provided, ["instrument_id", "bar_date"], "full")
    status = F.when(F.col("provided").isNull(), "trades_only").when(F.col("traded").isNull(), "provider_only").otherwise("both")
    return both.select(
        "instrument_id", "bar_date", status.alias("status"), "trade_close", "provider_close",
        (F.try_divide("trade_close", "provider_close") - 1).alias("close_diff"), "trade_volume", "provider_volume",
        F.try_divide("trade_volume", F.col("provider_volume").cast("double")).alias("volume_share"))


def land_trades(trades: DataFrame, instruments: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Add valid distinct trades by trade_date, and invalid ones with a reason, to what is stored.

    The trade dates in this delivery are merged with their stored trades by
    trade_id and replaced; other dates stay.  So deliveries may share dates, and
    a rerun or a restart after a stop stores each trade exactly once.
    """
    classified = materialize(rs.classify_trades(trades, instruments), trades.sparkSession, "classified_trades")
    valid = classified.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    _merge_dates(valid, clean_path)
    bad = classified.where(F.col("reason").isNotNull()).select(
        "trade_id", "reason", "instrument_id", F.col("feed_symbol").alias("symbol"), "venue", "ts",
        "received_at", "price", "size", "side", "conditions", "trade_date")
    _merge_dates(bad, quarantine_path)


def _merge_dates(trades: DataFrame, path: str) -> None:
    """Replace the trade dates of ``trades`` by their union with the stored trades of those dates."""
    spark = trades.sparkSession
    try:
        stored = spark.read.schema(trades.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        # One row per date: bounded by the calendar.
        dates = [r[0] for r in trades.select("trade_date").distinct().collect()]
        same_dates = stored.where(F.col("trade_date").isin(dates)).select(*trades.columns)
        trades = materialize(trades.unionByName(same_dates).dropDuplicates(["trade_id"]), spark, "merged_trades")
    trades.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trade_date").parquet(path)


def ingest_trades(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed and return the clean trades as written."""
    base = run_dir(spark, "trades")
    clean, quarantine = os.path.join(base, "clean"), os.path.join(base, "quarantine")
    land_trades(_trades(spark, root), read_table(spark, root, "instruments"), clean, quarantine)
    return spark.read.parquet(clean).select(*CLEAN_COLUMNS)


# --- statements of the same results over the raw tables ---------------------

_VALID = """
instrument_id IS NOT NULL AND price IS NOT NULL AND NOT (price::VARCHAR ILIKE '%nan')
AND price > 0 AND price < 'inf'::DOUBLE AND size > 0
AND NOT coalesce(list_contains(conditions, 'cancel'), false)
"""


def _bars_sql(unit: str) -> str:
    return f"""
WITH t AS (SELECT trade_id, any_value(instrument_id) AS instrument_id, any_value(ts) AS ts,
                  any_value(price) AS price, any_value(size) AS size, any_value(conditions) AS conditions
           FROM trades GROUP BY trade_id)
SELECT instrument_id, date_trunc('{unit}', ts)::TIMESTAMP AS bar_ts,
  first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
  first(price ORDER BY ts DESC, trade_id DESC) AS close, sum(size) AS volume, count(*)::BIGINT AS trades
FROM t WHERE {_VALID}
GROUP BY instrument_id, date_trunc('{unit}', ts)
"""


STREAM_LATE_TRADES_SQL = f"""
WITH t AS (SELECT trade_id, any_value(instrument_id) AS instrument_id, any_value(ts) AS ts, any_value(received_at) AS received_at,
                  any_value(price) AS price, any_value(size) AS size, any_value(conditions) AS conditions
           FROM trades GROUP BY trade_id)
SELECT instrument_id, date_trunc('hour', ts)::TIMESTAMP AS bar_ts, count(*)::BIGINT AS late_trades, sum(size) AS late_volume
FROM t WHERE {_VALID} AND received_at - ts > INTERVAL 1 HOUR
GROUP BY instrument_id, date_trunc('hour', ts)
"""
RESAMPLE_TRADES_HOURLY_SQL = _bars_sql("hour")
RESAMPLE_TRADES_DAILY_SQL = _bars_sql("day")

RECONCILE_TRADE_BARS_SQL = f"""
WITH t AS (SELECT instrument_id, bar_ts::DATE AS bar_date, close, volume FROM ({_bars_sql("day")})),
p AS (SELECT instrument_id, bar_date, close, volume FROM ({CURRENT_BARS})
      WHERE bar_date BETWEEN (SELECT min(bar_date) FROM t) AND (SELECT max(bar_date) FROM t))
SELECT instrument_id, bar_date,
  CASE WHEN p.instrument_id IS NULL THEN 'trades_only' WHEN t.instrument_id IS NULL THEN 'provider_only' ELSE 'both' END AS status,
  t.close AS trade_close, p.close AS provider_close, t.close / nullif(p.close, 0) - 1 AS close_diff,
  t.volume AS trade_volume, p.volume AS provider_volume, t.volume / nullif(p.volume, 0) AS volume_share
FROM t FULL JOIN p USING (instrument_id, bar_date)
"""

_HP = "PARTITION BY instrument_id ORDER BY bar_ts"
HOURLY_INDICATOR_PANEL_SQL = f"""
WITH h AS ({_bars_sql("hour")}),
g AS (SELECT instrument_id, bar_ts, close, {gains("close", _HP)} FROM h),
w AS (
  SELECT instrument_id, bar_ts, close, {full("avg", "close", 5, _HP)} AS ma5, {full("avg", "close", 20, _HP)} AS ma20,
    {full("stddev_samp", "close", 20, _HP)} AS sd, {rsi("close", 14, _HP)} AS rsi,
    (CASE WHEN lead(close) OVER ({_HP}) > close THEN 1 ELSE 0 END)::INTEGER AS target
  FROM g
)
SELECT instrument_id, bar_ts, close, ma5, ma20, ma20 + 2 * sd AS bb_upper, ma20 - 2 * sd AS bb_lower, rsi, target
FROM w
"""

TRADE_FEED_QUALITY_SQL = """
SELECT venue, ts::DATE AS trade_date, count(*)::BIGINT AS messages, count(DISTINCT trade_id)::BIGINT AS trades,
  (count(*) - count(DISTINCT trade_id))::BIGINT AS repeats,
  count(DISTINCT trade_id) FILTER (WHERE received_at > ts + INTERVAL 1 HOUR)::BIGINT AS late,
  count(DISTINCT trade_id) FILTER (WHERE received_at < ts)::BIGINT AS early,
  count(DISTINCT trade_id) FILTER (WHERE price IS NULL OR price::VARCHAR ILIKE '%nan' OR NOT (price > 0)
                                   OR price = 'inf'::DOUBLE)::BIGINT AS bad_price,
  count(DISTINCT trade_id) FILTER (WHERE NOT (size > 0))::BIGINT AS bad_size,
  count(DISTINCT trade_id) FILTER (WHERE coalesce(list_contains(conditions, 'cancel'), false))::BIGINT AS cancels,
  count(DISTINCT trade_id) FILTER (WHERE instrument_id IS NULL)::BIGINT AS unmapped
FROM trades GROUP BY venue, ts::DATE
"""

INGEST_TRADES_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trades)
SELECT t.trade_id, t.instrument_id, i.symbol, t.venue, t.ts, t.received_at, t.price, t.size, t.side,
  t.ts::DATE AS trade_date
FROM t JOIN instruments i USING (instrument_id)
WHERE {_VALID.replace("instrument_id IS NOT NULL", "t.instrument_id IS NOT NULL")}
"""


def stream_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars kept by a streaming job over the feed, as they stand once it has all arrived."""
    base = run_dir(spark, "trade_bar_stream")
    sink, checkpoint = os.path.join(base, "bars"), os.path.join(base, "checkpoint")
    tb.run_hourly_bars(spark, os.path.join(root, "trades.parquet"), sink, checkpoint)
    return tb.final_bars(spark, sink, checkpoint)


def stream_trade_bars_checkpoint(spark: SparkSession, root: str, stop_after: dt.date = STOP_AFTER) -> DataFrame:
    """Stop the hourly-bar stream after a day's batch, continue from its checkpoint, and show which run wrote each bar.

    The feed comes in one batch per day of arrival.  ``batch_date`` is the day whose
    batch closed a bar, NULL for bars that are still open when the feed ends.
    """
    feed = _trades(spark, root)
    # One row per day: bounded by the calendar.
    days = sorted(r[0] for r in feed.select(F.to_date("received_at")).distinct().collect())
    base = run_dir(spark, "trade_bar_restart")
    tb.run_daily_batches(spark, feed, [d for d in days if d <= stop_after], base, run=1)
    tb.run_daily_batches(spark, feed, [d for d in days if d > stop_after], base, run=2)
    written = tb.emitted_bars(spark, os.path.join(base, "bars"))
    still_open = tb.open_bars(spark, os.path.join(base, "checkpoint"))
    return written.select(*BAR_COLUMNS, F.to_date("arrived").alias("batch_date"), (F.col("run") == 2).alias("after_restart")).unionByName(
        still_open.select("*", F.lit(None).cast("date").alias("batch_date"), F.lit(True).alias("after_restart")))


STREAM_TRADE_BARS_SQL = RESAMPLE_TRADES_HOURLY_SQL.replace(
    "FROM t WHERE", "FROM t WHERE received_at <= ts + INTERVAL 1 HOUR AND").replace(
    "any_value(conditions) AS conditions", "any_value(conditions) AS conditions, any_value(received_at) AS received_at")

STREAM_TRADE_BARS_CHECKPOINT_SQL = f"""
WITH b AS ({STREAM_TRADE_BARS_SQL}),
d AS (SELECT received_at::DATE AS day, max(received_at) AS latest FROM trades GROUP BY received_at::DATE),
e AS (SELECT b.*, (SELECT min(day) FROM d WHERE latest >= bar_ts + INTERVAL 2 HOUR) AS batch_date FROM b)
SELECT *, batch_date IS NULL OR batch_date > DATE '{STOP_AFTER}' AS after_restart FROM e
"""
