"""Trade prints rolled up into OHLCV bars, and checks of the trade feed.

A trade may be delivered more than once; the copies are identical.  Bars
are built in two aggregation levels: first one row per (instrument, bar,
trade_id), which removes repeated deliveries and is shuffled by trade id,
so it spreads evenly however skewed the instruments are; then one row per
(instrument, bar), whose partial aggregation leaves at most one row per
bar and map task to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = float("inf")
LATE_AFTER = "INTERVAL 1 HOUR"


def good_price(price: Column) -> Column:
    """Non-NULL, not NaN, finite and above zero (NaN compares above every number in Spark)."""
    return price.isNotNull() & ~F.isnan(price) & (price > 0) & (price < F.lit(INF))


def cancelled(conditions: Column) -> Column:
    """True when the condition flags contain 'cancel'; NULL flags count as empty."""
    return F.coalesce(F.array_contains(conditions, "cancel"), F.lit(False))


def valid_trade(df: DataFrame) -> Column:
    return (
        F.col("instrument_id").isNotNull()
        & good_price(F.col("price"))
        & (F.col("size") > 0)
        & ~cancelled(F.col("conditions"))
    )


def start_of(unit: str, ts: Column) -> Column:
    """Start of the 'hour' or 'day' of a timestamp by its own clock, whatever the session's time zone."""
    hour = F.hour(ts) if unit == "hour" else F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), hour, F.lit(0), F.lit(0))


def bars_from_trades(trades: DataFrame, unit: str = "hour") -> DataFrame:
    """One OHLCV bar per instrument and ``unit`` ('hour' or 'day') of exchange time.

    Only valid trades count; each trade_id counts once.  open is the price of
    the earliest trade (smaller trade_id on ties), close of the latest
    (larger trade_id on ties).
    """
    valid = trades.where(valid_trade(trades)).select(
        "instrument_id", "trade_id", "ts", "price", "size",
        start_of(unit, F.col("ts")).alias("bar_ts"),
    )
    per_trade = valid.groupBy("instrument_id", "bar_ts", "trade_id").agg(
        F.any_value("ts").alias("ts"),
        F.any_value("price").alias("price"),
        F.any_value("size").alias("size"),
    )
    order = F.struct(F.col("ts"), F.col("trade_id"))
    return per_trade.groupBy("instrument_id", "bar_ts").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )


def feed_quality(trades: DataFrame) -> DataFrame:
    """Per (venue, trade_date): messages, distinct trades, repeats and problem counts."""
    ts, rcv = F.col("ts"), F.col("received_at")
    flags = {
        "late": rcv > ts + F.expr(LATE_AFTER),
        "early": rcv < ts,
        "bad_price": ~good_price(F.col("price")),
        "bad_size": ~(F.col("size") > 0),
        "cancels": cancelled(F.col("conditions")),
        "unmapped": F.col("instrument_id").isNull(),
    }
    keyed = trades.select(
        "venue", F.to_date("ts").alias("trade_date"), "trade_id",
        *[F.coalesce(v, F.lit(False)).cast("int").alias(k) for k, v in flags.items()],
    )
    per_trade = keyed.groupBy("venue", "trade_date", "trade_id").agg(
        F.count(F.lit(1)).alias("messages"), *[F.max(k).alias(k) for k in flags]
    )
    out = per_trade.groupBy("venue", "trade_date").agg(
        F.sum("messages").alias("messages"),
        F.count(F.lit(1)).alias("trades"),
        *[F.sum(k).cast("bigint").alias(k) for k in flags],
    )
    return out.select("venue", "trade_date", "messages", "trades",
                      (F.col("messages") - F.col("trades")).alias("repeats"), *flags)


def quarantine_reason(instrument_known: Column) -> Column:
    """First failing rule, in order: unmapped, bad_price, bad_size, cancelled; NULL when valid."""
    return (
        F.when(~instrument_known, F.lit("unmapped"))
        .when(~good_price(F.col("price")), F.lit("bad_price"))
        .when(~(F.col("size") > 0), F.lit("bad_size"))
        .when(cancelled(F.col("conditions")), F.lit("cancelled"))
    )


def classify_trades(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Distinct trades with the canonical symbol, trade_date and a quarantine reason.

    Copies are removed by a grouping on trade_id, which spreads evenly.  The
    instrument lookup is an ordinary join; the planner broadcasts the
    reference table when its measured size is small enough.
    """
    cols = [c for c in trades.columns if c != "trade_id"]
    distinct = trades.groupBy("trade_id").agg(*[F.any_value(c).alias(c) for c in cols])
    ref = instruments.select(F.col("instrument_id").alias("__iid"), F.col("symbol").alias("__symbol"))
    joined = distinct.join(ref, distinct["instrument_id"] == ref["__iid"], "left")
    return joined.select(
        "trade_id", "instrument_id", F.col("__symbol").alias("symbol"), F.col("symbol").alias("feed_symbol"),
        "venue", "ts", "received_at", "price", "size", "side", "conditions",
        F.to_date("ts").alias("trade_date"),
        quarantine_reason(F.col("__iid").isNotNull()).alias("reason"),
    )
