"""Hourly bars from the trade feed as a stream: batch-size independence, restarts, lateness."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candlepath.plans import trades
from candlepath.streaming import trade_bars as tb
from compare import assert_same, duck


def _feed_in_arrival_order(spark, root, folder, pieces=6):
    """Write the trade table as files in received_at order, one file per arrival slice."""
    feed = spark.read.parquet(os.path.join(root, "trades.parquet"))
    lo, hi = feed.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / pieces
    for i in range(pieces):
        start, end = lo + step * i, lo + step * (i + 1)
        cond = (F.col("received_at") >= start) & ((F.col("received_at") < end) if i < pieces - 1 else F.lit(True))
        feed.where(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"slice={i:03d}"))
        # Flatten into one folder so the stream sees files in arrival order.
        part = [f for f in os.listdir(os.path.join(folder, f"slice={i:03d}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"slice={i:03d}", part), os.path.join(folder, f"{i:03d}.parquet"))
    return feed


def test_many_batches_equal_the_counted_hourly_bars(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    base = tempfile.mkdtemp(prefix="run-")
    feed_dir = os.path.join(base, "feed")
    os.makedirs(feed_dir)
    _feed_in_arrival_order(spark, root, feed_dir)
    sink, ckpt = os.path.join(base, "bars"), os.path.join(base, "ckpt")
    tb.run_hourly_bars(spark, feed_dir, sink, ckpt, max_files_per_trigger=1)
    emitted = spark.read.parquet(sink).count()
    assert emitted > 0
    # A restart from the checkpoint with nothing new adds nothing.
    tb.run_hourly_bars(spark, feed_dir, sink, ckpt, max_files_per_trigger=1)
    assert spark.read.parquet(sink).count() == emitted
    final = tb.final_bars(spark, sink, ckpt)
    assert_same(final, duck(root), trades.STREAM_TRADE_BARS_SQL, tol=1e-9)
    keys = final.groupBy("instrument_id", "bar_ts").count().where("count > 1").count()
    assert keys == 0


def test_trades_over_the_lateness_do_not_count(spark):
    schema = ("trade_id BIGINT, instrument_id BIGINT, symbol STRING, venue STRING, ts TIMESTAMP_NTZ, "
              "received_at TIMESTAMP_NTZ, price DOUBLE, size DOUBLE, side STRING, conditions ARRAY<STRING>")
    rows = spark.sql("""
        SELECT * FROM VALUES
          (1L, 1L, 'A', 'X', TIMESTAMP_NTZ'2025-06-20 10:00:00', TIMESTAMP_NTZ'2025-06-20 10:00:01', 10D, 1D, NULL, NULL),
          (2L, 1L, 'A', 'X', TIMESTAMP_NTZ'2025-06-20 10:10:00', TIMESTAMP_NTZ'2025-06-20 11:10:00', 11D, 1D, NULL, NULL),
          (3L, 1L, 'A', 'X', TIMESTAMP_NTZ'2025-06-20 10:20:00', TIMESTAMP_NTZ'2025-06-20 11:20:01', 12D, 1D, NULL, NULL),
          (4L, 1L, 'A', 'X', TIMESTAMP_NTZ'2025-06-20 10:30:00', TIMESTAMP_NTZ'2025-06-20 10:29:00', 13D, 1D, NULL, NULL)
        AS t(trade_id, instrument_id, symbol, venue, ts, received_at, price, size, side, conditions)
    """)
    rows = spark.createDataFrame(rows.rdd, schema)
    counted = sorted(r.trade_id for r in tb.counted(rows).collect())
    # Exactly one hour late still counts; a second more does not; early arrivals count.
    assert counted == [1, 2, 4]


@pytest.mark.parametrize("query", ["stream_trade_bars", "stream_late_trades", "stream_trade_bars_checkpoint"])
def test_stream_queries_equal_their_statements(spark, data_dir, query):
    root = f"{data_dir}/{'odd' if query == 'stream_late_trades' else 'sf0.001'}"
    assert_same(getattr(trades, query)(spark, root), duck(root), getattr(trades, f"{query.upper()}_SQL"), tol=1e-9)


def _feed(spark, rows):
    """Trades of instrument 1 from (id, ts, received_at, price), all on one made-up day unless a date is given."""
    when = lambda t: t if "-" in t else f"2025-06-20 {t}"
    values = ", ".join(f"({i}L, 1L, TIMESTAMP_NTZ'{when(ts)}', TIMESTAMP_NTZ'{when(at)}', {price}D, 1D, CAST(NULL AS ARRAY<STRING>))" for i, ts, at, price in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(trade_id, instrument_id, ts, received_at, price, size, conditions)")


def test_a_trade_stamped_far_ahead_closes_no_other_bar(spark):
    batches = [
        [(1, "10:00:00", "10:00:01", 10), (2, "2031-01-01 00:10:00", "10:00:02", 99)],
        [(3, "10:30:00", "10:30:01", 12), (1, "10:00:00", "10:00:01", 10)],
        [(4, "10:59:59", "11:59:59", 8), (5, "11:10:00", "11:59:59", 20)],
        [(6, "11:20:00", "12:00:00", 21), (7, "10:59:59", "12:00:00", 50)],
    ]
    base = tempfile.mkdtemp(prefix="run-")
    written = []
    for batch in batches:
        _feed(spark, batch).write.mode("append").parquet(f"{base}/feed")
        tb.run_hourly_bars(spark, f"{base}/feed", f"{base}/bars", f"{base}/checkpoint")
        written.append(tb.emitted_bars(spark, f"{base}/bars").count())
    # Hour 10 closes with the first message at 12:00; the trade that is late by a second isn't in it.
    assert written == [0, 0, 0, 1]
    bars = {r.bar_ts.isoformat(): tuple(r)[2:] for r in tb.final_bars(spark, f"{base}/bars", f"{base}/checkpoint").collect()}
    assert bars == {
        "2025-06-20T10:00:00": (10.0, 12.0, 8.0, 8.0, 3.0, 3),
        "2025-06-20T11:00:00": (20.0, 21.0, 20.0, 21.0, 2.0, 2),
        "2031-01-01T00:00:00": (99.0, 99.0, 99.0, 99.0, 1.0, 1),
    }


def test_the_bars_of_an_hour_share_a_few_states(spark):
    # Made-up trades: one of each of 200 instruments in one hour.
    feed = _feed(spark, [(i, "10:00:00", "10:00:01", i) for i in range(1, 201)]).withColumn("instrument_id", F.col("trade_id"))
    base = tempfile.mkdtemp(prefix="run-")
    feed.write.parquet(f"{base}/feed")
    tb.run_hourly_bars(spark, f"{base}/feed", f"{base}/bars", f"{base}/checkpoint")
    operator = spark.read.format("state-metadata").load(f"{base}/checkpoint").where("operatorName = 'applyInPandasWithState'").first().operatorId
    assert spark.read.format("statestore").option("operatorId", operator).load(f"{base}/checkpoint").count() <= 16
    assert sorted((r.instrument_id, r.open, r.trades) for r in tb.open_bars(spark, f"{base}/checkpoint").collect()) == [(i, i, 1) for i in range(1, 201)]


def test_one_query_takes_a_batch_for_each_day_of_arrival(spark):
    # Made-up trades on three days, more on the second; each day is delivered in files of two trades.
    days = [dt.date(2025, 6, d) for d in (20, 21, 22)]
    at = ["2025-06-20 10:00:00", *(f"2025-06-21 {h}:00:00" for h in (10, 11, 12, 13, 14)), "2025-06-22 10:00:00"]
    feed = _feed(spark, [(i, t, t, i) for i, t in enumerate(at, start=1)])
    base = tempfile.mkdtemp(prefix="run-")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    tb.run_daily_batches(spark, feed, days[:2], base, run=1, file_messages=2)
    tb.run_daily_batches(spark, feed, days[2:], base, run=2, file_messages=2)
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
    written = {r.bar_ts.isoformat(): (r.arrived.date(), r.run) for r in tb.emitted_bars(spark, f"{base}/bars").collect()}
    assert written == {"2025-06-20T10:00:00": (days[1], 1), **{f"2025-06-21T{h}:00:00": (days[1], 1) for h in (10, 11, 12)},
                       "2025-06-21T13:00:00": (days[2], 2), "2025-06-21T14:00:00": (days[2], 2)}
    assert [r.bar_ts.isoformat() for r in tb.open_bars(spark, f"{base}/checkpoint").collect()] == ["2025-06-22T10:00:00"]
    # A day's batch, and one more at the end of each run for the bars that it closed.
    batches = [int(name) for name in os.listdir(f"{base}/checkpoint/commits") if name.isdigit()]
    assert len(batches) == 5
