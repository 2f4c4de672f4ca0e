"""Trade bars, feed quality and landing: statements and built feeds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from candlepath.operators import resample as rs
from candlepath.plans import trades
from compare import assert_same, duck

CASES = [
    ("resample_trades_hourly", trades.RESAMPLE_TRADES_HOURLY_SQL),
    ("resample_trades_daily", trades.RESAMPLE_TRADES_DAILY_SQL),
    ("hourly_indicator_panel", trades.HOURLY_INDICATOR_PANEL_SQL),
    ("trade_feed_quality", trades.TRADE_FEED_QUALITY_SQL),
    ("ingest_trades", trades.INGEST_TRADES_SQL),
]

SCHEMA = ("trade_id BIGINT, instrument_id BIGINT, symbol STRING, venue STRING, ts TIMESTAMP_NTZ, "
          "received_at TIMESTAMP_NTZ, price DOUBLE, size DOUBLE, side STRING, conditions ARRAY<STRING>")


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_statement(spark, data_dir, root_name, name, sql):
    root = f"{data_dir}/{root_name}"
    assert_same(getattr(trades, name)(spark, root), duck(root), sql, tol=1e-9)


def _t(h, m):
    return dt.datetime(2025, 6, 20, h, m)


def _feed(spark):
    nan = float("nan")
    rows = [
        # Two trades at the same first instant: the smaller id opens.
        (11, 1, "AAA", "X", _t(10, 0), _t(10, 0), 10.0, 1.0, "buy", None),
        (10, 1, "AAA", "X", _t(10, 0), _t(10, 0), 11.0, 1.0, "buy", []),
        # Delivered twice: counts once.
        (12, 1, "AAA", "X", _t(10, 30), _t(10, 31), 15.0, 2.0, None, ["odd_lot"]),
        (12, 1, "AAA", "X", _t(10, 30), _t(10, 31), 15.0, 2.0, None, ["odd_lot"]),
        # Two trades at the same last instant: the larger id closes.
        (13, 1, "AAA", "X", _t(10, 59), _t(12, 30), 9.0, 1.0, "sell", None),
        (14, 1, "AAA", "X", _t(10, 59), _t(10, 58), 12.0, 1.0, "sell", None),
        # Invalid prints in the same hour.
        (15, 1, "AAA", "X", _t(10, 40), _t(10, 40), 99.0, 1.0, None, ["cancel"]),
        (16, 1, "AAA", "X", _t(10, 41), _t(10, 41), nan, 1.0, None, None),
        (17, 1, "AAA", "X", _t(10, 42), _t(10, 42), 5.0, 0.0, None, None),
        (18, None, "zzz ", "X", _t(10, 43), _t(10, 43), 5.0, 1.0, None, None),
        (19, 9, "TEST", "X", _t(10, 44), _t(10, 44), 5.0, 1.0, None, None),
        # Next hour.
        (20, 1, "aaa", "X", _t(11, 5), _t(11, 5), 20.0, 3.0, None, ["opening"]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_bars_pick_open_and_close_by_time_then_id(spark):
    out = rs.bars_from_trades(_feed(spark), "hour").collect()
    bars = {r.bar_ts.hour: r for r in out if r.instrument_id == 1}
    ten = bars[10]
    assert (ten.open, ten.high, ten.low, ten.close) == (11.0, 15.0, 9.0, 12.0)
    assert ten.trades == 5 and ten.volume == pytest.approx(6.0)
    # Trade 19 has an instrument id, so it makes a bar, though the reference table lacks it.
    assert [r.trades for r in out if r.instrument_id == 9] == [1]
    assert bars[11].trades == 1 and bars[11].open == bars[11].close == 20.0
    day = rs.bars_from_trades(_feed(spark), "day").collect()
    by_inst = {r.instrument_id: r for r in day}
    assert by_inst[1].trades == 6 and by_inst[1].volume == pytest.approx(9.0)
    assert (by_inst[1].open, by_inst[1].close) == (11.0, 20.0)


def test_feed_quality_counts(spark):
    row = rs.feed_quality(_feed(spark)).collect()[0]
    assert (row.messages, row.trades, row.repeats) == (12, 11, 1)
    assert (row.late, row.early, row.bad_price, row.bad_size, row.cancels, row.unmapped) == (1, 1, 1, 1, 1, 1)


def test_landing_quarantines_with_first_reason_and_reruns_cleanly(spark):
    instruments = spark.createDataFrame([(1, "AAA")], "instrument_id BIGINT, symbol STRING")
    base = tempfile.mkdtemp(prefix="run-")
    clean, bad = os.path.join(base, "clean"), os.path.join(base, "quarantine")
    for _ in range(2):
        trades.land_trades(_feed(spark), instruments, clean, bad)
    rows = spark.read.parquet(clean).collect()
    assert sorted(r.trade_id for r in rows) == [10, 11, 12, 13, 14, 20]
    assert {r.symbol for r in rows} == {"AAA"}
    reasons = {r.trade_id: r.reason for r in spark.read.parquet(bad).collect()}
    assert reasons == {15: "cancelled", 16: "bad_price", 17: "bad_size", 18: "unmapped", 19: "unmapped"}


def test_deliveries_that_share_a_date_are_merged(spark):
    instruments = spark.createDataFrame([(1, "AAA")], "instrument_id BIGINT, symbol STRING")
    base = tempfile.mkdtemp(prefix="run-")
    clean, bad = os.path.join(base, "clean"), os.path.join(base, "quarantine")
    feed = _feed(spark)
    for part in (feed.where("trade_id < 13 or trade_id = 15"), feed.where("trade_id >= 13"), feed.where("trade_id = 20")):
        trades.land_trades(part, instruments, clean, bad)
    assert sorted(r.trade_id for r in spark.read.parquet(clean).collect()) == [10, 11, 12, 13, 14, 20]
    assert sorted(r.trade_id for r in spark.read.parquet(bad).collect()) == [15, 16, 17, 18, 19]
