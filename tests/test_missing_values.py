"""Relative changes on hand-written rows: first rows, missing values and zero bases."""

from __future__ import annotations

import datetime as dt

from candlepath.functions.arith import div
from candlepath.operators import indicators as ind

INF = float("inf")


def test_division_is_missing_where_either_side_is(spark):
    rows = [(1.0, None), (None, 1.0), (None, 0.0), (0.0, 0.0), (1.0, 0.0), (-1.0, 0.0), (3.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert [r[0] for r in df.select(div(df.a, df.b)).collect()] == [None, None, None, None, INF, -INF, 1.5]


def test_price_change_is_missing_beside_a_gap(spark):
    closes = [10.0, 11.0, None, 12.0, 0.0, 3.0]
    start = dt.date(2024, 1, 1)
    bars = spark.createDataFrame([(1, start + dt.timedelta(i), c) for i, c in enumerate(closes)], "instrument_id long, bar_date date, close double")
    found = ind.price_change(bars, (1,)).orderBy("bar_date").collect()
    got = [r["price_change_1"] for r in found]
    assert got[0] is None and abs(got[1] - 0.1) < 1e-12
    assert got[2:] == [None, None, -1.0, INF]
