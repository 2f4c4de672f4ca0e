"""Bar quality report and bar requests: statements and built cases."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from candlepath.plans import bars
from compare import assert_same, duck

CASES = [
    ("bar_quality_report", bars.BAR_QUALITY_REPORT_SQL),
    ("serve_bar_requests", bars.SERVE_BAR_REQUESTS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_statement(spark, data_dir, root_name, name, sql):
    root = f"{data_dir}/{root_name}"
    assert_same(getattr(bars, name)(spark, root), duck(root), sql, tol=1e-12)


def test_request_symbols_are_normalised():
    # Made-up request symbols: full-width letters, padding, lower case.
    got = bars.canonical_symbol_text(pd.Series(["ＡＢＣＤ", "  abcd.e ", "abcd-usd", "　XY"]))
    assert list(got) == ["ABCD", "ABCD.E", "ABCD-USD", "XY"]


def test_requests_match_and_unmatched_stay_out(spark):
    inst = spark.createDataFrame([(1, "ABCD")], "instrument_id BIGINT, symbol STRING")
    req = spark.createDataFrame(
        [(10, " abcd", None), (11, "ＡＢＣＤ", "2024-01-02"), (12, "ZZZ", None)],
        "request_id BIGINT, symbol STRING, start_date STRING",
    ).selectExpr("request_id", "symbol", "CAST(start_date AS DATE) AS start_date")
    matched = {r.request_id: r.instrument_id for r in bars.match_requests(req, inst).collect()}
    assert matched == {10: 1, 11: 1, 12: None}
    cur = spark.createDataFrame(
        [(1, "ABCD", "2024-01-01", 1.0), (1, "ABCD", "2024-01-02", 2.0)],
        "instrument_id BIGINT, symbol STRING, bar_date STRING, close DOUBLE",
    ).selectExpr("instrument_id", "symbol", "CAST(bar_date AS DATE) AS bar_date", "close", "close AS open",
                 "close AS high", "close AS low", "close AS adj_close", "CAST(1 AS BIGINT) AS volume")
    out = bars.answer_requests(bars.match_requests(req, inst), cur).collect()
    assert sorted((r.request_id, str(r.bar_date)) for r in out) == [
        (10, "2024-01-01"), (10, "2024-01-02"), (11, "2024-01-02")]


def test_missing_days_form_runs_over_closed_days(spark, tmp_path):
    """Made-up bars: C shows which weekdays are open, A misses a Friday and the Monday after a holiday weekend."""
    day = lambda d: dt.date(2025, 1, d)
    instruments = [(1, "A", "weekdays", day(2), None), (2, "B", "24x7", day(8), day(9)), (3, "C", "weekdays", day(2), None), (4, "D", "24x7", dt.date(2026, 1, 1), None)]
    spark.createDataFrame(instruments, "instrument_id BIGINT, symbol STRING, calendar STRING, listed_on DATE, delisted_on DATE").write.parquet(str(tmp_path / "instruments.parquet"))
    held = [(1, d, 1.0) for d in (2, 8, 9)] + [(1, 3, float("nan"))] + [(3, d, 1.0) for d in (2, 3, 7, 8, 9)]
    fetches = [(i, "x", day(d), c, c, c, c, c, 1, dt.datetime(2025, 2, 1)) for i, d, c in held]
    schema = "instrument_id BIGINT, symbol STRING, bar_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, volume BIGINT, fetched_at TIMESTAMP_NTZ"
    spark.createDataFrame([*fetches, fetches[0]], schema).write.parquet(str(tmp_path / "daily_bars.parquet"))
    found = {tuple(r) for r in bars.plan_bar_backfill(spark, str(tmp_path)).collect()}
    assert found == {(1, "A", day(3), day(7), 2), (2, "B", day(8), day(9), 2)}


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_backfill_plan_equals_its_statement(spark, data_dir, root):
    assert_same(bars.plan_bar_backfill(spark, f"{data_dir}/{root}"), duck(f"{data_dir}/{root}"), bars.PLAN_BAR_BACKFILL_SQL)
