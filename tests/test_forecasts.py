"""Forecasts need a saved bundle, and hours follow the trades' own clock."""

from __future__ import annotations

import datetime as dt

import pytest

from candlepath.operators.resample import start_of
from candlepath.plans import modeling, trades
from candlepath.session import run_dir
from compare import assert_same, duck


@pytest.mark.parametrize("job", [modeling.forecast_latest, modeling.forecast_files])
def test_forecast_without_a_bundle_fails(spark, data_dir, job):
    with pytest.raises(FileNotFoundError, match="no model"):
        job(spark, f"{data_dir}/sf0.001", run_dir(spark, "no-bundle"))


@pytest.mark.parametrize("job", [
    modeling.forecast_latest_bars, modeling.score_direction, modeling.model_save_load,
    modeling.cross_validate_direction_model, modeling.select_features])
def test_training_takes_the_rows_that_the_job_has_prepared(spark, data_dir, monkeypatch, job):
    class Reached(Exception):
        pass

    def training(spark, root, prepared=None):
        assert prepared is rows
        raise Reached

    rows = spark.range(1)
    monkeypatch.setattr(modeling.dataset, "prepared_unscaled", lambda *_: rows)
    monkeypatch.setattr(modeling, "modelling_rows", training)
    monkeypatch.setattr(modeling, "bundle_path", lambda *_: run_dir(spark, "no-bundle"))
    with pytest.raises(Reached):
        job(spark, f"{data_dir}/sf0.001")


def test_hours_do_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30),)], "ts timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows.select(start_of("hour", rows.ts), start_of("day", rows.ts)).first() == (dt.datetime(2025, 3, 9, 2), dt.datetime(2025, 3, 9))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_reconciled_bars_equal_statement(spark, data_dir, root):
    assert_same(trades.reconcile_trade_bars(spark, f"{data_dir}/{root}"), duck(f"{data_dir}/{root}"), trades.RECONCILE_TRADE_BARS_SQL)
