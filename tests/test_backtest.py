"""Walk-forward forecasts and feature choice on small made-up series with few trees."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from candlepath.plans import modeling

POINT = {"n_estimators": 5, "max_depth": 2, "learning_rate": 0.3, "subsample": 0.8,
         "colsample_bytree": 1.0, "min_child_weight": 1, "gamma": 0.0}
FEATURES = ("signal", "noise")


def _series(spark, change_from=None):
    """Two made-up series over three years; from a given day on, features and labels can be turned round."""
    pick = random.Random(4)
    rows = []
    for i in range(2):
        for k in range(0, 1000, 5):
            day = dt.date(2020, 1, 10) + dt.timedelta(days=k)
            signal, noise = pick.uniform(-1, 1), pick.uniform(-1, 1)
            sign = -9 if change_from and day >= change_from else 1
            target = int(signal * sign > 0)
            rows.append((i, day, day + dt.timedelta(days=5), signal * abs(sign), noise, target, None if k == 500 else 0.1 if target else -0.1))
    return spark.createDataFrame(rows, "instrument_id BIGINT, bar_date DATE, next_date DATE, signal DOUBLE, noise DOUBLE, target INT, next_return DOUBLE")


def test_values_are_running_products(spark, monkeypatch):
    monkeypatch.setattr(modeling.feat, "MODEL_FEATURES", FEATURES)
    rows = modeling.walk_forward(_series(spark), POINT).orderBy("instrument_id", "bar_date").collect()
    assert len(rows) == 2 * sum(1 for k in range(0, 1000, 5) if dt.date(2020, 1, 10) + dt.timedelta(days=k) >= dt.date(2021, 1, 1))
    for i in (0, 1):
        hold = strategy = 1.0
        for r in (r for r in rows if r.instrument_id == i):
            hold *= 1 + (r.next_return or 0)
            strategy *= 1 + (r.next_return or 0) * r.prediction
            assert r.hold_value == pytest.approx(hold) and r.strategy_value == pytest.approx(strategy)
            assert r.prediction == int(r.p_up > 0.5)


def test_the_first_year_alone_gives_no_forecast(spark, monkeypatch):
    monkeypatch.setattr(modeling.feat, "MODEL_FEATURES", FEATURES)
    assert modeling.walk_forward(_series(spark).where("bar_date < '2020-12-01'"), POINT).count() == 0
