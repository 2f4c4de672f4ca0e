"""Every per-bar indicator job equals its DuckDB statement over the raw tables."""

from __future__ import annotations

import pytest

from candlepath.plans import daily
from compare import assert_same, duck

CASES = [
    ("current_daily_bars", daily.CURRENT_DAILY_BARS_SQL),
    ("latest_bar", daily.LATEST_BAR_SQL),
    ("sma", daily.SMA_SQL),
    ("rolling_std", daily.ROLLING_STD_SQL),
    ("momentum", daily.MOMENTUM_SQL),
    ("price_change", daily.PRICE_CHANGE_SQL),
    ("volume_change", daily.VOLUME_CHANGE_SQL),
    ("rsi", daily.RSI_SQL),
    ("ema", daily.EMA_SQL),
    ("macd", daily.MACD_SQL),
    ("bollinger", daily.BOLLINGER_SQL),
    ("bollinger_width", daily.BOLLINGER_WIDTH_SQL),
    ("lag_features", daily.LAG_FEATURES_SQL),
    ("lag_differences", daily.LAG_DIFFERENCES_SQL),
    ("ma_slope", daily.MA_SLOPE_SQL),
    ("indicator_change", daily.INDICATOR_CHANGE_SQL),
    ("return_volatility", daily.RETURN_VOLATILITY_SQL),
    ("relative_volatility", daily.RELATIVE_VOLATILITY_SQL),
    ("trend_flags", daily.TREND_FLAGS_SQL),
    ("ma_distance", daily.MA_DISTANCE_SQL),
    ("direction_label", daily.DIRECTION_LABEL_SQL),
    ("indicator_snapshot", daily.INDICATOR_SNAPSHOT_SQL),
    ("base_features", daily.BASE_FEATURES_SQL),
    ("training_features", daily.TRAINING_FEATURES_SQL),
    ("scoring_features", daily.SCORING_FEATURES_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_statement(spark, data_dir, root_name, name, sql):
    root = f"{data_dir}/{root_name}"
    job = getattr(daily, name)
    assert_same(job(spark, root), duck(root), sql, tol=1e-6)
