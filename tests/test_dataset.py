"""Feature dataset, splits, folds and scaling: statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from candlepath.operators import indicators as ind
from candlepath.operators import scaling as sc
from candlepath.plans import dataset
from candlepath.plans import features as feat
from candlepath.session import short_methods
from compare import assert_same, duck

CASES = [
    ("build_feature_dataset", dataset.BUILD_FEATURE_DATASET_SQL),
    ("validate_feature_input", dataset.VALIDATE_FEATURE_INPUT_SQL),
    ("chronological_split", dataset.CHRONOLOGICAL_SPLIT_SQL),
    ("fit_scaler", dataset.FIT_SCALER_SQL),
    ("standardize_features", dataset.STANDARDIZE_FEATURES_SQL),
    ("prepare_training_set", dataset.PREPARE_TRAINING_SET_SQL),
    ("stratified_folds", dataset.STRATIFIED_FOLDS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_statement(spark, data_dir, root_name, name, sql):
    root = f"{data_dir}/{root_name}"
    assert_same(getattr(dataset, name)(spark, root), duck(root), sql, tol=1e-6)


def _labelled(spark, labels, key=1):
    start = dt.date(2024, 1, 1)
    rows = [(key, start + dt.timedelta(days=i), t) for i, t in enumerate(labels)]
    return spark.createDataFrame(rows, "instrument_id BIGINT, bar_date DATE, target INT")


def test_scaler_worked_example(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a DOUBLE, b DOUBLE")
    stats = {r.feature: r for r in sc.fit_scaler(df, ["a", "b"]).collect()}
    assert stats["a"].mean == pytest.approx(2.0) and stats["a"].scale == pytest.approx(0.816497, abs=1e-6)
    assert stats["b"].mean == 7.0 and stats["b"].scale == 1.0
    scaled = sc.standardize(df, sc.scaler_values(sc.fit_scaler(df, ["a", "b"]))).collect()
    assert [round(r.a, 6) for r in scaled] == [-1.224745, 0.0, 1.224745]
    assert [r.b for r in scaled] == [0.0, 0.0, 0.0]


def test_validation_fails_on_missing_column_and_empty_input(spark):
    df = spark.createDataFrame([(1.0,)], "close DOUBLE")
    checks = {r.check: r.passed for r in sc.validation_checks(df, ["close", "target"]).collect()}
    assert checks == {"non_empty": True, "column:close": True, "column:target": False}
    with pytest.raises(ValueError, match="column:target"):
        sc.require_valid(df, ["close", "target"])
    with pytest.raises(ValueError, match="non_empty"):
        sc.require_valid(df.limit(0), ["close"])


def test_windows_of_training_features_run_over_few_columns(spark, monkeypatch):
    rows = _labelled(spark, [0, 1] * 15).selectExpr("*", "cast(day(bar_date) as double) as close", *[f"{i} as extra{i}" for i in range(40)])
    widths, sma = [], ind.sma
    monkeypatch.setattr(ind, "sma", lambda df, *a, **k: widths.append(len(df.columns)) or sma(df, *a, **k))
    found = feat.training_features(rows)
    assert found.columns == [*rows.columns, *feat.TRAINING_FEATURES]
    assert widths == [4]
    last = found.orderBy("bar_date").collect()[-1]
    assert (last.target, last.extra39, last.tr_ma5) == (1, 39, 28.0)


def test_short_methods_leave_the_session_as_it_was(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name, None)
    with pytest.raises(ZeroDivisionError), short_methods(spark):
        assert spark.conf.get(name) == "8000"
        1 / 0
    assert spark.conf.get(name, None) == before
