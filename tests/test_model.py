"""Direction model: fitting, scoring, bundle storage and importances on built rows."""

from __future__ import annotations

import os
import random
import tempfile
import threading

import pytest
from pyspark.sql import functions as F
from candlepath.operators import scaling as sc

SMALL = {"n_estimators": 10, "max_depth": 3, "learning_rate": 0.3, "subsample": 1.0,
         "colsample_bytree": 1.0, "min_child_weight": 1, "gamma": 0.0}


def _rows(spark, n=400):
    # Made-up rows: target follows feature "signal"; "noise" carries nothing.
    rng = random.Random(3)
    rows = []
    for i in range(n):
        s = rng.uniform(-1, 1)
        rows.append((i, s, rng.uniform(-1, 1), 1 if s > 0.1 else 0, i % 5))
    return spark.createDataFrame(rows, "id BIGINT, signal DOUBLE, noise DOUBLE, target INT, fold INT")


def test_the_scaler_has_as_many_aggregates_for_many_features_as_for_few(spark, capsys):
    def aggregates(n):
        sc.fit_scaler(spark.range(3).select(*[(F.col("id") * i).alias(f"f{i}") for i in range(n)]), [f"f{i}" for i in range(n)]).explain()
        return capsys.readouterr().out.count("stddev_pop(")

    assert 0 < aggregates(20) == aggregates(2)


def test_the_scaler_keeps_features_without_values(spark):
    rows = spark.createDataFrame([(1.0, None, 5.0), (3.0, None, 5.0), (None, None, 5.0)], "a DOUBLE, b DOUBLE, c DOUBLE")
    assert [tuple(r) for r in sc.fit_scaler(rows, ["a", "b", "c"]).collect()] == [(1, "a", 2.0, 1.0), (2, "b", None, None), (3, "c", 5.0, 1.0)]
    assert [tuple(r) for r in sc.fit_scaler(rows.limit(0), ["a"]).collect()] == [(1, "a", None, None)]
