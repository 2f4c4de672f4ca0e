"""Profiles and cleaning: statements over the tables, and hand-worked series."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlepath.operators import cleaning as cl
from candlepath.operators import profiling as prof
from candlepath.plans import cleaning
from compare import assert_same, duck

CASES = [
    ("table_profile", cleaning.TABLE_PROFILE_SQL),
    ("null_counts", cleaning.NULL_COUNTS_SQL),
    ("iqr_bounds", cleaning.IQR_BOUNDS_SQL),
    ("clip_outliers", cleaning.CLIP_OUTLIERS_SQL),
    ("fill_gaps", cleaning.FILL_GAPS_SQL),
    ("clean_features", cleaning.CLEAN_FEATURES_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_statement(spark, data_dir, root_name, name, sql):
    root = f"{data_dir}/{root_name}"
    assert_same(getattr(cleaning, name)(spark, root), duck(root), sql, tol=1e-6)


def _series(spark, values, key=1):
    start = dt.date(2024, 1, 1)
    rows = [(key, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "instrument_id BIGINT, bar_date DATE, close DOUBLE")


def test_fences_of_worked_example(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None])
    row = cl.iqr_bounds(df, ("close",)).collect()[0]
    assert (row.q1, row.q3, row.lower_fence, row.upper_fence) == (2.25, 4.75, -5.25, 12.25)
    clipped = [r.close for r in cl.clip_outliers(df, ("close",)).orderBy("bar_date").collect()]
    assert clipped == [1.0, 2.0, 3.0, 4.0, 5.0, 12.25, None]


def test_clipping_twice_changes_nothing(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None, -50.0])
    once = cl.clip_outliers(df, ("close",))
    twice = cl.clip_outliers(once, ("close",))
    a = [r.close for r in once.orderBy("bar_date").collect()]
    b = [r.close for r in twice.orderBy("bar_date").collect()]
    # The second pass has new fences, but nothing lies outside them.
    assert all((x is None and y is None) or x == y for x, y in zip(a, b))


def test_group_without_values_gives_null_fences(spark):
    df = _series(spark, [None, None])
    row = cl.iqr_bounds(df, ("close",)).collect()[0]
    assert row.q1 is None and row.upper_fence is None


def test_fill_gaps_worked_example(spark):
    df = _series(spark, [None, 2.0, None, 5.0, None])
    out = [r.close for r in cl.fill_gaps(df, ("close",)).orderBy("bar_date").collect()]
    assert out == [2.0, 2.0, 2.0, 5.0, 5.0]


def test_clean_removes_infinities_and_fills(spark):
    df = _series(spark, [math.inf, 1.0, None, 2.0, -math.inf, 3.0])
    out = [r.close for r in cl.clean_features(df, ("close",)).orderBy("bar_date").collect()]
    assert out == [1.0, 1.0, 1.0, 2.0, 2.0, 3.0]


def test_approximate_quartiles_within_rank_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    approx = cleaning.iqr_bounds_approx(spark, root)
    bars = cleaning._bar_values(spark, root)
    long = bars.unpivot(["instrument_id"], list(cl.BAR_VALUE_COLUMNS), "column_name", "v").where(F.col("v").isNotNull())
    values = {}
    for r in long.collect():
        values.setdefault((r.instrument_id, r.column_name), []).append(r.v)
    for r in approx.collect():
        vs = sorted(values.get((r.instrument_id, r.column_name), []))
        if not vs:
            assert r.q1 is None
            continue
        m = len(vs)
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            ranks = [i for i, v in enumerate(vs) if v == q]
            assert ranks, "an approximate quartile is a value of the group"
            assert min(abs(i - p * (m - 1)) for i in ranks) <= 0.01 * m
        assert r.lower_fence == pytest.approx(r.q1 - 3 * (r.q3 - r.q1))


def test_approximate_quartiles_of_short_groups_are_the_nearest_values(spark):
    groups = spark.range(1, 101).selectExpr("id AS instrument_id", "explode(sequence(0, id - 1)) AS rank")
    found = cl.iqr_bounds(groups, ["rank"], approx=True).collect()
    assert len(found) == 100
    for r in found:
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            assert q == int(q) and abs(q - p * (r.instrument_id - 1)) <= 0.5


def test_profile_and_null_counts_on_built_rows(spark):
    df = spark.createDataFrame(
        [(1, "a", float("nan")), (2, None, 1.0), (None, "c", None)],
        "id BIGINT, name STRING, x DOUBLE",
    )
    prof_rows = {r.column_name: r for r in prof.table_profile(df).collect()}
    assert prof_rows["x"].data_type == "double" and prof_rows["x"].position == 3
    assert prof_rows["id"].row_count == 3 and prof_rows["id"].column_count == 3
    missing = {r.column_name: r.missing for r in prof.null_counts(df).collect()}
    assert missing == {"id": 1, "name": 1, "x": 2}
