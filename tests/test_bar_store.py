"""Keyed bar table: upserts, replays, out-of-order batches, stops and schema checks."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from candlepath.plans import bars
from candlepath.sources import bar_store as bs
from compare import assert_same, duck


def _rows(table):
    return sorted(tuple(r) for r in table.collect())


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_job_equals_current_bars(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    assert_same(bars.ingest_bar_fetches(spark, root), duck(root), bars.INGEST_BAR_FETCHES_SQL, tol=0)


def test_stop_resume_replay_and_order_give_the_same_table(spark, data_dir):
    fetches = spark.read.parquet(f"{data_dir}/sf0.001/daily_bars.parquet")
    whole = tempfile.mkdtemp(prefix="run-")
    bs.ingest(spark, fetches, whole)
    expected = _rows(bs.current(spark, whole))

    stopped = tempfile.mkdtemp(prefix="run-")
    first = bs.ingest(spark, fetches, stopped, stop_after=2)
    assert len(first) == 2
    rest = bs.ingest(spark, fetches, stopped)
    assert not set(first) & set(rest)
    assert _rows(bs.current(spark, stopped)) == expected
    assert bs.ingest(spark, fetches, stopped) == []

    shuffled = tempfile.mkdtemp(prefix="run-")
    years = sorted(r[0] for r in fetches.select(F.year("fetched_at")).distinct().collect())
    for y in reversed(years):
        batch = fetches.where(F.year("fetched_at") == y)
        bs.apply_batch(spark, shuffled, f"{y}", batch)
        bs.apply_batch(spark, shuffled, f"{y}-replay", batch)
    assert _rows(bs.current(spark, shuffled)) == expected


def test_batch_with_other_schema_is_rejected_whole(spark, data_dir):
    fetches = spark.read.parquet(f"{data_dir}/sf0.001/daily_bars.parquet")
    table = tempfile.mkdtemp(prefix="run-")
    assert not bs.apply_batch(spark, table, "bad", fetches.withColumn("volume", F.col("volume").cast("double")))
    assert not bs.apply_batch(spark, table, "bad", fetches.drop("adj_close"))
    assert bs.current(spark, table) is None


def test_later_fetches_of_a_committed_year_are_applied(spark, sf001):
    fetches = spark.read.parquet(f"{sf001}/daily_bars.parquet")
    table, whole = tempfile.mkdtemp(prefix="run-") + "/bars", tempfile.mkdtemp(prefix="run-") + "/bars"
    early = F.xxhash64("instrument_id", "bar_date", "fetched_at") % 5 != 0
    bs.ingest(spark, fetches.where(early), table)
    assert bs.ingest(spark, fetches, table)
    bs.ingest(spark, fetches, whole)
    assert bs.current(spark, table).exceptAll(bs.current(spark, whole)).isEmpty()
    assert bs.current(spark, table).count() == bs.current(spark, whole).count()
