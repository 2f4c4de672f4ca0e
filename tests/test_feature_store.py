"""Incremental feature refresh: equals a full build, per batch, across stops and batch sizes."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from candlepath.plans import dataset
from candlepath.sources import bar_store as bs
from candlepath.sources import feature_store as fs
from compare import assert_same, duck


def _rows(df):
    out = []
    for r in df.select(*dataset.DATASET_COLUMNS).collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def _full(spark, fetches):
    return dataset.feature_dataset(bs.latest_per_key(fetches))


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_job_equals_full_build_statement(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    assert_same(dataset.refresh_features_incremental(spark, root), duck(root),
                dataset.REFRESH_FEATURES_INCREMENTAL_SQL, tol=1e-6)


def test_every_batch_leaves_the_full_build_of_the_fetches_seen(spark, data_dir):
    fetches = spark.read.parquet(f"{data_dir}/odd/daily_bars.parquet")
    table = tempfile.mkdtemp(prefix="run-")
    years = sorted(r[0] for r in fetches.select(F.year("fetched_at")).distinct().collect())
    for y in years:
        fs.refresh(spark, fetches.where(F.year("fetched_at") <= y), table, batch_key="year")
        seen = fetches.where(F.year("fetched_at") <= y)
        assert _rows(fs.current_features(spark, table)) == _rows(_full(spark, seen))


def test_batch_sizes_stops_and_resumes_give_the_same_dataset(spark, data_dir):
    fetches = spark.read.parquet(f"{data_dir}/sf0.001/daily_bars.parquet")
    expected = _rows(_full(spark, fetches))

    by_year = tempfile.mkdtemp(prefix="run-")
    fs.refresh(spark, fetches, by_year, batch_key="year", buckets=4)
    assert _rows(fs.current_features(spark, by_year)) == expected

    whole = tempfile.mkdtemp(prefix="run-")
    fs.apply_batch(spark, whole, "all", fetches, buckets=4)
    assert _rows(fs.current_features(spark, whole)) == expected

    stopped = tempfile.mkdtemp(prefix="run-")
    first = fs.refresh(spark, fetches, stopped, batch_key="year", buckets=4, stop_after=2)
    assert len(first) == 2
    rest = fs.refresh(spark, fetches, stopped, batch_key="year", buckets=4)
    assert rest and not set(first) & set(rest)
    assert _rows(fs.current_features(spark, stopped)) == expected
    assert fs.refresh(spark, fetches, stopped, batch_key="year") == []


def _bars(spark, rows):
    return spark.createDataFrame(rows, bs.BAR_SCHEMA)


def _series(key, n, start_close, fetched, step=1.0):
    start = dt.date(2024, 1, 1)
    out = []
    for i in range(n):
        c = start_close + step * ((i * 7) % 5) + 0.1 * i
        out.append((key, f"S{key}", start + dt.timedelta(days=i), c, c + 1, c - 1, c, c, 1000 + i, fetched))
    return out


def _bucket(spark, key, buckets):
    df = spark.createDataFrame([(key,)], "instrument_id BIGINT")
    return str(df.select(fs.bucket_of("instrument_id", buckets)).first()[0])


def test_restatement_replaces_rows_and_leaves_other_buckets_alone(spark):
    t0 = dt.datetime(2024, 6, 1)
    t1 = dt.datetime(2024, 7, 1)
    other = next(k for k in range(2, 50) if _bucket(spark, k, 8) != _bucket(spark, 1, 8))
    base = _series(1, 80, 10.0, t0) + _series(other, 80, 50.0, t0)
    table = tempfile.mkdtemp(prefix="run-")
    fs.apply_batch(spark, table, "first", _bars(spark, base), buckets=8)
    before = fs._manifest(fs._commits(spark, table))

    # Restate day 40 of series 1 with a higher close, and make day 70 unusable.
    day = dt.date(2024, 1, 1)
    restated = [
        (1, "S1", day + dt.timedelta(days=39), 99.0, 100.0, 98.0, 99.0, 99.0, 5000, t1),
        (1, "S1", day + dt.timedelta(days=69), None, None, None, None, None, None, t1),
    ]
    fs.apply_batch(spark, table, "second", _bars(spark, restated), buckets=8)
    after = fs._manifest(fs._commits(spark, table))

    got = _rows(fs.current_features(spark, table))
    assert got == _rows(_full(spark, _bars(spark, base + restated)))
    assert got != _rows(_full(spark, _bars(spark, base)))
    assert after["features"][_bucket(spark, 1, 8)] != before["features"][_bucket(spark, 1, 8)]
    assert after["features"][_bucket(spark, other, 8)] == before["features"][_bucket(spark, other, 8)]


def test_refetch_with_same_values_rewrites_no_features(spark):
    t0 = dt.datetime(2024, 6, 1)
    rows = _series(3, 70, 20.0, t0)
    table = tempfile.mkdtemp(prefix="run-")
    fs.apply_batch(spark, table, "first", _bars(spark, rows), buckets=4)
    before = fs._manifest(fs._commits(spark, table))
    again = [r[:-1] + (dt.datetime(2024, 8, 1),) for r in rows[:10]]
    fs.apply_batch(spark, table, "second", _bars(spark, again), buckets=4)
    after = fs._manifest(fs._commits(spark, table))
    assert after["features"] == before["features"]
    assert after["bars"] != before["bars"]


def test_stream_of_fetch_files_restarts_from_its_checkpoint(spark, data_dir):
    fetches = spark.read.parquet(f"{data_dir}/sf0.001/daily_bars.parquet").select(*bs.BAR_SCHEMA.fieldNames())
    landing = tempfile.mkdtemp(prefix="run-")
    years = sorted(r[0] for r in fetches.select(F.year("fetched_at")).distinct().collect())
    table = tempfile.mkdtemp(prefix="run-")
    checkpoint = tempfile.mkdtemp(prefix="run-")

    def land(ys):
        # One file per fetch year, landed oldest first so the stream reads them in fetch order.
        for y in ys:
            fetches.where(F.year("fetched_at") == y).coalesce(1).write.parquet(f"{landing}/{y}")

    def run():
        src = (spark.readStream.schema(bs.BAR_SCHEMA).option("maxFilesPerTrigger", 1)
               .option("recursiveFileLookup", True).parquet(landing))
        fs.refresh_stream(src, table, checkpoint, buckets=4).trigger(availableNow=True).start().awaitTermination()

    land(years[:2])
    run()
    assert len(fs.committed_batches(spark, table)) == 2
    seen = fetches.where(F.year("fetched_at") <= years[1])
    assert _rows(fs.current_features(spark, table)) == _rows(_full(spark, seen))

    land(years[2:])
    run()
    assert len(fs.committed_batches(spark, table)) == len(years)
    assert _rows(fs.current_features(spark, table)) == _rows(_full(spark, fetches))
    run()
    assert len(fs.committed_batches(spark, table)) == len(years)


def test_fetch_without_a_fetch_time_is_a_batch_of_its_own(spark):
    t0 = dt.datetime(2024, 6, 1)
    rows = _series(4, 70, 30.0, t0)
    # A made-up restatement of day 10 whose fetch time is missing.
    untimed = [rows[9][:3] + (1.0, 2.0, 0.5, 1.5, 1.5, 7, None)]
    fetches = _bars(spark, rows + untimed)
    table = tempfile.mkdtemp(prefix="run-")
    applied = fs.refresh(spark, fetches, table, batch_key="year", buckets=4)
    assert applied == [None, "2024"]
    assert _rows(fs.current_features(spark, table)) == _rows(_full(spark, fetches))
    assert fs.refresh(spark, fetches, table, batch_key="year", buckets=4) == []
