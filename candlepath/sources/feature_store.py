"""A feature dataset kept current as bar fetches arrive, rewriting only what changes.

The store holds two bucketed tables, both split by a hash of
``instrument_id`` into a fixed number of buckets:

* the current bars (latest fetch per instrument-day), and
* the wide feature dataset built from them (``plans.dataset.feature_dataset``).

A batch of fetches is merged into the bars of the buckets it touches.  A
series whose current bars change (a new day or a restated one) has its
feature rows recomputed from its whole current series, because the EMA
family is a recurrence and a restatement moves every later MACD value, and
an inserted late day shifts every later lag.  Its old rows are replaced,
so rows that become incomplete disappear.  Buckets without a changed
series keep their stored files untouched.

Every applied batch writes fresh folders for the buckets it rewrites, then
a commit record holding the bucket-to-folder manifest.  A run that stops
before the record leaves the previous manifest current; a rerun resumes
after the last committed batch.  Merging takes the later fetch per key, so
the result after all batches does not depend on how fetches were grouped
into batches.
"""

from __future__ import annotations

import json
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.session import short_methods
from candlepath.sources.bar_store import BAR_SCHEMA, PRICES, commit_log, latest_per_key, pending_batches

DEFAULT_BUCKETS = 64
_BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]
# Columns that feed the features; a refetch that changes only fetched_at or
# symbol leaves the series' features as they are.
_FEATURE_INPUTS = ("instrument_id", "bar_date", *PRICES, "volume")
_BUCKET_DIR = re.compile(r"/bucket=(\d+)/")


def bucket_of(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _commits(spark: SparkSession, table: str) -> list[dict]:
    # One small record per applied batch: bounded by the number of batches.
    return sorted((json.loads(r.value) for r in commit_log(spark, table)), key=lambda r: r["seq"])


def _manifest(commits: list[dict]) -> dict:
    if not commits:
        return {"buckets": None, "bars": {}, "features": {}}
    last = commits[-1]
    return {"buckets": last["buckets"], "bars": dict(last["bars"]), "features": dict(last["features"])}


def committed_batches(spark: SparkSession, table: str) -> set[str]:
    return {c["batch"] for c in _commits(spark, table)}


def _read(spark: SparkSession, paths: list[str], schema=None) -> DataFrame | None:
    if not paths:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def _written_buckets(spark: SparkSession, path: str, schema) -> dict[str, str]:
    """Bucket folders that hold files after a bucket-partitioned write (a listing, no scan)."""
    files = spark.read.schema(schema).parquet(path).inputFiles()
    found = {}
    for f in files:
        m = _BUCKET_DIR.search(f)
        if m:
            found[m.group(1)] = os.path.join(path, f"bucket={m.group(1)}")
    return found


def current_bars(spark: SparkSession, table: str) -> DataFrame | None:
    """Stored current bars as of the last committed batch."""
    m = _manifest(_commits(spark, table))
    return _read(spark, sorted(m["bars"].values()), BAR_SCHEMA)


def current_features(spark: SparkSession, table: str) -> DataFrame | None:
    """Stored wide feature dataset as of the last committed batch."""
    m = _manifest(_commits(spark, table))
    return _read(spark, sorted(m["features"].values()))


def apply_batch(spark: SparkSession, table: str, batch_id: str, batch: DataFrame,
                buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one batch of fetches and refresh the features of the series it changes."""
    from candlepath.plans.dataset import feature_dataset

    commits = _commits(spark, table)
    m = _manifest(commits)
    n = m["buckets"] or buckets
    seq = commits[-1]["seq"] + 1 if commits else 0
    tag = uuid.uuid4().hex[:12]
    version = os.path.join(table, f"v{seq:06d}-{tag}")

    incoming = latest_per_key(batch.select(*_BAR_COLUMNS)).withColumn("bucket", bucket_of("instrument_id", n))
    # One row per bucket: bounded by the bucket count.
    touched = sorted(str(r[0]) for r in incoming.select("bucket").distinct().collect())
    if touched:
        old_bars = _read(spark, [m["bars"][b] for b in touched if b in m["bars"]], BAR_SCHEMA)
        fresh = incoming.drop("bucket")
        merged = fresh if old_bars is None else latest_per_key(old_bars.unionByName(fresh))
        bars_path = os.path.join(version, "bars")
        (merged.withColumn("bucket", bucket_of("instrument_id", n))
         .repartition("bucket", "instrument_id")
         .write.partitionBy("bucket").mode("errorifexists").parquet(bars_path))
        # Every touched bucket holds at least its incoming rows, so each has a folder.
        bar_dirs = {b: os.path.join(bars_path, f"bucket={b}") for b in touched}
        new_bars = spark.read.schema(BAR_SCHEMA).parquet(*bar_dirs.values())

        changed = new_bars.select(*_FEATURE_INPUTS)
        if old_bars is not None:
            changed = changed.subtract(old_bars.select(*_FEATURE_INPUTS))
        changed = changed.select("instrument_id").distinct().withColumn("bucket", bucket_of("instrument_id", n))
        # At most one row per bucket.
        rewrite = sorted(str(r[0]) for r in changed.select("bucket").distinct().collect())
        if rewrite:
            recomputed = feature_dataset(new_bars.join(changed.select("instrument_id"), "instrument_id", "left_semi"))
            old_features = _read(spark, [m["features"][b] for b in rewrite if b in m["features"]])
            out = recomputed
            if old_features is not None:
                kept = old_features.join(changed.select("instrument_id"), "instrument_id", "left_anti")
                out = kept.unionByName(recomputed)
            features_path = os.path.join(version, "features")
            with short_methods(spark):
                (out.withColumn("bucket", bucket_of("instrument_id", n))
                 .repartition("bucket", "instrument_id")
                 .write.partitionBy("bucket").mode("errorifexists").parquet(features_path))
            written = _written_buckets(spark, features_path, out.schema)
            for b in rewrite:
                if b in written:
                    m["features"][b] = written[b]
                else:
                    m["features"].pop(b, None)
        m["bars"].update(bar_dirs)

    record = json.dumps({"seq": seq, "batch": batch_id, "buckets": n, "bars": m["bars"], "features": m["features"]})
    spark.createDataFrame([(record,)], "value STRING").coalesce(1).write.mode("errorifexists").text(
        os.path.join(table, "_commits", f"{seq:06d}-{tag}"))


def refresh(spark: SparkSession, fetches: DataFrame, table: str, batch_key: str = "year",
            buckets: int = DEFAULT_BUCKETS, stop_after: int | None = None) -> list[str]:
    """Apply every not yet committed batch of ``fetches`` in ``fetched_at`` order.

    Batches are the fetch years, months or days.  Returns the batch ids
    applied in this run; ``stop_after`` ends the run after that many, as a
    stop would.
    """
    applied = []
    for name, identity, rows in pending_batches(fetches, batch_key, committed_batches(spark, table)):
        if stop_after is not None and len(applied) >= stop_after:
            break
        apply_batch(spark, table, identity, rows, buckets)
        applied.append(name)
    return applied


def refresh_stream(stream: DataFrame, table: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS):
    """Keep the store current from a stream of fetches; each micro-batch is one batch.

    The stream's checkpoint and the commit records together make a restart
    resume after the last committed micro-batch: a micro-batch replayed
    after a stop finds its id already committed and is skipped.
    """
    def apply(df: DataFrame, batch_no: int) -> None:
        spark = df.sparkSession
        batch_id = f"stream-{batch_no:09d}"
        if batch_id not in committed_batches(spark, table):
            apply_batch(spark, table, batch_id, df, buckets)

    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
