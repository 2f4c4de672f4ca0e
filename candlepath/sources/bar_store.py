"""A bar table keyed by (instrument_id, bar_date), loaded by upserting fetch batches.

Each batch is merged into the stored bars: per key the row with the later
``fetched_at`` wins, and rows tying on it are identical copies.  That merge
is commutative and idempotent, so batches may arrive in any order and be
replayed safely.  Each applied batch writes a new version of the table and
then a commit record naming it; a run that stops between the two leaves
the previous version current, and a rerun resumes after the last
committed batch.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlepath.functions.arith import nan_to_null

BAR_SCHEMA = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])
KEY = ("instrument_id", "bar_date")
PRICES = ("open", "high", "low", "close", "adj_close")


def schema_matches(df: DataFrame) -> bool:
    """True when the batch has exactly the declared columns and types, in any order."""
    got = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in BAR_SCHEMA.fields}
    return got == want


def latest_per_key(df: DataFrame) -> DataFrame:
    """One row per key: the latest fetch, NaN prices stored as NULL."""
    cols = [f.name for f in BAR_SCHEMA.fields if f.name not in KEY]
    latest = df.groupBy(*KEY).agg(F.max_by(F.struct(*cols), F.col("fetched_at")).alias("b"))
    out = latest.select(*KEY, *[F.col(f"b.{c}").alias(c) for c in cols])
    out = out.withColumns({c: nan_to_null(F.col(c)) for c in PRICES})
    return out.select(*[f.name for f in BAR_SCHEMA.fields])


def _commits(spark: SparkSession, table: str) -> list[dict]:
    return sorted((json.loads(r.value) for r in commit_log(spark, table)), key=lambda r: r["seq"])


def commit_log(spark: SparkSession, table: str) -> list[Row]:
    """Commit records of a table; none before its first batch.  Any other read error is raised."""
    try:
        return spark.read.option("recursiveFileLookup", True).text(os.path.join(table, "_commits")).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def current(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored bars as of the last committed batch, or None before the first."""
    commits = _commits(spark, table)
    if not commits:
        return None
    return spark.read.schema(BAR_SCHEMA).parquet(commits[-1]["version"])


def committed_batches(spark: SparkSession, table: str) -> set[str]:
    return {c["batch"] for c in _commits(spark, table)}


def apply_batch(spark: SparkSession, table: str, batch_id: str, batch: DataFrame) -> bool:
    """Upsert one batch; False (and nothing written) when its schema differs."""
    if not schema_matches(batch):
        return False
    commits = _commits(spark, table)
    seq = commits[-1]["seq"] + 1 if commits else 0
    stored = current(spark, table)
    incoming = batch.select(*[f.name for f in BAR_SCHEMA.fields])
    merged = incoming if stored is None else stored.unionByName(incoming)
    # Fresh names: a version left by a stopped run is never committed, and nothing is overwritten.
    tag = uuid.uuid4().hex[:12]
    version = os.path.join(table, f"v{seq:06d}-{tag}")
    latest_per_key(merged).repartition("instrument_id").write.mode("errorifexists").parquet(version)
    record = json.dumps({"seq": seq, "batch": batch_id, "version": version})
    spark.createDataFrame([(record,)], "value STRING").coalesce(1).write.mode("errorifexists").text(
        os.path.join(table, "_commits", f"{seq:06d}-{tag}"))
    return True


BATCH_FORMATS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}


def pending_batches(fetches: DataFrame, batch_key: str, done: set[str]) -> list[tuple[str | None, str, DataFrame]]:
    """Name, identity and rows of every batch that isn't committed as it is now, oldest first.

    The identity covers the batch's content, so a period that was committed is
    pending again once later fetches have joined it.  Merging is idempotent, so
    the rows it shares with the earlier batch do no harm.  Fetches without a
    fetch time form a batch of their own, applied first.
    """
    name = F.date_format("fetched_at", BATCH_FORMATS[batch_key]).alias("name")
    content = F.sum(F.xxhash64(*sorted(fetches.columns)).cast("decimal(38,0)"))
    # One row per period: bounded by the calendar, not by the data.
    found = fetches.groupBy(name).agg(F.count("*").alias("n"), content.alias("content"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")).collect()
    pending = []
    for r in sorted(found, key=lambda r: (r["name"] is not None, r["name"] or "")):
        identity = f"{r['name']}:{r['n']}:{r['content']}"
        period = F.col("fetched_at").isNull() if r["name"] is None else F.col("fetched_at").between(F.lit(r["first"]), F.lit(r["last"]))
        if identity not in done:
            pending.append((r["name"], identity, fetches.where(period)))
    return pending


def ingest(spark: SparkSession, fetches: DataFrame, table: str, batch_key: str = "year",
           stop_after: int | None = None) -> list[str]:
    """Apply every not yet committed batch of ``fetches`` (by fetch year, month or day), oldest first.

    Returns the batch ids applied in this run.  ``stop_after`` ends the run
    after that many batches, as a stop would.
    """
    applied = []
    for name, identity, rows in pending_batches(fetches, batch_key, committed_batches(spark, table)):
        if stop_after is not None and len(applied) >= stop_after:
            break
        if apply_batch(spark, table, identity, rows):
            applied.append(name)
    return applied
