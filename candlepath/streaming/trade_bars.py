"""Hourly bars maintained from the trade feed read as a stream.

A trade counts when it is valid and arrives at most ``LATENESS`` after its exchange
time.  The stream's clock is arrival: a bar is final once any message has arrived
that is later than its hour's end plus the lateness, since no later message can still
count for it.  So a trade stamped far ahead only opens a bar of its own, and closes
no other.

Each bar is a few running values in keyed state with a timer; it is written when the
timer fires and never changes afterwards.  The bars of an hour share a few states, since a
call for every single bar would take longer than its trades do.  Repeated deliveries are dropped with state
keyed by trade.  Bars that are still open can be read from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlepath.operators import resample as rs
from candlepath.session import run_dir

LATENESS = "1 hour"
HOUR_MS = 3_600_000
#: Spark drops messages that are no later than its watermark, which therefore trails the
#: latest arrival, so that messages of one moment may come in two batches.
TRAIL_MS = 1_000
BAR_COLUMNS = ("instrument_id", "bar_ts", "open", "high", "low", "close", "volume", "trades")
VALUES = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, trades BIGINT"
STATE = f"instrument_id BIGINT, {VALUES}, first_us BIGINT, first_id BIGINT, last_us BIGINT, last_id BIGINT"
LATE_STATE = "instrument_id BIGINT, late_trades BIGINT, late_volume DOUBLE"
EMITTED = f"instrument_id BIGINT, hour BIGINT, {VALUES}, arrived_ms BIGINT"
#: So many states hold the instruments of an hour.
PARTS = 2
#: Messages of a delivered file at most, about.
FILE_MESSAGES = 2_000_000
#: A batch of messages is shared among partitions of state that take about so many each.
STATE_MESSAGES = 10_000


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _lists(schema: str) -> str:
    """The schema of a state that holds the rows of ``schema`` as one list per column."""
    return ", ".join("{} ARRAY<{}>".format(*field.split()) for field in schema.split(", "))


def epoch(unit: str, ts: Column) -> Column:
    """Whole units since 1970 of a timestamp without a zone, whatever the session's zone is."""
    return F.timestamp_diff(unit, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def instant(ts: Column) -> Column:
    """A timestamp without a zone as one that event time accepts."""
    return F.timestamp_micros(epoch("MICROSECOND", ts))


def latest_arrival(trades: DataFrame, lateness: str = LATENESS) -> Column:
    """When a valid trade may arrive at the latest to count; NULL for others."""
    return F.when(rs.valid_trade(trades), instant(F.col("ts") + F.expr(f"INTERVAL {lateness}")))


def counted(trades: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Valid trades that arrived within the allowed lateness of their exchange time."""
    return trades.where(instant(F.col("received_at")) <= latest_arrival(trades, lateness))


def _held(state: GroupState, schema: str) -> list[pd.DataFrame]:
    """What a state holds, one row per instrument."""
    return [pd.DataFrame(dict(zip(_names(schema), state.get)))] if state.exists else []


def _hold(state: GroupState, rows: pd.DataFrame) -> None:
    state.update(tuple(rows[c].tolist() for c in rows.columns))


def _merged(bars: pd.DataFrame) -> pd.DataFrame:
    """One bar per instrument from bars of parts of its trades."""
    values = {c: bars[c].to_numpy() for c in bars.columns}
    early = np.lexsort([values[c] for c in ("first_id", "first_us", "instrument_id")])
    late = np.lexsort([values[c] for c in ("last_id", "last_us", "instrument_id")])
    ids = values["instrument_id"][early]
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    ends = np.r_[starts[1:], len(ids)] - 1
    found = {c: values[c][early][starts] for c in ("instrument_id", "open", "first_us", "first_id")}
    found |= {c: values[c][late][ends] for c in ("close", "last_us", "last_id")}
    found |= {c: over.reduceat(values[c][early], starts)
              for c, over in (("high", np.maximum), ("low", np.minimum), ("trades", np.add))}
    sizes = values["volume"][early].tolist()
    # Python's own sum loses less to rounding than an array's.
    found["volume"] = [sum(sizes[a : b + 1]) for a, b in zip(starts, ends)]
    return pd.DataFrame(found)[_names(STATE)]


def _bar(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add trades to the bars of their hour, or write these when the timer fires."""
    if state.hasTimedOut:
        bars = _held(state, STATE)[0].assign(hour=key[0], arrived_ms=state.getCurrentWatermarkMs() + TRAIL_MS)
        state.remove()
        yield bars[_names(EMITTED)]
        return
    bars = _held(state, STATE)
    for trades in batches:
        price, us, ids = trades["price"], trades["ts_us"], trades["trade_id"]
        single = pd.DataFrame({
            "instrument_id": trades["instrument_id"], "open": price, "high": price, "low": price, "close": price,
            "volume": trades["size"], "trades": 1, "first_us": us, "first_id": ids, "last_us": us, "last_id": ids})
        bars = [_merged(pd.concat([*bars, single]))]
    _hold(state, bars[0])
    closes = (int(key[0]) + 2) * HOUR_MS  # the hour's end plus the lateness
    state.setTimeoutTimestamp(max(closes - TRAIL_MS - 1, state.getCurrentWatermarkMs() + 1))


def _arrivals(trades: DataFrame) -> DataFrame:
    """The feed with its clock, which runs by the arrival of every message, whether it counts or not."""
    return trades.withColumn("arrived", instant(F.col("received_at"))).withWatermark("arrived", f"{TRAIL_MS} milliseconds")


def _by_hour(trades: DataFrame) -> GroupedData:
    """Each trade once, grouped by hour and part of the instruments."""
    rows = trades.select(
        "trade_id", "instrument_id", "arrived", "price", "size",
        epoch("MICROSECOND", F.col("ts")).alias("ts_us"), epoch("HOUR", rs.start_of("hour", F.col("ts"))).alias("hour"))
    once = rows.dropDuplicatesWithinWatermark(["trade_id"])
    # A missing id sorts after all others of its moment.
    once = once.withColumns({"trade_id": F.coalesce("trade_id", F.lit(2**63 - 1)), "part": F.pmod(F.hash("instrument_id"), F.lit(PARTS))})
    return once.groupBy("hour", "part")


def hourly_bars_stream(trades: DataFrame) -> DataFrame:
    """A streaming DataFrame of final hourly bars, with the latest arrival when each was written."""
    arrivals = _arrivals(trades)
    # Compared with the clock's own column, since Spark applies other filters before it reads the clock.
    on_time = arrivals.where(F.col("arrived") <= latest_arrival(arrivals))
    return _by_hour(on_time).applyInPandasWithState(_bar, EMITTED, _lists(STATE), "append", GroupStateTimeout.EventTimeTimeout)


def _late(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count trades per instrument in the state of their hour; nothing is written."""
    counts = _held(state, LATE_STATE)
    for trades in batches:
        single = pd.DataFrame({"instrument_id": trades["instrument_id"], "late_trades": 1, "late_volume": trades["size"]})
        counts = [pd.concat([*counts, single]).groupby("instrument_id", as_index=False).sum()]
    _hold(state, counts[0])
    yield from ()


def late_trades_stream(trades: DataFrame) -> DataFrame:
    """A stream that keeps counts of the valid trades that arrive too late, per instrument and hour, in its state."""
    arrivals = _arrivals(trades)
    late = _by_hour(arrivals.where(F.col("arrived") > latest_arrival(arrivals)))
    return late.applyInPandasWithState(_late, "hour BIGINT", _lists(LATE_STATE), "append", GroupStateTimeout.NoTimeout)


def read_feed(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """A folder of trade files, or a single file, as a stream."""
    found = spark.read.parquet(source)
    reader = spark.readStream.schema(found.schema)
    # A source that is one file is read as its folder, filtered to that file's name.
    if [f.rsplit("/", 1)[1] for f in found.inputFiles()] == [source.rsplit("/", 1)[1]]:
        source, name = source.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_to_end(stream: DataFrame, sink: str, checkpoint: str, partitions: int | None = None) -> None:
    """Process everything that is now available and stop; another run continues from ``checkpoint``.

    The first run settles the number of partitions of the state: the session's, or ``partitions`` if that is less.
    """
    conf, name = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(name)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink).trigger(availableNow=True))
    try:
        conf.set(name, min(int(usual), partitions or int(usual)))
        query = writer.start()  # takes its own copy of the settings
    finally:
        conf.set(name, usual)
    query.awaitTermination()


def run_hourly_bars(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, run: int = 1, partitions: int | None = None) -> None:
    """Add the bars that are final by now to ``sink``, marked with the number of this run."""
    bars = hourly_bars_stream(read_feed(spark, source, max_files_per_trigger))
    run_to_end(bars.withColumn("run", F.lit(run)), sink, checkpoint, partitions)


def _whole_seconds(spark: SparkSession, folder: str) -> bool:
    """Whether the times of a folder's files have no fractions of a second."""
    files = spark.read.format("binaryFile").load(folder)
    return files.where(F.date_format("modificationTime", "SSS") != "000").isEmpty()


def _deliver(messages: DataFrame, feed: str, files: int) -> None:
    """Add messages to a feed as exactly so many files."""
    count = lambda: len(messages.sparkSession.read.schema(messages.schema).parquet(feed).inputFiles())
    before = 0
    if files > 1:
        try:
            before = count()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    messages.repartition(files).write.mode("append").parquet(feed)
    # Few messages leave some files out; files without rows take their place.
    for _ in range(before + files - count() if files > 1 else 0):
        messages.limit(0).write.mode("append").parquet(feed)


def run_daily_batches(spark: SparkSession, trades: DataFrame, days: list[dt.date], folder: str, run: int = 1,
                      file_messages: int = FILE_MESSAGES) -> None:
    """Deliver the messages of each day of arrival to the stream kept in ``folder``, one batch a day, and stop.

    One query takes all the days, since each start and stop costs more than a day's trades.
    Another call with later days continues from the checkpoint.
    """
    if not days:
        return
    feed, sink, checkpoint = (os.path.join(folder, part) for part in ("feed", "bars", "checkpoint"))
    dated = trades.withColumn("arrival_day", F.to_date("received_at"))
    most = dated.groupBy("arrival_day").count().agg(F.max("count")).first()[0] or 0
    by_day = run_dir(spark, "arrivals")
    dated.where(F.col("arrival_day").isin(days)).write.partitionBy("arrival_day").parquet(by_day)
    stored = spark.read.schema(dated.schema).parquet(by_day)
    files = max(1, -(-most // file_messages))
    wait = _whole_seconds(spark, by_day)
    for day in sorted(days):
        if wait:  # since the stream reads files in the order of their times
            time.sleep(1 - time.time() % 1)
        _deliver(stored.where(F.col("arrival_day") == F.lit(day)).drop("arrival_day"), feed, files)
    run_hourly_bars(spark, feed, sink, checkpoint, files, run, max(1, -(-most // STATE_MESSAGES)))


def _since_1970(unit: str, n: Column) -> Column:
    return F.timestamp_add(unit, n, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def emitted_bars(spark: SparkSession, sink: str) -> DataFrame:
    """Bars written so far, with ``arrived``, the latest arrival when each was written, and its ``run``."""
    schema = f"{EMITTED}, run INT"
    try:
        rows = spark.read.schema(schema).parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    arrived = _since_1970("SECOND", F.expr("arrived_ms div 1000"))
    return rows.select("instrument_id", _since_1970("HOUR", F.col("hour")).alias("bar_ts"), *BAR_COLUMNS[2:], arrived.alias("arrived"), "run")


def _state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``instrument_id``, ``bar_ts`` and the values that a stream holds for them in its checkpoint."""
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'applyInPandasWithState'")
    operator = operators.select("operatorId").first().operatorId
    state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    held = state.select(_since_1970("HOUR", F.col("key.hour")).alias("bar_ts"), "value.groupState.*")
    rows = held.select("bar_ts", F.inline(F.arrays_zip(*held.columns[1:])))
    return rows.select("instrument_id", "bar_ts", *held.columns[2:])


def open_bars(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Bars that no timer has closed yet, as they stand in the stream's state."""
    return _state(spark, checkpoint).select(*BAR_COLUMNS)


def late_trades(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Number and size of the late trades counted so far, per instrument and hour."""
    return _state(spark, checkpoint)


def final_bars(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """All bars once the whole feed has arrived: those written, and those still open."""
    return emitted_bars(spark, sink).select(*BAR_COLUMNS).unionByName(open_bars(spark, checkpoint))
