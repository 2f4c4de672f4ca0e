"""Jobs over the provider bar table: its quality report and answers to bar requests.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from candlepath.functions.arith import nan_to_null
from candlepath.operators.series import DAILY
from candlepath.plans.daily import current_bars
from candlepath.plans.sqltext import CURRENT_BARS
from candlepath.session import read_table, run_dir

DEFAULT_START = "2020-01-01"
REQUEST_COLUMNS = ("request_id", "instrument_id", "symbol", "bar_date", "open", "high", "low", "close",
                   "adj_close", "volume")


def bar_quality(daily_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per instrument: repeats, restatements, and on current bars missing, odd and absent days.

    Both aggregates reduce their rows before the shuffle.  NaN counts as missing.
    """
    prices = [nan_to_null(F.col(c)).alias(c) for c in ("close", "high", "low")]
    latest = F.max_by(F.struct(*prices, "volume"), F.col("fetched_at"))
    days = daily_bars.groupBy("instrument_id", "bar_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("fetched_at").alias("n_fetches"),
        latest.alias("bar"),
    )
    cal = instruments.select("instrument_id", "calendar")
    days = days.join(cal, "instrument_id", "left")
    weekday = F.dayofweek("bar_date").between(2, 6)
    expected_day = F.when(F.col("calendar") == "weekdays", weekday).otherwise(F.lit(True))
    per = days.groupBy("instrument_id").agg(
        F.sum("n_rows").alias("rows"),
        (F.sum("n_rows") - F.sum("n_fetches")).alias("repeated_rows"),
        F.count_if(F.col("n_fetches") > 1).alias("restated_days"),
        F.count(F.lit(1)).alias("bars"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.count_if(F.col("bar.close").isNull()).alias("null_close"),
        F.count_if(F.col("bar.volume") == 0).alias("zero_volume"),
        F.count_if(F.col("bar.high") < F.col("bar.low")).alias("bad_range"),
        F.count_if(expected_day).alias("bars_on_expected_days"),
        F.any_value("calendar").alias("calendar"),
    )
    span = F.sequence(F.col("first_date"), F.col("last_date"))
    expected = F.when(
        F.col("calendar") == "weekdays",
        F.size(F.filter(span, lambda d: F.dayofweek(d).between(2, 6))),
    ).otherwise(F.datediff("last_date", "first_date") + 1)
    return per.select(
        "instrument_id", "rows", "repeated_rows", "restated_days", "bars", "first_date", "last_date",
        "null_close", "zero_volume", "bad_range",
        (expected - F.col("bars_on_expected_days")).cast("bigint").alias("gap_days"),
    )


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How dirty each instrument's provider bars are."""
    return bar_quality(read_table(spark, root, "daily_bars"), read_table(spark, root, "instruments"))


def canonical_symbol_text(s: pd.Series) -> pd.Series:
    """Unicode compatibility form (full-width letters become ASCII), trimmed, upper case."""
    return s.str.normalize("NFKC").str.strip().str.upper()


def canonical_symbol(c: Column) -> Column:
    """:func:`canonical_symbol_text` as an Arrow-batched column function."""
    return pandas_udf(canonical_symbol_text, "string")(c)


def match_requests(requests: DataFrame, instruments: DataFrame) -> DataFrame:
    """Requests with the instrument their symbol names; instrument_id NULL when none."""
    ref = instruments.select("instrument_id", F.col("symbol").alias("__canonical"))
    keyed = requests.withColumn("__canonical", canonical_symbol(F.col("symbol")))
    return keyed.join(ref, "__canonical", "left").drop("__canonical")


def answer_requests(matched: DataFrame, bars: DataFrame) -> DataFrame:
    """Current bars of each matched request's instrument from its start date on.

    The join is on the instrument; a heavily requested instrument makes a
    skewed partition, which adaptive execution splits as long as ``bars``
    come without a partitioning of their own.
    """
    start: Column = F.coalesce(F.col("start_date"), F.lit(DEFAULT_START).cast("date"))
    req = matched.where(F.col("instrument_id").isNotNull()).select(
        "request_id", F.col("instrument_id").alias("__iid"), start.alias("__start"))
    joined = req.join(bars, (req["__iid"] == bars["instrument_id"]) & (bars["bar_date"] >= req["__start"]))
    return joined.select(*REQUEST_COLUMNS)


def serve_bar_requests(spark: SparkSession, root: str) -> DataFrame:
    """Bars answering every request; unmatched requests are written to a list."""
    matched = match_requests(read_table(spark, root, "bar_requests"), read_table(spark, root, "instruments"))
    unmatched = matched.where(F.col("instrument_id").isNull()).select("request_id", "symbol", "requested_at")
    unmatched.write.mode("overwrite").parquet(os.path.join(run_dir(spark, "bar_requests"), "unmatched"))
    bars = current_bars(spark, root, ("symbol", "open", "high", "low", "close", "adj_close", "volume"),
                        by_series=False)
    return answer_requests(matched, bars)


# --- statements of the same results over the raw tables ---------------------

def missing_ranges(instruments: DataFrame, daily_bars: DataFrame, bars: DataFrame) -> DataFrame:
    """Runs of days without a close on which each instrument should have traded.

    ``bars`` holds the current bars.  Instruments with the ``weekdays`` calendar trade
    from Monday to Friday, unless none of them has a row that day.  A run goes on over
    days on which no bar is expected.
    """
    last_day = F.lit(daily_bars.agg(F.max("bar_date")).first()[0]).cast("date")
    first = F.greatest(F.lit(DEFAULT_START).cast("date"), F.col("listed_on"))
    listed = instruments.select("instrument_id", "symbol", "calendar", first.alias("first"), F.least(last_day, F.col("delisted_on")).alias("last"))
    # One row per instrument and calendar day: bounded by the instruments, not by the fetches.
    days = listed.where("first <= last").select("instrument_id", "symbol", "calendar", F.explode(F.sequence("first", "last")).alias("bar_date"))
    on_weekdays = instruments.where("calendar = 'weekdays'").select("instrument_id")
    open_days = daily_bars.join(on_weekdays, "instrument_id", "left_semi").select("bar_date", F.lit(True).alias("open")).distinct()
    weekday = F.col("open").isNotNull() & F.dayofweek("bar_date").between(2, 6)
    expected = days.join(open_days, "bar_date", "left").where((F.col("calendar") != "weekdays") | weekday)
    held = bars.where(F.col("close").isNotNull()).select("instrument_id", "bar_date", F.lit(1).alias("held"))
    marked = expected.join(held, ["instrument_id", "bar_date"], "left")
    marked = marked.withColumn("run", F.count("held").over(DAILY.running()))
    return marked.where(F.col("held").isNull()).groupBy("instrument_id", "symbol", "run").agg(
        F.min("bar_date").alias("start_date"), F.max("bar_date").alias("end_date"), F.count("*").alias("days")).drop("run")


def plan_bar_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges of daily bars to request from the provider, since they are still missing."""
    return missing_ranges(read_table(spark, root, "instruments"), read_table(spark, root, "daily_bars"), current_bars(spark, root, ("close",)))


PLAN_BAR_BACKFILL_SQL = f"""
WITH b AS ({CURRENT_BARS}),
days AS (
  SELECT instrument_id, symbol, calendar, unnest(generate_series(
    greatest(DATE '{DEFAULT_START}', coalesce(listed_on, DATE '{DEFAULT_START}')),
    least((SELECT max(bar_date) FROM daily_bars), coalesce(delisted_on, DATE '9999-01-01')), INTERVAL 1 DAY))::DATE AS bar_date
  FROM instruments
),
e AS (
  SELECT * FROM days WHERE calendar <> 'weekdays' OR (isodow(bar_date) <= 5 AND bar_date IN (
    SELECT bar_date FROM daily_bars JOIN instruments USING (instrument_id) WHERE calendar = 'weekdays'))
),
m AS (
  SELECT e.*, b.close IS NULL AS missing, count(b.close) OVER (PARTITION BY instrument_id ORDER BY e.bar_date) AS run
  FROM e LEFT JOIN b USING (instrument_id, bar_date)
)
SELECT instrument_id, symbol, min(bar_date) AS start_date, max(bar_date) AS end_date, count(*)::BIGINT AS days
FROM m WHERE missing GROUP BY instrument_id, symbol, run
"""

BAR_QUALITY_REPORT_SQL = f"""
WITH cur AS ({CURRENT_BARS}),
f AS (
  SELECT instrument_id, count(*) AS rows, count(*) - count(DISTINCT (bar_date, fetched_at)) AS repeated_rows
  FROM daily_bars GROUP BY instrument_id
), r AS (
  SELECT instrument_id, count(*) FILTER (WHERE n > 1) AS restated_days
  FROM (SELECT instrument_id, bar_date, count(DISTINCT fetched_at) AS n FROM daily_bars GROUP BY ALL)
  GROUP BY instrument_id
), c AS (
  SELECT cur.instrument_id, count(*) AS bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
    count(*) FILTER (WHERE close IS NULL) AS null_close, count(*) FILTER (WHERE volume = 0) AS zero_volume,
    count(*) FILTER (WHERE high < low) AS bad_range, any_value(i.calendar) AS calendar
  FROM cur LEFT JOIN instruments i USING (instrument_id) GROUP BY cur.instrument_id
), g AS (
  SELECT c.instrument_id, count(*) AS gap_days
  FROM c, generate_series(c.first_date, c.last_date, INTERVAL 1 DAY) s(d)
  WHERE (c.calendar IS DISTINCT FROM 'weekdays' OR isodow(d) <= 5)
    AND NOT EXISTS (SELECT 1 FROM cur WHERE cur.instrument_id = c.instrument_id AND cur.bar_date = d::DATE)
  GROUP BY c.instrument_id
)
SELECT f.instrument_id, f.rows::BIGINT AS rows, f.repeated_rows::BIGINT AS repeated_rows,
  r.restated_days::BIGINT AS restated_days, c.bars::BIGINT AS bars, c.first_date, c.last_date,
  c.null_close::BIGINT AS null_close, c.zero_volume::BIGINT AS zero_volume, c.bad_range::BIGINT AS bad_range,
  coalesce(g.gap_days, 0)::BIGINT AS gap_days
FROM f JOIN r USING (instrument_id) JOIN c USING (instrument_id) LEFT JOIN g USING (instrument_id)
"""

# Full-width forms U+FF01..U+FF5E and the ideographic space are mapped to
# ASCII character by character, which is what compatibility normalisation
# does to them.
SERVE_BAR_REQUESTS_SQL = f"""
WITH cur AS ({CURRENT_BARS}),
q AS (
  SELECT request_id,
    upper(regexp_replace(array_to_string(list_transform(string_split(symbol, ''), lambda c:
      CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248)
           WHEN unicode(c) = 12288 THEN ' ' ELSE c END), ''), '^\\s+|\\s+$', '', 'g')) AS sym,
    coalesce(start_date, DATE '{DEFAULT_START}') AS start
  FROM bar_requests
)
SELECT q.request_id, cur.instrument_id, cur.symbol, cur.bar_date, cur.open, cur.high, cur.low, cur.close,
  cur.adj_close, cur.volume
FROM q JOIN instruments i ON i.symbol = q.sym JOIN cur ON cur.instrument_id = i.instrument_id AND cur.bar_date >= q.start
"""


def ingest_bar_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Load the provider fetches into the keyed bar table, batch by batch, and return it."""
    from candlepath.sources import bar_store

    table = run_dir(spark, "bar_store")
    bar_store.ingest(spark, read_table(spark, root, "daily_bars"), table)
    return bar_store.current(spark, table)


INGEST_BAR_FETCHES_SQL = f"""
SELECT instrument_id, symbol, bar_date, open, high, low, close, adj_close, volume, fetched_at
FROM ({CURRENT_BARS})
"""
