"""Jobs that profile the provider bar table and clean bar and feature columns.

Profiles read ``daily_bars`` as landed; cleaning jobs read current bars.
Quartiles are per instrument over its whole series.  The ``*_SQL``
constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.operators import cleaning as cl
from candlepath.operators import profiling as prof
from candlepath.plans import features as feat
from candlepath.plans.daily import KEY, current_bars
from candlepath.plans.sqltext import CURRENT_BARS, over_indicators
from candlepath.session import read_table
from candlepath.sources.bars import with_double_volume

MATRIX_COLUMNS = feat.SCORING_MATRIX[:5] + ("rsi", "macd", "macd_signal") + feat.SCORING_FEATURES


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the provider bar table with their types and the table's counts."""
    return prof.table_profile(read_table(spark, root, "daily_bars"))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (NULL, or NaN in DOUBLE columns) per column of the bar table."""
    return prof.null_counts(read_table(spark, root, "daily_bars"))


def _bar_values(spark: SparkSession, root: str) -> DataFrame:
    cols = ("open", "high", "low", "close", "volume")
    return with_double_volume(current_bars(spark, root, cols))


def iqr_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles and fences at three IQRs per instrument and bar column."""
    return cl.iqr_bounds(_bar_values(spark, root))


def iqr_bounds_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles from mergeable sketches (rank error about a thousandth of the group) and their fences."""
    return cl.iqr_bounds(_bar_values(spark, root), approx=True)


def clip_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Bar values clamped into their instrument's fences; every bar kept."""
    out = cl.clip_outliers(_bar_values(spark, root))
    return out.select(*KEY, *cl.BAR_VALUE_COLUMNS)


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Bar values filled forward, then back for a leading gap, per instrument."""
    bars = with_double_volume(current_bars(spark, root, cl.FILL_COLUMNS))
    return cl.fill_gaps(bars).select(*KEY, *cl.FILL_COLUMNS)


def clean_features(spark: SparkSession, root: str) -> DataFrame:
    """The 44-column scoring matrix with infinities removed, clamped and gap-filled."""
    bars = _bar_values(spark, root)
    matrix = feat.scoring_features(bars).withColumns({
        "trend_short": F.col("trend_short").cast("double"),
        "trend_medium": F.col("trend_medium").cast("double"),
    })
    out = cl.clean_features(matrix, MATRIX_COLUMNS)
    return out.select(*KEY, *MATRIX_COLUMNS)


# --- statements of the same results over the raw tables ---------------------

_BAR_COLS = ("open", "high", "low", "close", "volume")

TABLE_PROFILE_SQL = """
SELECT column_index::INTEGER AS position, column_name,
  lower(replace(replace(data_type, 'TIMESTAMP', 'timestamp_ntz'), 'VARCHAR', 'string')) AS data_type,
  (SELECT count(*) FROM daily_bars)::BIGINT AS row_count,
  (SELECT count(*) FROM duckdb_columns() WHERE table_name = 'daily_bars')::INTEGER AS column_count
FROM duckdb_columns() WHERE table_name = 'daily_bars'
"""

NULL_COUNTS_SQL = """
SELECT column_name, missing::BIGINT AS missing FROM (
  SELECT
    count(*) FILTER (WHERE instrument_id IS NULL) AS instrument_id,
    count(*) FILTER (WHERE symbol IS NULL) AS symbol,
    count(*) FILTER (WHERE bar_date IS NULL) AS bar_date,
    count(*) FILTER (WHERE open IS NULL OR open::VARCHAR ILIKE '%nan') AS open,
    count(*) FILTER (WHERE high IS NULL OR high::VARCHAR ILIKE '%nan') AS high,
    count(*) FILTER (WHERE low IS NULL OR low::VARCHAR ILIKE '%nan') AS low,
    count(*) FILTER (WHERE close IS NULL OR close::VARCHAR ILIKE '%nan') AS close,
    count(*) FILTER (WHERE adj_close IS NULL OR adj_close::VARCHAR ILIKE '%nan') AS adj_close,
    count(*) FILTER (WHERE volume IS NULL) AS volume,
    count(*) FILTER (WHERE fetched_at IS NULL) AS fetched_at
  FROM daily_bars
) UNPIVOT (missing FOR column_name IN (instrument_id, symbol, bar_date, open, high, low, close,
                                       adj_close, volume, fetched_at))
"""

IQR_BOUNDS_SQL = f"""
WITH cur AS ({CURRENT_BARS}),
long AS (
  SELECT instrument_id, column_name, v FROM (
    SELECT instrument_id, open, high, low, close, volume::DOUBLE AS volume FROM cur
  ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (open, high, low, close, volume))
),
q AS (
  SELECT instrument_id, column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY instrument_id, column_name
)
SELECT instrument_id, column_name, q1, q3, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
FROM q
"""


def _clamp_sql(x: str, part: str = "PARTITION BY instrument_id") -> str:
    q1 = f"quantile_cont({x}, 0.25) OVER ({part})"
    q3 = f"quantile_cont({x}, 0.75) OVER ({part})"
    lo = f"({q1} - 3 * ({q3} - {q1}))"
    hi = f"({q3} + 3 * ({q3} - {q1}))"
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END"


def _fill_sql(x: str) -> str:
    order = "PARTITION BY instrument_id ORDER BY bar_date"
    return (f"coalesce(last_value({x} IGNORE NULLS) OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"first_value({x} IGNORE NULLS) OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))")


CLIP_OUTLIERS_SQL = f"""
WITH cur AS (SELECT instrument_id, bar_date, open, high, low, close, volume::DOUBLE AS volume
             FROM ({CURRENT_BARS}))
SELECT instrument_id, bar_date, {", ".join(f"{_clamp_sql(c)} AS {c}" for c in _BAR_COLS)} FROM cur
"""

FILL_GAPS_SQL = f"""
WITH cur AS (SELECT instrument_id, bar_date, open, high, low, close, adj_close, volume::DOUBLE AS volume
             FROM ({CURRENT_BARS}))
SELECT instrument_id, bar_date, {", ".join(f"{_fill_sql(c)} AS {c}" for c in cl.FILL_COLUMNS)} FROM cur
"""

CLEAN_FEATURES_SQL = over_indicators(f"""
, m AS (
  SELECT instrument_id, bar_date,
    {", ".join(f"CASE WHEN abs({c}::DOUBLE) < 'inf'::DOUBLE THEN {c}::DOUBLE END AS {c}" for c in MATRIX_COLUMNS)}
  FROM ind
), c AS (
  SELECT instrument_id, bar_date, {", ".join(f"{_clamp_sql(x)} AS {x}" for x in MATRIX_COLUMNS)} FROM m
)
SELECT instrument_id, bar_date, {", ".join(f"{_fill_sql(x)} AS {x}" for x in MATRIX_COLUMNS)} FROM c
""")
