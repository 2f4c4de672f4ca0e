"""Jobs that build the stored feature dataset and the scaled training matrix.

The feature dataset holds, for every current bar whose 59 base indicators,
prices, volume and label are all present, those values side by side.  The
training job adds ten more indicators over the stored rows, drops rows with
an infinite or missing feature, scales all 69 features with pooled
statistics and cuts an unshuffled holdout per instrument.

Stage boundaries are written tables in the shared folder, so each stage
reads files rather than recomputing the previous stage's plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.operators import drift
from candlepath.operators import indicators as ind
from candlepath.operators import scaling as sc
from candlepath.operators import splits as sp
from candlepath.plans import features as feat
from candlepath.plans.daily import KEY, current_bars
from candlepath.plans.sqltext import change, full, gains, lag, over_indicators, rsi, volatility_frame
from candlepath.operators.series import DAILY, Series
from candlepath.session import materialize, read_table, run_dir, short_methods
from candlepath.sources.bars import with_double_volume
from candlepath.sources import landing as ld
from candlepath.sources.files import write_features

PRICES = ("open", "high", "low", "close", "adj_close")
DATASET_COLUMNS = (*KEY, *PRICES, "volume", "target", *feat.BASE_FEATURES)
REQUIRED = ("close", "target", *feat.BASE_FEATURES)
# A landed feature sheet is a series of its own, in line order.
SHEET_LINES = Series(keys=("file_id",), order=("line_no",))


def feature_dataset(bars: DataFrame) -> DataFrame:
    """Wide feature dataset from current bars: complete rows only, infinities kept."""
    wide = feat.base_features(with_double_volume(bars), with_label=True)
    wide = wide.withColumn("target", F.col("target").cast("int"))
    return wide.select(*DATASET_COLUMNS).dropna(subset=[*PRICES, "volume", "target", *feat.BASE_FEATURES])


def stored_feature_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Build the feature dataset and write it as the stored feature table."""
    bars = current_bars(spark, root, ("symbol", *PRICES, "volume"))
    path = run_dir(spark, "feature_dataset")
    with short_methods(spark):
        write_features(feature_dataset(bars), path)
    return spark.read.parquet(path)


def _long(df: DataFrame, ids: list[str], features) -> DataFrame:
    return df.unpivot(ids, list(features), "feature", "value")


def build_feature_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The stored dataset, one row per kept bar and base feature."""
    stored = stored_feature_dataset(spark, root)
    ids = [*KEY, *PRICES, "volume", "target"]
    return _long(stored, ids, feat.BASE_FEATURES)


def refresh_features_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Keep the feature dataset current as the bar fetches arrive, one fetch year at a time.

    The fetches are applied in ``fetched_at`` order; each batch
    rewrites only the buckets whose series it changes, and the stored
    dataset after the last batch equals a full rebuild.
    """
    from candlepath.sources import feature_store

    table = run_dir(spark, "feature_store")
    feature_store.refresh(spark, read_table(spark, root, "daily_bars"), table, batch_key="year")
    stored = feature_store.current_features(spark, table)
    if stored is None:
        # No fetch was ever committed: the table is empty, and so is a full build over it.
        stored = feature_dataset(current_bars(spark, root, ("symbol", *PRICES, "volume")))
    ids = [*KEY, *PRICES, "volume", "target"]
    return _long(stored.select(*DATASET_COLUMNS), ids, feat.BASE_FEATURES)


def validate_feature_input(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty and required-column checks of the stored feature dataset."""
    return sc.validation_checks(stored_feature_dataset(spark, root), REQUIRED)


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Row number and train/test split of every stored row, per instrument."""
    out = sp.chronological_split(stored_feature_dataset(spark, root))
    return out.select(*KEY, "row_no", "split")


def training_rows(dataset: DataFrame, series: Series = DAILY) -> DataFrame:
    """The dataset with the ten training indicators; complete, finite rows only."""
    out = feat.training_features(dataset, series=series)
    return sc.complete_finite(out, feat.MODEL_FEATURES)


def prepared_unscaled(spark: SparkSession, root: str) -> DataFrame:
    """Validated dataset plus training indicators, written once for the later stages."""
    dataset = stored_feature_dataset(spark, root)
    sc.require_valid(dataset, REQUIRED)
    with short_methods(spark):
        prepared = materialize(training_rows(dataset), spark, "prepared_rows")
    sc.require_valid(prepared, feat.MODEL_FEATURES)
    return prepared


def fit_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Pooled mean and population standard deviation of the 69 training features."""
    return sc.fit_scaler(prepared_unscaled(spark, root), feat.MODEL_FEATURES)


def scaled(prepared: DataFrame, spark: SparkSession) -> tuple[DataFrame, str]:
    """Scale with statistics fitted on all prepared rows; the statistics are stored."""
    stats = sc.fit_scaler(prepared, feat.MODEL_FEATURES)
    stats_path = os.path.join(run_dir(spark, "scaler"), "statistics")
    stats.write.mode("overwrite").parquet(stats_path)
    values = sc.scaler_values(spark.read.parquet(stats_path))
    return sc.standardize(prepared, values), stats_path


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Each training feature scaled by its stored statistics, one row per bar and feature."""
    out, _ = scaled(prepared_unscaled(spark, root), spark)
    return _long(out.select(*KEY, "close", "target", *feat.MODEL_FEATURES),
                 [*KEY, "close", "target"], feat.MODEL_FEATURES)


def prepare_training_set(spark: SparkSession, root: str) -> DataFrame:
    """The scaled 69-feature matrix with its per-instrument holdout split."""
    out, _ = scaled(prepared_unscaled(spark, root), spark)
    out = sp.chronological_split(out)
    ids = [*KEY, "split", "close", "target"]
    return _long(out.select(*ids, *feat.MODEL_FEATURES), ids, feat.MODEL_FEATURES)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each training feature has moved from the training rows to the later holdout rows."""
    out, _ = scaled(prepared_unscaled(spark, root), spark)
    return drift.feature_drift(sp.chronological_split(out), feat.MODEL_FEATURES)


def prepare_training_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The training preparation run on landed feature sheets instead of the stored dataset.

    Each sheet is one series in line order.  Its cells are parsed from text
    (currency marks, thousands separators, non-numeric cells as missing),
    its labels are recomputed from closes only when the sheet has none, the
    ten training indicators are added over the sheet's rows, rows with a
    missing label or a missing or infinite feature are dropped, all 69
    features are scaled with statistics pooled over every sheet, and the
    last fifth of each sheet is held out.
    """
    lines = materialize(ld.classify_lines(read_table(spark, root, "csv_exports")), spark, "landing_lines")
    sheets = ld.feature_lines(lines, feat.BASE_FEATURES)
    labelled = ind.ensure_label(sheets, SHEET_LINES)
    labelled = labelled.withColumn("target", F.col("target").cast("int")).where(F.col("target").isNotNull())
    prepared = materialize(training_rows(labelled, SHEET_LINES), spark, "prepared_sheet_rows")
    out, _ = scaled(prepared, spark)
    out = sp.chronological_split(out, series=SHEET_LINES)
    ids = ["file_id", "line_no", "symbol", "bar_date", "split", "recomputed", "close", "target"]
    return _long(out.select(*ids, *feat.MODEL_FEATURES), ids, feat.MODEL_FEATURES)


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five stratified, unshuffled folds of every instrument's training rows."""
    prepared = sp.chronological_split(prepared_unscaled(spark, root))
    train = prepared.where(F.col("split") == "train").select(*KEY, "target")
    return sp.stratified_folds(train).select(*KEY, "target", "fold")


# --- statements of the same results over the raw tables ---------------------

_P = "PARTITION BY instrument_id ORDER BY bar_date"
_BASE_SELECT = ", ".join("volume_change_1 AS volume_change" if c == "volume_change" else c
                         for c in feat.BASE_FEATURES)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in [*PRICES, "volume", "target", *feat.BASE_FEATURES])

# Relations: d (stored dataset), p (prepared, unscaled), s (scaled with split).
_DATASET_CTES = f"""
, d AS (
  SELECT instrument_id, bar_date, open, high, low, close, adj_close, volume, target::INTEGER AS target, {_BASE_SELECT}
  FROM ind
), d2 AS (SELECT * FROM d WHERE {_COMPLETE})
"""

_TRAINING_CTES = _DATASET_CTES + f"""
, dg AS (SELECT *, {gains()} FROM d2)
, t1 AS (
  SELECT *, {full("avg", "close", 5)} AS tr_ma5, {full("avg", "close", 10)} AS tr_ma10,
    {full("avg", "close", 20)} AS tr_ma20, {rsi()} AS tr_rsi, {full("stddev_samp", "close", 20)} AS tr_std20,
    {change("close", lag("close", 1))} AS tr_price_change, {change("close", lag("close", 5))} AS tr_price_change_5
  FROM dg
), t2 AS (
  SELECT *, tr_ma20 + 2 * tr_std20 AS tr_upper, tr_ma20 - 2 * tr_std20 AS tr_lower,
    {volatility_frame("tr_price_change", 20)} AS tr_volatility
  FROM t1
), p0 AS (
  SELECT instrument_id, bar_date, close, target,
    {", ".join(f"CASE WHEN abs({c}) < 'inf'::DOUBLE THEN {c} END AS {c}" for c in feat.MODEL_FEATURES)}
  FROM t2
), p AS (SELECT * FROM p0 WHERE {" AND ".join(f"{c} IS NOT NULL" for c in feat.MODEL_FEATURES)})
, s AS (
  SELECT instrument_id, bar_date, close, target,
    CASE WHEN row_number() OVER ({_P}) > count(*) OVER (PARTITION BY instrument_id)
              - ceil(0.2 * count(*) OVER (PARTITION BY instrument_id)) THEN 'test' ELSE 'train' END AS split,
    {", ".join(f"({c} - avg({c}) OVER ()) / CASE WHEN stddev_pop({c}) OVER () = 0 THEN 1 "
               f"ELSE stddev_pop({c}) OVER () END AS {c}" for c in feat.MODEL_FEATURES)}
  FROM p
)
"""

BUILD_FEATURE_DATASET_SQL = over_indicators(_DATASET_CTES + f"""
SELECT instrument_id, bar_date, open, high, low, close, adj_close, volume, target, feature, value
FROM d2 UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(feat.BASE_FEATURES)}))
""")

VALIDATE_FEATURE_INPUT_SQL = over_indicators(_DATASET_CTES + f"""
SELECT 'non_empty' AS "check", count(*) > 0 AS passed FROM d2
UNION ALL
SELECT 'column:' || name AS "check", true AS passed
FROM (VALUES {", ".join(f"('{c}')" for c in REQUIRED)}) v(name)
""")

CHRONOLOGICAL_SPLIT_SQL = over_indicators(_DATASET_CTES + f"""
SELECT instrument_id, bar_date, row_number() OVER ({_P})::INTEGER AS row_no,
  CASE WHEN row_number() OVER ({_P}) > count(*) OVER (PARTITION BY instrument_id)
            - ceil(0.2 * count(*) OVER (PARTITION BY instrument_id)) THEN 'test' ELSE 'train' END AS split
FROM d2
""")

FIT_SCALER_SQL = over_indicators(_TRAINING_CTES + f"""
SELECT position::INTEGER AS position, feature, mean, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale FROM (
  {" UNION ALL ".join(f"SELECT {i} AS position, '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS sd FROM p"
                      for i, c in enumerate(feat.MODEL_FEATURES, start=1))}
)
""")

STANDARDIZE_FEATURES_SQL = over_indicators(_TRAINING_CTES + f"""
SELECT instrument_id, bar_date, close, target, feature, value
FROM (SELECT instrument_id, bar_date, close, target, {", ".join(feat.MODEL_FEATURES)} FROM s)
UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(feat.MODEL_FEATURES)}))
""")

PREPARE_TRAINING_SET_SQL = over_indicators(_TRAINING_CTES + f"""
SELECT instrument_id, bar_date, split, close, target, feature, value
FROM (SELECT instrument_id, bar_date, split, close, target, {", ".join(feat.MODEL_FEATURES)} FROM s)
UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(feat.MODEL_FEATURES)}))
""")


def _fold_sql(k: int = 5) -> str:
    sizes = [f"(n // {k} + CASE WHEN ((({i} - o) % {k}) + {k}) % {k} < n % {k} THEN 1 ELSE 0 END)"
             for i in range(k)]
    cases = []
    for i in range(k - 1):
        cum = " + ".join(sizes[: i + 1])
        cases.append(f"WHEN j < {cum} THEN {i}")
    return f"CASE {' '.join(cases)} ELSE {k - 1} END"


STRATIFIED_FOLDS_SQL = over_indicators(_TRAINING_CTES + f"""
, f0 AS (SELECT instrument_id, bar_date, target FROM s WHERE split = 'train')
, f1 AS (
  SELECT *, row_number() OVER (PARTITION BY instrument_id, target ORDER BY bar_date) - 1 AS j,
    count(*) OVER (PARTITION BY instrument_id, target) AS n,
    min(bar_date) OVER (PARTITION BY instrument_id, target) AS fs
  FROM f0
), f2 AS (
  SELECT *, count(*) OVER (PARTITION BY instrument_id ORDER BY fs
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS o
  FROM f1
)
SELECT instrument_id, bar_date, target, ({_fold_sql()})::INTEGER AS fold FROM f2
""")

# After the whole table has been applied the refreshed dataset is the full build.
REFRESH_FEATURES_INCREMENTAL_SQL = BUILD_FEATURE_DATASET_SQL
