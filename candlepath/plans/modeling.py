"""Jobs that train, evaluate, save and apply the next-bar direction model.

The training job prepares the 69-feature matrix with the scaler fitted on
training rows only, tunes boosted trees by stratified five-fold accuracy,
refits the best point, scores the holdout, cross-validates and saves one
bundle (model, scaler statistics, feature order, chosen parameters) under
the shared folder.  ``forecast_latest`` and ``forecast_files`` load a bundle
and fail without one; the jobs over a folder of tables train it first, once for
the same bars.

Each series' last bar has no next close, so its label is not an
observation; it takes no part in fitting or metrics.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.operators import backtest as bt
from candlepath.operators import indicators as ind
from candlepath.operators import metrics as mt
from candlepath.operators import model as md
from candlepath.operators import scaling as sc
from candlepath.operators import splits as sp
from candlepath.operators.series import DAILY, Series, beside
from candlepath.plans import dataset, landing
from candlepath.plans import features as feat
from candlepath.plans.daily import KEY, current_bars
from candlepath.session import materialize, read_table, run_dir, shared_dir, short_methods
from candlepath.sources.bars import with_double_volume

# A one-point corner of the full grid: the fewest, shallowest trees.  The
# full 972-point grid is ``model.FULL_GRID``; pass it to ``train`` to search it.
QUICK_GRID = {
    "n_estimators": (100,), "max_depth": (4,), "learning_rate": (0.1,), "subsample": (0.8,),
    "colsample_bytree": (0.8,), "min_child_weight": (1,), "gamma": (0.0,),
}


def bundle_path(spark: SparkSession, root: str) -> str:
    """Where the direction model trained on the present bars of ``root`` is kept; other bars give another path."""
    bars = read_table(spark, root, "daily_bars")
    content = bars.agg(F.count("*"), F.sum(F.xxhash64(*bars.columns).cast("decimal(38,0)"))).first()
    key = hashlib.sha1(f"{root} {content[0]} {content[1]}".encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "candlepath", "models", "direction", key)


def _with_has_next(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Marks rows before their series' last current bar (those whose label was observed)."""
    last = current_bars(spark, root, ("close",)).groupBy("instrument_id").agg(F.max("bar_date").alias("__last"))

    def marked(dates: DataFrame) -> DataFrame:
        out = dates.join(last, "instrument_id", "left")
        return out.withColumn("has_next", F.col("bar_date") < F.col("__last")).drop("__last")

    return beside(rows, KEY, marked)


def modelling_rows(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Prepared unscaled rows with split and has_next, and a scaler fitted on 'train' rows.

    ``prepared`` are the rows of ``dataset.prepared_unscaled``, if they exist already.
    """
    if prepared is None:
        prepared = dataset.prepared_unscaled(spark, root)
    stats_path = os.path.join(run_dir(spark, "scaler"), "statistics")
    with short_methods(spark):
        prepared = materialize(_with_has_next(spark, root, sp.chronological_split(prepared)), spark, "modelling_rows")
        stats = sc.fit_scaler(prepared.where(F.col("split") == "train"), feat.MODEL_FEATURES)
        stats.write.mode("overwrite").parquet(stats_path)
    return prepared, spark.read.parquet(stats_path)


def _scaled(rows: DataFrame, stats: DataFrame) -> DataFrame:
    return sc.standardize(rows, sc.scaler_values(stats))


def _params_table(spark: SparkSession, point: dict) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in point.items()], "parameter STRING, value DOUBLE")


def _point_of(df: DataFrame) -> dict:
    raw = {r.parameter: r.value for r in df.collect()}
    ints = ("n_estimators", "max_depth", "min_child_weight")
    return {k: int(v) if k in ints else float(v) for k, v in raw.items()}


def train(spark: SparkSession, root: str, grid: dict = QUICK_GRID, with_report: bool = True,
          prepared: DataFrame | None = None) -> DataFrame | None:
    """Search, refit, evaluate and save the bundle; returns the metric table."""
    prepared, stats = modelling_rows(spark, root, prepared)
    scaled = _scaled(prepared, stats)
    train_rows = scaled.where((F.col("split") == "train") & F.col("has_next"))
    if len(md.grid_points(grid)) > 1:
        results, best, model = md.grid_search(sp.stratified_folds(train_rows), feat.MODEL_FEATURES, grid)
    else:
        best = md.grid_points(grid)[0]
        with short_methods(spark):
            model, results = md.fit_classifier(train_rows, feat.MODEL_FEATURES, best), None
    bundle = md.Bundle(model, stats, feat.MODEL_FEATURES)
    path = bundle_path(spark, root)
    md.save_bundle(bundle, path)
    _params_table(spark, best).write.mode("overwrite").parquet(os.path.join(path, "params"))
    if not with_report:
        return None
    holdout = prepared.where((F.col("split") == "test") & F.col("has_next"))
    scored = md.score(bundle, holdout, [*KEY, "target"]).withColumnRenamed("target", "label").cache()
    report_dir = os.path.join(path, "report")
    md.feature_importance(bundle).write.mode("overwrite").parquet(os.path.join(report_dir, "importance"))
    mt.roc_curve(scored).write.mode("overwrite").parquet(os.path.join(report_dir, "roc"))
    if results is not None:
        results.write.mode("overwrite").parquet(os.path.join(report_dir, "grid"))
    acc = mt.accuracy(scored).first()
    auc = mt.roc_auc(scored).first().auc
    cv_rows = sp.stratified_folds(scaled.where(F.col("has_next")))
    cv = md.cross_validate(cv_rows, feat.MODEL_FEATURES, best)
    cv_mean = cv.where(F.col("fold").isNull()).first().accuracy
    metrics = [("holdout_rows", float(acc.rows)), ("holdout_accuracy", acc.accuracy),
               ("holdout_auc", auc), ("cv_mean_accuracy", cv_mean)]
    metrics += [(f"best_{k}", float(v)) for k, v in best.items()]
    scored.unpersist()
    return spark.createDataFrame(metrics, "metric STRING, value DOUBLE")


def trained_bundle(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> md.Bundle:
    """The bundle of the present bars of ``root``, trained with the default search unless that was done before.

    A job that needs the rows of ``dataset.prepared_unscaled`` itself passes them on, so they are made once.
    """
    path = bundle_path(spark, root)
    try:
        return md.load_bundle(spark, path)
    except FileNotFoundError:
        train(spark, root, with_report=False, prepared=prepared)
        return md.load_bundle(spark, path)


def train_direction_model(spark: SparkSession, root: str) -> DataFrame:
    """Holdout rows, accuracy and AUC, cross-validated accuracy and the chosen parameters."""
    return train(spark, root)


def fit_direction_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fitted probabilities of the training rows for one grid point."""
    prepared = sp.chronological_split(dataset.prepared_unscaled(spark, root))
    scaled, _ = dataset.scaled(prepared, spark)
    rows = _with_has_next(spark, root, scaled).where((F.col("split") == "train") & F.col("has_next"))
    rows = md.fitting_rows(rows, feat.MODEL_FEATURES, KEY)
    out = md.fit_classifier(rows, feat.MODEL_FEATURES, md.grid_points(QUICK_GRID)[0]).transform(rows)
    p_up = vector_to_array(F.col("probability"))[1]
    return out.select(*KEY, "target", p_up.alias("p_up"), F.when(p_up > 0.5, 1).otherwise(0).alias("prediction"))


def _test_rows(prepared: DataFrame) -> DataFrame:
    return sp.chronological_split(prepared).where(F.col("split") == "test")


def score_direction(spark: SparkSession, root: str) -> DataFrame:
    """Class and both probabilities of every holdout row, from the saved bundle."""
    prepared = dataset.prepared_unscaled(spark, root)
    return md.score(trained_bundle(spark, root, prepared), _test_rows(prepared), [*KEY, "target"])


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance share of each of the 69 features in the saved model."""
    return md.feature_importance(trained_bundle(spark, root))


def model_save_load(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the holdout rows before saving the bundle and after loading it back."""
    prepared = dataset.prepared_unscaled(spark, root)
    bundle = trained_bundle(spark, root, prepared)
    path = run_dir(spark, "bundle_copy")
    md.save_bundle(bundle, path)
    loaded = md.load_bundle(spark, path)
    if loaded.features != bundle.features:
        raise ValueError("feature order changed on the way through storage")
    with short_methods(spark):
        rows = materialize(_test_rows(prepared), spark, "holdout_rows")
    saved = md.score(bundle, rows, KEY).select(*KEY, F.col("p_up").alias("p_up_saved"))
    back = md.score(loaded, rows, KEY).select(*KEY, F.col("p_up").alias("p_up_loaded"))
    return saved.join(back, list(KEY))


def forecast(bundle: md.Bundle, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Verdict, probabilities and percentages for scored rows."""
    scored = md.score(bundle, rows, keys)
    return scored.select(
        *keys,
        F.when(F.col("p_up").isNull(), None).when(F.col("p_up") > 0.5, "up").otherwise("down").alias("verdict"),
        "p_up", "p_down",
        F.when(F.col("p_up").isNotNull(), mt.percent_text(F.col("p_up"))).alias("up_pct"),
        F.when(F.col("p_down").isNotNull(), mt.percent_text(F.col("p_down"))).alias("down_pct"),
    )


def forecast_latest(spark: SparkSession, root: str, path: str, prepared: DataFrame | None = None) -> DataFrame:
    """Next-bar forecast of every instrument by the bundle saved in ``path``; fails if there is none."""
    bundle = md.load_bundle(spark, path)
    if prepared is None:
        prepared = dataset.prepared_unscaled(spark, root)
    return forecast(bundle, ind.last_rows(prepared), list(KEY))


def forecast_latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Next-bar forecast of every instrument from its latest prepared row."""
    prepared = dataset.prepared_unscaled(spark, root)
    trained_bundle(spark, root, prepared)
    return forecast_latest(spark, root, bundle_path(spark, root), prepared)


def cross_validate_direction_model(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold accuracy of the chosen parameters over all prepared rows with a next bar."""
    prepared = dataset.prepared_unscaled(spark, root)
    trained_bundle(spark, root, prepared)
    point = _point_of(spark.read.parquet(os.path.join(bundle_path(spark, root), "params")))
    scaled, _ = dataset.scaled(prepared, spark)
    rows = sp.stratified_folds(_with_has_next(spark, root, scaled).where(F.col("has_next")))
    return md.cross_validate(rows, feat.MODEL_FEATURES, point)


def walk_forward(rows: DataFrame, point: dict) -> DataFrame:
    """Forecast every year by earlier bars only, and compare trading on the forecasts with holding.

    ``rows`` are complete feature rows with ``target``, ``next_date`` and ``next_return``.
    """
    keep = [*KEY, "target", "next_return"]
    found = bt.yearly_forecasts(rows, feat.MODEL_FEATURES, point, keep)
    if found is None:
        found = rows.limit(0).select(*keep, F.lit(None).cast("double").alias("p_up"), F.lit(None).cast("int").alias("prediction"))
    traded = F.when(F.col("prediction") == 1, F.col("next_return"))
    return found.select(*KEY, "target", "p_up", "prediction", "next_return",
                        bt.growth(traded).alias("strategy_value"), bt.growth(F.col("next_return")).alias("hold_value"))


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Retrain the direction model for each year on earlier bars, and follow the value of trading on its forecasts."""
    close = F.col("close")
    change = F.when(close != 0, F.when(ind.lead(close, 1, DAILY) != 0, ind.lead(close, 1, DAILY) / close - 1))
    following = current_bars(spark, root, ("close",)).select(
        *KEY, ind.lead(F.col("bar_date"), 1, DAILY).alias("next_date"), change.alias("next_return"))
    rows = dataset.prepared_unscaled(spark, root).join(following.where(F.col("next_date").isNotNull()), list(KEY))
    return walk_forward(materialize(rows, spark, "walk_forward_rows"), md.grid_points(QUICK_GRID)[0])


def compare_feature_sets(bundle: md.Bundle, train_rows: DataFrame, holdout: DataFrame, point: dict, k: int = 10) -> DataFrame:
    """Holdout scores of a model and of one refitted on its ``k`` most important features.

    Both take unscaled rows; the holdout has no part in the choice or the fits.
    """
    spark = holdout.sparkSession
    # One row per feature.
    ranked = [r.feature for r in md.feature_importance(bundle).orderBy("rank").collect()]
    chosen = bundle.stats.where(F.col("feature").isin(ranked[:k]))
    train_rows = md.fitting_rows(train_rows, ranked[:k])
    smaller = md.fit_classifier(sc.standardize(train_rows, sc.scaler_values(chosen)), ranked[:k], point)
    order = F.array_position(F.lit(ranked[:k]), F.col("feature")).cast("int")
    models = {"all": (bundle, ranked), f"top{k}": (md.Bundle(smaller, chosen.withColumn("position", order), tuple(ranked[:k])), ranked[:k])}
    found = []
    for name, (model, names) in models.items():
        scored = materialize(md.score(model, holdout, ["target"]).withColumnRenamed("target", "label"), spark, "holdout_scores")
        hits = scored.agg(F.count("*").alias("rows"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).first()
        found.append((name, names, hits.rows, hits.accuracy, mt.roc_auc(scored).first().auc))
    return spark.createDataFrame(found, "feature_set STRING, features ARRAY<STRING>, holdout_rows BIGINT, holdout_accuracy DOUBLE, holdout_auc DOUBLE")


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Refit the direction model on its ten most important features and compare holdout scores with the full model's."""
    prepared = dataset.prepared_unscaled(spark, root)
    bundle = trained_bundle(spark, root, prepared)
    point = _point_of(spark.read.parquet(os.path.join(bundle_path(spark, root), "params")))
    rows = _with_has_next(spark, root, sp.chronological_split(prepared)).where("has_next")
    return compare_feature_sets(bundle, rows.where("split = 'train'"), rows.where("split = 'test'"), point)


# --- forecasts from landed indicator files ----------------------------------

def scoring_bundle_path(spark: SparkSession, root: str) -> str:
    return bundle_path(spark, root) + "-scoring"


def train_scoring_bundle(spark: SparkSession, root: str, point: dict | None = None) -> md.Bundle:
    """A bundle on the 44 scoring inputs, trained on current bars with the scaler on 'train' rows."""
    bars = with_double_volume(current_bars(spark, root, ("open", "high", "low", "close", "volume")))
    rows = feat.scoring_features(bars)
    rows = ind.direction_label(rows).withColumn("has_next", ind.lead(F.col("bar_date"), 1, DAILY).isNotNull())
    rows = sc.complete_finite(rows, feat.SCORING_MATRIX)
    rows = materialize(sp.chronological_split(rows), spark, "scoring_rows")
    train_rows = rows.where((F.col("split") == "train") & F.col("has_next"))
    stats_path = os.path.join(run_dir(spark, "scaler"), "statistics")
    sc.fit_scaler(train_rows, feat.SCORING_MATRIX).write.mode("overwrite").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    scaled = sc.standardize(train_rows, sc.scaler_values(stats))
    model = md.fit_classifier(scaled, feat.SCORING_MATRIX, point or md.grid_points(QUICK_GRID)[0])
    bundle = md.Bundle(model, stats, feat.SCORING_MATRIX)
    md.save_bundle(bundle, scoring_bundle_path(spark, root))
    return md.load_bundle(spark, scoring_bundle_path(spark, root))


def forecast_from_indicator_files(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each landed indicator file, by a scoring-set bundle trained on the present bars."""
    path = scoring_bundle_path(spark, root)
    try:
        md.load_bundle(spark, path)
    except FileNotFoundError:
        train_scoring_bundle(spark, root)
    return forecast_files(spark, root, path)


def forecast_files(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Forecast of each landed indicator file from its last row by the bundle saved in ``path``; fails if there is none.

    The scoring indicators run over each file's rows in line order, with the
    file's own RSI and MACD values; a last row with any missing or infinite
    input (a file shorter than the longest window, for one) gets no forecast.
    """
    bundle = md.load_bundle(spark, path)
    series = Series(keys=("file_id",), order=("line_no",))
    rows = landing.read_indicator_files(spark, root)
    feats = feat.scoring_features(rows, series=series, with_inputs=True)
    last = ind.last_rows(feats, series)
    complete = F.lit(True)
    for f in feat.SCORING_MATRIX:
        complete = complete & F.col(f).isNotNull() & (F.abs(F.col(f).cast("double")) < F.lit(float("inf")))
    last = last.withColumn("complete", complete)
    out = forecast(bundle, last, ["file_id", "bar_ts", "complete"])
    return out.select("file_id", "bar_ts", "complete", "verdict", "p_up", "p_down", "up_pct", "down_pct")
