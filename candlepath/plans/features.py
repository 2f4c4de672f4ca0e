"""The three indicator sets of the forecasting workflow.

* base features (59): stored in the feature dataset,
* training features (10): added by the training job before scaling,
* scoring features (36): used for the next-bar forecast.

Window columns are computed in the JVM on one series window, the MACD family
in one grouped pandas pass.  For the base features that pass comes first, while
the rows are still narrow; for the scoring features it reuses the window's
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlepath.operators import indicators as ind
from candlepath.operators.series import DAILY, Series, beside, full_frame
from candlepath.operators.smoothing import Step, macd

BASE_HEAD = ("ma5", "ma10", "ma20", "rsi", "macd", "macd_signal", "bb_mid", "bb_std",
             "bb_upper", "bb_lower", "volume_change")
BASE_FEATURES = BASE_HEAD + tuple(
    name for x in ind.LAGGED_INDICATORS for k in ind.LAGS for name in (f"{x}_lag{k}", f"{x}_diff{k}")
)
TRAINING_FEATURES = ("tr_ma5", "tr_ma10", "tr_ma20", "tr_rsi", "tr_std20", "tr_upper", "tr_lower",
                     "tr_price_change", "tr_price_change_5", "tr_volatility")
MODEL_FEATURES = BASE_FEATURES + TRAINING_FEATURES
SCORING_FEATURES = (
    "ma5", "ma5_slope", "ma10", "ma10_slope", "ma20", "ma20_slope", "ma50", "ma50_slope",
    "bb_mid", "bb_std", "bb_upper", "bb_lower", "bb_width",
    "price_change_1", "volume_change_1", "price_change_3", "volume_change_3",
    "price_change_5", "volume_change_5", "price_change_10", "volume_change_10",
    "volatility_5", "volatility_10", "volatility_20",
    "momentum_5", "momentum_10", "momentum_20",
    "trend_short", "trend_medium",
    "rsi_change", "macd_change", "macd_signal_change",
    "ma5_distance", "ma10_distance", "ma20_distance", "ma50_distance",
)
SCORING_INPUTS = ("open", "high", "low", "close", "volume", "rsi", "macd", "macd_signal")
SCORING_MATRIX = SCORING_INPUTS + SCORING_FEATURES

_MACD_LAGGED = ("macd", "macd_signal")


def base_window_columns(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """The JVM part of the base set: averages, RSI, bands, volume change, their lags."""
    df = ind.sma(bars, (5, 10, 20), series=series)
    df = ind.rsi(df, series=series)
    df = ind.bollinger(df, series=series)
    df = ind.volume_change(df, (1,), series=series).withColumnRenamed("volume_change_1", "volume_change")
    jvm_lagged = [x for x in ind.LAGGED_INDICATORS if x not in _MACD_LAGGED]
    df = ind.lag_features(df, jvm_lagged, series=series)
    return ind.lag_differences(df, jvm_lagged, series=series)


def macd_lag_steps() -> list[Step]:
    steps = []
    for x in _MACD_LAGGED:
        for k in ind.LAGS:
            steps.append(Step("lag", f"{x}_lag{k}", x, span=k))
            steps.append(Step("diff", f"{x}_diff{k}", x, span=k))
    return steps


def base_features(bars: DataFrame, series: Series = DAILY, with_label: bool = True) -> DataFrame:
    """Bars plus the 59 base indicators (and the next-bar label ``target``)."""
    df = macd(bars, series=series, extra=macd_lag_steps())
    smoothed = [c for c in df.columns if c not in bars.columns]

    def windows(rows: DataFrame) -> DataFrame:
        if with_label:
            rows = ind.direction_label(rows, series=series)
        return base_window_columns(rows, series)

    df = beside(df, [*series.keys, *series.order, "close", "volume"], windows)
    return df.select(*[c for c in df.columns if c not in smoothed], *smoothed)


def training_features(df: DataFrame, series: Series = DAILY) -> DataFrame:
    """The ten ``tr_`` indicators of the training job."""
    return beside(df, [*series.keys, *series.order, "close"], lambda rows: _training_windows(rows, series))


def _training_windows(df: DataFrame, series: Series) -> DataFrame:
    out = ind.sma(df, (5, 10, 20), series=series, prefix="tr_ma")
    out = ind.rsi(out, series=series, name="tr_rsi")
    x = F.col("close")
    out = out.withColumn("tr_std20", full_frame(F.stddev_samp, x, 20, series))
    out = out.withColumns({
        "tr_upper": F.col("tr_ma20") + F.lit(2.0) * F.col("tr_std20"),
        "tr_lower": F.col("tr_ma20") - F.lit(2.0) * F.col("tr_std20"),
    })
    out = ind.price_change(out, (1, 5), series=series, prefix="tr_price_change")
    out = out.withColumnRenamed("tr_price_change_1", "tr_price_change")
    return ind.return_volatility(out, series=series, name="tr_volatility")


def scoring_window_columns(df: DataFrame, series: Series = DAILY) -> DataFrame:
    out = ind.sma(df, ind.MA_WINDOWS, series=series)
    out = ind.ma_slope(out, series=series)
    out = ind.bollinger(out, series=series)
    out = ind.bollinger_width(out, series=series)
    out = ind.price_change(out, ind.CHANGE_PERIODS, series=series)
    out = ind.volume_change(out, ind.CHANGE_PERIODS, series=series)
    out = ind.relative_volatility(out, series=series)
    out = ind.momentum(out, (5, 10, 20), series=series)
    out = ind.trend_flags(out, series=series)
    out = ind.ma_distance(out, series=series)
    return out


def scoring_features(bars: DataFrame, series: Series = DAILY, with_inputs: bool = False) -> DataFrame:
    """Bars plus the 36 scoring indicators.

    RSI, MACD and signal are inputs of the set.  With ``with_inputs`` they
    are taken from the frame (indicator files carry vendor values);
    otherwise they are computed from the closes.
    """
    out = scoring_window_columns(bars, series)
    if with_inputs:
        out = ind.indicator_change(out, ("rsi", "macd", "macd_signal"), series=series)
        return out
    out = ind.rsi(out, series=series)
    out = ind.indicator_change(out, ("rsi",), series=series)
    return macd(out, series=series, extra=macd_change_steps())


def macd_change_steps() -> list[Step]:
    """One-row relative changes of the MACD line and signal, in the EMA pass."""
    return [Step("change", "macd_change", "macd"), Step("change", "macd_signal_change", "macd_signal")]
