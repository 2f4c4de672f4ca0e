"""Jobs over current daily bars: the bar table itself and per-bar indicators.

Every job takes ``(spark, root)``, where ``root`` is a folder of Parquet
tables, and returns a DataFrame.  Indicator jobs return one row per current
bar keyed by (instrument_id, bar_date), warm-up rows included.

Plan shape: the fetches are hash-partitioned by instrument once; picking the
current bar, every window indicator and the grouped EMA pass then run on
that partitioning without another exchange.  The ``*_SQL`` constants state
the same results in DuckDB SQL over the raw tables; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.operators import indicators as ind
from candlepath.operators.series import DAILY
from candlepath.operators.smoothing import ema as ema_op
from candlepath.operators.smoothing import macd as macd_op
from candlepath.plans import features as feat
from candlepath.plans.sqltext import CURRENT_BARS, over_indicators
from candlepath.session import read_table
from candlepath.sources.bars import current_daily_bars as current_op
from candlepath.sources.bars import latest_bars, with_double_volume

KEY = ("instrument_id", "bar_date")


def current_bars(spark: SparkSession, root: str, columns: Sequence[str] | None = None,
                 with_fetch_count: bool = False, by_series: bool = True) -> DataFrame:
    """Current daily bars read from ``{root}/daily_bars.parquet``."""
    raw = read_table(spark, root, "daily_bars")
    if columns is None:
        return current_op(raw, with_fetch_count=with_fetch_count, by_series=by_series)
    return current_op(raw, columns=columns, with_fetch_count=with_fetch_count, by_series=by_series)


def _closes(spark: SparkSession, root: str) -> DataFrame:
    return current_bars(spark, root, ("close",))


def current_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The latest fetch of every instrument-day, NaN prices as NULL."""
    out = current_bars(spark, root, with_fetch_count=True, by_series=False)
    return out.select("instrument_id", "symbol", "bar_date", "open", "high", "low", "close",
                      "adj_close", "volume", "fetched_at", "n_fetches")


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    """The current bar with the greatest bar_date of every instrument."""
    return latest_bars(read_table(spark, root, "daily_bars"))


def sma(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 5-, 10-, 20- and 50-bar means of close."""
    return ind.sma(_closes(spark, root)).select(*KEY, "ma5", "ma10", "ma20", "ma50")


def rolling_std(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 20-bar sample standard deviation of close."""
    return ind.rolling_std(_closes(spark, root)).select(*KEY, "bb_std")


def momentum(spark: SparkSession, root: str) -> DataFrame:
    """Close minus the close 1, 5, 10 and 20 bars earlier."""
    out = ind.momentum(_closes(spark, root), (1, 5, 10, 20))
    return out.select(*KEY, "momentum_1", "momentum_5", "momentum_10", "momentum_20")


def price_change(spark: SparkSession, root: str) -> DataFrame:
    """Simple return of close against 1, 3, 5 and 10 bars earlier."""
    out = ind.price_change(_closes(spark, root))
    return out.select(*KEY, *[f"price_change_{n}" for n in ind.CHANGE_PERIODS])


def volume_change(spark: SparkSession, root: str) -> DataFrame:
    """Relative change of volume against 1, 3, 5 and 10 bars earlier."""
    out = ind.volume_change(current_bars(spark, root, ("volume",)))
    return out.select(*KEY, *[f"volume_change_{n}" for n in ind.CHANGE_PERIODS])


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-bar RSI from plain means of gains and losses."""
    return ind.rsi(_closes(spark, root)).select(*KEY, "rsi")


def ema(spark: SparkSession, root: str) -> DataFrame:
    """Exponential averages of close with spans 9, 12 and 26."""
    return ema_op(_closes(spark, root)).select(*KEY, "ema9", "ema12", "ema26")


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line and signal line."""
    return macd_op(_closes(spark, root)).select(*KEY, "macd", "macd_signal")


def bollinger(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bar Bollinger bands at two sample standard deviations."""
    out = ind.bollinger(_closes(spark, root))
    return out.select(*KEY, "bb_mid", "bb_std", "bb_upper", "bb_lower")


def bollinger_width(spark: SparkSession, root: str) -> DataFrame:
    """Relative width of the Bollinger bands."""
    return ind.bollinger_width(_closes(spark, root)).select(*KEY, "bb_width")


def _lagged(spark: SparkSession, root: str) -> DataFrame:
    closes = current_bars(spark, root, ("close", "volume"))
    return feat.base_features(closes, with_label=False)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Eight indicators one, two and three bars earlier."""
    cols = [f"{x}_lag{k}" for x in ind.LAGGED_INDICATORS for k in ind.LAGS]
    return _lagged(spark, root).select(*KEY, *cols)


def lag_differences(spark: SparkSession, root: str) -> DataFrame:
    """Eight indicators minus their values one, two and three bars earlier."""
    cols = [f"{x}_diff{k}" for x in ind.LAGGED_INDICATORS for k in ind.LAGS]
    return _lagged(spark, root).select(*KEY, *cols)


def ma_slope(spark: SparkSession, root: str) -> DataFrame:
    """One-bar relative change of each moving average."""
    out = ind.ma_slope(_closes(spark, root))
    return out.select(*KEY, *[f"ma{n}_slope" for n in ind.MA_WINDOWS])


def indicator_change(spark: SparkSession, root: str) -> DataFrame:
    """One-bar relative change of RSI, MACD line and MACD signal."""
    df = ind.rsi(_closes(spark, root))
    out = macd_op(df, extra=feat.macd_change_steps())
    out = ind.indicator_change(out, ("rsi",))
    return out.select(*KEY, "rsi_change", "macd_change", "macd_signal_change")


def return_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bar sample standard deviation of one-bar returns."""
    return ind.return_volatility(_closes(spark, root)).select(*KEY, "tr_volatility")


def relative_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Standard deviation of close over its mean, over 5, 10 and 20 bars."""
    out = ind.relative_volatility(_closes(spark, root))
    return out.select(*KEY, "volatility_5", "volatility_10", "volatility_20")


def trend_flags(spark: SparkSession, root: str) -> DataFrame:
    """Short and medium moving-average trend flags."""
    return ind.trend_flags(_closes(spark, root)).select(*KEY, "trend_short", "trend_medium")


def ma_distance(spark: SparkSession, root: str) -> DataFrame:
    """Relative distance of close from each moving average."""
    out = ind.ma_distance(_closes(spark, root))
    return out.select(*KEY, *[f"ma{n}_distance" for n in ind.MA_WINDOWS])


def direction_label(spark: SparkSession, root: str) -> DataFrame:
    """1 when the next close is strictly higher, else 0."""
    return ind.direction_label(_closes(spark, root)).select(*KEY, "target")


def indicator_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest close of each instrument with its 20-bar mean, bands and RSI."""
    df = ind.bollinger(_closes(spark, root))
    df = ind.rsi(df).withColumn("ma20", F.col("bb_mid"))
    last = ind.last_rows(df, DAILY)
    return last.select(*KEY, "close", "ma20", "bb_upper", "bb_lower", "rsi")


def _long(df: DataFrame, features: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per bar and feature name: ``feature``, ``value``."""
    return df.unpivot(list(KEY) + list(carry), list(features), "feature", "value")


def base_features(spark: SparkSession, root: str) -> DataFrame:
    """The 59 base indicators, one row per bar and feature."""
    bars = current_bars(spark, root, ("close", "volume"))
    wide = feat.base_features(bars, with_label=False)
    return _long(wide.select(*KEY, *feat.BASE_FEATURES), feat.BASE_FEATURES)


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """The ten ``tr_`` indicators of the training job on current bars."""
    out = feat.training_features(_closes(spark, root))
    return out.select(*KEY, *feat.TRAINING_FEATURES)


def scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """The 36 scoring indicators, with RSI and MACD computed from closes."""
    bars = with_double_volume(current_bars(spark, root, ("close", "volume")))
    out = feat.scoring_features(bars)
    return out.select(*KEY, *feat.SCORING_FEATURES)


# --- statements of the same results over the raw tables ---------------------

CURRENT_DAILY_BARS_SQL = CURRENT_BARS

LATEST_BAR_SQL = f"""
SELECT instrument_id, bar_date, symbol, open, high, low, close, adj_close, volume, fetched_at
FROM ({CURRENT_BARS}) c
QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY bar_date DESC) = 1
"""


def _select(cols: Sequence[str]) -> str:
    return over_indicators(f"SELECT instrument_id, bar_date, {', '.join(cols)} FROM ind")


SMA_SQL = _select(["ma5", "ma10", "ma20", "ma50"])
ROLLING_STD_SQL = _select(["bb_std"])
MOMENTUM_SQL = _select([f"momentum_{n}" for n in (1, 5, 10, 20)])
PRICE_CHANGE_SQL = _select([f"price_change_{n}" for n in (1, 3, 5, 10)])
VOLUME_CHANGE_SQL = _select([f"volume_change_{n}" for n in (1, 3, 5, 10)])
RSI_SQL = _select(["rsi"])
EMA_SQL = _select(["ema9", "ema12", "ema26"])
MACD_SQL = _select(["macd", "macd_signal"])
BOLLINGER_SQL = _select(["bb_mid", "bb_std", "bb_upper", "bb_lower"])
BOLLINGER_WIDTH_SQL = _select(["bb_width"])
LAG_FEATURES_SQL = _select([f"{x}_lag{k}" for x in ind.LAGGED_INDICATORS for k in ind.LAGS])
LAG_DIFFERENCES_SQL = _select([f"{x}_diff{k}" for x in ind.LAGGED_INDICATORS for k in ind.LAGS])
MA_SLOPE_SQL = _select([f"ma{n}_slope" for n in (5, 10, 20, 50)])
INDICATOR_CHANGE_SQL = _select(["rsi_change", "macd_change", "macd_signal_change"])
RETURN_VOLATILITY_SQL = _select(["tr_volatility"])
RELATIVE_VOLATILITY_SQL = _select(["volatility_5", "volatility_10", "volatility_20"])
TREND_FLAGS_SQL = _select(["trend_short::INTEGER AS trend_short", "trend_medium::INTEGER AS trend_medium"])
MA_DISTANCE_SQL = _select([f"ma{n}_distance" for n in (5, 10, 20, 50)])
DIRECTION_LABEL_SQL = _select(["target::INTEGER AS target"])
INDICATOR_SNAPSHOT_SQL = over_indicators("""
SELECT instrument_id, bar_date, close, ma20, bb_upper, bb_lower, rsi FROM ind
QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY bar_date DESC) = 1
""")
BASE_FEATURES_SQL = over_indicators(f"""
SELECT instrument_id, bar_date, feature, value FROM (
  SELECT instrument_id, bar_date, {", ".join(
      "volume_change_1 AS volume_change" if c == "volume_change" else c for c in feat.BASE_FEATURES)} FROM ind
) UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(feat.BASE_FEATURES)}))
""")
TRAINING_FEATURES_SQL = _select([
    "ma5 AS tr_ma5", "ma10 AS tr_ma10", "ma20 AS tr_ma20", "rsi AS tr_rsi", "bb_std AS tr_std20",
    "bb_upper AS tr_upper", "bb_lower AS tr_lower", "price_change_1 AS tr_price_change",
    "price_change_5 AS tr_price_change_5", "tr_volatility",
])
SCORING_FEATURES_SQL = _select([
    f"{c}::INTEGER AS {c}" if c.startswith("trend_") else c for c in feat.SCORING_FEATURES
])
