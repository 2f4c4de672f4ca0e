"""Technical indicators over price series, as JVM window expressions.

Every function takes a DataFrame with one row per bar and returns it with
new columns.  Frames count rows.  A frame statistic is NULL unless all of
its rows hold a value; ratios follow :func:`candlepath.functions.arith.div`.
Functions that need another indicator compute it first when it is absent,
so they compose in any order; columns computed on the same series window
share one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlepath.functions.arith import div, relative_change
from candlepath.operators.series import DAILY, Series, full_frame, lag, lead

MA_WINDOWS = (5, 10, 20, 50)
CHANGE_PERIODS = (1, 3, 5, 10)
MOMENTUM_PERIODS = (1, 5, 10, 20)
VOLATILITY_WINDOWS = (5, 10, 20)
LAGS = (1, 2, 3)
# The eight indicators whose earlier values are stored as lag features.
LAGGED_INDICATORS = ("ma5", "ma10", "ma20", "rsi", "macd", "macd_signal", "bb_upper", "bb_lower")


def _missing(df: DataFrame, names: Iterable[str]) -> bool:
    return any(n not in df.columns for n in names)


def sma(df: DataFrame, windows: Sequence[int] = MA_WINDOWS, col: str = "close",
        series: Series = DAILY, prefix: str = "ma") -> DataFrame:
    """Trailing mean of ``col`` over n rows: ``{prefix}{n}``."""
    x = F.col(col)
    return df.withColumns({f"{prefix}{n}": full_frame(F.avg, x, n, series) for n in windows})


def rolling_std(df: DataFrame, n: int = 20, col: str = "close", series: Series = DAILY,
                name: str = "bb_std") -> DataFrame:
    """Trailing sample standard deviation (divisor n - 1) of ``col``."""
    return df.withColumn(name, full_frame(F.stddev_samp, F.col(col), n, series))


def bollinger(df: DataFrame, n: int = 20, k: float = 2.0, col: str = "close",
              series: Series = DAILY) -> DataFrame:
    """Middle band (mean), sample std and bands at +-k std over n rows."""
    x = F.col(col)
    df = df.withColumns({
        "bb_mid": full_frame(F.avg, x, n, series),
        "bb_std": full_frame(F.stddev_samp, x, n, series),
    })
    return df.withColumns({
        "bb_upper": F.col("bb_mid") + F.lit(k) * F.col("bb_std"),
        "bb_lower": F.col("bb_mid") - F.lit(k) * F.col("bb_std"),
    })


def bollinger_width(df: DataFrame, series: Series = DAILY) -> DataFrame:
    """(upper - lower) / middle of the Bollinger bands."""
    if _missing(df, ("bb_mid", "bb_upper", "bb_lower")):
        df = bollinger(df, series=series)
    return df.withColumn("bb_width", div(F.col("bb_upper") - F.col("bb_lower"), F.col("bb_mid")))


def momentum(df: DataFrame, periods: Sequence[int] = MOMENTUM_PERIODS, col: str = "close",
             series: Series = DAILY) -> DataFrame:
    """``col`` minus its value n rows earlier: ``momentum_{n}``."""
    x = F.col(col)
    return df.withColumns({f"momentum_{n}": x - lag(x, n, series) for n in periods})


def price_change(df: DataFrame, periods: Sequence[int] = CHANGE_PERIODS, col: str = "close",
                 series: Series = DAILY, prefix: str = "price_change") -> DataFrame:
    """Simple return against n rows earlier: ``{prefix}_{n}``."""
    x = F.col(col)
    return df.withColumns({f"{prefix}_{n}": relative_change(x, lag(x, n, series)) for n in periods})


def volume_change(df: DataFrame, periods: Sequence[int] = CHANGE_PERIODS,
                  series: Series = DAILY) -> DataFrame:
    """Relative change of volume (as DOUBLE) against n rows earlier."""
    v = F.col("volume").cast("double")
    return df.withColumns({f"volume_change_{n}": relative_change(v, lag(v, n, series)) for n in periods})


def rsi(df: DataFrame, n: int = 14, col: str = "close", series: Series = DAILY,
        name: str = "rsi") -> DataFrame:
    """Relative strength index from plain n-row means of gains and losses.

    A missing delta counts as no gain and no loss.  L = 0 with G > 0 gives
    100; G = L = 0 gives NULL.
    """
    x = F.col(col)
    delta = x - lag(x, 1, series)
    gain = F.when(delta > 0, delta).otherwise(F.lit(0.0))
    loss = F.when(delta < 0, -delta).otherwise(F.lit(0.0))
    tmp_g, tmp_l = f"__{name}_gain", f"__{name}_loss"
    df = df.withColumns({tmp_g: gain, tmp_l: loss})
    g = full_frame(F.avg, F.col(tmp_g), n, series)
    l_ = full_frame(F.avg, F.col(tmp_l), n, series)
    df = df.withColumns({f"__{name}_g": g, f"__{name}_l": l_})
    g, l_ = F.col(f"__{name}_g"), F.col(f"__{name}_l")
    value = F.when(l_ > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l_)).when(g > 0, F.lit(100.0))
    return df.withColumn(name, value).drop(tmp_g, tmp_l, f"__{name}_g", f"__{name}_l")


def lag_features(df: DataFrame, cols: Sequence[str] = LAGGED_INDICATORS,
                 lags: Sequence[int] = LAGS, series: Series = DAILY) -> DataFrame:
    """``{x}_lag{k}``: x on the row k rows earlier."""
    return df.withColumns({f"{c}_lag{k}": lag(F.col(c), k, series) for c in cols for k in lags})


def lag_differences(df: DataFrame, cols: Sequence[str] = LAGGED_INDICATORS,
                    lags: Sequence[int] = LAGS, series: Series = DAILY) -> DataFrame:
    """``{x}_diff{k}``: x minus x k rows earlier (not a k-th order difference)."""
    earlier = lambda c, k: F.col(f"{c}_lag{k}") if f"{c}_lag{k}" in df.columns else lag(F.col(c), k, series)
    return df.withColumns({f"{c}_diff{k}": F.col(c) - earlier(c, k) for c in cols for k in lags})


def ma_slope(df: DataFrame, windows: Sequence[int] = MA_WINDOWS, series: Series = DAILY) -> DataFrame:
    """One-row relative change of each moving average: ``ma{n}_slope``."""
    if _missing(df, [f"ma{n}" for n in windows]):
        df = sma(df, windows, series=series)
    return df.withColumns({
        f"ma{n}_slope": relative_change(F.col(f"ma{n}"), lag(F.col(f"ma{n}"), 1, series)) for n in windows
    })


def indicator_change(df: DataFrame, cols: Sequence[str] = ("rsi", "macd", "macd_signal"),
                     series: Series = DAILY) -> DataFrame:
    """One-row relative change ``{x}_change`` of already computed indicators."""
    return df.withColumns({f"{c}_change": relative_change(F.col(c), lag(F.col(c), 1, series)) for c in cols})


def return_volatility(df: DataFrame, n: int = 20, col: str = "close", series: Series = DAILY,
                      name: str = "tr_volatility") -> DataFrame:
    """Sample std of one-row returns over n rows, not annualised.

    A frame holding an infinite return gives NULL rather than NaN.
    """
    x = F.col(col)
    tmp = f"__{name}_r"
    df = df.withColumn(tmp, relative_change(x, lag(x, 1, series)))
    r = F.col(tmp)
    frame = series.trailing(n)
    finite = F.count(F.when(F.abs(r) < F.lit(float("inf")), r)).over(frame)
    value = F.when(finite == n, F.stddev_samp(r).over(frame))
    return df.withColumn(name, value).drop(tmp)


def relative_volatility(df: DataFrame, windows: Sequence[int] = VOLATILITY_WINDOWS, col: str = "close",
                        series: Series = DAILY) -> DataFrame:
    """Sample std of the price over n rows divided by its mean: ``volatility_{n}``."""
    x = F.col(col)
    return df.withColumns({
        f"volatility_{n}": div(full_frame(F.stddev_samp, x, n, series), full_frame(F.avg, x, n, series))
        for n in windows
    })


def trend_flags(df: DataFrame, series: Series = DAILY) -> DataFrame:
    """trend_short = ma5 > ma20, trend_medium = ma20 > ma50, as 0/1; never NULL."""
    if _missing(df, ("ma5", "ma20", "ma50")):
        df = sma(df, (5, 20, 50), series=series)
    return df.withColumns({
        "trend_short": F.when(F.col("ma5") > F.col("ma20"), 1).otherwise(0),
        "trend_medium": F.when(F.col("ma20") > F.col("ma50"), 1).otherwise(0),
    })


def ma_distance(df: DataFrame, windows: Sequence[int] = MA_WINDOWS, col: str = "close",
                series: Series = DAILY) -> DataFrame:
    """(close - ma{n}) / ma{n}: ``ma{n}_distance``."""
    if _missing(df, [f"ma{n}" for n in windows]):
        df = sma(df, windows, series=series)
    x = F.col(col)
    return df.withColumns({f"ma{n}_distance": div(x - F.col(f"ma{n}"), F.col(f"ma{n}")) for n in windows})


def next_is_higher(x: Column, series: Series) -> Column:
    """1 when the next row's value is strictly greater, else 0 (last row and NULLs: 0)."""
    return F.when(lead(x, 1, series) > x, F.lit(1)).otherwise(F.lit(0))


def direction_label(df: DataFrame, col: str = "close", series: Series = DAILY,
                    name: str = "target") -> DataFrame:
    """Next-bar direction label; the last row of a series gets 0."""
    return df.withColumn(name, next_is_higher(F.col(col), series))


def ensure_label(df: DataFrame, series: Series, label: str = "target", col: str = "close") -> DataFrame:
    """Recompute the label from closes only for series with no label at all.

    Adds ``recomputed``; a partly labelled series keeps its labels, NULLs
    included.
    """
    none_labelled = F.count(F.col(label)).over(series.whole()) == 0
    return df.withColumns({
        label: F.when(none_labelled, next_is_higher(F.col(col), series)).otherwise(F.col(label)),
        "recomputed": none_labelled,
    })


def last_rows(df: DataFrame, series: Series = DAILY) -> DataFrame:
    """The last row of every series.

    A top-1 per key: Spark plans it as a partial group limit before the
    exchange, so only one row per key and partition is shuffled.
    """
    order = [F.col(c).desc() for c in series.order]
    w = Window.partitionBy(*series.keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
