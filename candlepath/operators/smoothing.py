"""Recursive smoothing: exponential moving averages and MACD.

An EMA is a recurrence, which no window aggregate expresses, so it runs as
one grouped pandas pass per series (Arrow batches, vectorised ``ewm``).
The pass keeps every input column and appends its outputs, so place it
after the JVM window indicators: it then reuses their partitioning by the
series key and adds no shuffle.  A series holds one row per bar, so one
group is bounded by the calendar span, not by the data volume.

Semantics (adjusted=False exponential weighting, missing values kept in
place): y starts at the first non-NULL value, a NULL repeats the previous
output, and a value after g NULL rows gives (w y + a x) / (w + a) with
w = (1 - a) ** (g + 1) and a = 2 / (span + 1).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from candlepath.operators.series import DAILY, Series


@dataclass(frozen=True)
class Step:
    """One output column of the grouped pass.

    kind is ``ema`` (source, span), ``sub`` (source minus other),
    ``lag`` (source k rows earlier), ``diff`` (source minus its lag k) or
    ``change`` (source / previous source - 1, x/0 = +-inf, 0/0 = NULL).
    """

    kind: str
    name: str
    source: str
    span: int = 0
    other: str = ""


def ema_steps(col: str = "close", spans: Sequence[int] = (9, 12, 26)) -> list[Step]:
    return [Step("ema", f"ema{s}", col, span=s) for s in spans]


def macd_steps(col: str = "close", fast: int = 12, slow: int = 26, signal: int = 9) -> list[Step]:
    return [
        Step("ema", "__ema_fast", col, span=fast),
        Step("ema", "__ema_slow", col, span=slow),
        Step("sub", "macd", "__ema_fast", other="__ema_slow"),
        Step("ema", "macd_signal", "macd", span=signal),
    ]


def _apply(pdf: pd.DataFrame, steps: Sequence[Step], order: Sequence[str]) -> pd.DataFrame:
    pdf = pdf.sort_values(list(order), kind="stable").reset_index(drop=True)
    for s in steps:
        x = pdf[s.source].astype("float64")
        if s.kind == "ema":
            out = x.ewm(span=s.span, adjust=False).mean()
        elif s.kind == "sub":
            out = x - pdf[s.other].astype("float64")
        elif s.kind == "lag":
            out = x.shift(s.span)
        elif s.kind == "diff":
            out = x - x.shift(s.span)
        elif s.kind == "change":
            with np.errstate(divide="ignore", invalid="ignore"):
                out = x / x.shift(1) - 1.0
        else:
            raise ValueError(f"unknown step {s.kind}")
        pdf[s.name] = out
    return pdf


def smooth(df: DataFrame, steps: Sequence[Step], series: Series = DAILY) -> DataFrame:
    """Append the columns of ``steps`` per series; temporary ``__`` columns are dropped."""
    fields = list(df.schema.fields) + [T.StructField(s.name, T.DoubleType()) for s in steps]
    schema = T.StructType(fields)
    names = [f.name for f in fields]
    order = tuple(series.order)
    step_list = list(steps)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        return _apply(pdf, step_list, order)[names]

    out = df.groupBy(*series.keys).applyInPandas(per_series, schema)
    return out.drop(*[s.name for s in steps if s.name.startswith("__")])


def ema(df: DataFrame, spans: Sequence[int] = (9, 12, 26), col: str = "close",
        series: Series = DAILY) -> DataFrame:
    """``ema{span}`` of ``col`` for each span."""
    return smooth(df, ema_steps(col, spans), series)


def macd(df: DataFrame, col: str = "close", series: Series = DAILY,
         extra: Sequence[Step] = ()) -> DataFrame:
    """MACD line (fast minus slow EMA) and its signal EMA; no histogram.

    ``extra`` steps (lags, differences, changes of the MACD columns) run in
    the same pass.
    """
    return smooth(df, macd_steps(col) + list(extra), series)
