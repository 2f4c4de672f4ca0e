"""Series specification and bounded row frames.

A series is the rows of one key in time order.  Every frame counts rows, not
calendar time.  Daily and hourly series hold one row per period, so a
series' length is bounded by its calendar span however much raw data feeds
it; partitioning windows by the series key is therefore safe at any data
volume.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Series:
    keys: tuple[str, ...] = ("instrument_id",)
    order: tuple[str, ...] = ("bar_date",)

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def trailing(self, n: int) -> WindowSpec:
        """This row and the n - 1 rows before it."""
        return self.window().rowsBetween(1 - n, 0)

    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    def running(self) -> WindowSpec:
        return self.window().rowsBetween(Window.unboundedPreceding, 0)


DAILY = Series()
HOURLY = Series(order=("bar_ts",))


def full_frame(agg: Callable[[Column], Column], x: Column, n: int, series: Series) -> Column:
    """agg(x) over the trailing n rows, NULL unless all n values are present."""
    frame = series.trailing(n)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def lag(x: Column, k: int, series: Series) -> Column:
    return F.lag(x, k).over(series.window())


def lead(x: Column, k: int, series: Series) -> Column:
    return F.lead(x, k).over(series.window())


def beside(df: DataFrame, used: Sequence[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` with the columns that ``step`` adds to its ``used`` columns.

    A window copies every column of its rows several times, so the other columns go along as one.
    ``step`` may keep or drop rows, but leaves the columns it is given as they are.
    """
    others = [c for c in df.columns if c not in used]
    if not others:
        return step(df)
    out = step(df.select(*[c for c in df.columns if c in used], F.struct(*others).alias("__others")))
    new = [c for c in out.columns if c not in used and c != "__others"]
    return out.select(*[F.col(c) if c in used else F.col("__others")[c].alias(c) for c in df.columns if c not in new], *new)
