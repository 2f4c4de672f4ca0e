"""Joins and table steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table is broadcast only when it has at most this many cells (8 bytes each, about 32 MB).
BROADCAST_CELLS = 4_000_000


def broadcast_if_small(df: DataFrame, cells: str = "1") -> DataFrame:
    """Mark ``df`` for broadcasting if its counted size allows it; otherwise leave it to a shuffle join.

    ``cells`` is an SQL expression for the cells of a row.  ``df`` should be a
    written table, since counting reads it once.
    """
    total = df.agg(F.sum(F.expr(cells)).cast("long")).first()[0] or 0
    return F.broadcast(df) if total * max(1, len(df.columns)) <= BROADCAST_CELLS else df


def keyed_rows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``row`` (all columns but the text), ``text``, and ``k1, k2``, which identify the id and text.

    Ids may be NULL or repeated: rows with the same id and text share a key, and
    whatever is found for one holds for the other.  Packing the columns into
    ``row`` keeps their names apart from those that an operator adds.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != text_col]
    ident = F.coalesce(F.col(id_col).cast("string"), F.lit("\0"))
    text = F.coalesce(F.col(text_col), F.lit("\0"))
    return df.select(F.struct(*others).alias("row"), F.col(text_col).cast("string").alias("text"), F.xxhash64(ident, F.lit(1)).alias("k1"), F.xxhash64(text, ident).alias("k2"))
