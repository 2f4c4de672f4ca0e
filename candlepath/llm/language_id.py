"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs.  The vector of a three-letter sequence
binds its letters' vectors by multiplication after shifting each by its place; a
text is the sum of its sequences' vectors, and so is a language.  A text gets the
language whose profile has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.llm.tables import keyed_rows
from candlepath.llm.words import slices
from candlepath.session import read_table

DIMENSIONS = 1024
#: Letters are told apart by this many symbols: 0 for what is no letter, 26 for a-z, the rest shared by all other letters.
SYMBOLS = 128
#: Texts multiplied with the letter sequences' vectors at a time.
ROWS = 64


@cache
def _symbols() -> np.ndarray:
    """Symbol of every code point."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    table = np.where(letters, 27 + np.arange(0x110000) % 101, 0).astype(np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


@cache
def _letters() -> list[np.ndarray]:
    """Sign vectors of the symbols, shifted for the first, second and third place."""
    signs = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return [np.roll(signs, shift, axis=1) for shift in (2, 1, 0)]


def _sequences(text: str) -> np.ndarray:
    """Codes of all three-symbol sequences of a text with at least two letters among them."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbols()[points].astype(np.int32)
    symbols = np.concatenate([[0], symbols[(symbols > 0) | np.append(True, symbols[:-1] > 0)], [0]])
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    return codes[symbols[1:-1] > 0]


def text_vectors(texts: list[str]) -> np.ndarray:
    """One vector for each text; texts without letters have zeros."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    seen = np.zeros(SYMBOLS**3, np.int32)
    first, second, third = _letters()
    for start in range(0, len(texts), ROWS):
        codes = [_sequences(t) for t in texts[start : start + ROWS]]
        every = np.concatenate(codes)
        if not len(every):
            continue
        seen[every] = 1
        used = np.flatnonzero(seen)
        seen[used] = np.arange(len(used))
        counts = np.stack([np.bincount(seen[c], minlength=len(used)) for c in codes]).astype(np.float32)
        seen[used] = 0
        bound = first[used // SYMBOLS**2] * second[used // SYMBOLS % SYMBOLS] * third[used % SYMBOLS]
        out[start : start + len(codes)] = counts @ bound.astype(np.float32)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the unit vectors of each language in a part of the input."""
    sums: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text"):
        vectors = _unit(text_vectors(batch.column("text").to_pylist()))
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(0, dtype=np.float64)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))], names=["lang", "vector"])


def language_profiles(texts: DataFrame) -> dict[str, np.ndarray]:
    """Unit profile of each language, learned from all rows of columns ``text`` and ``lang`` where neither is NULL."""
    parts = texts.where("text is not null and lang is not null").mapInArrow(_bundle, "lang string, vector array<double>")
    summed = parts.groupBy("lang").agg(Summarizer.sum(array_to_vector("vector")).alias("vector")).collect()
    profiles = {row["lang"]: row["vector"].toArray() for row in sorted(summed, key=lambda r: r["lang"])}
    return {lang: v / np.linalg.norm(v) for lang, v in profiles.items() if v.any()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most similar language of every text.

    Returns ``row`` (a struct of the other columns of ``docs``), ``lang_pred`` and
    ``score``, the cosine with its profile (0 if negative).  NULL texts and texts
    without letters get ``und`` and 0; of equal cosines, the first name wins.
    """
    names = list(profiles)
    matrix = np.stack([profiles[n] for n in names]).astype(np.float32) if names else np.zeros((0, DIMENSIONS), np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            vectors = text_vectors(batch.column("text").fill_null("").to_pylist())
            known = vectors.any(1) & bool(names)
            cosines = _unit(vectors) @ matrix.T if names else np.zeros((len(vectors), 1))
            best = cosines.argmax(1)
            lang = [names[b] if k else "und" for b, k in zip(best, known)]
            score = np.where(known, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(lang, pa.string()), pa.array(score)], names=["row", "lang_pred", "score"])

    rows = keyed_rows(docs, id_col, text_col).select("row", "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def fold_of(ident: Column, folds: int) -> Column:
    """Fold of a row, from the CRC-32 of its id as text."""
    return F.crc32(ident.cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document from profiles of two thirds of them."""
    docs = read_table(spark, root, "documents")
    profiles = language_profiles(docs.where(fold_of(F.col("doc_id"), 3) != 1).select("text", "lang"))
    found = identify_language(docs, profiles)
    return found.select("row.doc_id", (fold_of(F.col("row.doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")
