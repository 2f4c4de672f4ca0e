"""Text quality by a vote of the nearest labelled documents.

The terms of a text are its triples of neighbouring character kinds, which tell
prose from shouting, symbol noise, menus and markup in any language.  A truncated
singular value decomposition of the labelled texts' weighted term counts gives
latent vectors; these are broadcast, and every document's exact cosines with all of
them are computed in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.llm.language_id import fold_of
from candlepath.llm.tables import keyed_rows
from candlepath.llm.words import slices, text_bytes, tidy
from candlepath.session import read_table

#: Labelled texts of each label at most; the bound on what is broadcast.
LABELLED_TEXTS = 3000
LATENT = 48
NEIGHBOURS = 25

#: Character kinds by byte: other mark, space, line break, digit, lower case, upper case, non-ASCII, then single marks.
KINDS = 10
_KIND = np.zeros(256, np.int64)
_KIND[[32, 9]] = 1
_KIND[[10, 13]] = 2
_KIND[48:58] = 3
_KIND[97:123] = 4
_KIND[65:91] = 5
_KIND[128:] = 6
_KIND[list(b".,!")] = [7, 8, 9]
TERMS = KINDS**3


def term_counts(texts: pa.Array) -> np.ndarray:
    """Damped relative counts of each text's terms, one row for each text."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), TERMS), np.float32)
    kinds = _KIND[data]
    codes = (kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:] if len(kinds) > 2 else kinds[:0]
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b - a > 2:
            out[i] = np.log1p(np.bincount(codes[a : b - 2], minlength=TERMS) * (1000 / (b - a)))
    return out


class QualityModel:
    """Latent vectors and labels of labelled texts."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        weighted = counts * self.weights
        self.mean = weighted.mean(0) if len(counts) else np.zeros(TERMS, np.float32)
        centred = weighted - self.mean
        values, vectors = np.linalg.eigh(centred.T @ centred)
        self.basis = vectors[:, np.argsort(values)[::-1][:LATENT]].astype(np.float32)
        self.labels = labels.astype(np.float32)
        self.vectors = self.latent(counts)
        self.prior = float(labels.mean()) if len(labels) else 0.5

    def latent(self, counts: np.ndarray) -> np.ndarray:
        found = (counts * self.weights - self.mean) @ self.basis
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by similarity; texts without terms get the share of all."""
        known = counts.any(1)
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        cosines = self.latent(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(cosines, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6) ** 4
        votes = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return np.where(known, np.clip(votes, 0, 1), self.prior).astype(np.float64)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        counts = [row.astype(np.float16).tobytes() for row in term_counts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch.column("label")], names=["terms", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from labelled documents: LABELLED_TEXTS of each label at most, chosen by the hash of their ids.

    Rows without an id or a label of 0 or 1 teach nothing.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null")
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(LABELLED_TEXTS) for label in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(chosen, "id").select("text", "label")
    found = texts.mapInArrow(_terms, "terms binary, label int").toArrow()
    counts = np.frombuffer(b"".join(x.as_py() for x in found["terms"]), np.float16).reshape(-1, TERMS).astype(np.float32)
    return QualityModel(counts, found["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text from 0 to 1; higher means that label 1 is likelier.

    Returns ``row`` (a struct of the other columns of ``docs``), ``text`` and
    ``score``.  NULL and very short texts get the share of label 1 in the model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                score = shared.value.score(term_counts(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("text"), pa.array(score)], names=["row", "text", "score"])

    rows = keyed_rows(docs, id_col, text_col).select("row", "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, score double")


#: Documents with at least this score are kept.
GOOD = 0.3


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of four fifths of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit_quality(docs, labels.where(fold_of(F.col("doc_id"), 5) != 0))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("row.doc_id", (fold_of(F.col("row.doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
