"""Removal of long passages that repeat within or across documents.

Every window of ``window`` words whose word sequence also starts elsewhere is
removed.  Comparing all windows would shuffle one row per word, so the corpus is
treated as a sparse de Bruijn graph of word k-mers:

1. Each window selects its k-mer with the smallest hash as an edge of the graph.
   Equal windows select equal k-mers.  Consecutive windows with the same selected
   k-mer form one non-branching path, so a path stands for a dozen windows.
2. Paths are counted by k-mer and content with partial aggregates.  A k-mer seen
   once cannot lie in a repeated window.  Equal paths repeat as a whole.
3. Paths that share a k-mer but differ branch somewhere inside.  Only for these,
   their source coordinates lead back to the text, and their windows are compared
   one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.llm.tables import broadcast_if_small, keyed_rows
from candlepath.llm.words import SpanHasher, find_words, mix, slices, tidy, word_places
from candlepath.session import materialize, read_table

KMER = 12
#: Bytes of text handled together; several arrays of numbers are made for every word.
TEXT_BYTES = 1 << 20

PATHS = "kmer long, path long, k1 long, k2 long, start int, windows int"


def _selected(spans: SpanHasher, n_words: int, window: int, kmer: int) -> tuple[np.ndarray, np.ndarray]:
    """K-mer hashes, and for each window start the position of the k-mer it selects (leftmost of equals)."""
    starts = np.arange(max(0, n_words - kmer + 1))
    hashes = spans(starts, starts + kmer)
    low = np.uint64((1 << 32) - 1)
    best = (hashes & ~low) | starts.astype(np.uint64)
    width, want = 1, window - kmer + 1
    while width < want and len(best):
        step = min(width, want - width)
        best = np.minimum(best[:-step], best[step:]) if len(best) > step else best[:0]
        width += step
    return hashes, (best & low).astype(np.int64)


def _paths(window: int, kmer: int):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            words = find_words(batch.column("text"))
            starts = words.starts_of(window)
            if not len(starts):
                continue
            spans = SpanHasher(words.hashes)
            hashes, selected = _selected(spans, len(words.hashes), window, kmer)
            at = selected[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (np.diff(at) != 0) | (np.diff(starts) != 1)
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(starts)))
            begin, at = starts[first], at[first]
            shape = (count * window + at - begin).astype(np.uint64)
            path = mix(spans(begin, begin + count + window - 1) ^ mix(shape))
            doc = np.searchsorted(words.bounds, begin, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[at].view(np.int64)),
                    pa.array(path.view(np.int64)),
                    batch.column("k1").take(pa.array(doc)),
                    batch.column("k2").take(pa.array(doc)),
                    pa.array((begin - words.bounds[doc]).astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                ],
                names=["kmer", "path", "k1", "k2", "start", "windows"],
            )

    return run


def _windows(window: int):
    """Hashes of the single windows of listed paths."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            words = find_words(batch.column("text"))
            spans = SpanHasher(words.hashes)
            listed = batch.column("paths")
            row = np.repeat(np.arange(batch.num_rows), np.diff(listed.offsets.to_numpy()))
            start, count, kmer, once = (listed.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
            which = np.repeat(np.arange(len(start)), count)
            inner = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            begin = start[which].astype(np.int64) + inner
            found = begin + words.bounds[row[which]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(kmer[which]),
                    pa.array(spans(found, found + window).view(np.int64)),
                    batch.column("k1").take(pa.array(row[which])),
                    batch.column("k2").take(pa.array(row[which])),
                    pa.array(begin.astype(np.int32)),
                    pa.array(once[which].astype(bool)),
                ],
                names=["kmer", "content", "k1", "k2", "start", "once"],
            )

    return run


SPANS = "k1 long, k2 long, spans array<struct<start:int,length:int>>"


@tidy
def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put spans of a document that overlap or touch together."""
    for batch in batches:
        listed = batch.column("spans")
        row = np.repeat(np.arange(batch.num_rows, dtype=np.int64), np.diff(listed.offsets.to_numpy()))
        start, length = (listed.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
        begin = (row << 32) + start
        order = np.argsort(begin, kind="stable")
        begin, reach = begin[order], np.maximum.accumulate((begin + length)[order])
        first = np.flatnonzero(np.append(True, begin[1:] > reach[:-1])[: len(begin)])
        start, end = begin[first], reach[np.append(first[1:], len(begin))[: len(first)] - 1]
        parts = [pa.array(x.astype(np.int32)) for x in (start & 0xFFFFFFFF, end - start)]
        offsets = np.searchsorted(start >> 32, np.arange(batch.num_rows + 1)).astype(np.int32)
        spans = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(parts, ["start", "length"]))
        yield pa.RecordBatch.from_arrays([batch.column("k1"), batch.column("k2"), spans], names=["k1", "k2", "spans"])


def repeated_spans(docs: DataFrame, spark: SparkSession, window: int = 35, kmer: int = KMER) -> DataFrame:
    """Word ranges covered by repeated windows: ``k1, k2`` of the document row and ``spans`` of (start, length).

    ``docs`` has the columns of ``with_row_key``.  Spans of a document neither overlap nor touch, so
    the table stays small beside the texts that it is joined to.
    """
    kmer = min(kmer, window)
    paths = materialize(docs.mapInArrow(_paths(window, kmer), PATHS), spark, "repeated-paths")
    shared = paths.groupBy("kmer").agg(F.count("*").alias("n")).where("n > 1").select("kmer")
    shared_paths = materialize(paths.join(shared, "kmer"), spark, "shared-paths")
    counted = materialize(
        shared_paths.groupBy("kmer", "path").agg(F.count("*").alias("copies"), F.min(F.struct("k1", "k2", "start", "windows")).alias("first")),
        spark,
        "counted-paths",
    )
    span = F.struct("start", (F.col("windows") + window - 1).alias("length"))
    whole = shared_paths.join(counted.where("copies > 1").select("kmer", "path"), ["kmer", "path"]).select("k1", "k2", span.alias("span"))

    branching = counted.groupBy("kmer").agg(F.count("*").alias("n")).where("n > 1").select("kmer")
    to_compare = (
        counted.join(branching, "kmer")
        .select("first.*", "kmer", (F.col("copies") == 1).alias("once"))
        .groupBy("k1", "k2")
        .agg(F.collect_list(F.struct("start", "windows", "kmer", "once")).alias("paths"))
    )
    to_compare = broadcast_if_small(materialize(to_compare, spark, "branching-paths"), "2 * size(paths)")
    windows = materialize(
        docs.join(to_compare, ["k1", "k2"]).select("k1", "k2", "text", "paths").mapInArrow(_windows(window), "kmer long, content long, k1 long, k2 long, start int, once boolean"),
        spark,
        "branching-windows",
    )
    again = windows.groupBy("kmer", "content").agg(F.count("*").alias("n")).where("n > 1").select("kmer", "content")
    partly = windows.where("once").join(again, ["kmer", "content"]).select("k1", "k2", F.struct("start", F.lit(window).alias("length")).alias("span"))
    return whole.unionByName(partly).groupBy("k1", "k2").agg(F.collect_list("span").alias("spans")).mapInArrow(_joined, SPANS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_BYTES):
        texts, spans = batch.column("text"), batch.column("spans")
        data, starts, ends, bounds = word_places(texts)
        kept, removed = texts.to_pylist(), np.zeros(batch.num_rows, np.int64)
        for i in np.flatnonzero(np.diff(spans.offsets.to_numpy())):
            change = np.zeros(bounds[i + 1] - bounds[i] + 1, np.int64)
            ranges = spans[i].values
            np.add.at(change, ranges.field("start").to_numpy(), 1)
            np.add.at(change, ranges.field("start").to_numpy() + ranges.field("length").to_numpy(), -1)
            gone = np.cumsum(change) > 0
            removed[i] = gone.sum()
            edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[:-1], [True]])))
            runs = edges.reshape(-1, 2) + bounds[i]
            kept[i] = b" ".join(data[starts[a] : ends[b - 1]].tobytes() for a, b in runs).decode()
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(kept, pa.string()), pa.array(np.diff(bounds)), pa.array(removed)],
            names=["row", "text", "n_words", "n_removed"],
        )


def remove_repeats(docs: DataFrame, spark: SparkSession, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Cut every passage of ``window`` or more words that also occurs elsewhere, wherever it occurs.

    Words are separated by ASCII white space and compared unchanged.  Returns
    ``row`` (a struct of the other columns of ``docs``), ``text`` (what is kept,
    with a space in place of each cut), ``n_words`` and ``n_removed``.  A NULL
    text stays NULL and has no words; an empty table gives an empty table.
    Repeated rows are copies of each other, so both lose what they share.
    """
    rows = keyed_rows(docs, id_col, text_col)
    found = materialize(repeated_spans(rows.select("k1", "k2", "text"), spark, window), spark, "repeated-spans")
    marked = rows.join(broadcast_if_small(found, "2 * size(spans)"), ["k1", "k2"], "left")
    cut = marked.select("row", "text", F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"))
    row = cut.schema["row"].dataType.simpleString()
    return cut.mapInArrow(_cut, f"row {row}, text string, n_words long, n_removed long")


def dedup_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and the digest of what is kept of every document after removing repeated passages."""
    cut = remove_repeats(read_table(spark, root, "documents"), spark)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
