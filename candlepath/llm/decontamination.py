"""Benchmark decontamination: find test questions and answers inside documents.

The windows of all benchmark items form one Aho-Corasick automaton over
normalised text.  Each document is scanned once; hits are mapped back to its words
and, where it has any, to offsets in the original text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.llm.tables import keyed_rows
from candlepath.llm.words import slices, text_bytes, tidy, word_places
from candlepath.session import read_table

#: ASCII bytes that are neither digits nor letters; all others make up words.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

#: One automaton holds about so many characters of benchmark text (some 300 MB of memory); more text is scanned in turns.
AUTOMATON_CHARS = 1_000_000

_FOLD = bytes(0x20 if b in SEPARATORS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_built: dict[str, ahocorasick.Automaton] = {}


def item_windows(text: str | None, size: int) -> list[str]:
    """Windows of ``size`` consecutive words of an item, or all its words if it has fewer."""
    words = (text or "").encode().translate(_FOLD).split()
    return [f" {b' '.join(words[i : i + size]).decode('latin-1')} " for i in range(max(1, len(words) - size + 1))] if words else []


def _automaton(name: str, items: Broadcast, size: int) -> ahocorasick.Automaton:
    """The automaton of this process; its values are the word count and the items of a window."""
    if name not in _built:
        _built.clear()
        windows: dict[str, set[str]] = {}
        for item, text in items.value:
            for window in item_windows(text, size):
                windows.setdefault(window, set()).add(item)
        found = ahocorasick.Automaton()
        for window, names in windows.items():
            found.add_word(window, (window.count(" ") - 1, names))
        if windows:
            found.make_automaton()
        _built[name] = found
    return _built[name]


def _scan(items: Broadcast, size: int):
    name = uuid.uuid4().hex

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(name, items, size)
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            data, offsets = text_bytes(texts)
            folded = data.tobytes().translate(_FOLD)
            n_words, hits, names = np.zeros(batch.num_rows, np.int64), [], []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                words = folded[a:b].split()
                n_words[i] = len(words)
                text = f" {b' '.join(words).decode('latin-1')} "
                ends = list(automaton.iter(text)) if len(automaton) else []
                ranges, found = [], set()
                if ends:
                    spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
                    for end, (length, of) in ends:
                        last = int(np.searchsorted(spaces, end))
                        ranges.append({"first": last - length, "words": length})
                        found |= of
                hits.append(ranges)
                names.append(sorted(found))
            kind = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), texts, pa.array(n_words), _joined(batch.column("hits"), hits, kind), _joined(batch.column("items"), names, pa.list_(pa.string()))],
                names=["row", "text", "n_words", "hits", "items"],
            )

    return run


def _joined(before: pa.Array, more: list[list], kind: pa.DataType) -> pa.Array:
    """Add what this scan found to what earlier scans found."""
    if len(before.flatten()):
        more = [old + new for old, new in zip(before.to_pylist(), more)]
    return pa.array(more, kind)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge hits into ranges, count their words and find the ranges in the original text."""
    for batch in slices(batches, "text"):
        _, starts, ends, bounds = word_places(batch.column("text"), SEPARATORS)
        _, offsets = text_bytes(batch.column("text"))
        n_hit, spans = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
        hits = batch.column("hits")
        for i in np.flatnonzero(np.diff(hits.offsets.to_numpy())):
            change = np.zeros(bounds[i + 1] - bounds[i] + 1, np.int64)
            first = hits[i].values.field("first").to_numpy()
            np.add.at(change, first, 1)
            np.add.at(change, first + hits[i].values.field("words").to_numpy(), -1)
            hit = np.cumsum(change) > 0
            n_hit[i] = hit.sum()
            text = batch.column("text")[i].as_py().encode()
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[:-1], [False]]))).reshape(-1, 2) + bounds[i]
            for a, b in edges:
                at = len(text[: starts[a] - offsets[i]].decode())
                spans[i].append({"start": at, "end": at + len(text[starts[a] - offsets[i] : ends[b - 1] - offsets[i]].decode())})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        arrays = [batch.column("row"), batch.column("text"), batch.column("n_words"), pa.array(n_hit), batch.column("items"), pa.array(spans, kind)]
        yield pa.RecordBatch.from_arrays(arrays, names=["row", "text", "n_words", "n_hit", "items", "spans"])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", size: int = 10) -> DataFrame:
    """Find every window of ``size`` consecutive benchmark words in the documents.

    Words are runs of ASCII digits, letters and all non-ASCII characters, with A-Z
    read as a-z.  An item with fewer words is one window.  Returns ``row`` (a struct
    of the other columns of ``docs``), ``text``, ``n_words``, ``n_hit`` (words inside
    a window), ``items`` (the sorted ids, as strings, of items with a window in the
    text) and ``spans`` (start and end of the hit passages, in characters of the
    original text).  NULL texts have no words; items whose id is NULL count as ``""``;
    repeated items count once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    turns = 1 + total // AUTOMATON_CHARS
    scanned = keyed_rows(docs, id_col, text_col)
    row = scanned.schema["row"].dataType.simpleString()
    hits = "array<struct<first:int,words:int>>"
    scanned = scanned.select("row", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(hits).alias("hits"), F.array().cast("array<string>").alias("items"))
    for turn in range(turns):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(turns)) == turn)
        shared = spark.sparkContext.broadcast([tuple(x) for x in part.collect()])
        scanned = scanned.mapInArrow(_scan(shared, size), f"row {row}, text string, n_words long, hits {hits}, items array<string>")
    found = scanned.mapInArrow(_report, f"row {row}, text string, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>")
    return found.withColumn("items", F.array_sort(F.array_distinct("items")))


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = find_benchmark_text(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
