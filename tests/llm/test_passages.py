"""Repeated passages, near copies and benchmark text against plain re-computation."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from corpus import frame, lower, passages

from candlepath import session
from candlepath.llm import decontamination, shingle_join, substring_dedup
from candlepath.llm.decontamination import find_benchmark_text
from candlepath.llm.shingle_join import keep_one_copy, link_documents
from candlepath.llm.substring_dedup import remove_repeats
from candlepath.llm.tables import keyed_rows


@pytest.mark.parametrize("window", [35, 5])
def test_every_repeated_window_is_cut(spark, window):
    texts = passages(window)
    words = {i: (t or "").split() for i, t in texts}
    seen = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(window)}
        want[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    found = remove_repeats(frame(spark, texts), spark, window=window).select("row.doc_id", "n_words", "n_removed", "text").collect()
    assert {r[0]: (r[1], r[2], (r[3] or "").split()) for r in found} == want
    assert any(0 < w[1] < w[0] for w in want.values())


def test_repeated_rows_are_copies_of_each_other(spark):
    text = " ".join(map(str, range(40)))
    found = remove_repeats(frame(spark, [(1, text), (1, text), (None, "a b")]), spark).select("row.doc_id", "n_removed").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 40), (1, 40), (None, 0)]


def test_a_long_repeated_passage_is_one_span(spark):
    passage = " ".join(map(str, range(300)))
    rows = keyed_rows(frame(spark, [(1, "a " + passage), (2, passage + " b c " + passage), (3, "d")]), "doc_id", "text")
    found = substring_dedup.repeated_spans(rows.select("k1", "k2", "text"), spark).join(rows, ["k1", "k2"]).select("row.doc_id", "spans").collect()
    assert {r[0]: [tuple(x) for x in r[1]] for r in found} == {1: [(1, 300)], 2: [(0, 300), (302, 300)]}


def groups(texts, size, percent):
    sets = {}
    for i, t in texts:
        w = lower(t).split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= (group[a], group[b]) != (low, low)
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent", "rows"), [(3, 90, 512), (5, 80, 512), (2, 60, 4)])
def test_near_copies_are_grouped(spark, monkeypatch, size, percent, rows):
    monkeypatch.setattr(shingle_join, "ROW_BLOCK", rows)  # small blocks take the way of large groups
    texts = passages(size)
    found = link_documents(frame(spark, texts), spark, size=size, percent=percent)
    assert {r[0]: (r[1], r[2]) for r in found.select("row.doc_id", "n_shingles", "component_id").collect()} == groups(texts, size, percent)


def test_documents_that_only_share_a_passage_are_not_compared_with_the_whole_group(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "ROW_BLOCK", 4)
    written = {}

    def materialize(df, spark, purpose):
        found = session.materialize(df, spark, purpose)
        written[purpose] = found.count()
        return found

    monkeypatch.setattr(shingle_join, "materialize", materialize)
    shared = " ".join(f"s{k}" for k in range(40))
    texts = [(i, f"{shared} " + " ".join(f"w{i // 2}x{k}" for k in range(36)) + f" end{i}") for i in range(60)]
    found = link_documents(frame(spark, texts), spark).select("row.doc_id", "n_shingles", "component_id").collect()
    assert {r[0]: (r[1], r[2]) for r in found} == groups(texts, 5, 80)
    assert written["candidate-sets"] == 60
    assert written.get("apart", 0) == 0


def test_one_copy_of_each_group_stays(spark):
    texts = [(3, "a b c d e f"), (2, "A b c d e f"), (2, "A b c d e f"), (5, None), (6, "other words")]
    kept = keep_one_copy(frame(spark, texts), spark).select("row.doc_id").collect()
    assert sorted(r[0] for r in kept) == [2, 5, 6]


@pytest.mark.parametrize("chars", [1_000_000, 150])
def test_benchmark_words_are_found(spark, monkeypatch, chars):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", chars)  # few characters take several scans
    texts = passages(4)
    items = [(1, texts[3][1]), (2, "ONE"), (3, None), (4, texts[5][1]), (4, texts[5][1]), (None, texts[7][1]), (5, "--")]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows: dict[tuple, set[str]] = {}
    for i, t in items:
        w = word.findall(lower(t))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add("" if i is None else str(i))
    want = {}
    for i, t in texts:
        w, hit, names = word.findall(lower(t)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= found
        want[i] = (len(w), len(hit), sorted(names))
    found = find_benchmark_text(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.row.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == want
    for r in found:
        assert sum(len(word.findall(lower(r.text[s.start : s.end]))) for s in r.spans) == r.n_hit


def test_memory_for_paths_does_not_grow_with_the_batch():
    # Made-up texts, 4 MB in one batch.
    texts = [" ".join(f"w{i}" for i in range(2000))] * 400
    batch = pa.RecordBatch.from_pydict({"k1": list(range(400)), "k2": [0] * 400, "text": texts})
    tracemalloc.start()
    found = sum(b.num_rows for b in substring_dedup._paths(35, substring_dedup.KMER)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 0
    assert peak < 45 << 20
