"""Distances between sources against a plain re-computation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from corpus import lower

from candlepath.llm.source_audit import divergence_report, source_divergence

SCHEMA = "doc_id long, lang string, source string, text string, term string, n int"


def expected(docs, min_docs=10, top=10):
    """All rows of the report, with Python's whole numbers."""
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, *_ in docs:
        terms = [lower(t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        seen[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    rows = set()
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        groups = {s: c for (found, s), c in counts.items() if found == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(distance(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-distance(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)}
    return rows


def made_up(seed, n=300):
    pick = random.Random(seed)
    words = ["the", "The", "(the)", "the-THE", "né", "NÉ", "a1b", "x", "y.", "日本", "\x1cq", "q\x1f", "n\xa0b", "42", "!", *(f"rare{c}" for c in "abcdefgh")]
    space = [" ", "  ", "\n", "\t ", "\r\n"]
    docs = []
    for i in range(n):
        text = "".join(pick.choice(words) + pick.choice(space) for _ in range(pick.randint(0, 12)))
        docs.append((i, pick.choice(["en", "en", "en", None, "fr"]), pick.choice(["a", "a", "a", "b", "c", None, "é"]), pick.choice([text, text, " " + text, text.strip()]), "t", 1))
    return [*docs, docs[0], docs[0], (900, "xx", "a", None, None, None), (901, "xx", "b", "once", None, None), (902, "yy", "a", "", None, None), (903, "en", "long", "the x " * 50_000, None, None)]


def test_report_equals_plain_recomputation(spark, tmp_path):
    docs = made_up(1)
    spark.createDataFrame(docs, SCHEMA).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(r) for r in divergence_report(spark, str(tmp_path)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(docs)


def test_documents_that_spell_a_term_in_several_ways_count_once(spark):
    docs = [(i, "en", "ab"[i % 2], "Word word (WORD) other", None, None) for i in range(4)]
    frame = spark.createDataFrame(docs, SCHEMA)
    for min_docs in (4, 5):
        assert {tuple(r) for r in source_divergence(frame, min_docs).collect()} == expected(docs, min_docs)


def test_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
