"""Trained models on made-up text with a known answer, and on odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from corpus import frame

from candlepath.llm.language_id import identify_language, language_profiles
from candlepath.llm.masked_lm import KNOWN_WORDS, SHARED, SYMBOLS, WindowNetwork, learn_vocabulary, score_documents, train_network, training_batches
from candlepath.llm.quality import fit_quality, score_quality


def prose(pick: random.Random, syllables: str) -> str:
    word = lambda: "".join(pick.choices(syllables.split(), k=pick.randint(1, 3)))
    return " ".join(word() for _ in range(60)) + "."


def test_held_out_languages_are_told_apart(spark):
    pick = random.Random(2)
    kinds = {"xx": "the er on ing th", "yy": "der ung ein sch ü", "zz": "que eau é oi tre"}
    rows = [(i, prose(pick, kinds[lang]), lang) for i, lang in enumerate(list(kinds) * 30)]
    profiles = language_profiles(spark.createDataFrame([r[1:] for r in rows[:45]] + [(None, "xx"), ("abc", None), ("12", "num")], "text string, lang string"))
    assert list(profiles) == ["xx", "yy", "zz"]
    found = identify_language(frame(spark, [r[:2] for r in rows[45:]] + [(900, None), (901, "12 !"), (902, "")]), profiles).collect()
    want = {r[0]: r[2] for r in rows[45:]} | {900: "und", 901: "und", 902: "und"}
    assert {r.row.doc_id: r.lang_pred for r in found} == want
    assert all(0 <= r.score <= 1 for r in found)


def test_held_out_quality_is_learned(spark):
    pick = random.Random(3)
    made = [(i, prose(pick, "the er on ing th") if i % 2 else prose(pick, "the er on").upper().replace(" ", "!! "), i % 2) for i in range(120)]
    labels = spark.createDataFrame([(i, q) for i, _, q in made[:80]] + [(None, 1), (3, None), (5000, 0)], "doc_id long, quality int")
    docs = frame(spark, [r[:2] for r in made] + [(900, None), (901, "")])
    found = {r.row.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all((found[i] > 0.5) == bool(q) for i, _, q in made[80:])
    assert found[900] == found[901] == 0.5


def test_neighbours_make_words_likelier(spark):
    pick = random.Random(4)
    texts = [" ".join(pick.choices(kind, k=200)) for kind in (["ka1", "ka2", "ka3"], ["mi1", "mi2", "mi3"]) * 300]
    vocabulary, network = train_network(spark.createDataFrame([(t,) for t in texts[:500]], "text string").coalesce(1))
    held_out = frame(spark, list(enumerate(texts[500:])) + [(900, None), (901, " ")])
    trained = {r.row.doc_id: r for r in score_documents(held_out, vocabulary, network).collect()}
    plain = {r.row.doc_id: r for r in score_documents(held_out, vocabulary, WindowNetwork(vocabulary.share)).collect()}
    assert sum(r.log_likelihood for r in trained.values()) > 0.9 * sum(r.log_likelihood for r in plain.values())
    assert trained[900].log_likelihood == 0 and trained[900].score is None and trained[901].n_words == 0
    context = np.tile([1, SYMBOLS + 5, 2 * (SYMBOLS + 1) + SYMBOLS, 3 * (SYMBOLS + 1)], (SYMBOLS, 1))
    assert abs(np.exp(network.log_probability(context, np.arange(SYMBOLS))).sum() - 1) < 1e-4


def test_every_word_is_trained_on_once(spark):
    texts = ["a b c a", None, "", "b " * 3000, "d"]
    vocabulary = learn_vocabulary(spark.createDataFrame([(t,) for t in texts], "text string"))
    batches = list(training_batches(iter([pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])]), vocabulary))
    assert sorted(np.bincount(np.concatenate([words for _, words in batches])).tolist())[-4:] == [1, 1, 2, 3001]
    assert all(len(context) == len(words) for context, words in batches)


@pytest.mark.parametrize("known_words", [0, SYMBOLS + 600, KNOWN_WORDS])
def test_rare_words_have_their_own_probability(spark, known_words):
    counts = {f"often{i}": 9 for i in range(SYMBOLS)} | {f"rare{i}": 1 + i % 4 for i in range(2000)}
    vocabulary = learn_vocabulary(spark.createDataFrame([(f"{w} " * n,) for w, n in counts.items()], "text string"), known_words)
    assert len(vocabulary.known) == {0: 0, KNOWN_WORDS: len(counts)}.get(known_words, SYMBOLS + 500)
    asked = ["often1", *(f"rare{i}" for i in range(8)), "never", "rare3 never rare3", "rare3 never rare3"]
    docs = frame(spark, [(min(i, 10), t) for i, t in enumerate(asked)])
    found = score_documents(docs, vocabulary, WindowNetwork(vocabulary.share)).collect()
    total = sum(counts.values()) + SHARED / 2
    want = sorted((min(i, 10), sum(np.log(counts.get(w, 0.5) / total) for w in t.split())) for i, t in enumerate(asked))
    assert np.allclose(sorted((r.row.doc_id, r.log_likelihood) for r in found), want, atol=1e-3)
