"""Encoding against the tokenizers library, and token files against plain lists."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus import frame, passages
from tokenizers import Tokenizer

from candlepath.llm import bpe, words
from candlepath.llm.bpe import Encoder, encode_documents
from candlepath.llm.token_files import WaveletMatrix, read_documents, write_tokens
from candlepath.llm.tokenized import tokenizer_file
from candlepath.session import run_dir

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.mark.parametrize("name", FILES)
def test_ids_and_text_equal_the_library(name):
    pick = random.Random(1)
    odd = ["", " ", "  a  b ", "a\n b \n\nc\t d", "it's 123 <|endoftext|> x<|endoftext|>y", "a" * 999, "ΣΑΣ İ é", "\x1cfoo\x1f bar\x85", "🙂 日本"]
    texts = odd + ["".join(pick.choices("ab \n'sétD1.,<|>\t́ \0", k=pick.randint(1, 60))) for _ in range(500)]
    encoder, library = Encoder(tokenizer_file(name)), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    flat, bounds = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
        ids = flat[a:b]
        assert list(ids) == library.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == library.decode(list(ids), skip_special_tokens=False)


def test_known_parts_and_blocks_leave_ids_unchanged(monkeypatch):
    """Ids stay the same when parts are known from earlier texts, when they were dropped, and when hashed in small blocks."""
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["one", "two,", "three", "x" * 70, "é", ""], k=pick.randint(0, 30))) for _ in range(60)]
    encoder = Encoder(tokenizer_file(FILES[1]))
    want = [encoder.encode(pa.array([t]))[0].tolist() for t in texts]
    monkeypatch.setattr(words, "HASH_BYTES", 16)
    monkeypatch.setattr(bpe, "KNOWN_IDS", 20)
    monkeypatch.setattr(bpe, "GATHER", 7)
    library = Tokenizer.from_file(tokenizer_file(FILES[1]))
    for start in range(0, 60, 9):
        flat, bounds = encoder.encode(pa.array(texts[start : start + 9]))
        found = [flat[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)]
        assert found == want[start : start + 9]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in texts[start : start + 9]]


def test_parts_are_split_together():
    """Made-up words take few calls of the pattern, not one each, and keep their ids."""
    text = " ".join(f"w{i}'s, é{i}" for i in range(300)) + " \n"
    encoder = Encoder(tokenizer_file(FILES[1]))
    calls, split = [], encoder._pieces
    encoder._pieces = lambda part: calls.append(part) or split(part)
    found = encoder.encode(pa.array([text, text[1:]]))[0].tolist()
    library = Tokenizer.from_file(tokenizer_file(FILES[1]))
    assert found == [i for t in (text, text[1:]) for i in library.encode(t, add_special_tokens=False).ids]
    assert len(calls) < 10


def regular_words(rounds):
    """Two different words of one length, made by a rule under which sums of powers come out equal."""
    a, b = "a", "b"
    for _ in range(rounds):
        a, b = a + b, b + a
    return a, b


@pytest.mark.parametrize("name", FILES)
def test_regular_words_keep_their_own_ids(name):
    library = Tokenizer.from_file(tokenizer_file(name))
    for rounds in (5, 7, 10, 12):
        texts = list(regular_words(rounds))
        flat, bounds = Encoder(tokenizer_file(name)).encode(pa.array(texts))
        assert [flat[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
        hashes = words.find_words(pa.array([*texts, texts[0].upper()]), fold_case=True).hashes
        assert hashes[0] != hashes[1] and hashes[0] == hashes[2]


def test_null_texts_have_no_ids(spark):
    found = encode_documents(frame(spark, [(1, None), (1, None), (None, "a")]), tokenizer_file(FILES[0])).collect()
    assert [len(r.ids) for r in found] == [0, 0, 1]


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).integers(0, 40, 3000)
    matrix = WaveletMatrix.build(ids, 6)
    assert (matrix.tokens() == ids).all()
    for i in (0, 511, 512, 2999):
        assert matrix.token(i) == ids[i]
        assert matrix.count(7, i) == (ids[:i] == 7).sum()
    where = np.flatnonzero(ids == 7)
    assert [matrix.find(7, k) for k in range(len(where))] == where.tolist()
    assert matrix.find(7, len(where)) == -1
    assert matrix.count(63) == matrix.count(64) == 0


def test_token_files_keep_order_and_ids(spark):
    texts = sorted(passages(9), reverse=True)
    path = run_dir(spark, "test-tokens")
    write_tokens(frame(spark, texts), path, tokenizer_file(FILES[1]), end_id=2)
    library = Tokenizer.from_file(tokenizer_file(FILES[1]))
    want, start = {}, 0
    for i, text in sorted(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in read_documents(spark, path).collect()} == want
