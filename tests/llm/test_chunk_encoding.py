"""Encoding in overlapping chunks against the tiktoken library."""

from __future__ import annotations

import base64
import random
from hashlib import sha256

import pytest
import tiktoken
from corpus import frame

from candlepath.llm.chunk_encoding import PATTERN, encode_texts, multilingual_digests
from candlepath.llm.tokenized import tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def library():
    with open(tokenizer_file(RANKS), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    """Made-up texts in which chunks often begin within a word, number, contraction or run of spaces."""
    pick = random.Random(3)
    parts = ["a", "b", "'", "s", "'re", " ", "  ", "\n", "1", "!", "!!", "é", "՘", "\U00011de0", "日", "　", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 300))) for _ in range(400)]
    return [*texts, texts[0], "a" * 500, " " * 99 + "x", "'" * 90 + "s", "!" * 70 + "'re'" * 9, None, ""]


@pytest.mark.parametrize("chunk,overlap", [(20, 8), (11, 6), (64, 16)])
def test_stitched_ids_equal_the_library(spark, library, chunk, overlap):
    texts = odd_texts()
    path = tokenizer_file(RANKS)
    encoded = encode_texts(frame(spark, list(enumerate(texts))), path, chunk=chunk, overlap=overlap)
    found = {r.row.doc_id: (r.ids, bytes(r.decoded)) for r in encoded.collect()}
    assert found == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


def test_query_columns_equal_the_library(spark, library, tmp_path):
    texts = [*odd_texts()[::9], "Word after word, it's 123.\n" * 9000]
    frame(spark, [*enumerate(texts), (0, texts[0])]).write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda data: sha256(data).hexdigest()
    want = []
    for i, text in [*enumerate(texts), (0, texts[0])]:
        ids = library.encode_ordinary(text or "")
        want.append((i, len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode())))
    assert sorted(tuple(r) for r in multilingual_digests(spark, str(tmp_path)).collect()) == sorted(want)


def test_empty_table_gives_no_rows(spark):
    assert encode_texts(frame(spark, []), tokenizer_file(RANKS)).count() == 0
