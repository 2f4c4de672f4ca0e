"""Byte-level BPE by rank files, with long texts encoded in overlapping chunks.

Long texts are cut into chunks that overlap, and every chunk is split into
pre-tokens by a task of its own.  A chunk starts at a fixed place, often within a
pre-token, but soon its pre-tokens end where those of the chunk before it do.  From
the first such place on both agree, so the text is put together again there, and the
pieces between these places are encoded in parallel.  Decoding joins the bytes that
the ids stand for.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlepath.llm.bpe import SPACE
from candlepath.llm.tokenized import tokenizer_file
from candlepath.llm.words import slices, tidy
from candlepath.session import read_table

#: How texts are split into pre-tokens, each of which is encoded on its own.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters from one chunk of a text to the next, and characters that both hold.
CHUNK = 1 << 15
OVERLAP = 1 << 9
#: A chunk's last characters, where its end may have cut a pre-token such as 're short.
CUT_OFF = 3


@cache
def _encoding(ranks: str) -> tiktoken.Encoding:
    with open(ranks, "rb") as file:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})


@cache
def _token_bytes(ranks: str) -> dict[int, bytes]:
    encoding = _encoding(ranks)
    return {encoding.encode_single_token(token): token for token in encoding.token_byte_values()}


@cache
def _splitter() -> tuple[regex.Pattern, set[str]]:
    """The split pattern, and letters and numbers that the encoding library's Unicode tables don't know yet."""
    pattern = PATTERN.replace(r"(?!\S)", f"(?![^{SPACE}])").replace(r"[^\s", f"[^{SPACE}").replace(r"\s+", f"[{SPACE}]+")
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    known = tiktoken.Encoding("known", pat_str=r"[\p{L}\p{N}]", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    return regex.compile(pattern), set(regex.findall(r"[\p{L}\p{N}]", every)) - set(known.decode(known.encode_ordinary(every)))


def _pre_token_ends(text: str) -> np.ndarray:
    pattern, newer = _splitter()
    for letter in newer.intersection(text):
        text = text.replace(letter, "!")  # neither letter nor number for the library
    return np.cumsum(list(map(len, pattern.findall(text))))


def _mark_ends(chunk: int, overlap: int):
    """Add the ends of pre-tokens at the start of every chunk, and those that the next chunk may share.

    Ends after white space don't count, as its split depends on what follows.
    """

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, tail = [], []
            for text in batch.column("chunk").to_pylist():
                ends = _pre_token_ends(text)
                last = len(text) - (CUT_OFF if len(text) == chunk + overlap else 0)  # a shorter chunk ends with its text
                head.append([e for e in ends[ends <= overlap].tolist() if not text[e - 1].isspace()])
                tail.append([e - chunk for e in ends[(ends > chunk) & (ends <= last)].tolist() if not text[e - 1].isspace()])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(head, kind), pa.array(tail, kind)], names=["key", "no", "chunk", "head", "tail"])

    return run


def stitched_pieces(texts: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Cut texts into pieces that can be encoded on their own: ``key``, ``no`` and ``text``.

    ``texts`` has a ``key`` for each different ``text``, none of them NULL or empty;
    rows may repeat.  Chunks whose pre-tokens end nowhere together stay in one piece,
    so a run of letters longer than the overlap is never cut.
    """
    begins = F.sequence(F.lit(0), F.expr(f"cast((length(text) - 1) div {chunk} as int)"))
    parts = F.transform(begins, lambda i: F.substring(F.col("text"), i * chunk + 1, F.lit(chunk + overlap)))
    chunks = texts.select("key", F.posexplode(parts).alias("no", "chunk")).groupBy("key", "no").agg(F.first("chunk").alias("chunk"))
    marked = chunks.mapInArrow(_mark_ends(chunk, overlap), "key string, no int, chunk string, head array<int>, tail array<int>")
    in_order = Window.partitionBy("key").orderBy("no")
    joint = marked.withColumn("joint", F.array_min(F.array_intersect("head", F.lag("tail").over(in_order))))
    begin = F.coalesce(F.col("joint"), F.lit(0))
    end = chunk + F.coalesce(F.lead("joint").over(in_order), F.lit(0))
    own = joint.select("key", "no", F.substring(F.col("chunk"), begin + 1, end - begin).alias("own"), F.count("joint").over(in_order).alias("piece"))
    # Spread the pieces of a text over tasks again before they are encoded.
    pieces = own.repartition("key", "piece").groupBy("key", "piece").agg(F.array_sort(F.collect_list(F.struct("no", "own"))).alias("parts"))
    return pieces.select("key", F.col("piece").alias("no"), F.array_join("parts.own", "").alias("text"))


def _join_bytes(ranks: str, ids: pa.ListArray) -> pa.Array:
    """The bytes of each row's tokens, one row at a time, since numbers take far more memory as Python objects."""
    token = _token_bytes(ranks).__getitem__
    return pa.array([b"".join(map(token, row.values.to_numpy().tolist())) for row in ids], pa.binary())


def _encode(ranks: str, kept: list[str], decode: bool):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in slices(batches, "text"):
            found = [encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()) for text in batch.column("text")]
            bounds = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int32))
            decoded = {"decoded": _join_bytes(ranks, ids)} if decode else {}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {"ids": ids} | decoded)

    return run


def _decode(ranks: str):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _join_bytes(ranks, batch.column("ids"))], names=[*batch.schema.names, "decoded"])

    return run


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that a column ``ids`` stands for; they may end within a character."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode(ranks), f"{columns}, decoded binary")


def encode_texts(docs: DataFrame, ranks: str, text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode every text by a rank file, and decode the ids again.

    ``ranks`` is the path of the file on every executor.  Returns ``row`` (a struct of
    the other columns), ``ids`` and ``decoded`` (bytes).  NULL and empty texts have no
    ids.  Repeated rows stay, and long texts that occur more than once are encoded
    once.  An empty table gives an empty result.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row")
    rows = docs.select(others, F.col(f"`{text_col}`").alias("text"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    row = f"row {rows.schema['row'].dataType.simpleString()}"
    short = rows.where(~is_long).mapInArrow(_encode(ranks, ["row"], decode=True), f"{row}, ids array<int>, decoded binary")
    long = rows.where(is_long).withColumn("key", F.sha2("text", 256))
    pieces = stitched_pieces(long.select("key", "text"), chunk, overlap)
    ids = pieces.mapInArrow(_encode(ranks, ["key", "no"], decode=False), "key string, no long, ids array<int>")
    ids = ids.groupBy("key").agg(F.flatten(F.array_sort(F.collect_list(F.struct("no", "ids")))["ids"]).alias("ids"))
    return short.unionByName(decode_ids(long.select("row", "key").join(ids, "key").select("row", "ids"), ranks))


def multilingual_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document by the multilingual ranks, with digests of its ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, root, "documents"), ranks)
    return encoded.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
