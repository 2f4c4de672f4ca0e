"""Token ids in compressed files that answer queries without being unpacked.

A shard of the token sequence is stored as a wavelet matrix: one bit plane for each
bit of an id, from the highest to the lowest, in which every plane is ordered by the
bits above it.  With counts of set bits before each block, the planes give the token
at a position, the number of occurrences of an id before a position, and the
position of an occurrence, each with a few look-ups.  Shards are rows of Parquet
files, so Spark commits them as a whole and any reader of its tables can open them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlepath.llm.bpe import Encoder
from candlepath.llm.tokenized import tokenizer_file
from candlepath.llm.words import tidy
from candlepath.session import read_table, run_dir

#: Tokens of a shard at most, unless a single text has more.
SHARD_TOKENS = 4_000_000
#: Bits for each stored count.
RANK_BITS = 512

SHARD = "first_id long, last_id long, part int, number int, n_tokens long, width int, planes array<binary>, ranks array<binary>, zeros array<int>, doc_ids array<long>, doc_tokens array<int>"


class WaveletMatrix:
    """Token ids as bit planes with counts."""

    def __init__(self, size: int, planes: list[bytes], ranks: list[bytes], zeros: list[int]):
        self.size = size
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]
        self.zeros = zeros

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        """Planes of ``width`` bits; all ids must be below ``2**width``."""
        planes, ranks, zeros = [], [], []
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        for level in reversed(range(width)):
            bits = (ids & ids.dtype.type(1 << level)) != 0
            plane = np.packbits(bits, bitorder="little")
            planes.append(plane.tobytes())
            blocks = np.append(plane, np.zeros(-len(plane) % (RANK_BITS // 8), np.uint8)).reshape(-1, RANK_BITS // 8)
            ones = np.bitwise_count(blocks.view(np.uint64)).sum(1, dtype=np.uint32)
            ranks.append(np.append(np.uint32(0), np.cumsum(ones, dtype=np.uint32)).tobytes())
            # Positions, since selecting by the bits themselves takes longer.
            low, above = np.flatnonzero(~bits), np.empty_like(ids)
            zeros.append(len(low))
            np.take(ids, low, out=above[: len(low)], mode="clip")
            np.take(ids, np.flatnonzero(bits), out=above[len(low) :], mode="clip")
            ids = above
        return cls(len(ids), planes, ranks, zeros)

    def _ones(self, level: int, end: int) -> int:
        """Set bits of a plane before a position."""
        block = end // RANK_BITS
        start = block * (RANK_BITS // 8)
        tail = self.planes[level][start : end // 8]
        rest = self.planes[level][end // 8] & ((1 << end % 8) - 1) if end % 8 else 0
        return int(self.ranks[level][block]) + int(np.bitwise_count(tail).sum()) + int(rest).bit_count()

    def token(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][position // 8]) >> position % 8 & 1
            ones = self._ones(level, position)
            position = zeros + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            start, end = (zeros + a, zeros + b) if token >> len(self.zeros) - 1 - level & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before a position, or in all."""
        if token >> len(self.zeros):
            return 0
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, number: int) -> int:
        """Position of the occurrence with this number, from 0; -1 if there are fewer."""
        if not 0 <= number < self.count(token):
            return -1
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.count(token, middle) <= number else (low, middle)
        return low

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        values = np.zeros(self.size, kind)
        for level in reversed(range(len(self.zeros))):
            bits = np.unpackbits(self.planes[level], count=self.size, bitorder="little").astype(bool)
            above = np.empty(self.size, kind)
            above[np.flatnonzero(~bits)] = values[: self.zeros[level]]
            above[np.flatnonzero(bits)] = values[self.zeros[level] :] | kind(1 << len(self.zeros) - 1 - level)
            values = above
        return values


def _shards(tokenizer: str, end_id: int):
    def shard(part: int, number: int, docs: list[int], ids: list[np.ndarray], width: int) -> pa.RecordBatch:
        tokens = np.concatenate(ids)
        matrix = WaveletMatrix.build(tokens, width)
        row = {
            "first_id": docs[0], "last_id": docs[-1], "part": part, "number": number, "n_tokens": len(tokens), "width": width,
            "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks], "zeros": matrix.zeros,
            "doc_ids": docs, "doc_tokens": [len(x) for x in ids],
        }
        return pa.RecordBatch.from_pylist([row], SCHEMA)

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        width = int(max(*encoder.names, end_id)).bit_length()
        docs, ids, held, number, part = [], [], 0, 0, 0
        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            flat, bounds = encoder.encode(batch.column("text"))
            for name, a, b in zip(batch.column("id").to_pylist(), bounds, bounds[1:]):
                found = flat[a:b]
                if held and held + len(found) >= SHARD_TOKENS:
                    yield shard(part, number, docs, ids, width)
                    docs, ids, held, number = [], [], 0, number + 1
                docs.append(name)
                ids.append(np.append(found, np.int32(end_id)))
                held += len(found) + 1
        if docs:
            yield shard(part, number, docs, ids, width)

    return run


SCHEMA = pa.schema(
    [("first_id", pa.int64()), ("last_id", pa.int64()), ("part", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64()), ("width", pa.int32())]
    + [("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())), ("zeros", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int32()))]
)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of an integer id column.

    NULL texts count as empty.  Rows with a NULL id come first; repeated ids stay
    next to each other.  An existing ``path`` is an error.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange(F.col("id")).sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    rows.mapInArrow(_shards(tokenizer, end_id), SHARD).write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in ("n_tokens", "planes", "ranks", "zeros")}
            tokens = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"], row["zeros"]).tokens().astype("<u4")
            counts = batch.column("doc_tokens")[i].values.to_numpy().astype(np.int64)
            ends = np.cumsum(counts)
            checks = [zlib.crc32(tokens[a:b]) for a, b in zip(ends - counts, ends)]
            start = batch.column("before")[i].as_py() + ends - counts
            yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[i].values, pa.array(start), pa.array(counts), pa.array(checks, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Place, token count and checksum of every document, from the ids in the files.

    ``start`` counts the ids of all documents before; only one row per shard is ordered for it.
    """
    shards = spark.read.parquet(path)
    order = Window.orderBy("part", "number")
    before = shards.select("part", "number", "n_tokens").withColumn("before", F.sum("n_tokens").over(order) - F.col("n_tokens")).select("part", "number", "before")
    placed = shards.select("part", "number", "n_tokens", "planes", "ranks", "zeros", "doc_ids", "doc_tokens").join(F.broadcast(before), ["part", "number"])
    return placed.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' ids to files and list every document as read back from them."""
    path = run_dir(spark, "token-files")
    write_tokens(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_documents(spark, path)
