"""Near-duplicate vectors, found by binary codes with error bounds.

A vector is rotated at random and kept as the signs of its coordinates, with one
correction factor (Gao and Long, "RaBitQ", 2024).  From a code, the cosine with any
other vector is estimated without bias, within bounds that follow from the factor.
Only pairs whose bounds reach the threshold are computed exactly.

Vectors meet in buckets of several tables.  A bucket holds the vectors of one label
whose signs agree on a few random directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.llm.components import connected_components
from candlepath.session import materialize, read_table

#: Vectors that one task compares with as many others at a time.
BLOCK = 1024
#: Vectors of a label that share a bucket, if they lie evenly.
BUCKET = 256
#: Probability that a pair just at the threshold meets in no table.
MISSED = 1e-7
#: Width of the confidence bounds in standard deviations; beyond it lie fewer than one in 1e13 pairs.
DEVIATIONS = 8.0


@cache
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, in double precision."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors, and the cosine of each vector with its signs."""
    rotated = units @ rotation(units.shape[1])
    return rotated >= 0, np.abs(rotated).sum(1) / math.sqrt(units.shape[1])


def estimate(signs: np.ndarray, factors: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Unbiased estimates of the cosines of coded vectors (rows) with others (columns)."""
    rotated = (units @ rotation(units.shape[1])).astype(np.float32)
    plain = np.where(signs, np.float32(1), np.float32(-1)) @ rotated.T
    return plain / (factors[:, None] * math.sqrt(units.shape[1]))


def lower_bounds(factors: np.ndarray, size: int, threshold: float) -> np.ndarray:
    """The least estimate of a pair whose cosine reaches the threshold, for each code."""
    spread = np.sqrt(np.maximum(0, 1 - factors**2)) / factors * math.sqrt(1 - threshold**2)
    return threshold - spread * min(1.0, DEVIATIONS / math.sqrt(max(1, size - 1))) - 1e-4


def _code(bits: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column("vector")])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                units = unit(part.column("vector").flatten().to_numpy().reshape(-1, size).astype(np.float64))
                signs, factors = encode(units)
                directions = np.random.default_rng(3).normal(size=(size, bits * tables))
                agree = (units @ directions >= 0).reshape(len(units), tables, bits)
                keys = (agree * (1 << np.arange(bits))).sum(2)
                packed = [x.tobytes() for x in np.packbits(signs, axis=1)]
                arrays = [part.column(c) for c in ("label", "first", "copies", "vector")]
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array(packed, pa.binary()), pa.array(factors), pa.array(list(keys), pa.list_(pa.int64()))],
                    names=["label", "first", "copies", "vector", "code", "factor", "keys"],
                )

    return run


def _compare(threshold: float):
    """Links between two blocks of a bucket: their number for each vector, and one edge towards the smallest linked id."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        size = table["size"][0].as_py()
        ids, copies, side, number = (table[c].to_numpy() for c in ("first", "copies", "side", "number"))
        units = unit(np.concatenate([x.values.to_numpy() for x in table["vector"]]).reshape(-1, size).astype(np.float64))
        signs = np.unpackbits(np.frombuffer(b"".join(x.as_py() for x in table["code"]), np.uint8).reshape(len(ids), -1), axis=1, count=size).astype(bool)
        keys = np.stack([x.values.to_numpy() for x in table["keys"]])
        left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if side.any() else (np.arange(len(ids)),) * 2
        factors = table["factor"].to_numpy()[left]
        near = estimate(signs[left], factors, units[right]) >= lower_bounds(factors, size, threshold)[:, None]
        a, b = np.nonzero(near)
        a, b = left[a], right[b]
        if not side.any():
            a, b = a[a < b], b[a < b]
        keep = []
        for start in range(0, len(a), 1 << 16):
            x, y = a[start : start + (1 << 16)], b[start : start + (1 << 16)]
            exact = (units[x] * units[y]).sum(1) >= threshold
            met = (keys[x, : number[0]] == keys[y, : number[0]]).any(1)  # an earlier table has counted them
            keep.append(exact & ~met)
        keep = np.concatenate([np.zeros(0, bool), *keep])
        a, b = a[keep], b[keep]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        low = ids.copy()
        np.minimum.at(low, a, ids[b])
        np.minimum.at(low, b, ids[a])
        # a smallest neighbour alone may leave linked parts apart, so each link also ties the two smallest ids
        ties = np.unique(np.stack([low[a], low[b]]), axis=1) if len(a) else np.zeros((2, 0), np.int64)
        linked = np.flatnonzero(links)
        return pa.table({"a": np.concatenate([ids[linked], ties[0]]), "b": np.concatenate([low[linked], ties[1]]), "links": np.concatenate([links[linked], np.zeros(ties.shape[1])]).astype(np.int64)})

    return run


def link_vectors(vectors: DataFrame, spark: SparkSession, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal labels whose cosine reaches ``threshold``, and group them.

    Returns ``id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether that is its own).
    Vectors that are NULL, zero or hold NULL or non-finite components, and those
    without a label, are linked with nothing; neither are vectors of different
    length.  Equal vectors are compared once and count as often as they occur.
    Finding all links of m distinct vectors that are near each other takes m * m
    comparisons, which are dealt out in blocks.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    good = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    distinct = materialize(good.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), spark, "distinct-vectors")

    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = max(4, math.ceil(math.log2(most / BUCKET)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(MISSED) / math.log(1 - agree))
    kind = distinct.schema
    coded = distinct.mapInArrow(_code(bits, tables), f"label {kind['label'].dataType.simpleString()}, first long, copies long, vector {kind['vector'].dataType.simpleString()}, code binary, factor double, keys array<long>")
    coded = materialize(coded.withColumn("size", F.size("vector")), spark, "coded-vectors")

    bucket = ["label", "size", "number", "key"]
    placed = coded.select("*", F.posexplode("keys").alias("number", "key"))
    blocks = placed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n")
    placed = placed.join(blocks, bucket).withColumn("own", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).withColumn("side", (F.col("own") > F.col("other")).cast("int"))
    found = materialize(paired.drop("own", "other", "blocks").groupBy(*bucket, "low", "high").applyInArrow(_compare(threshold), "a long, b long, links long"), spark, "vector-links")

    groups = connected_components(found.select("a", "b"), spark)
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    known = distinct.join(links, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
    known = known.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    linked = good.join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return link_vectors(read_table(spark, root, "embeddings"), spark).withColumnRenamed("id", "vec_id")
