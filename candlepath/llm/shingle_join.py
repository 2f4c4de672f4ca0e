"""Groups of documents whose word shingles overlap, by a blocked sparse matrix product.

Documents are rows and shingles are columns of a sparse incidence matrix; its
product with its own transpose holds the overlap of every pair.  Almost all pairs
are ruled out before any product:

1. Equal shingle sets are one row of the matrix.
2. Linked sets differ in at most ``s`` shingles, a bound that follows from their
   sizes.  The columns are dealt into more than ``s`` blocks, so linked sets agree
   entirely in one block at least.  Only rows that agree in a block are candidates.
3. Large groups of candidates are divided by their rarest columns: linked sets
   share one of them, and sets that only have common passages in common don't.
4. Each connected group of candidates is multiplied in row blocks, and pairs whose
   overlap stays below the bound from their sizes are discarded.

The blocks of step 2 are compared by hash.  Every slice of the input sends one row
per hash at most, so a group of copies of any size never meets in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlepath.llm.components import connected_components
from candlepath.llm.tables import broadcast_if_small, keyed_rows
from candlepath.llm.words import SpanHasher, find_words, mix, slices, tidy
from candlepath.session import materialize, read_table

#: Rows of the matrix that one task multiplies at a time.
ROW_BLOCK = 512
#: How often the sets of a large group are dealt into row blocks, each time with other neighbours.
DEALS = 3
#: Columns of a dense piece of the matrix.
COLUMN_BLOCK = 8192
#: Block hashes that a task gathers before it sends them on.
FLUSH = 1_000_000
#: Shingles in so many documents of one slice of the input are common; a bit map of this many bits holds them.
COMMON_IN_SLICE, COMMON_BITS = 3, 26
#: Bytes kept of a block hash; equal ones by chance only cost a needless comparison.
KEY_BYTES = 5


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text and their bounds by text.

    A shingle is ``size`` consecutive words, A-Z read as a-z; a text with fewer words, but not none, is one shingle.
    """
    words = find_words(texts, fold_case=True)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    starts = np.concatenate([words.starts_of(size), words.bounds[short]])
    ends = np.concatenate([starts[: len(starts) - len(short)] + size, words.bounds[short + 1]])
    order = np.argsort(starts, kind="stable") if len(short) else slice(None)
    hashes = SpanHasher(words.hashes)(starts, ends)[order]
    bounds = np.searchsorted(starts[order], words.bounds)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _set_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ np.diff(bounds).astype(np.uint64)).view(np.int64)


@cache
def _size_classes(percent: int, upto: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Upper set size of each class; blocks and spare matches for pairs whose smaller set is in it.

    Linked sets lie in the same class or in neighbouring ones.
    """
    tops, blocks, spare = [1], [], []
    while tops[-1] < upto:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    for top in tops:
        differ = (100 - percent) * top // percent
        mean = top / (differ + 1)
        spare.append(1 + math.ceil(2 * math.exp(-0.75 * mean) * differ) if differ else 0)
        blocks.append(differ + 1 + spare[-1])
    return np.array(tops), np.array(blocks), np.array(spare)


def _is_common(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - COMMON_BITS)
    return (common[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def _block_hashes(hashes: np.ndarray, bounds: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the column blocks of each set, and the set that each belongs to.

    Of ``s + 1 + spare`` blocks, ``spare + 1`` agree at least.  A set with at
    most ``spare`` weak blocks (empty, or of common shingles only) can leave
    those out and still meets every set linked to it; the others send all blocks.
    So documents that merely share a common passage don't become candidates.
    """
    sizes = np.diff(bounds)
    if not len(hashes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    tops, blocks, spare = _size_classes(percent, 1 << int(sizes.max()).bit_length())
    own = np.searchsorted(tops, sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rare = ~_is_common(hashes, common)
    spread = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    keys, sets = [], []
    for back in (0, 1):
        used = own - back
        width = np.where((sizes > 0) & (used >= 0), blocks[np.maximum(used, 0)], 0)
        base = np.concatenate([[0], np.cumsum(width)])
        taken = width[owner] > 0
        who = owner[taken]
        block = base[who] + ((spread[taken] >> np.uint64(32)) * width[who].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        sums = np.zeros(len(order) + 1, np.uint64)
        np.cumsum(spread[taken][order], out=sums[1:])
        edges = np.searchsorted(block[order], np.arange(base[-1] + 1))
        which = np.repeat(np.arange(len(sizes)), width)
        index = np.arange(base[-1]) - base[which]
        weak = (np.bincount(block[rare[taken]], minlength=base[-1]) == 0) & (width[which] > 1)
        many = np.bincount(which[weak], minlength=len(sizes)) > spare[np.maximum(used, 0)]
        send = ~weak | many[which]
        place = mix((used[which] * (1 << 32) + index).astype(np.uint64))
        keys.append(mix((sums[edges[1:]] - sums[edges[:-1]]) ^ place)[send])
        sets.append(which[send])
    return np.concatenate(keys), np.concatenate(sets)


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One (key, smallest node) for each key, and edges from the other nodes of the key to that one."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    low = nodes[first][np.cumsum(first) - 1]
    differ = nodes != low
    links = np.unique(np.stack([nodes[differ], low[differ]]), axis=1) if differ.any() else np.zeros((2, 0), np.int64)
    return keys[first], nodes[first], links[0], links[1]


BLOCKS = "bucket int, keys binary, nodes binary, a binary, b binary"


def _deal_blocks(size: int, percent: int, buckets: int, common: Broadcast):
    """Send the block hashes of a part of the input to buckets, one row for each bucket."""

    def flush(keys: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
        key, node, a, b = _stars(np.concatenate(keys), np.concatenate(nodes))
        low = np.uint64((1 << 8 * KEY_BYTES) - 1)
        bucket = ((key >> np.uint64(8 * KEY_BYTES)) * np.uint64(buckets) >> np.uint64(64 - 8 * KEY_BYTES)).astype(np.int64)
        cut = np.searchsorted(bucket, np.arange(buckets + 1))  # keys are sorted, and so are buckets
        to = np.linspace(0, len(a), buckets + 1).astype(int)
        short = (key & low).view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        each = range(buckets)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(buckets, dtype=np.int32)),
                pa.array([short[cut[i] : cut[i + 1]].tobytes() for i in each], pa.binary()),
                pa.array([node[cut[i] : cut[i + 1]].tobytes() for i in each], pa.binary()),
                pa.array([a[to[i] : to[i + 1]].tobytes() for i in each], pa.binary()),
                pa.array([b[to[i] : to[i + 1]].tobytes() for i in each], pa.binary()),
            ],
            names=["bucket", "keys", "nodes", "a", "b"],
        )

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, held = [], [], 0
        for batch in slices(batches, "text"):
            hashes, bounds = shingles(batch.column("text"), size)
            key, which = _block_hashes(hashes, bounds, percent, common.value)
            keys.append(key)
            nodes.append(_set_hashes(hashes, bounds)[which])
            held += len(key)
            if held >= FLUSH:
                yield flush(keys, nodes)
                keys, nodes, held = [], [], 0
        if held:
            yield flush(keys, nodes)

    return run


def _meet(table: pa.Table) -> pa.Table:
    """Candidate edges of one bucket."""
    join = lambda name: b"".join(x.as_py() for x in table.column(name))
    short = np.frombuffer(join("keys"), np.uint8).reshape(-1, KEY_BYTES)
    keys = np.zeros((len(short), 8), np.uint8)
    keys[:, :KEY_BYTES] = short
    _, _, a, b = _stars(keys.view(np.uint64).ravel(), np.frombuffer(join("nodes"), np.int64))
    return pa.table({"a": np.concatenate([a, np.frombuffer(join("a"), np.int64)]), "b": np.concatenate([b, np.frombuffer(join("b"), np.int64)])})


def _sets(size: int):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds = shingles(batch.column("text"), size)
            nodes = np.where(np.diff(bounds) > 0, _set_hashes(hashes, bounds), 0)
            met = np.sort(hashes)
            met = met[COMMON_IN_SLICE - 1 :][met[COMMON_IN_SLICE - 1 :] == met[: 1 - COMMON_IN_SLICE]]
            common = [np.unique(met >> np.uint64(64 - COMMON_BITS)).astype(np.int32), *[None] * (batch.num_rows - 1)]
            arrays = [batch.column("row"), batch.column("k1"), batch.column("k2"), pa.array(np.diff(bounds)), pa.array(nodes), pa.array(common, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "k1", "k2", "n_shingles", "node", "common"])

    return run


def _common_shingles(sets: DataFrame) -> np.ndarray:
    """The bit map of common shingles; its size doesn't depend on the corpus."""
    bits = sets.select(F.explode("common").alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, bit & 63))").alias("bits")).toArrow()
    common = np.zeros(1 << COMMON_BITS - 6, np.uint64)
    common[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return common


def _incidence(size: int):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds = shingles(batch.column("text"), size)
            grams = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), grams], names=["node", "grams"])

    return run


def overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Shared shingles of every set of one list with every set of the other: a sparse product by dense column blocks."""
    columns, place = np.unique(np.concatenate([*sets, *others]), return_inverse=True)
    row = np.repeat(np.arange(len(sets) + len(others)), [len(x) for x in [*sets, *others]])
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    total = np.zeros((len(sets), len(others)), np.float32)
    for start in range(0, len(columns), COLUMN_BLOCK):
        a, b = np.searchsorted(place, (start, start + COLUMN_BLOCK))
        piece = np.zeros((len(sets) + len(others), min(COLUMN_BLOCK, len(columns) - start)), np.float32)
        piece[row[a:b], place[a:b] - start] = 1
        total += piece[: len(sets)] @ piece[len(sets) :].T
    return total.astype(np.int64)


def _multiply(percent: int):
    """Links between the rows of a block, reduced to edges that connect the same rows."""

    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("grams")]
        pivot = table.column("pivot").to_numpy(zero_copy_only=False)
        left = np.flatnonzero(pivot) if pivot.any() else np.arange(len(sets))
        shared = overlaps([sets[i] for i in left], sets)
        sizes = np.array([len(x) for x in sets])
        linked = 100 * shared >= percent * (sizes[left][:, None] + sizes - shared)
        low = np.arange(len(sets))
        while True:  # every row takes the smallest label among the rows it is linked with
            at = np.where(linked, low, len(sets)).min(1)
            new = low.copy()
            new[left] = np.minimum(new[left], at)
            new = np.minimum(new, np.where(linked, new[left][:, None], len(sets)).min(0))
            new = new[new]
            if (new == low).all():
                break
            low = new
        return pa.table({"a": nodes, "b": nodes[low]}).filter(pa.array(low != np.arange(len(sets))))

    return run


EDGES = "a long, b long"


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(x.as_py()) // 8 for x in batch.column("grams")], np.int64)
        grams = np.frombuffer(b"".join(x.as_py() for x in batch.column("grams")), np.int64)
        arrays = [np.repeat(batch.column(c).to_numpy(), sizes) for c in ("component", "node")]
        yield pa.RecordBatch.from_arrays([*map(pa.array, arrays), pa.array(np.repeat(sizes, sizes)), pa.array(grams)], names=["component", "node", "size", "gram"])


def _divide(large: DataFrame, spark: SparkSession, percent: int) -> DataFrame:
    """Divide groups so that linked sets stay together: ``node, component, members`` of sets that may have a link.

    With the columns of every set in one order, rarest first, linked sets share one
    of their first ``size - ceil(size * percent / 100) + 1`` columns.
    """
    columns = large.select("component", "node", "grams").mapInArrow(_columns, "component long, node long, size long, gram long")
    met = columns.groupBy("component", "gram").agg(F.count("*").alias("n")).where("n > 1")
    shared = columns.join(met, ["component", "gram"])
    of_set = Window.partitionBy("node")
    # Columns that no other set has come first in the order, and link nothing.
    place = F.col("size") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("n", "gram"))
    first = shared.withColumn("place", place).where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
    first = materialize(first.select("component", "gram", "node"), spark, "rare-columns")
    low = first.groupBy("component", "gram").agg(F.min("node").alias("b"))
    groups = connected_components(first.join(low, ["component", "gram"]).select(F.col("node").alias("a"), "b"), spark)
    return groups.join(groups.groupBy("component").agg(F.count("*").alias("members")), "component")


def _links(sets: DataFrame, groups: DataFrame, spark: SparkSession, percent: int) -> DataFrame:
    """Edges that connect linked sets.  ``sets``: node, grams; ``groups``: node, component, members.

    Groups of up to ROW_BLOCK sets are multiplied at once.  Larger ones are divided
    if possible, and cut into blocks several times over.  All blocks hold the group's
    first set as well, which connects nearly all near copies.  Whatever is then not
    connected with the largest part of its group is multiplied with the whole group.
    """
    rows = materialize(sets.join(groups, "node"), spark, "candidate-sets")
    large = rows.where(F.col("members") > ROW_BLOCK)
    if not large.isEmpty():
        divided = materialize(large.select("node", "grams").join(_divide(large, spark, percent), "node"), spark, "divided-sets")
        rows = rows.where(F.col("members") <= ROW_BLOCK).unionByName(divided)
    blocks = F.ceil(F.col("members") / ROW_BLOCK).cast("int")
    deals = F.explode(F.sequence(F.lit(0), F.when(blocks > 1, DEALS - 1).otherwise(0))).alias("deal")
    dealt = rows.select("*", deals).select("component", (F.col("deal") * blocks + F.pmod(F.xxhash64("node", "deal"), blocks)).cast("int").alias("block"), "node", "grams", F.lit(False).alias("pivot"))
    first = rows.where((F.col("node") == F.col("component")) & (blocks > 1))
    first = first.select("component", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "node", "grams", F.lit(False).alias("pivot"))
    within = dealt.union(first).groupBy("component", "block").applyInArrow(_multiply(percent), EDGES)
    within = materialize(within, spark, "block-links")

    large = rows.where(blocks > 1).select("node", "component", "members")
    if large.isEmpty():
        return within
    parts = connected_components(within.join(large.select(F.col("node").alias("a")), "a"), spark).withColumnRenamed("component", "part")
    parted = materialize(large.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node")), spark, "parts")
    main = parted.groupBy("component", "part").agg(F.count("*").alias("n")).groupBy("component").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    apart = parted.join(main, "component").where("part <> main").select("component", "node")
    apart = materialize(apart.join(rows.select("node", "grams", "members"), "node"), spark, "apart")
    if apart.isEmpty():
        return within
    counts = apart.groupBy("component").agg(F.ceil(F.count("*") / ROW_BLOCK).cast("int").alias("strips"))
    strip = F.pmod(F.xxhash64("node", F.lit(1)), F.col("strips")).cast("int").alias("strip")
    whole = rows.join(counts, "component").select("component", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias("strip"), "node", "grams", F.lit(False).alias("pivot"))
    apart = apart.join(counts, "component").select("component", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), strip, "node", "grams", F.lit(True).alias("pivot"))
    across = whole.union(apart).groupBy("component", "block", "strip").applyInArrow(_multiply(percent), EDGES)
    return within.union(across)


def link_documents(docs: DataFrame, spark: SparkSession, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or in a chain.

    Returns ``row`` (a struct of the other columns of ``docs``), ``k1, k2`` (see
    ``keyed_rows``), ``n_shingles`` and ``component_id``, the smallest id of the
    group.  Texts that are NULL or hold no words are linked with nothing.  Repeated
    rows are linked with each other; a NULL id is never the smallest unless all are.
    """
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = keyed_rows(docs, id_col, text_col)
    row = rows.schema["row"].dataType.simpleString()
    sets = materialize(rows.mapInArrow(_sets(size), f"row {row}, k1 long, k2 long, n_shingles long, node long, common array<int>"), spark, "shingle-sets")
    common = spark.sparkContext.broadcast(_common_shingles(sets))
    candidates = rows.select("text").mapInArrow(_deal_blocks(size, percent, buckets, common), BLOCKS).groupBy("bucket").applyInArrow(_meet, EDGES)
    groups = connected_components(candidates, spark)
    members = groups.groupBy("component").agg(F.count("*").alias("members"))
    first = sets.groupBy("node").agg(F.min(F.struct("k1", "k2")).alias("first"))
    wanted = materialize(groups.join(members, "component").join(first, "node").select("first.*", "node", "component", "members"), spark, "candidates")
    text = rows.join(broadcast_if_small(wanted.select("k1", "k2", "node")), ["k1", "k2"]).select("node", "text").mapInArrow(_incidence(size), "node long, grams binary")
    links = _links(text.dropDuplicates(["node"]), wanted.select("node", "component", "members"), spark, percent)
    linked = connected_components(links, spark)

    ident = F.col(f"row.`{id_col}`")
    named = sets.where("n_shingles > 0").groupBy("node").agg(F.min(ident).alias("low")).join(linked, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(lowest, "component").select("node", "component_id")
    return (
        sets.join(named, (sets.node == named.node) & (sets.n_shingles > 0), "left")
        .select("row", "k1", "k2", "n_shingles", F.coalesce("component_id", ident).alias("component_id"))
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group every document with those sharing nine tenths of their three-word shingles."""
    linked = link_documents(read_table(spark, root, "documents"), spark, size=3, percent=90)
    return linked.select("row.doc_id", "n_shingles", "component_id")


def keep_one_copy(docs: DataFrame, spark: SparkSession, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Returns ``row`` (a struct of the other columns) and ``text``.  Of repeated rows
    one stays; texts without words all stay, but for repeated rows.
    """
    linked = link_documents(docs, spark, id_col, text_col, size, percent)
    chosen = linked.where(F.col(f"row.`{id_col}`").eqNullSafe(F.col("component_id"))).groupBy("k1", "k2").agg(F.count("*").alias("n"))
    kept = keyed_rows(docs, id_col, text_col).join(broadcast_if_small(materialize(chosen, spark, "kept-copies")), ["k1", "k2"])
    repeated = kept.where("n > 1").dropDuplicates(["k1", "k2"])
    return kept.where("n = 1").union(repeated).select("row", "text")
