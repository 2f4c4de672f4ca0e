"""How far the sources of a corpus differ in the terms they use.

Text is factored into chunks between white space.  They are counted for every
document, each different chunk is taken apart into terms once, and the terms are
joined to the counts of their chunk.  Terms that are frequent enough then give each
source a smoothed share per term, by which sources are compared with each other and
with their whole language.  All shares are whole numbers, a thousand million being
everything, so results don't depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlepath.llm.tables import broadcast_if_small
from candlepath.llm.words import slices, tidy
from candlepath.session import materialize, read_table

#: Terms are runs of ASCII letters and of all characters beyond ASCII.
TERM = regex.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
#: Documents of a language that a term must occur in.
MIN_DOCS = 10
#: A group's terms in the report.
TOP_TERMS = 10
#: Bytes of text whose chunks are counted together.
TEXT_BYTES = 24 << 20
#: Shares (terms times sources) that one task compares at a time.
BLOCK = 1 << 21

COUNTED = "chunk string, lang string, sources array<string>, counts array<long>, n_docs long, docs array<long>"


def _lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), values)


def _count_chunks(min_docs: int):
    """Count every chunk in every document, and sum up by language what a slice of the documents holds.

    A row tells the chunk's occurrences by source, in how many documents it is, and in
    which, unless these alone are enough.
    """

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            words = pc.ascii_split_whitespace(batch.column("text"))
            doc = pc.list_parent_indices(words).to_numpy()
            coded = pc.list_flatten(words).dictionary_encode()
            code, chunks = coded.indices.to_numpy(), coded.dictionary
            given = pc.not_equal(chunks, "").to_numpy(zero_copy_only=False)[code]  # white space at an end leaves an empty string
            doc, code = doc[given].astype(np.int64), code[given].astype(np.int64)
            if not len(doc):
                continue
            lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            n, k, s = batch.num_rows, len(chunks), len(source.dictionary)
            place = lang.indices.to_numpy().astype(np.int64)[doc] * k + code
            # One key for each chunk of a document, sorted by language, chunk, source and document.
            keys, times = np.unique((place * s + source.indices.to_numpy()[doc]) * n + doc, return_counts=True)
            by_source = keys // n
            first = np.flatnonzero(np.append(True, np.diff(by_source) > 0))
            totals, cells = np.add.reduceat(times, first), by_source[first]
            begin = np.flatnonzero(np.append(True, np.diff(cells // s) > 0))
            row = cells[begin] // s
            n_docs = np.diff(np.append(first[begin], len(keys)))
            few = n_docs < min_docs
            ids = batch.column("doc").to_numpy()[keys % n][np.repeat(few, n_docs)]
            columns = [
                chunks.take(pa.array(row % k)),
                lang.dictionary.take(pa.array(row // k)),
                _lists(source.dictionary.take(pa.array(cells % s)), np.diff(np.append(begin, len(cells)))),
                _lists(pa.array(totals), np.diff(np.append(begin, len(cells)))),
                pa.array(n_docs),
                _lists(pa.array(ids), np.where(few, n_docs, 0)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["chunk", "lang", "sources", "counts", "n_docs", "docs"])

    return run


def _terms_of_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put a row for each term in place of a row for a chunk; rows are sorted by chunk, so each is taken apart once."""
    for batch in batches:
        coded = batch.column("chunk").dictionary_encode()
        terms = [TERM.findall(chunk.translate(CAPITALS)) for chunk in coded.dictionary.to_pylist()]
        number = np.array([len(t) for t in terms], np.int64)
        start = np.cumsum(number) - number
        code = coded.indices.to_numpy()
        times = number[code]
        ends = np.cumsum(times)
        which = np.repeat(start[code] - ends + times, times) + np.arange(times.sum())
        rows = batch.select(["lang", "sources", "counts", "n_docs", "chunk_docs", "docs"]).take(pa.array(np.repeat(np.arange(len(code)), times)))
        flat = pa.array([t for found in terms for t in found], pa.string())
        yield pa.RecordBatch.from_arrays([flat.take(pa.array(which)), *rows.columns], names=["term", *rows.schema.names])


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Occurrences ``n`` of each term in each ``lang`` and ``source``, for terms in at least ``min_docs`` documents of the language.

    ``docs`` has columns ``lang``, ``source`` and ``text``, none of them NULL, and
    should be read from files, since its rows are numbered.  Every row is a document.
    """
    numbered = docs.select("lang", "source", "text", F.monotonically_increasing_id().alias("doc"))
    counted = numbered.mapInArrow(_count_chunks(min_docs), COUNTED).repartition("chunk")
    counted = counted.withColumn("chunk_docs", F.sum("n_docs").over(Window.partitionBy("chunk", "lang")))
    counted = counted.withColumn("docs", F.when(F.col("chunk_docs") < min_docs, F.col("docs")))
    schema = "term string, lang string, sources array<string>, counts array<long>, n_docs long, chunk_docs long, docs array<long>"
    terms = materialize(counted.mapInArrow(_terms_of_chunks, schema), docs.sparkSession, "chunk_terms")

    # Chunks of one term may share documents.  Only where that can matter, the documents are told apart.
    most = terms.groupBy("lang", "term").agg(F.max("chunk_docs").alias("least"), F.sum("n_docs").alias("most")).where(F.col("most") >= min_docs)
    most = materialize(most, docs.sparkSession, "frequent_terms")
    unsure = broadcast_if_small(most.where(F.col("least") < min_docs).select("lang", "term"))
    apart = terms.join(unsure, ["lang", "term"]).select("lang", "term", F.explode("docs").alias("doc")).distinct()
    enough = apart.groupBy("lang", "term").count().where(F.col("count") >= min_docs).select("lang", "term")
    kept = most.where(F.col("least") >= min_docs).select("lang", "term").unionByName(enough)
    kept = broadcast_if_small(materialize(kept, docs.sparkSession, "kept_terms"))
    by_source = terms.join(kept, ["lang", "term"], "left_semi").select("lang", "term", F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("n"))))
    return by_source.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, in thousand millionths and at least 1; exact at any count."""
    return F.lit(1).cast("long") + F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 2), total + 2 * terms)


def _distance(p, q):
    return (p - q) * (p - q) // (p + q)


def _compare_sources(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Sum of the distances between all sources of a language over one block of terms."""
    groups = groups.sort_by("source")
    names = groups.column("source").combine_chunks()
    coded = terms.column("term").combine_chunks().dictionary_encode()
    shares = np.repeat(groups.column("rest").to_numpy()[:, None], len(coded.dictionary), 1)
    shares[pc.index_in(terms.column("source"), names).to_numpy(), coded.indices.to_numpy()] = terms.column("p").to_numpy()
    found = np.zeros((len(names), len(names)), np.int64)
    for i in range(len(names) - 1):
        found[i, i + 1 :] = found[i + 1 :, i] = _distance(shares[i], shares[i + 1 :]).sum(1)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.repeat(key[0], len(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": found[a, b]})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by the shares of their terms.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` holds a row for
    every other source of the language, with the distance summed over all kept terms.
    Part ``term`` holds the ``top`` terms that the source uses more than its language.
    Rank 1 has the greatest value; equal values are ordered by item.  NULL counts as an
    empty string in every column.  Repeated rows count as documents of their own.
    Sources without terms are compared as well; a language whose terms are all rare
    has distances of 0.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = materialize(term_counts(docs, min_docs), spark, "term_counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    blocks = F.ceil(F.col("terms") * F.count("*").over(Window.partitionBy("lang")) / BLOCK)
    groups = materialize(groups.withColumn("blocks", F.greatest(blocks, F.lit(1)).cast("long")), spark, "source_groups")

    rated = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    blocked = rated.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), "blocks").alias("block"))
    rest = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0).alias("rest")
    everywhere = groups.select("lang", "source", rest, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    pairs = blocked.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(_compare_sources, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    q = share(F.sum("n").over(Window.partitionBy("lang", "term")), F.col("lang_total"), F.col("terms"))
    above = rated.withColumn("q", q).where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return pairs.select(*columns("pair")).unionByName(above.select(*columns("term")).where(F.col("rank") <= top))


def divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of the documents table differ, and the terms that stand out in each."""
    return source_divergence(read_table(spark, root, "documents"))
