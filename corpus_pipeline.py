"""Prepare the documents table for training a language model, stage by stage.

Documents of poor quality go, one of each group of near copies stays, repeated
passages are cut, documents with benchmark text go, and the rest is encoded.  Every
stage is written as Parquet and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.llm.bpe import encode_documents
from candlepath.llm.decontamination import find_benchmark_text
from candlepath.llm.quality import GOOD, fit_quality, score_quality
from candlepath.llm.shingle_join import keep_one_copy
from candlepath.llm.substring_dedup import remove_repeats
from candlepath.llm.tokenized import tokenizer_file
from candlepath.session import read_table, run_dir


def _as_documents(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from an operator's result, which holds them in ``row`` and ``text``."""
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.select(*[columns[c].alias(c) for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality vote rejects."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return _as_documents(score_quality(docs, model).where(F.col("score") >= GOOD), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word shingles."""
    return _as_documents(keep_one_copy(docs, spark), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 or more words that also occur elsewhere."""
    return _as_documents(remove_repeats(docs, spark), docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    found = find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))
    return _as_documents(found.where("n_hit = 0"), docs)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    encoded = encode_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return encoded.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_text),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
