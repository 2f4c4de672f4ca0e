"""Jobs that encode the documents table with the tokenizer files of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.llm.bpe import encode_documents
from candlepath.session import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
