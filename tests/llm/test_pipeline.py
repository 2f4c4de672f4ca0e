"""All stages on a small corpus, and every operator on empty tables."""

from __future__ import annotations

import os

import corpus_pipeline
from corpus import frame

from candlepath.llm import masked_lm, quality, token_files
from candlepath.llm.bpe import encode_documents
from candlepath.llm.decontamination import find_benchmark_text
from candlepath.llm.language_id import identify_language, language_profiles
from candlepath.llm.shingle_join import keep_one_copy
from candlepath.llm.substring_dedup import remove_repeats
from candlepath.llm.tokenized import tokenizer_file
from candlepath.llm.vector_dedup import link_vectors
from candlepath.session import run_dir


def test_stages_narrow_the_corpus(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    left = corpus_pipeline.run(spark, root)
    assert 0 < left.count() < docs.count()
    assert left.columns == ["doc_id", "n_tokens", "ids"]
    assert left.join(docs, "doc_id", "left_anti").isEmpty()


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, [])
    path = run_dir(spark, "test-empty")
    token_files.write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"), 2)
    vocabulary, network = masked_lm.train_network(docs.select("text"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        token_files.read_documents(spark, path),
        masked_lm.score_documents(docs, vocabulary, network),
        quality.score_quality(docs, quality.fit_quality(docs, labels)),
        identify_language(docs, language_profiles(spark.createDataFrame([], "text string, lang string"))),
        find_benchmark_text(docs, spark.createDataFrame([], "item_id long, text string")),
        encode_documents(docs, tokenizer_file("byte_bpe_50k.json")),
        remove_repeats(docs, spark),
        keep_one_copy(docs, spark),
        link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), spark),
    ]
    assert [r.count() for r in results] == [0] * len(results)
