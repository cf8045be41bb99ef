"""Test sharded block-max WAND search against brute-force BM25 scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from jetstrata.llm.search import build_index, search
from jetstrata.llm.wand import build_scored_shard
from tests.compare import rows
from tests.llm.texts import (
    make_documents_df,
    texts_by_id,
    generate_text,
    with_edge_case_rows,
)


def term_frequencies(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()))


def brute_force_bm25(texts, queries, k):
    tf_by_doc = {doc_id: term_frequencies(text) for doc_id, text in texts.items()}
    doc_freqs = Counter(term for tf in tf_by_doc.values() for term in tf)
    idf = {
        term: math.log(1 + (len(tf_by_doc) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(tf.total() for tf in tf_by_doc.values()) / len(tf_by_doc)
    for query_id, query in queries.items():
        query_terms, scores = term_frequencies(query).keys(), {}
        for doc_id, tf in tf_by_doc.items():
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
            if matched_terms := query_terms & tf.keys():
                term_scores = (
                    idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
                    for term in matched_terms
                )
                scores[doc_id] = math.fsum(term_scores)
        for rank, doc_id in enumerate(sorted(scores, key=lambda n: -scores[n])[:k], 1):
            yield query_id, rank, doc_id, pytest.approx(scores[doc_id], rel=1e-5)


def make_queries_df(spark, query_rows):
    return make_documents_df(spark, query_rows).withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize(("shard_words", "block_terms"), [(2**21, 2**21), (1500, 2500)])
def test_search_matches_brute_force_across_shard_and_block_sizes(
    spark, tmp_path, shard_words, block_terms
):
    rng = random.Random(1)
    texts = [
        f"{generate_text(n, rng.randrange(60), 30)} {generate_text(n, 15, 900)}"
        for n in range(500)
    ]
    doc_rows = with_edge_case_rows(
        [*texts, *[texts[7]] * 30, generate_text(1, 70_000), "Unique" * 20]
    )
    query_rows = with_edge_case_rows(
        [*texts[:30], "KA!", "unknown", "unique" * 20, generate_text(2, 9000)]
    )
    index = build_index(make_documents_df(spark, doc_rows), str(tmp_path), shard_words)
    actual = rows(
        search(index, make_queries_df(spark, query_rows), k=5, block_terms=block_terms)
    )
    assert actual == list(
        brute_force_bm25(texts_by_id(doc_rows), texts_by_id(query_rows), 5)
    )


def test_block_max_pruning_skips_most_documents():
    term_scores = np.full((2, 8000), 0.1)
    term_scores[:, 1000::1000] = 1
    shard = build_scored_shard(
        8000, np.array([8000, 8000]), np.tile(np.arange(8000), 2), term_scores.ravel()
    )
    docs, scores = shard.best(np.array([0, 1]), np.zeros(5, np.int64))
    assert len(docs) <= 100
    assert sorted(docs[scores == scores.max()]) == list(range(1000, 8000, 1000))


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["a"]), (["a"], []), ([None, "?"], ["a"])]
)
def test_empty_index_or_queries_return_no_results(spark, tmp_path, texts, asked):
    index = build_index(make_documents_df(spark, enumerate(texts)), str(tmp_path))
    assert search(index, make_queries_df(spark, enumerate(asked))).collect() == []
