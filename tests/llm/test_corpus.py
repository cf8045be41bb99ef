"""Test that joining findings to documents returns the same rows with or without a broadcast."""

import pytest
from pyspark.sql.functions import col

from jetstrata.llm import corpus
from jetstrata.llm.corpus import (
    join_findings,
    join_packed_docs,
    row_key,
    split_by_bloom_filter,
    store,
)
from jetstrata.llm.repeated_lines import remove_repeated_lines
from tests.compare import get_physical_plan, rows
from tests.llm.texts import make_documents_df, with_edge_case_rows


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize("filter_words", [1, 4])
def test_saturated_bloom_filter_does_not_change_join_result(
    spark, monkeypatch, how, filter_words
):
    monkeypatch.setattr(corpus, "FINDINGS_BROADCAST_BYTES", 0)
    monkeypatch.setattr(corpus, "FILTER_WORDS", filter_words)
    docs_df = make_documents_df(spark, with_edge_case_rows(map(str, range(300))))
    texts_df = docs_df.select(col("doc_id").cast("int"), "text")
    findings_df = spark.range(-3, 330, 3).selectExpr(
        "id AS doc_id", "array(id) AS found"
    )
    expected = rows(texts_df.join(findings_df, "doc_id", how))
    assert rows(join_findings(texts_df, findings_df, "doc_id", how)) == expected


def test_bloom_filter_split_avoids_shuffle_and_has_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "FILTER_WORDS", 2500)
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10), "id"
    )
    assert candidates_df.filter("id % 10 = 0").count() == 10_000
    assert unmatched_df.count() > 89_000
    assert "hashpartitioning" not in get_physical_plan(
        candidates_df
    ) + get_physical_plan(unmatched_df)


def test_bloom_filter_join_matches_broadcast_with_null_and_duplicate_ids(
    spark, monkeypatch
):
    docs_df = make_documents_df(
        spark, with_edge_case_rows(["a\nb\nc", "x\na\nb\nc", "a\nb\nc", "y"])
    )
    keys_df = store(docs_df.filter("doc_id IS NULL OR text = '!'").select(row_key()))

    def collect_results():
        unmatched_df = join_packed_docs(
            docs_df, row_key(), keys_df, "left_anti"
        ).select("doc.*")
        return rows(unmatched_df), rows(remove_repeated_lines(docs_df))

    broadcast_results = collect_results()
    monkeypatch.setattr(corpus, "FINDINGS_BROADCAST_BYTES", 0)
    assert collect_results() == broadcast_results
