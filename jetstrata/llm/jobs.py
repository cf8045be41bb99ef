"""Jobs that run each operator over the full tables in a data directory.

Most reports contain counts and digests instead of texts, so two runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from jetstrata.llm.bpe import load_vocabulary, round_trip
from jetstrata.llm.capture_index import merge_index
from jetstrata.llm.contamination import detect_contamination
from jetstrata.llm.corpus import read_corpus_table, row_key
from jetstrata.llm.near_duplicates import find_near_duplicates
from jetstrata.llm.personal_data import KINDS, RULE_KINDS, find_personal_data
from jetstrata.llm.repeated_lines import deduplicate_lines
from jetstrata.llm.repeated_passages import deduplicate_passages
from jetstrata.llm.search import build_index, search
from jetstrata.llm.secret_scan import SECRET_KINDS, find_secrets
from jetstrata.llm.subwords import SubwordModel
from jetstrata.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from jetstrata.llm.warc import read_archives, write_archives
from jetstrata.sources.scratch import create_scratch_folder

__all__ = [
    "archived_pages",
    "contamination_report",
    "most_similar_documents",
    "near_duplicate_groups",
    "personal_data_report",
    "repeated_lines_report",
    "repeated_passages_report",
    "secrets_report",
    "token_round_trip",
    "toxicity_scores",
]


def archived_pages(
    spark: SparkSession, sf_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and build the merged capture index."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    archives = write_archives(
        pages, archive_dir or create_scratch_folder(spark, "archives")
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    index = merge_index(read_archives(archives, payloads=False))
    return index.select(*record_cols, "url_key", "capture_no", "position")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of rule-based matches, plus all spans.

    Each row gets the spans for its own text, even if its id is null or duplicated.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    kind_order = array_position(lit(list(KINDS)), col("kind"))
    span = struct(kind_order, "start", "end", "kind", "by_rule")
    findings_by_row = find_personal_data(docs).groupBy("row_key")
    spans = findings_by_row.agg(sort_array(collect_list(span)).alias("spans"))
    all_spans = coalesce("spans", array())
    columns = _span_report_columns(
        all_spans, F.filter(all_spans, lambda s: s.by_rule), RULE_KINDS
    )
    return (
        docs.select(row_key())
        .join(spans, "row_key", "left")
        .select("row_key.doc_id", *columns)
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates at 85 percent similarity and flag the document to keep in each group."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return find_near_duplicates(docs, similarity_percent=85)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the holdout set used to measure accuracy."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, sf_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> SubwordModel:
    """Train a toxicity classifier on the labels in `sf_dir`, holding out a third of them."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~_is_holdout())
    return train_toxicity_model(read_corpus_table(spark, sf_dir, "documents"), labels)


def repeated_lines_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows and report each document's removal counts and retained text."""
    deduplicated = deduplicate_lines(read_corpus_table(spark, sf_dir, "documents"))
    return deduplicated.select(
        "doc.doc_id",
        col("n_lines").cast("long"),
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        "text",
    )


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    docs, items = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return detect_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte passages; report bytes removed per document and a digest of the rest."""
    return deduplicate_passages(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def most_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten BM25 matches, using every hundredth document's full text as a query."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    queries = docs.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text")
    return search(build_index(docs, create_scratch_folder(spark, "index")), queries)


def secrets_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of plaintext secrets, plus all spans."""
    findings = find_secrets(read_corpus_table(spark, sf_dir, "documents"))
    plaintext = F.filter("secrets", lambda secret: size(secret.encodings) == 0)
    return findings.select(
        "doc_id", *_span_report_columns(col("secrets"), plaintext, SECRET_KINDS)
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return round_trip(docs, load_vocabulary(vocabulary)).select(
        "doc_id",
        expr("length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )


def _span_report_columns(
    all_spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def serialize(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    counts = [count_spans(kind).alias(f"n_{kind}") for kind in kinds]
    return [
        *counts,
        sha2(serialize(base_spans), 256).alias("base_sha256"),
        serialize(all_spans).alias("spans"),
    ]
