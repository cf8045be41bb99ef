"""Test the report jobs and the corpus pipeline. Rows added to the sample data are synthetic."""

import hashlib
import os
import struct
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from jetstrata.llm import jobs
from jetstrata.llm.__main__ import main
from jetstrata.llm.bpe import DEFAULT_VOCABULARY
from jetstrata.llm.corpus import SCHEMAS, read_corpus_table, store
from tests.compare import rows
from tests.llm import test_near_duplicates, test_repeated_passages, test_search
from tests.llm.texts import make_documents_df, generate_text, table

# No address, number or key in this text is real.
SENSITIVE_TEXT = (
    "😀 +1 (212) 555-0147 a@b.org token=abcdef Dear Anna Weber, dG9rZW49YWJjZGVm"
)
EXTRA_DOCUMENTS = {1000: None, 1001: "", 1002: SENSITIVE_TEXT}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Copy the smallest sample corpus, adding edge-case documents and a duplicate page."""
    output_dir = tmp_path_factory.mktemp("corpus")
    source_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    extra_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in EXTRA_DOCUMENTS.items()
        ],
        "pages": [
            {"page_id": 1000 + n, "html": "x" * 1000 if n else None} for n in range(3)
        ],
    }
    for name in SCHEMAS:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(
            extra_rows.get(name, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, extra_table]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(corpus_dir):
    records = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in records}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
    )


@pytest.mark.parametrize("job", [jobs.repeated_lines_report, jobs.contamination_report])
def test_report_matches_reference_sql(spark, corpus_dir, job):
    query = (
        Path(jobs.__file__).with_name(f"{job.__name__}.sql").read_text(encoding="utf-8")
    )
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        assert rows(job(spark, corpus_dir)) == sorted(conn.execute(query).fetchall())


def test_archived_pages(spark, corpus_dir):
    report_df = jobs.archived_pages(spark, corpus_dir)
    empty_digest, large_digest = (
        hashlib.sha1(payload).hexdigest() for payload in (b"", b"x" * 1000)
    )
    assert report_df.count() == read_corpus_table(spark, corpus_dir, "pages").count()
    assert [row[:5] for row in rows(report_df.where("page_id >= 1000"))] == [
        (1000, 0, empty_digest, "response", None),
        (1001, 1000, large_digest, "revisit", 1002),
        (1002, 1000, large_digest, "response", None),
    ]


def test_span_reports(spark, corpus_dir):
    pii_rows = rows(
        jobs.personal_data_report(spark, corpus_dir).where("doc_id >= 1000")
    )
    rule_spans = "email:20:27,phone:2:19"
    assert pii_rows == [
        *((doc_id, 0, 0, 0, 0, sha256(b""), "") for doc_id in (1000, 1001)),
        (1002, 1, 0, 0, 1, sha256(rule_spans.encode()), f"{rule_spans},name:46:56"),
    ]
    assert rows(jobs.secrets_report(spark, corpus_dir).where("doc_id >= 1000")) == [
        *((doc_id, 0, 0, 0, sha256(b""), "") for doc_id in (1000, 1001)),
        (1002, 1, 0, 0, sha256(b"assign:28:40"), "assign:28:40,assign:58:74"),
    ]


def test_personal_data_report_handles_null_and_duplicate_ids(spark, tmp_path):
    input_rows = [
        (None, "a@b.org"),
        (1, "to a@b.org"),
        (1, "nothing"),
        (2, "a@b.org"),
        (2, "a@b.org"),
    ]
    make_documents_df(spark, input_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = jobs.personal_data_report(spark, str(tmp_path))
    assert rows(report_df.select("doc_id", "n_email", "spans")) == [
        (None, 1, "email:0:7"),
        (1, 0, ""),
        (1, 1, "email:3:10"),
        *[(2, 1, "email:0:7")] * 2,
    ]


def test_near_duplicate_groups(spark, corpus_dir, texts):
    expected = test_near_duplicates.brute_force_near_duplicates(texts)
    assert rows(jobs.near_duplicate_groups(spark, corpus_dir)) == expected


def test_repeated_passages_report(spark, corpus_dir, texts):
    assert rows(jobs.repeated_passages_report(spark, corpus_dir)) == [
        (doc_id, size, size - len(deduped_bytes), len(spans), sha256(deduped_bytes))
        for doc_id, (
            size,
            spans,
            deduped_bytes,
        ) in test_repeated_passages.brute_force_repeated_passages(texts).items()
    ]


def test_most_similar_documents(spark, corpus_dir, texts):
    queries = {doc_id: text for doc_id, text in texts.items() if doc_id % 100 == 0}
    expected = list(test_search.brute_force_bm25(texts, queries, 10))
    assert rows(jobs.most_similar_documents(spark, corpus_dir)) == expected


def test_token_round_trip_via_cli(spark, corpus_dir, texts, library, tmp_path):
    def compute_expected(text):
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(decoded.encode()),
        )

    main(["token_round_trip", corpus_dir, str(tmp_path / "report")])
    actual = rows(spark.read.parquet(str(tmp_path / "report")))
    assert actual == [
        (doc_id, *compute_expected(text)) for doc_id, text in texts.items()
    ]


def test_toxicity_on_held_out_labels(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scored = jobs.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert true_positives / held_out.toxic.sum() > 0.85
    assert true_positives / held_out.predicted.sum() > 0.95


def test_each_stage_drops_expected_rows_and_preserves_edge_cases(
    spark, sample_dir, library
):
    benchmark_text = (
        read_corpus_table(spark, sample_dir, "benchmark")
        .first()
        .text.replace("\n", " ")
    )
    menu = "home\nnews\nshop"
    story = generate_text(1, 300)
    texts = {
        1: f"{menu}\none",
        2: f"two\n{menu}",
        3: menu,
        4: story,
        5: f"{story} end",
        6: benchmark_text,
    }
    texts |= {
        7: "you stupid idiot, worthless moron and loser",
        8: None,
        9: "",
        None: "no id",
    }
    texts[10] = generate_text(2, 40_000)
    input_rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs_df = table(spark, [*input_rows, input_rows[3]], SCHEMAS["documents"])

    remaining_ids, expected_dtypes, dropped_by_stage = (
        set(texts),
        docs_df.dtypes,
        [{7}, {3}, {5}, {6}, set()],
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=True
    ):
        assert docs_df.dtypes == expected_dtypes
        docs_df, remaining_ids = (
            store(stage(spark, docs_df, sample_dir)),
            remaining_ids - dropped_ids,
        )
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids
    decoded = [(row.doc_id, library.decode(row.token_ids)) for row in docs_df.collect()]
    assert len(decoded) == len(remaining_ids)
    assert dict(decoded) == {
        doc_id: texts[doc_id] or "" for doc_id in remaining_ids
    } | {2: "two"}


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        table(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_accepts_different_column_types_and_extra_columns(spark, tmp_path):
    input_tables = {
        "documents": {
            "doc_id": pa.array([1], pa.int32()),
            "text": ["a b"],
            "n_hit": ["mine"],
        },
        "benchmark": {"item_id": ["quiz-9", "quiz-10"], "text": ["a", "b"]},
        "labels": {"doc_id": [1], "quality": [None], "toxic": [True]},
    }
    for name, columns in input_tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    (tmp_path / "pages.parquet").mkdir()

    data_dir = str(tmp_path)
    assert rows(read_corpus_table(spark, data_dir, "documents")) == [(1, "a b", "mine")]
    assert rows(read_corpus_table(spark, data_dir, "labels")) == [(1, None, 1)]
    assert rows(read_corpus_table(spark, data_dir, "pages").select("html")) == []
    report_df = jobs.contamination_report(spark, data_dir)
    assert rows(report_df) == [(1, 2, 2, 2, sha256(b"quiz-10,quiz-9"), True)]


def test_pipeline_resumes_from_failed_stage(
    spark, corpus_dir, texts, tmp_path, monkeypatch
):
    def make_filter_stage(condition):
        return lambda spark, docs_df, sf_dir: docs_df.where(condition)

    failing_stage = make_filter_stage("assert_true(doc_id != 1001, 'stopped') IS NULL")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", make_filter_stage("doc_id != 1000")), ("b", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([corpus_dir, str(tmp_path)])

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", failing_stage), ("b", make_filter_stage("doc_id >= 1000"))],
    )
    assert rows(
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, str(tmp_path))
    ) == [
        ("a", len(texts), len(texts) - 1, True),
        ("b", len(texts) - 1, 2, False),
    ]
    output_df = spark.read.parquet(str(tmp_path / "b.parquet"))
    assert rows(output_df.select("doc_id")) == [(1001,), (1002,)]
