"""Tests for WARC round trips and the sort order of the merged index. All pages are synthetic."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from jetstrata.llm.capture_index import merge_index, merge_runs, url_key
from jetstrata.llm.warc import CAPTURE_SCHEMA, read_archives, write_archives
from jetstrata.session import create_local_dataframe
from tests.compare import rows
from tests.llm.texts import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "."
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    html_by_id = {
        1: large_html,
        9: large_html,
        4: large_html,
        None: large_html,
        2: small_html,
        3: small_html,
        5: None,
        -6: warc_like_html,
    }
    html_by_id[7] = generate_text(1, 200_000)
    input_rows = [
        (n, f"http://example.org/{n} ü\r\nA: b", html) for n, html in html_by_id.items()
    ]
    pages_df = table(
        spark, [*input_rows, input_rows[0], (2, None, "!"), (8, None, "")], PAGES_SCHEMA
    )
    archives_df = write_archives(
        pages_df, str(tmp_path / "a crawl"), archive_bytes=1000
    )
    captures = {row.page_id: row for row in read_archives(archives_df).collect()}

    assert (
        archives_df.agg(F.sum("records")).first()[0]
        == len(captures)
        == len(html_by_id) + 1
    )
    assert (captures[8].url, captures[3].url) == (
        "about:blank",
        "http://example.org/3%20%C3%BC%0D%0AA:%20b",
    )
    for page_id, html in html_by_id.items():
        capture = captures[page_id]
        payload = (html or "").encode()
        assert capture.payload_bytes == len(payload)
        assert capture.payload_digest == hashlib.sha1(payload).hexdigest()
        expected = (
            ("revisit", 9, None) if page_id in (1, 4) else ("response", None, payload)
        )
        assert (capture.record_type, capture.refers_to, capture.payload) == expected
        archive_data = (
            tmp_path / "a crawl" / capture.archive.rpartition("/")[2]
        ).read_bytes()
        record = gzip.decompress(archive_data[capture.offset :][: capture["length"]])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")


def test_ignores_orphan_files_and_raises_on_truncated_archive(spark, tmp_path):
    archives_df = write_archives(
        table(spark, [(1, "a.example", generate_text(1, 99))], PAGES_SCHEMA),
        str(tmp_path),
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "lost-attempt.warc.gz").write_bytes(archive_path.read_bytes())
    assert read_archives(archives_df).count() == 1
    archive_path.write_bytes(archive_path.read_bytes()[:-20])
    with pytest.raises(PythonException, match="ends inside"):
        read_archives(archives_df).collect()


@given(st.lists(st.lists(st.text("ab", max_size=3)), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs([iter(sorted(run)) for run in runs])) == sorted(
        sum(runs, [])
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://me@www.Example.com:443/A?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "example.com/a b?": "com,example)/a%20b",
        None: ")/",
    }
    urls_df = create_local_dataframe(
        spark, [(url,) for url in expected_keys], "url string"
    )
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


@pytest.mark.parametrize("block_lines", [1, 256])
def test_capture_numbering_continues_across_range_partitions(spark, block_lines):
    rng = random.Random(1)
    urls = [
        None,
        *(f"http://{n}.example" for n in range(40)),
        *["https://hot.example/"] * 40,
    ]
    timestamps = [None, *(datetime(2020, 3, 8, hour, tzinfo=UTC) for hour in range(12))]
    captures = [
        (n, rng.choice(urls), rng.choice(timestamps), *[None] * 7) for n in range(3000)
    ]
    index_df = merge_index(
        table(spark, captures + captures[:50], CAPTURE_SCHEMA), block_lines=block_lines
    )
    epoch_seconds = unix_seconds("fetched_at")
    actual = rows(
        index_df.select("position", "cdxj", "url_key", epoch_seconds, "capture_no")
    )

    assert [row[0] for row in actual] == list(range(1, 3051))
    assert actual == sorted(actual, key=lambda row: row[1])
    assert actual == sorted(actual, key=lambda row: (row[2], row[3] or 0))
    capture_counts = Counter()
    for _, _, key, _, capture_no in actual:
        capture_counts[key] += 1
        assert capture_no == capture_counts[key]


def test_captures_are_numbered_in_timestamp_order(spark, tmp_path):
    pages = [
        (n, "a.example", "", datetime(2030 - n, 1, 1, tzinfo=UTC)) for n in range(3)
    ]
    archives_df = write_archives(
        table(spark, pages, f"{PAGES_SCHEMA}, at timestamp"), str(tmp_path), "at"
    )
    index_df = merge_index(read_archives(archives_df))
    assert rows(index_df.select("capture_no", "page_id")) == [(1, 2), (2, 1), (3, 0)]
    assert (
        index_df.filter("page_id = 0")
        .first()
        .cdxj.startswith("example,a)/ 20300101000000 {")
    )


def test_empty_input_produces_empty_index(spark, tmp_path):
    archives_df = write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert merge_index(read_archives(archives_df)).collect() == []
