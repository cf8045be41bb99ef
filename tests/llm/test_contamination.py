"""Test the prefix-filtered contamination join against a brute-force sliding-window search."""

import re

import pytest

from jetstrata.llm.contamination import detect_contamination, remove_contaminated
from tests.compare import rows
from tests.llm.texts import make_documents_df, generate_text, table, with_edge_case_rows

ITEMS = [
    *((n, generate_text(n, 30)) for n in range(1, 12)),
    (1, generate_text(1, 30)),
    (20, "Solo"),
    (21, "two, words"),
    (22, "just five words in all"),
    (23, "la " * 20),
    (24, generate_text(24, 40, 2)),
    (25, None),
    (26, "?!"),
    (None, "an item without id"),
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, percent):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    word_positions = {}
    for start, word in enumerate(words):
        word_positions.setdefault(word, []).append(start)
    for item_id, item in ITEMS:
        item = tokenize(item)
        for window in (
            item[n : n + 13] for n in range(max(len(item) - 12, bool(item)))
        ):
            offsets = range(max(len(window) - 2, 1))
            for start in {
                pos - n for n in offsets for pos in word_positions.get(window[n], [])
            }:
                candidate = words[start : start + len(window)]
                matches = sum(
                    candidate[n : n + 3] == window[n : n + 3] for n in offsets
                )
                if 0 <= start <= len(words) - len(
                    window
                ) and 100 * matches >= percent * len(offsets):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def make_benchmark_df(spark, items=ITEMS):
    return table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("percent", [100, 70])
def test_detection_matches_brute_force(spark, percent):
    edited_words = generate_text(3, 30).split()
    edited_words[10] = edited_words[20] = "other"
    texts = [
        generate_text(1, 30),
        generate_text(2, 12),
        generate_text(2, 13),
        " ".join(edited_words),
        "la " * 12,
        "la " * 50,
    ]
    texts += [
        f"{generate_text(100 + n, n * 9)}; {generate_text(n, 30).replace(' ', ' - ')}!"
        for n in range(1, 12)
    ]
    texts += [
        "SOLO two",
        "words",
        "Two\nwords solo",
        "x just five words in",
        "An item without id",
    ]
    texts += [
        generate_text(50, 400, 2),
        generate_text(51, 50_000) + " " + generate_text(4, 20),
    ]
    input_rows = with_edge_case_rows([*texts, "solo" + " x" * 19, "solo" + " x" * 20])
    docs_df = make_documents_df(spark, input_rows)
    report_df = detect_contamination(
        docs_df, make_benchmark_df(spark), containment_percent=percent
    )
    actual = report_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    expected = [
        (doc_id, *brute_force_contamination(text, percent))
        for doc_id, text in input_rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_removes_only_contaminated_rows(spark):
    docs_df = make_documents_df(
        spark, [(1, "solo"), (1, "clean"), (None, "solo"), (None, "clean"), (2, None)]
    )
    clean_df = remove_contaminated(docs_df, make_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df.select("doc_id", "text")) == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
    ]


def test_handles_empty_tables(spark):
    assert detect_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark)
    ).isEmpty()
    report_df = detect_contamination(
        make_documents_df(spark, [(1, "solo")]), make_benchmark_df(spark, [])
    )
    assert rows(report_df.drop("row_key")) == [(1, 1, 0, [], [], False)]
