"""Test deduplication of three-line windows against a brute-force implementation."""

import random

from jetstrata.llm.repeated_lines import deduplicate_lines, remove_repeated_lines
from tests.compare import rows
from tests.llm.texts import make_documents_df, texts_by_id, with_edge_case_rows


def brute_force_deduplicate_lines(texts):
    seen, deduped_texts = set(), {}
    for doc_id, text in texts.items():
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if window in seen and "".join(window).strip():
                duplicate_indices.update(range(start, start + 3))
            seen.add(window)
        deduped_texts[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in duplicate_indices
        )
    return deduped_texts


def test_removes_duplicate_windows_after_first_occurrence(spark):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices(["a", "b", "é", "", "d "], k=n % 9)) for n in range(5, 90)
    ]
    input_rows = with_edge_case_rows(
        [*texts, "\n".join(str(n % 9000) for n in range(20_000))]
    )
    actual = (
        deduplicate_lines(make_documents_df(spark, input_rows))
        .select("doc.doc_id", "text")
        .collect()
    )
    expected = brute_force_deduplicate_lines(texts_by_id(input_rows)) | {
        -1: None,
        None: texts[0],
    }
    assert len(actual) == len(expected)
    assert dict(actual) == expected


def test_overlapping_windows_merge_and_emptied_documents_are_dropped(spark):
    input_rows = list(
        enumerate(["a\nb\nc\nd", "x\na\nb\nc\nd\ny\nb\nc\nd", "a\nb\nc", "a\nb", ""], 1)
    )
    docs_df = make_documents_df(spark, input_rows)
    spans = dict(deduplicate_lines(docs_df).select("doc.doc_id", "removed").collect())
    assert spans == {1: [], 2: [(1, 5), (6, 9)], 3: [(0, 3)], 4: [], 5: []}
    deduped_df = remove_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df.select("doc_id", "text")) == [
        input_rows[0],
        (2, "x\ny"),
        *input_rows[3:],
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()
