"""Test Burrows-Wheeler transform merging and passage deduplication against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jetstrata.llm.burrows_wheeler import END, merge_transforms, suffix_array
from jetstrata.llm.repeated_passages import GROUP_BYTES, deduplicate_passages
from tests.llm.texts import (
    make_documents_df,
    texts_by_id,
    generate_text,
    with_edge_case_rows,
)

SHARDS = st.lists(
    st.lists(st.sampled_from([END, 1, 1, 1, 2, 256]), max_size=60), min_size=1
)


@settings(deadline=None)
@given(SHARDS, st.integers(1, 14))
def test_interleave_matches_global_suffix_order(shards, depth):
    transforms, suffixes = [], []
    for shard in ([*shard, END] for shard in shards):
        order = suffix_array(np.array(shard, np.uint16))
        assert order.tolist() == sorted(
            range(len(shard)), key=lambda start: shard[start:]
        )
        transforms.append(np.array(shard, np.uint16)[order - 1])
        suffixes += [shard[start : shard.index(END, start)][:depth] for start in order]
    interleave, lcp_array = merge_transforms(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    for previous, suffix, lcp in zip([[], *merged], merged, lcp_array):
        assert len(suffix) >= lcp and previous[:lcp] == suffix[:lcp]
        assert (lcp == depth) == (previous == suffix and len(suffix) == depth)


def brute_force_repeated_passages(texts, length=100):
    seen, results = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            duplicate_mask[start : start + length] |= (
                data[start : start + length] in seen
            )
            seen.add(data[start : start + length])
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        deduped_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id] = (
            len(data),
            [tuple(span) for span in spans.tolist()],
            deduped_bytes,
        )
    return results


def make_corpus():
    passage = generate_text(1, 70)
    line = generate_text(2, 12)[:72]
    texts = [
        generate_text(3, 400),
        "short",
        "short",
        "a" * 99,
        "a" * 100,
        "a" * 9000,
        "né " * 3000,
    ]
    texts += [
        f"{generate_text(n, 20)} {passage[n * 7 % 50 :]} {generate_text(-n, 9)}"
        for n in range(10, 70)
    ]
    texts += [
        f"{generate_text(n, 25, 3)} {line} {generate_text(n + 500, 25, 3)}"
        for n in range(200)
    ]
    texts += [
        texts[0],
        texts[0].replace("lo", "lö", 9),
        generate_text(4, 50_000) + generate_text(4, 20_000),
    ]
    return with_edge_case_rows(texts)


@pytest.mark.parametrize("group_bytes", [GROUP_BYTES, 4000])
def test_removes_duplicate_passages_regardless_of_group_size(spark, group_bytes):
    input_rows = make_corpus()
    actual = deduplicate_passages(
        make_documents_df(spark, input_rows), group_bytes=group_bytes
    ).collect()
    original_bytes = input_rows[0][1].encode()
    expected = brute_force_repeated_passages(texts_by_id(input_rows)) | {
        None: (len(original_bytes), [], original_bytes)
    }
    assert len(actual) == len(expected)
    assert {row.doc_id: row[1:] for row in actual} == expected


def test_matches_do_not_cross_documents(spark):
    text = "".join(map(str, range(80)))
    deduped_df = deduplicate_passages(
        make_documents_df(spark, enumerate([text[:75], text[75:], text]))
    )
    assert deduped_df.filter("size(removed) > 0").isEmpty()


def test_handles_empty_input(spark):
    assert deduplicate_passages(make_documents_df(spark, [])).isEmpty()
