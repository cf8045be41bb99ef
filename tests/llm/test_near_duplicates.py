"""Test MinHash, connected components and near-duplicate grouping against all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from jetstrata.llm.components import connected_components
from jetstrata.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from jetstrata.llm.sketch import minhash_signatures
from jetstrata.session import create_local_dataframe
from tests.compare import rows
from tests.llm.texts import (
    make_documents_df,
    texts_by_id,
    generate_text,
    with_edge_case_rows,
)


def make_shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(texts):
    shingles = {doc_id: make_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if (
            left
            and b not in groups[a]
            and 100 * len(left & right) >= 85 * len(left | right)
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [(n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in texts]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(0, len(words), 12), num_edits):
        words[position] = rng.choice(["x", "y"])
    return " ".join(words)


def make_corpus():
    base_text = generate_text(1, 100)
    words = generate_text(2, 600).split()
    long_text = generate_text(3, 40_000)
    texts = [
        base_text,
        "one two",
        "ONE\ttwo ",
        "Éa b",
        "éa b",
        long_text,
        long_text + " more",
    ]
    texts += [apply_random_edits(base_text, n, 1 + n % 3) for n in range(150)]
    texts += [" ".join(words[n : n + 100]) for n in range(0, 500, 7)]
    texts += [
        f"{generate_text(4, 80)} {generate_text(n, n % 14)}" for n in range(10, 70)
    ]
    # A Jaccard similarity of 17/20 meets the 85% threshold exactly; 16/19 is just below it.
    return with_edge_case_rows(
        [
            *texts,
            generate_text(5, 24),
            generate_text(5, 21),
            generate_text(6, 23),
            generate_text(6, 20),
        ]
    )


@pytest.mark.parametrize("settings", [{}, {"tile_shingles": 300, "band_rows": 2}])
def test_near_duplicate_groups_match_brute_force(spark, settings):
    input_rows = make_corpus()
    actual = rows(
        find_near_duplicates(make_documents_df(spark, input_rows), 85, **settings)
    )
    assert actual == [
        (None, 96, None, True),
        *brute_force_near_duplicates(texts_by_id(input_rows)),
    ]


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    docs_df = make_documents_df(
        spark, [(7, text), (3, f"{text} end"), (3, f"{text} end"), (4, ""), (5, "")]
    )
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df.select("doc_id")) == [(3,), (4,), (5,)]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signatures_estimate_jaccard_within_minhash_error(size):
    shingle_hashes = np.random.default_rng(size).integers(
        2**62, size=(300, size * 4 // 3)
    )
    offsets = size * np.arange(301)
    overlapping = shingle_hashes[:, :size], shingle_hashes[:, -size:]
    left, right = (
        minhash_signatures(sets.ravel(), offsets, 192) for sets in overlapping
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.15 * (0.25 / 192) ** 0.5


def test_single_shingle_fills_entire_signature():
    left, right = minhash_signatures(np.array([1, 2]), np.array([0, 1, 2]), 192)
    assert len({*left, *right}) == 2 * 192


def test_connected_components_map_long_chains_to_min_id(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges_df = create_local_dataframe(
        spark, [*pairwise(chain), (500, 400), (400, 500), (9, 9)], "a long, b long"
    )
    assert rows(connected_components(edges_df)) == [
        *((n, 0) for n in range(1, 300)),
        (500, 400),
    ]
