"""Shingle sets and fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

Each round hashes every shingle to a bin and a value, and each bin keeps the minimum value from the
first round that fills it. A set is finished once all its bins are filled, so large sets need only
one round. After as many rounds as there are bins, fallback round `i` assigns every shingle to bin
`i`, so no bin stays empty. Two sketches match in a bin with probability equal to the Jaccard
similarity of their sets, and the number of matching bins is as concentrated as with independent
MinHash functions.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from jetstrata.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from jetstrata.llm.words import WHITESPACE, count_shingles, split_words

_EMPTY = np.iinfo(np.int64).max
_VALUE_BITS = 48


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(texts, WHITESPACE)
    counts = count_shingles(words.counts, shingle_size)
    shingles = words.shingles(shingle_size).view(np.int64)[
        concat_ranges(words.offsets[:-1], counts)
    ]
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a signature of `n_bins` values per set. Signatures of empty sets are meaningless."""
    sizes = np.diff(offsets)
    signatures = np.full((len(sizes), n_bins), _EMPTY)
    pending, next_round = np.flatnonzero(sizes), 0
    while len(pending):
        # Later rounds never overwrite earlier ones, so rounds can be batched for small sets.
        rounds = np.arange(
            next_round, min(next_round + 1 + next_round // 3, 2 * n_bins)
        )[:, None]
        elements = shingles[concat_ranges(offsets[pending], sizes[pending])].view(
            np.uint64
        )
        hashes = mix64(elements + (rounds + 1).astype(np.uint64) * GOLDEN_GAMMA).view(
            np.int64
        )
        bin_indices = np.where(
            rounds < n_bins, (hashes & 0xFFFF) * n_bins >> 16, rounds - n_bins
        )
        values = (hashes >> 16) & (2**_VALUE_BITS - 1) | rounds << _VALUE_BITS
        flat_indices = bin_indices + np.repeat(pending * n_bins, sizes[pending])
        np.minimum.at(signatures.reshape(-1), flat_indices.ravel(), values.ravel())
        pending = pending[signatures[pending].max(axis=1) == _EMPTY]
        next_round = next_round + len(rounds)
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal-sized LSH bands and hash each band."""
    bin_hashes = mix64(
        signatures.view(np.uint64)
        + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return bin_hashes.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
