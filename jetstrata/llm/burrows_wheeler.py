"""Build Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

The rows of a BWT are the sorted suffixes of its shard. An interleave gives the merged order of the
rows of several shards. It is initially ordered by first symbol and is refined iteratively using
only the BWTs (Holt and McMillan, 2014). The pass that first distinguishes two adjacent rows bounds
their longest common prefix (LCP) (Egidi and Manzini, 2017). This implementation uses prefix
doubling instead of adding one symbol per pass, so depth 100 takes seven passes. Rows within a shard
keep their relative order, so each pass merges sorted runs and no suffix is sorted twice.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from jetstrata.llm.arrays import run_start_mask, sizes_to_offsets

# String terminator, which never matches any symbol, including itself. Other symbols are byte + 1.
END = 0

# Limit the shard size so that three ranks and a position can be packed into 64 bits.
SHARD_SYMBOLS = 2**16 - 1

_SYMBOL_BITS = 9
_FIRST_DEPTH = 5


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of one shard, tripling the compared prefix length each round."""
    size = len(symbols)
    padded = np.concatenate([symbols + 1, np.zeros(_FIRST_DEPTH, np.int64)])
    keys = np.zeros(size, np.int64)
    for step in range(_FIRST_DEPTH):
        keys <<= _SYMBOL_BITS
        keys |= padded[step : step + size]

    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    rows = tied = np.arange(size)
    depth = _FIRST_DEPTH
    while len(rows):
        packed = np.sort((keys << 16 | tied).view(np.uint64)).view(np.int64)
        order[rows] = tied = packed & 0xFFFF
        is_run_start = run_start_mask(packed >> 16)
        rank[tied] = np.maximum.accumulate(rows * is_run_start) + 1
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, tied = rows[unresolved], tied[unresolved]
        rank2, rank3 = (
            rank.take(tied + offset, mode="clip") for offset in (depth, 2 * depth)
        )
        keys = rank[tied] << 32 | rank2 << 16 | rank3
        depth *= 3
    return order


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of all BWTs, ordered by their first `depth` symbols.

    Returns the row indices into the concatenated BWTs and each row's LCP length with the previous
    row, rounded down to the depth of a pass. The final pass uses exactly `depth`.
    """
    offsets = sizes_to_offsets([len(transform) for transform in transforms])
    # Inverse LF mapping: the n-th row starting with a symbol maps to its n-th occurrence in the BWT.
    successor = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    keys = np.concatenate(transforms)[successor].astype(np.int64)
    end_rows = np.flatnonzero(keys == END)
    successor[end_rows], keys[end_rows] = end_rows, end_rows - len(keys)

    depths = [depth]
    while depths[0] > 1:
        depths.insert(0, (depths[0] + 1) // 2)

    lcp = np.zeros(len(keys), np.int32)
    block_ids = np.empty(len(keys), np.int64)
    # For each row, the row that starts at the last symbol of the prefix compared so far.
    prefix_end = np.arange(len(keys))
    for prev_depth, curr_depth in pairwise([0, *depths]):
        if prev_depth:
            second_half = (
                successor[prefix_end] if curr_depth == 2 * prev_depth else prefix_end
            )
            keys = block_ids << 32 | block_ids[second_half]
            prefix_end = prefix_end[second_half]
        interleave = np.argsort(keys, kind="stable")
        is_run_start = run_start_mask(keys[interleave])
        block_ids[interleave] = np.cumsum(is_run_start)
        lcp += ~is_run_start * np.int32(curr_depth - prev_depth)
    return interleave, lcp


def mark_repeated_substrings(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions whose next `length` symbols also occur at an earlier position.

    `symbols` holds concatenated strings, each of which must end with `END` and fit in one shard.
    """
    ends = np.flatnonzero(symbols == END) + 1
    bounds = [0]
    while bounds[-1] < len(symbols):
        bounds.append(
            ends[np.searchsorted(ends, bounds[-1] + SHARD_SYMBOLS, "right") - 1]
        )
    suffixes = [
        suffix_array(symbols[start:end]) + start for start, end in pairwise(bounds)
    ]
    interleave, lcp = merge_transforms(
        [symbols[starts - 1] for starts in suffixes], length
    )

    positions = np.concatenate(suffixes)[interleave]
    interval_starts = np.flatnonzero(lcp < length)
    is_repeat = np.ones(len(symbols), bool)
    is_repeat[np.minimum.reduceat(positions, interval_starts)] = False
    return is_repeat
