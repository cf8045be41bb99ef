"""A size-bounded Bloom filter that lets tasks discard most hashes before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

# Each probe derives its bit index by right-shifting the hash by one of these amounts.
_SHIFTS = (0, 18, 36)
_BITS_PER_HASH = 64
# 16 MB. An overloaded filter sends more false positives to the join but has no false negatives.
_MAX_BITS = 2**27


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of uniformly distributed 64-bit hashes. False positives are possible."""

    bits: np.ndarray

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        hashes, indices = hashes.view(np.int64), np.arange(len(hashes))
        for shift in _SHIFTS:
            bit_index = (hashes >> shift) & (64 * len(self.bits) - 1)
            matches = np.flatnonzero(
                (self.bits[bit_index >> 6] >> (bit_index & 63)) & 1 == 1
            )
            hashes = hashes[matches]
            indices = indices[matches]
        return indices


def build_bloom_filter(df: DataFrame, column: str) -> BloomFilter:
    """Build a Bloom filter from the hashes in `column`, collecting only the bitset's words."""
    num_bits = min(_MAX_BITS, _BITS_PER_HASH << max(df.count().bit_length(), 10))
    probes = [shiftright(column, shift).bitwiseAND(num_bits - 1) for shift in _SHIFTS]
    words = (
        df.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(num_bits // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return BloomFilter(bits)
