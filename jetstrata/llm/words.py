"""Tokenize batches of text and compute 64-bit hashes of words and word shingles."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jetstrata.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    sliding_uint64,
    flatten_bytes,
    mask_to_ranges,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts backed by a flat byte buffer.

    Word `i` is `data[starts[i]:][:sizes[i]]`. The words of text `t` start at index `offsets[t]`.
    """

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spelled(self, selection: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow binary array."""
        starts = self.starts[selection]
        sizes = self.sizes[selection]
        return binary_array(
            self.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def shingles(self, size: int) -> np.ndarray:
        """Hash the `size`-word shingle starting at each word, truncated at the end of its text."""
        last_word_indices = self.offsets[1:][self.counts > 0] - 1
        shingle_hashes = self.hashes
        for _ in range(size - 1):
            next_hashes = np.roll(shingle_hashes, -1)
            next_hashes[last_word_indices] = 0
            shingle_hashes = next_hashes * GOLDEN_GAMMA + self.hashes
        return mix64(shingle_hashes)


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split on spaces and `separators`. Null texts yield no words."""
    translation_table = bytes.maketrans(
        ascii_uppercase.encode() + separators,
        ascii_lowercase.encode() + b" " * len(separators),
    )
    raw, bounds = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    starts, ends = mask_to_ranges(data != ord(" "))
    sizes = ends - starts
    return TokenizedTexts(
        data,
        starts,
        sizes,
        np.searchsorted(starts, bounds),
        _hash_words(data, starts, sizes),
    )


def count_shingles(word_counts: np.ndarray, size: int) -> np.ndarray:
    """Count shingles per text. A non-empty text with fewer than `size` words has one shingle."""
    return np.maximum(word_counts - size + 1, word_counts > 0)


def _hash_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    blocks = sliding_uint64(data)
    first_blocks = blocks[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    hashes = mix64(first_blocks + sizes.astype(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        next_blocks = blocks[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] + next_blocks)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + sizes[index]]
        )
    return hashes
