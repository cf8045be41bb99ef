r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

The words are the matches of the published pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Matching is vectorized over a whole batch using the character class of each byte and its neighbours.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import tokenizers

from jetstrata.llm.arrays import ranges_to_mask

# The character classes and contractions in the pattern. Class 0 covers all other characters.
_CLASSES = {1: r"\p{L}", 2: r"\p{N}", 3: r"\s"}
_WHITESPACE_CLASS = 3
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def word_starts(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the byte positions where words start in the UTF-8 texts delimited by `offsets`.

    Each special token is treated as a single word.
    """
    special_spans = _find_special_tokens(data, offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans.ravel()] = True

    classes = _byte_classes(data)
    is_start = is_boundary.copy()
    class_changes = classes[1:] != classes[:-1]
    # A space attaches to the following word, and the last whitespace character before a word is
    # split from its whitespace run.
    is_start[1:-1] |= class_changes & (data[:-1] != ord(" "))
    last_whitespace = np.flatnonzero(
        class_changes & (classes[:-1] == _WHITESPACE_CLASS) & ~is_boundary[1:-1]
    )
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for step, letter in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + step]]
            positions = positions[data[positions + step] == letter]
        is_start[positions + 1], is_start[positions + len(suffix) + 1] = False, True
    return np.flatnonzero(
        is_start[:-1]
        & ~ranges_to_mask(len(data), special_spans[:, 0] + 1, special_spans[:, 1])
    )


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    raw, spans = data.tobytes(), []
    if present := sorted(
        (token for token in special_tokens if token in raw), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present)))
        spans = [
            match.span()
            for bounds in pairwise(offsets)
            for match in pattern.finditer(raw, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    ascii_classes = _classify_code_points(np.arange(128)).tobytes().ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct = np.flatnonzero(np.bincount(code_points))
    char_classes = _classify_code_points(distinct)[
        np.searchsorted(distinct, code_points)
    ]
    classes[non_ascii] = np.repeat(
        char_classes, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Each Unicode release adds letters, so the `tokenizers` library's tables are the source of truth.
    """
    text = "".join(map(chr, code_points))
    classes = np.zeros(len(code_points), np.uint8)
    for class_id, pattern in _CLASSES.items():
        splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(f"[^{pattern}]+"), "removed"
        )
        for _, (start, end) in splitter.pre_tokenize_str(text):
            classes[start:end] = class_id
    return classes
