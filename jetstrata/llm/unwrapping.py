"""Decode nested encodings layer by layer and map decoded spans back to the source text."""

import base64
import bz2
import hashlib
import html
import io
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from math import ceil, floor
from urllib.parse import unquote, unquote_to_bytes

import numpy as np
import zstandard

_CHUNK_BYTES = 2**16


def _unescape(escape: str) -> str:
    if escape.startswith("&"):
        return html.unescape(escape)
    code_point = int(escape[2:].strip("{}"), 16)
    return (
        "\N{REPLACEMENT CHARACTER}"
        if 0xD800 <= code_point < 0xE000
        else chr(code_point)
    )


def _normalize_character(letter: str) -> str:
    return (
        ""
        if unicodedata.category(letter) == "Cf"
        else unicodedata.normalize("NFKC", letter)
    )


_PERCENT = re.compile(r"(?ai)%(?:[0-7][\da-f]|[c-f][\da-f](?:%[89ab][\da-f]){1,3})")
# String literal escape sequences and HTML character references.
_CODE_POINT = re.compile(
    r"(?a)[\\%]u[\da-fA-F]{4}|\\u\{[\da-fA-F]{1,5}\}|\\U000[\da-fA-F]{5}|\\x[\da-fA-F]{2}"
    r"|&(?:#\d{1,7}|#[xX][\da-fA-F]{1,6}|[a-zA-Z]{2,8});"
)
# Invisible characters and full-width ASCII variants.
_LOOKALIKE = re.compile(
    "[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{ZERO WIDTH JOINER}\N{WORD JOINER}"
    "\N{ZERO WIDTH NO-BREAK SPACE}\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}]"
)
# Line breaks inside line-wrapped base64.
_SOFT_BREAK = re.compile(r"[\r\n](?<=[A-Za-z0-9+/]{60}[\r\n])\n?(?=[A-Za-z0-9+/=])")
# A line break that cannot become a soft break after decoding, so no match can span it.
_HARD_BREAK = re.compile(r"\n(?<!\S{60}\n)(?<!\S{60}\r\n)")

# Character-level encodings as (name, marker characters, escape pattern, decoder).
# If markers are given, the text must contain at least one for the pattern to be tried.
_ESCAPES = (
    ("url", "%", _PERCENT, unquote),
    ("unicode", "\\&%", _CODE_POINT, _unescape),
    ("lookalike", "", _LOOKALIKE, _normalize_character),
    ("folded", "\n", _SOFT_BREAK, lambda line_break: ""),
)

_ENCODED_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_PERCENT_RUN = re.compile(r"(?a)[\w%.~/-]{16,}")
_HEX_RUN = re.compile(r"(?:[0-9a-fA-F]{2})++")
_URL_SAFE = str.maketrans("-_", "+/")


def _inflate(data: bytes, limit: int) -> bytes:
    """Decompress gzip or zlib data, including any concatenated gzip members."""
    decompressed = bytearray()
    while True:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        decompressed += decompressor.decompress(data, limit - len(decompressed))
        data = decompressor.unused_data
        if len(decompressed) >= limit or not data.startswith(b"\x1f\x8b"):
            return bytes(decompressed)


def _decompress_zstd(data: bytes, limit: int) -> bytes:
    reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data))
    decompressed = bytearray()
    while len(decompressed) < limit and (chunk := reader.read(_CHUNK_BYTES)):
        decompressed += chunk
    return bytes(decompressed)


# Compression formats as (name, magic bytes, size-limited decompression function).
_COMPRESSIONS = (
    ("gzip", b"\x1f\x8b", _inflate),
    ("zlib", (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), _inflate),
    (
        "bzip2",
        b"BZh",
        lambda data, limit: bz2.BZ2Decompressor().decompress(data, limit),
    ),
    (
        "xz",
        b"\xfd7zXZ\x00",
        lambda data, limit: lzma.LZMADecompressor().decompress(data, limit),
    ),
    ("zstd", b"\x28\xb5\x2f\xfd", _decompress_zstd),
)


@dataclass(frozen=True)
class Layer:
    """Text decoded from a span of `parent`. `text` is None if it exceeded the size limit."""

    text: str | None
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], tuple[int, int]] | None = None

    def to_source(self, start: int, end: int) -> tuple[int, int]:
        """Map a span in this layer to the corresponding span in the source text."""
        for layer in self._outwards():
            start, end = layer.to_parent(start, end)
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings decoded to reach this layer, outermost first."""
        return [layer.encoding for layer in self._outwards()][::-1]

    def _outwards(self) -> Iterator["Layer"]:
        layer = self
        while layer.parent:
            yield layer
            layer = layer.parent


def decode_layers(text: str, budget: int) -> Iterator[Layer]:
    """Yield the source text, then its decoded layers breadth-first until no new ones appear.

    Layers are deduplicated by content and source span. This breaks cycles and avoids repeats when
    independent encodings can be decoded in any order. All layers share a `budget` in bytes. A layer
    that needs over half the remaining budget is yielded without text, so it cannot starve the rest.
    """
    queue, seen = deque([Layer(text)]), set()
    while queue:
        layer = queue.popleft()
        yield layer
        for child in _decodings(layer, max(budget, 0) // 2 + 1):
            content = _as_bytes(child.text)
            dedup_key = (
                child.to_source(0, len(child.text)),
                hashlib.sha256(content).digest(),
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(content) > budget // 2:
                parent_span = child.to_parent(0, len(child.text))
                yield Layer(
                    None,
                    child.encoding,
                    layer,
                    lambda *_, parent_span=parent_span: parent_span,
                )
            else:
                queue.append(child)
            budget -= len(content)


def _decodings(layer: Layer, limit: int) -> Iterator[Layer]:
    children = [
        *_decode_escapes(layer),
        *_decode_hex_and_base64(layer),
        *_decode_percent_bytes(layer),
    ]
    children += _decompress_layer(layer, limit)
    return (child for child in children if child.text and child.text != layer.text)


def _decode_escapes(layer: Layer) -> Iterator[Layer]:
    """Yield one layer per line and escape type, so unaffected lines are not rescanned."""
    text, line_offsets = layer.text, []

    def find_line_span(escape: re.Match) -> tuple[int, int]:
        if not line_offsets:
            line_offsets.extend(
                [
                    0,
                    *(line_break.end() for line_break in _HARD_BREAK.finditer(text)),
                    len(text),
                ]
            )
        next_line = bisect_right(line_offsets, escape.start())
        return line_offsets[next_line - 1], line_offsets[next_line]

    for name, markers, pattern, decode in _ESCAPES:
        if not markers or any(marker in text for marker in markers):
            for line_span, escapes in groupby(pattern.finditer(text), find_line_span):
                yield _replace_escapes(layer, name, line_span, escapes, decode)


def _replace_escapes(
    layer: Layer,
    name: str,
    line_span: tuple[int, int],
    escapes: Iterable[re.Match],
    decode: Callable,
) -> Layer:
    # Segments alternate between literal text and escapes. Track their start offsets in both layers.
    segments, decoded_offsets, parent_offsets = [], [0], [line_span[0]]
    for escape in escapes:
        for segment in layer.text[parent_offsets[-1] : escape.start()], decode(
            escape[0]
        ):
            segments.append(segment)
            decoded_offsets.append(decoded_offsets[-1] + len(segment))
        parent_offsets += escape.span()
    segments.append(layer.text[parent_offsets[-1] : line_span[1]])

    def find_parent_span(pos: int) -> tuple[int, int]:
        idx = bisect_right(decoded_offsets, pos) - 1
        parent_pos = parent_offsets[idx] + pos - decoded_offsets[idx]
        return (
            (parent_offsets[idx], parent_offsets[idx + 1])
            if idx % 2
            else (parent_pos, parent_pos + 1)
        )

    return Layer(
        "".join(segments),
        name,
        layer,
        lambda start, end: (find_parent_span(start)[0], find_parent_span(end - 1)[1]),
    )


def _decode_hex_and_base64(layer: Layer) -> Iterator[Layer]:
    """Decode runs of hexadecimal and of standard or URL-safe base64, skipping ordinary words."""
    for run in _ENCODED_RUN.finditer(layer.text):
        encoded = run[0].rstrip("=")
        if _HEX_RUN.fullmatch(encoded):
            yield _byte_layer(layer, "hex", bytes.fromhex(encoded), run.span(), 4)
        elif not (encoded.isalpha() and encoded[1:].islower()):
            # The payload may be prefixed by a path or name, so try all four alignments.
            for offset in range(4):
                aligned = encoded[
                    offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
                ]
                data = base64.b64decode(aligned.translate(_URL_SAFE) + "==")
                yield _byte_layer(
                    layer, "base64", data, (run.start() + offset, run.end()), 6
                )


def _decode_percent_bytes(layer: Layer) -> Iterator[Layer]:
    """Decode percent-encoded compressed data. It is not UTF-8, so per-character decoding fails."""
    for run in _PERCENT_RUN.finditer(layer.text) if "%" in layer.text else ():
        data = unquote_to_bytes(run[0])
        if "%" in run[0] and any(
            data.startswith(magic) for _, magic, _ in _COMPRESSIONS
        ):
            yield Layer(
                _as_text(data),
                "url",
                layer,
                lambda *_, parent_span=run.span(): parent_span,
            )


def _byte_layer(
    layer: Layer, name: str, data: bytes, run: tuple[int, int], bits_per_char: int
) -> Layer:
    text = _as_text(data)
    get_offsets = cache(lambda: _byte_offsets(text))

    def to_parent(start: int, end: int) -> tuple[int, int]:
        if (start, end) == (0, len(text)):
            return run
        rel_start = floor(8 * get_offsets()[start] / bits_per_char)
        rel_end = ceil(8 * get_offsets()[end] / bits_per_char)
        return run[0] + rel_start, run[1] if end == len(text) else run[0] + rel_end

    return Layer(text, name, layer, to_parent)


def _decompress_layer(layer: Layer, limit: int) -> Iterator[Layer]:
    header = _as_bytes(layer.text[:8])
    for name, magic, decompress in _COMPRESSIONS:
        if header.startswith(magic):
            try:
                data = decompress(_as_bytes(layer.text), limit)
            except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
                continue
            yield Layer(_as_text(data), name, layer, lambda *_: (0, len(layer.text)))


def _as_text(data: bytes) -> str:
    """Decode bytes losslessly, mapping invalid UTF-8 bytes to lone surrogates."""
    return data.decode(errors="surrogateescape")


def _as_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def _byte_offsets(text: str) -> np.ndarray:
    """Return each character's start offset in `_as_bytes(text)`, followed by the end offset."""
    data = np.frombuffer(text.encode(errors="replace") + b" ", np.uint8)
    return np.flatnonzero(data & 0xC0 != 0x80)
