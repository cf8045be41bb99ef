"""Finding passwords, access keys and tokens in texts, also under layers of encoding.

Each text is the start of a worklist. URL escapes, Unicode escapes and lookalikes, base64,
hexadecimal and compression come off in any nesting until nothing new appears. Every layer is
scanned, and each finding is mapped back to the characters of the document that hide it. Tasks work
independently, so nothing is shuffled.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, make_valid_utf8, when

from jetstrata.llm.corpus import limit_batches, text_or_empty
from jetstrata.llm.unwrapping import layers_of

# An assignment to a telling name, a cloud access key id, and a long hexadecimal key.
_ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_SHORTEST_VALUE = 6
_KEYS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}

SECRET_KINDS = ("assign", *_KEYS)
UNOPENED = "unopened"

# What the layers of one text may hold together, which bounds the harm of a decompression bomb.
DECODED_BYTES = 2**25
DECODED_TIMES_TEXT = 16

_FINDINGS = (
    "array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
)
_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "encodings": pa.list_(pa.utf8()),
    }
)


def find_secrets(docs: DataFrame, decoded_bytes: int = DECODED_BYTES) -> DataFrame:
    """Per row: `doc_id` and its `secrets`, ordered by start and then as in `SECRET_KINDS`.

    Each has a `kind`, a `start` and exclusive `end` in code points, and the `encodings` it lay
    under, outermost first. An assignment spans its name and its value. The layers of a text share
    `decoded_bytes` plus sixteen times its length; data that expands to over half of what is left of
    that is itself reported, as 'unopened'.

    A null or empty text has no secrets, and a long one is scanned whole. Rows are independent, so
    null and repeated ids pass through; other columns are left out, and no rows give no rows.
    """

    @arrow_udf(_FINDINGS)
    def secrets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan(text.as_py(), decoded_bytes) for text in texts], pa.list_(_FINDING)
        )

    limit_batches(docs)
    return docs.select("doc_id", secrets(_valid_text()).alias("secrets"))


def mask_secrets(docs: DataFrame, decoded_bytes: int = DECODED_BYTES) -> DataFrame:
    """`docs` with an asterisk for each character that `find_secrets` reports. Null stays null."""

    def mask(text: str) -> str:
        letters = list(text)
        for _, start, end, _ in scan(text, decoded_bytes):
            letters[start:end] = "*" * (end - start)
        return "".join(letters)

    @arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask(text.as_py()) for text in texts], pa.string())

    limit_batches(docs)
    return docs.withColumn("text", when(isnotnull("text"), masked(_valid_text())))


def scan(
    text: str, decoded_bytes: int = DECODED_BYTES
) -> list[tuple[str, int, int, list[str]]]:
    """The secrets of one text. A span that several layers show is credited to the shallowest."""
    found = {}
    for layer in layers_of(text, decoded_bytes + DECODED_TIMES_TEXT * len(text)):
        for kind, span in (
            [(UNOPENED, (0, 0))] if layer.text is None else _matches(layer.text)
        ):
            found.setdefault((kind, *layer.to_source(*span)), layer.encodings())
    kinds = (*SECRET_KINDS, UNOPENED)
    spans = sorted(found, key=lambda span: (span[1], kinds.index(span[0]), span[2]))
    return [(*span, found[span]) for span in spans]


def _matches(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    if "=" in text or ":" in text:
        for match in _ASSIGN.finditer(text):
            if len(match[2]) >= _SHORTEST_VALUE:
                yield "assign", match.span()
    for kind, pattern in _KEYS.items():
        for match in pattern.finditer(text):
            yield kind, match.span()


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())
