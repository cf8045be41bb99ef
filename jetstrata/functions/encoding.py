"""Detect and repair mojibake caused by decoding UTF-8 text as Latin-1."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    encode,
    lit,
    sequence,
    try_validate_utf8,
    when,
)

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

_LATIN_1_BEYOND_ASCII = r"^[\x00-\x7f]*+[\x80-\xff][\x00-\xff]*+\z"

# Each pass at least halves the number of non-ASCII characters, which is always below 2**31.
_MAX_REPAIR_PASSES = 31


def is_mojibake(text: Column) -> Column:
    """Check whether a string's Latin-1 bytes are valid UTF-8 for a different string."""
    return _redecode_as_utf8(text).isNotNull()


def repair_encoding(text: Column) -> Column:
    """Reverse one or more rounds of incorrect decoding. Correctly decoded text is unchanged."""
    return aggregate(
        sequence(lit(1), lit(_MAX_REPAIR_PASSES)),
        text,
        lambda acc, _: coalesce(_redecode_as_utf8(acc), acc),
    )


def _redecode_as_utf8(text: Column) -> Column:
    raw_bytes = encode(text, "ISO-8859-1")
    return when(
        text.rlike(_LATIN_1_BEYOND_ASCII), try_validate_utf8(raw_bytes.cast("string"))
    )
