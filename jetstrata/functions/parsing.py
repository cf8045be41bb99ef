"""Parse typed values from raw strings.

Malformed input returns null and never raises, regardless of the session's ANSI mode or time zone.
Dates and integers in the common format take a fast path that skips regex validation, which would
otherwise be the largest cost of a load; the cast alone is strict enough for them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    instr,
    lit,
    lpad,
    octet_length,
    overlay,
    replace,
    substring,
    substring_index,
    when,
)

_DATE = r"(?s)^ *(?!0000)[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[ T].*)?)?)? *\z"
_INTEGER = r"^ *[+-]?[0-9]+(?:\.[0-9]*)? *\z"
_HHMM = r"^(?:[01][0-9]|2[0-3])[0-5][0-9]"
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def non_empty(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return when(text != "", text)


def parse_date(text: Column) -> Column:
    """Parse `yyyy`, `yyyy-m` or `yyyy-m-d`, ignoring space padding and any time after the day."""
    is_common_format = (
        (octet_length(text) == len("yyyy-mm-dd"))
        & text.between("1000", "9999")
        & (instr(text, "-") == len("yyyy-"))
        & _is_digit(substring(text, len("yyyy-mm-dd"), 1))
    )
    return when(is_common_format | text.rlike(_DATE), text.try_cast("date"))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, ignoring space padding and truncating decimals (`-5.9` gives -5)."""
    integer_part = substring_index(text, ".", 1)
    fraction_length = octet_length(text) - octet_length(integer_part)
    is_common_format = (
        ((fraction_length == 0) | ((fraction_length == len(".0")) & text.endswith("0")))
        & integer_part.between("-", "9999999999")
        & _is_digit(substring(integer_part, -1, 1))
    )
    return when(is_common_format | text.rlike(_INTEGER), integer_part.try_cast("int"))


def parse_flag(text: Column) -> Column:
    """Return true if the string parses as the integer 1. Null and malformed flags are false."""
    return parse_integer(text).eqNullSafe(1)


def parse_clock(text: Column) -> Column:
    """Convert a numeric time to `HH:mm`, e.g. `601.0` to `06:01`. `2400` returns null."""
    hhmm = lpad(_clock_digits(text), 4, "0")
    return when(hhmm.rlike(_HHMM) & (text != ""), overlay(hhmm, lit(":"), 3, 0))


def is_written_as_2400(text: Column) -> Column:
    """Check whether a raw time represents midnight as `2400`, which `parse_clock` rejects."""
    return _clock_digits(text).startswith("2400")


def parse_number(text: Column, data_type: str) -> Column:
    """Strictly parse an `int`, `bigint` or finite `double`, without trimming or truncation."""
    if data_type != "double":
        return when(text.rlike(_WHOLE_NUMBER), text.try_cast(data_type))
    number = when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def _clock_digits(text: Column) -> Column:
    return replace(text, lit(".0"), lit(""))


def _is_digit(character: Column) -> Column:
    return character.between("0", "9")
