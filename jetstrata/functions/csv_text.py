"""The CSV dialect of the source files, and expressions for parsing individual lines."""

import csv
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_FIELD = r'(?<![^,])(?:"[^"]*+")++(?![^,])'


def positional_names(count: int) -> list[str]:
    """Return default names (`_c0`, `_c1`, ...) for unnamed columns."""
    return [f"_c{position}" for position in range(count)]


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


def parse_header(header_line: str) -> tuple[str, ...]:
    """Parse column names from a header line, using `_c<position>` for unnamed columns."""
    names = next(csv.reader([header_line])) or [""]
    return tuple(name or f"_c{position}" for position, name in enumerate(names))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces. Such lines are not records."""
    return trim(line) == ""


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones. Return 0 for a blank line."""
    stripped = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    comma_count = octet_length(stripped) - octet_length(
        replace(stripped, lit(","), lit(""))
    )
    return comma_count + (~is_blank(line)).cast("int")


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, removing enclosing quotes."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD}|[^,]*+),")
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )
