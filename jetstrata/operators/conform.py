"""Conform raw flights from either source schema to the nine typed columns of the silver layer."""

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import StructType

from jetstrata import columns
from jetstrata.functions.parsing import (
    non_empty,
    parse_clock,
    parse_date,
    parse_integer,
)


class SchemaMismatchError(ValueError):
    """Raised when a required input column is missing or ambiguous."""


class FieldMapping(NamedTuple):
    """Mapping from a raw column to its silver column name and parser."""

    raw: str
    name: str
    parse: Callable[[Column], Column]


FLIGHT_FIELDS = (
    FieldMapping("fl_date", columns.DATE, parse_date),
    FieldMapping("op_carrier", columns.CARRIER, non_empty),
    FieldMapping("op_carrier_fl_num", columns.FLIGHT_NUMBER, parse_integer),
    FieldMapping("origin", columns.ORIGIN, non_empty),
    FieldMapping("dest", columns.DEST, non_empty),
    FieldMapping("dep_time", columns.DEP_TIME, parse_clock),
    FieldMapping("dep_delay", columns.DELAY, parse_integer),
    FieldMapping("air_time", columns.AIR_TIME, parse_integer),
    FieldMapping("distance", columns.DISTANCE, parse_integer),
)
RAW_COLUMNS = tuple(field.raw for field in FLIGHT_FIELDS)

# Raw columns that were renamed in the source data starting in 2019.
COLUMN_ALIASES = {"op_carrier": "op_unique_carrier"}


def header_positions(header: Sequence[str]) -> dict[str, int | None]:
    """Map each raw column to its first index in a CSV header, preferring the legacy name."""
    return {
        raw: next(
            (header.index(name) for name in _header_aliases(raw) if name in header),
            None,
        )
        for raw in RAW_COLUMNS
    }


def find_header_errors(header: Sequence[str]) -> list[str]:
    """Return an error for each required column that is missing or duplicated in a CSV header."""
    errors = []
    for raw in RAW_COLUMNS:
        aliases = _header_aliases(raw)
        match_count = sum(name in aliases for name in header)
        if match_count != 1:
            errors.append(
                f"{'more than one' if match_count else 'no'} {' or '.join(aliases)}"
            )
    return errors


def normalize_column_names(raw: DataFrame) -> DataFrame:
    """Rename columns to their legacy names. Raise if a required column is missing or ambiguous."""
    if errors := find_header_errors([name.upper() for name in raw.columns]):
        raise SchemaMismatchError("; ".join(errors))
    return raw.withColumnsRenamed(
        {alias: legacy for legacy, alias in COLUMN_ALIASES.items()}
    )


def conform(raw: DataFrame, keep: Iterable[str | Column] = ()) -> DataFrame:
    """Select `keep`, then the nine typed silver columns. Unparseable values become null."""
    return normalize_column_names(raw).select(*keep, *_typed_columns(raw.sparkSession))


def is_complete(required_cols: Iterable[str] = columns.FLIGHT_COLUMNS) -> Column:
    """Return a predicate that is true when all `required_cols` are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in required_cols))


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so downstream filters reuse computed values. Rows are unchanged.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse every field twice. It does not push a filter below a generator.
    """
    return df.select(inline(array(struct(*df.columns))))


def drop_incomplete(
    typed_df: DataFrame, required_cols: Iterable[str] = columns.FLIGHT_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of `required_cols`."""
    return prevent_filter_pushdown(typed_df).filter(is_complete(required_cols))


def clean(raw: DataFrame, keep: Iterable[str | Column] = ()) -> DataFrame:
    """Conform raw flights and drop rows with missing or unparseable fields, keeping duplicates."""
    return drop_incomplete(conform(raw, keep))


def require_same_schema(dfs: Sequence[DataFrame]) -> StructType:
    """Validate that all inputs have the same column names and types and return the first schema."""
    schemas = [set(df.dtypes) for df in dfs]
    if not schemas:
        raise ValueError("nothing to unite")
    if mismatched_cols := set.union(*schemas) - set.intersection(*schemas):
        raise SchemaMismatchError(
            f"not all inputs have these columns: {sorted(mismatched_cols)}"
        )
    return dfs[0].schema


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. Column names and types must match across all inputs."""
    dfs = list(dfs)
    require_same_schema(dfs)
    return reduce(DataFrame.unionByName, dfs)


@lru_cache(maxsize=1)
def _typed_columns(_: SparkSession) -> tuple[Column, ...]:
    """Build the nine silver column expressions, cached per session to avoid repeated JVM calls."""
    return tuple(
        field.parse(col(field.raw)).alias(field.name) for field in FLIGHT_FIELDS
    )


def _header_aliases(raw: str) -> list[str]:
    return [name.upper() for name in (raw, COLUMN_ALIASES.get(raw)) if name]
