"""Read CSV header lines on the executors without scanning entire files."""

import io
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from jetstrata.functions.csv_text import parse_header


def derive_from_header(
    uri: Column,
    derive: Callable[[Sequence[str]], object] = list,
    data_type: str = "array<string>",
) -> Column:
    """Apply `derive` to the column names of the file at `uri`. By default, return the names."""
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def read_headers(uris: pa.Array) -> pa.Array:
        encoded_uris = uris.dictionary_encode()
        results = [
            derive(parse_header(_read_first_line(uri)))
            for uri in encoded_uris.dictionary.to_pylist()
        ]
        return pa.array(results, arrow_type).take(encoded_uris.indices)

    return read_headers(uri)


def can_open(uri: str) -> bool:
    """Check if `derive_from_header` can access a file. Some storage is set up only for Spark."""
    try:
        fs, path = _resolve_filesystem(uri)
        return fs.get_file_info(path).type == FileType.File
    except (OSError, pa.ArrowException):
        return False


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _read_first_line(uri: str) -> str:
    """Return the first non-blank line of a text file, or '' if there is none."""
    fs, path = _resolve_filesystem(uri)
    with io.TextIOWrapper(fs.open_input_stream(path), "utf-8-sig", "replace") as lines:
        return next((line.rstrip("\n") for line in lines if line.strip()), "")
