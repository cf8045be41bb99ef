"""Write web pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, allowing random access by offset and length. Tasks stream
files through PyArrow filesystems, holding one record in memory at a time. Each task attempt writes
to unique file names, and only files that Spark commits to the folder's manifest are part of the
output. Executor loss can therefore leave orphaned files, but no missing or duplicate records.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jetstrata.llm.arrays import slice_batches
from jetstrata.llm.corpus import (
    join_findings,
    limit_arrow_batch_size,
    deduplicate_by_id,
    store,
)
from jetstrata.sources.filesystem import Storage
from jetstrata.sources.scratch import working_folder

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30

_MANIFEST = "manifest.parquet"
_PLACEHOLDER_URL = "about:blank"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_CHUNK_BYTES = 2**15
_BATCH_BYTES = 2**23
_PAGE_RECORD = re.compile(r"<urn:page:\w+:(-?\d+)>")

CAPTURE_SCHEMA = (
    "page_id long, url string, fetched_at timestamp, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, archive string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) to WARC files and return the manifest.

    `folder` must not already contain archives. The payload is the UTF-8 encoded HTML. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is
    written as a response record, and the others as revisit records that reference it.

    Null HTML defaults to an empty payload, a null URL to 'about:blank', and a missing timestamp to
    the Unix epoch. Pages with a null ID are always written as responses. For duplicate IDs, the row
    with the maximum `html` value is kept. Other columns are dropped. Empty input produces no
    archives.
    """
    limit_arrow_batch_size(pages)
    spark = pages.sparkSession
    fs, path = Storage(spark).locate(folder)
    fs.mkdirs(path)
    base_uri = fs.makeQualified(path).toUri().toASCIIString()

    timestamp = col(time_column).cast("timestamp") if time_column else lit(None)
    fetched = coalesce(unix_seconds(timestamp), lit(0)).alias("fetched")
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    records = pages.select(col("page_id").cast("long"), "url", fetched, payload)
    records = deduplicate_by_id(records, "page_id", "payload")
    crawl_id = uuid.uuid4().hex

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        members = (_build_gzip_member(crawl_id, **row) for row in rows)
        for first_member in members:
            archive_uri = f"{base_uri}/{uuid.uuid4().hex}.warc.gz"
            count = _write_members(
                archive_uri, chain([first_member], members), archive_bytes
            )
            yield pa.record_batch({"archive": [archive_uri], "records": [count]})

    with working_folder(spark) as scratch_dir:
        revisits = _find_revisits(records, min_revisit_bytes, scratch_dir)
        output_df = join_findings(records, revisits, "page_id", "left")
        output_df.mapInArrow(
            write_partition, "archive string, records long"
        ).write.parquet(f"{folder}/{_MANIFEST}")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest in `folder`: each file's URI (`archive`) and record count (`records`)."""
    return spark.read.schema("archive string, records long").parquet(
        f"{folder}/{_MANIFEST}"
    )


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the gzipped files in the `archive` column.

    Each row has `page_id`, `url`, `fetched_at`, `record_type`, `refers_to`, the full payload's size
    (`payload_bytes`) and SHA-1 (`payload_digest`), and the record's `archive`, `offset` and
    `length`. If `payloads` is true, it also has `payload`, which is null for revisits. Records
    written by other tools have no page IDs. A truncated file or digest mismatch raises an error.
    """
    schema = StructType.fromDDL(CAPTURE_SCHEMA + ", payload binary" * payloads)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for offset, length, record in _read_gzip_members(archive):
                if capture := _parse_record(record):
                    captures.append(
                        capture | dict(archive=archive, offset=offset, length=length)
                    )
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(captures, arrow_schema)
                    captures, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(captures, arrow_schema)

    files = archives.select("archive").dropna().distinct()
    return files.repartitionByRange(max(files.count(), 1), "archive").mapInArrow(
        read_partition, schema
    )


def _find_revisits(records: DataFrame, min_bytes: int, scratch_dir: str) -> DataFrame:
    """Map each page with a duplicate payload to the `original` page it should reference."""
    candidates = records.where(
        isnotnull("page_id") & (F.length("payload") >= min_bytes)
    )
    page = struct("page_id", "url", "fetched").alias("page")
    hashes = store(
        candidates.select(unhex(sha2("payload", 256)).alias("content"), page),
        scratch_dir,
    )
    agg_exprs = F.max("page").alias("original"), F.count("*").alias("pages")
    originals = store(
        hashes.groupBy("content").agg(*agg_exprs).where("pages > 1"), scratch_dir
    )
    duplicates = hashes.join(originals, "content")
    return store(
        duplicates.where("page != original").select("page.page_id", "original"),
        scratch_dir,
    )


def _write_members(
    archive_uri: str, members: Iterator[bytes], archive_bytes: int
) -> int:
    """Write gzip members until the file reaches `archive_bytes` and return the number written."""
    fs, path = FileSystem.from_uri(archive_uri)
    with fs.open_output_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for count, member in enumerate(members, 1):
            stream.write(member)
            if stream.tell() >= archive_bytes:
                break
    return count


def _build_gzip_member(
    crawl_id: str,
    page_id: int | None,
    url: str | None,
    fetched: int,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Build a gzipped WARC record. Revisits keep the HTTP headers, including the payload length."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    record_id, target_uri, date = _record_identifiers(crawl_id, page_id, url, fetched)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": target_uri,
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        headers |= zip(
            header_names, _record_identifiers(crawl_id, **original), strict=True
        )
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    return zlib.compress(
        _format_headers("WARC/1.1", headers) + block + b"\r\n\r\n", 3, _GZIP_WBITS
    )


def _record_identifiers(
    crawl_id: str, page_id: int | None, url: str | None, fetched: int
) -> tuple[str, ...]:
    record_id = (
        f"<{uuid.uuid4().urn}>"
        if page_id is None
        else f"<urn:page:{crawl_id}:{page_id}>"
    )
    date = datetime.fromtimestamp(fetched, UTC).isoformat().replace("+00:00", "Z")
    return record_id, quote(url or _PLACEHOLDER_URL, safe=punctuation), date


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _read_gzip_members(archive_uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    fs, path = FileSystem.from_uri(archive_uri)
    with fs.open_input_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        offset, pending = 0, b""
        while pending := pending or stream.read(_CHUNK_BYTES):
            decompressor, parts, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not (chunk := pending or stream.read(_CHUNK_BYTES)):
                    raise ValueError(
                        f"{archive_uri} ends inside the record at {offset}"
                    )
                parts.append(decompressor.decompress(chunk))
                pending = decompressor.unused_data
                length += len(chunk) - len(pending)
            yield offset, length, b"".join(parts)
            offset += length


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(b"\r\n\r\n")
    headers = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in headers}, body


def _parse_record(record: bytes) -> dict | None:
    headers, block = _split_headers_and_body(record)
    record_id = headers["warc-record-id"]
    block_size = int(headers["content-length"])
    if len(block) < block_size or block[block_size:].strip():
        raise ValueError(f"record {record_id} does not fill exactly one gzip member")
    if headers["warc-type"] not in ("response", "revisit"):
        return None
    block = block[:block_size]
    http_headers, payload = (
        _split_headers_and_body(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    digest = _parse_sha1_digest(headers.get("warc-payload-digest", ""))
    if headers["warc-type"] == "revisit":
        declared = http_headers.get("content-length", "")
        payload = None
        payload_bytes = int(declared) if declared.isdecimal() else None
    else:
        declared = digest
        digest = hashlib.sha1(payload).hexdigest()
        payload_bytes = len(payload)
        if declared not in (None, digest):
            raise ValueError(f"the payload of record {record_id} fails its digest")
    return {
        "page_id": _parse_page_id(record_id),
        "url": headers.get("warc-target-uri"),
        "fetched_at": datetime.fromisoformat(headers["warc-date"]),
        "record_type": headers["warc-type"],
        "refers_to": _parse_page_id(headers.get("warc-refers-to", "")),
        "payload_bytes": payload_bytes,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_sha1_digest(header_value: str) -> str | None:
    algorithm, _, digest = header_value.lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        digest if len(digest) == 40 else base64.b32decode(digest, casefold=True).hex()
    )


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_RECORD.fullmatch(record_id)
    return match and int(match[1])
