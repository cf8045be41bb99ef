"""Build a single index over many archives, with each URL's captures in chronological order.

This is a distributed external merge sort. Each partition of captures is sorted locally into a run
of CDXJ lines. Splitters divide every run at the same range boundaries, and one task merges each
range across all runs with a loser tree, holding one block per run in memory at a time. Splitters
are whole lines, so the captures of a hot URL are spread over several ranges.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_csv,
    to_json,
    trim,
    xxhash64,
)
from pyspark.sql.types import StructType

from jetstrata.llm.corpus import store
from jetstrata.llm.warc import CAPTURE_SCHEMA
from jetstrata.operators.lookup import broadcast_if_small
from jetstrata.session import create_local_dataframe
from jetstrata.sources.scratch import working_folder

CAPTURES_PER_RANGE = 4_000_000
BLOCK_LINES = 256

_SAMPLE_PER_RANGE = 32
_BATCH_BLOCKS = 32


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT-style key such as `com,example)/path?a=1&b=2`.

    Lowercases the URL, reverses the host labels and sorts the query parameters. The scheme, user
    info, `www`, default port and fragment are dropped. A null URL maps to `)/`.
    """
    cleaned = regexp_replace(lower(trim(coalesce(url, lit("")))), r"[\x00-\x20]", "%20")
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(:\d+)?(?=[/?#]|$)"
    host, port, path, query = (
        regexp_extract(cleaned, pattern + r"/?([^?#]*)\??([^#]*)", group)
        for group in range(1, 5)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        concat_ws("?", path, nullif(sorted_query, lit(""))),
    )


def merge_index(
    captures: DataFrame,
    captures_per_range: int = CAPTURES_PER_RANGE,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Index the captures from `warc.read_archives` by URL key and capture time, to the second.

    Adds `url_key`, the global `position`, the `capture_no` within that key (both 1-based) and the
    `cdxj` line. Ties are broken by the rest of the line, which starts with the page id as text.
    Captures with a null timestamp sort first within their key, and duplicate rows are preserved.
    Payloads and extra columns are dropped. Empty input produces an empty result.
    """
    spark = captures.sparkSession
    with working_folder(spark) as scratch_dir:
        lines = store(captures.select(_cdxj_line().alias("line")), scratch_dir)
        splitters = _sample_range_boundaries(lines, captures_per_range)
        blocks = lines.sortWithinPartitions("line").mapInArrow(
            partial(_split_run_into_blocks, splitters, block_lines),
            "range long, after string, run long, number long, lines array<string>",
        )
        sorted_blocks = blocks.repartition("range").sortWithinPartitions(
            "range", "after", "run", "number"
        )
        schema = (
            "range long, position long, capture_no long, url_key string, cdxj string"
        )
        merged = store(sorted_blocks.mapInArrow(_merge_ranges, schema))

    details = from_json(split("cdxj", " ", 3)[2], CAPTURE_SCHEMA)
    with_offsets = merged.join(_range_starts(merged), "range").withColumn(
        "details", details
    )
    return with_offsets.select(
        "url_key",
        (col("position") + col("lines_before")).alias("position"),
        (col("capture_no") + expr("if(url_key = open_key, open_count, 0)")).alias(
            "capture_no"
        ),
        "details.*",
        "cdxj",
    )


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree. The merge is stable: ties go to the earlier run.

    Each internal node stores the loser of its comparison. After the winner is emitted, the next
    line of its run is compared only along the path from its leaf to the root.
    """

    def next_entry(run_id: int) -> tuple[bool, str, int]:
        line = next(runs[run_id], None)
        return line is None, line or "", run_id

    n_runs = len(runs)
    winners = [None] * n_runs + [next_entry(i) for i in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, line, run_id = winners[1] if runs else (True, "", 0)
    while not exhausted:
        yield line
        winner = next_entry(run_id)
        node = (n_runs + run_id) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, line, run_id = winner


def _cdxj_line() -> Column:
    csv_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyyMMddHHmmss",
        "nullValue": "-",
    }
    timestamp = to_csv(struct("fetched_at"), csv_options)
    details = to_json(
        struct(*StructType.fromDDL(CAPTURE_SCHEMA).names), {"timeZone": "UTC"}
    )
    return concat_ws(" ", url_key(col("url")), timestamp, details)


def _sample_range_boundaries(lines: DataFrame, captures_per_range: int) -> list[str]:
    """Choose splitters for evenly sized ranges, using a fixed number of samples per range."""
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_lines = lines.count()
    modulus = (
        min(captures_per_range, n_lines // (4 * n_partitions)) // _SAMPLE_PER_RANGE + 1
    )
    sample = (
        lines.filter(pmod(xxhash64("line"), lit(modulus)) == 0).distinct().collect()
    )
    return sorted(line for (line,) in sample)[_SAMPLE_PER_RANGE::_SAMPLE_PER_RANGE]


def _split_run_into_blocks(
    splitters: list[str], block_lines: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a sorted run into blocks, each tagged with the line `after` which the merge reads it."""
    run_id = TaskContext.get().partitionId()
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    blocks = (
        {
            "range": range_id,
            "after": prev[-1],
            "run": run_id,
            "number": block_no,
            "lines": block,
        }
        for range_id, range_lines in groupby(lines, partial(bisect_right, splitters))
        for block_no, (prev, block) in enumerate(
            pairwise(chain([[""]], batched(range_lines, block_lines)))
        )
    )
    return (
        pa.RecordBatch.from_pylist(chunk) for chunk in batched(blocks, _BATCH_BLOCKS)
    )


def _open_runs(blocks: Iterator[dict]) -> list[Iterator[str]]:
    """Return a line iterator per run in one range. `blocks` must be in the merge's read order."""
    next_block = next(blocks)

    def iter_run_lines(block: dict) -> Iterator[str]:
        nonlocal next_block
        yield from block["lines"]
        while next_block and next_block["run"] == block["run"]:
            block, next_block = next_block, next(blocks, None)
            yield from block["lines"]

    runs = []
    while next_block and next_block["number"] == 0:
        runs.append(iter_run_lines(next_block))
        next_block = next(blocks, None)
    return runs


def _merge_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_index_rows() -> Iterator[dict]:
        blocks = chain.from_iterable(batch.to_pylist() for batch in batches)
        for range_id, range_blocks in groupby(blocks, itemgetter("range")):
            lines = enumerate(merge_runs(_open_runs(range_blocks)), 1)
            for key, captures in groupby(
                lines, lambda entry: entry[1].partition(" ")[0]
            ):
                for number, (position, line) in enumerate(captures, 1):
                    yield dict(
                        range=range_id,
                        position=position,
                        capture_no=number,
                        url_key=key,
                        cdxj=line,
                    )

    return map(
        pa.RecordBatch.from_pylist,
        batched(iter_index_rows(), _BATCH_BLOCKS * BLOCK_LINES),
    )


def _range_starts(merged: DataFrame) -> DataFrame:
    """Return each range's line offset, plus the preceding URL key and its running capture count."""
    last_row = F.max(struct("position", "url_key", "capture_no"))
    offsets = []
    lines_before = 0
    prev_key = None
    prev_count = 0
    for range_id, (size, key, count) in sorted(
        merged.groupBy("range").agg(last_row).collect()
    ):
        offsets.append((range_id, lines_before, prev_key, prev_count))
        lines_before += size
        prev_key, prev_count = key, count + prev_count * (key == prev_key)
    schema = "range long, lines_before long, open_key string, open_count long"
    return broadcast_if_small(
        create_local_dataframe(merged.sparkSession, offsets, schema)
    )
