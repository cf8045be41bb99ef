"""Corpus-wide exact substring deduplication at the byte level.

A window is 100 consecutive bytes of one document. Duplicate windows are the intervals of a merged
Burrows-Wheeler transform (BWT) whose rows share 100 symbols. A single BWT of the whole corpus would
need a shuffle for every pass, so Spark first partitions the text into independent merges:

1. The anchor (minimizer) of a window is the minimum hash of its 32-byte substrings. Identical
   windows have the same anchor, so a window whose anchor occurs once in the corpus is unique.
2. Every other anchor gets a group key derived from one of its occurrences. Neighbouring anchors of
   a duplicated passage tend to get the same key, so the passage is shuffled in long pieces rather
   than window by window.
3. Each task takes whole groups, builds the BWTs of their shards and merges them.
4. A group too large for one merge is split. Each part keeps the first occurrence of each window,
   and these are regrouped in the next round using longer anchors, up to the full window length.
   However often a passage is duplicated, each task receives only a bounded share of it.

Hashes are only used for partitioning. Every removal is based on comparing the actual bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from jetstrata.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    binary_array,
    run_start_mask,
    sliding_uint64,
    flatten_bytes,
    list_array,
    ranges_to_mask,
    mask_to_ranges,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    slice_batches,
)
from jetstrata.llm.burrows_wheeler import END, mark_repeated_substrings
from jetstrata.llm.corpus import (
    SPANS_TYPE,
    limit_arrow_batch_size,
    deduplicate_by_id,
    store,
    text_or_empty,
)
from jetstrata.sources.scratch import working_folder

PASSAGE_BYTES = 100
GROUP_BYTES = 2**17

_ANCHOR_BYTES = 32
_PIECE_WINDOWS = 4096
_HASH_BATCH_BYTES = 2**16

# A piece covers `windows` consecutive windows from `start`; `occurrences` is its anchor count.
# A row with null `bytes` marks its windows as duplicates.
_PIECE_SCHEMA = (
    "doc_id long, start long, windows long, group long, occurrences long, bytes binary"
)
_PIECE_COLUMNS = [column.split()[0] for column in _PIECE_SCHEMA.split(",")]


def deduplicate_passages(
    docs: DataFrame, length: int = PASSAGE_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` byte spans and the `kept` bytes for each document.

    A byte is removed if it lies in a window of `length` UTF-8 bytes that also occurs in a document
    with a smaller id or starts earlier in the same document. Matches may overlap, never cross
    documents and are detected on the original input. A removal can split a multi-byte character;
    use `make_valid_utf8` to convert `kept` back to text. `group_bytes` bounds the memory used per
    merge and does not affect the result.

    A null text is treated as empty. Texts shorter than `length` and rows with a null id are left
    unchanged. Rows that share an id are deduplicated to the one with the maximum text value. Long
    texts are shuffled in pieces. Other columns are dropped, and empty input produces empty output.
    """
    if not 8 <= length <= min(2**15, group_bytes // 4):
        raise ValueError(
            "length must be from 8 to 32768, and at most a quarter of group_bytes"
        )
    limit_arrow_batch_size(docs)
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), text_or_empty()))
    with working_folder(docs.sparkSession) as scratch:
        pieces = _find_candidate_pieces(texts.dropna(), length, scratch)
        duplicates = reduce(
            DataFrame.union, _merge_in_rounds(pieces, length, group_bytes, scratch)
        )
        runs = store(_runs_by_document(duplicates.select("doc_id", "start", "windows")))
    return _join_runs(texts, runs, "left").mapInArrow(
        partial(_remove_spans, length),
        f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
    )


def _find_candidate_pieces(texts: DataFrame, length: int, scratch: str) -> DataFrame:
    """Return the pieces of text whose anchors occur more than once, each with its group key."""
    with working_folder(texts.sparkSession) as anchor_scratch:
        schema = "doc_id long, start int, windows int, anchor long, occurrences int"
        anchors = store(
            texts.mapInArrow(partial(_compute_anchors, length), schema), anchor_scratch
        )
        position_hash = xxhash64("doc_id", floor(col("start") / _PIECE_WINDOWS))
        groups = anchors.groupBy("anchor").agg(
            F.min(position_hash).alias("group"), F.sum("occurrences").alias("total")
        )
        candidates = anchors.join(
            store(groups.filter("total > 1"), anchor_scratch), "anchor"
        )
        runs = _runs_by_document(
            candidates.select("doc_id", "start", "windows", "group")
        )
        runs = store(runs, scratch)
    pieces = _join_runs(texts, runs, "inner").mapInArrow(
        partial(_extract_pieces, length), _PIECE_SCHEMA
    )
    return store(pieces, scratch)


def _join_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Sort-merge join texts with their runs, which grow with corpus size so are never broadcast."""
    return texts.join(runs.hint("merge"), "doc_id", how)


def _runs_by_document(runs: DataFrame) -> DataFrame:
    sorted_runs = sort_array(collect_list(struct(*runs.drop("doc_id").columns)))
    return runs.repartition("doc_id").groupBy("doc_id").agg(sorted_runs.alias("runs"))


def _merge_in_rounds(
    pieces: DataFrame, length: int, group_bytes: int, scratch: str
) -> Iterator[DataFrame]:
    """Yield the duplicates found in each round, stopping after a round that splits no group."""
    size = col("windows") + length
    anchor_bytes = min(_ANCHOR_BYTES, length)
    yield pieces.limit(0)
    while total_bytes := pieces.agg(F.sum(size)).first()[0]:
        part_counts = pieces.groupBy("group").agg(
            ceil(F.sum(size) / group_bytes).alias("parts")
        )
        joined = pieces.join(
            store(part_counts.filter("parts > 1"), scratch), "group", "left"
        )
        salt = pmod(xxhash64("doc_id", "start", lit(total_bytes)), "parts")
        merge_key = pmod(xxhash64("group", salt), lit(total_bytes // group_bytes + 1))
        anchor_bytes = (
            length if length - anchor_bytes < 20 else (anchor_bytes + length) // 2
        )
        grouped = joined.withColumn("merge", merge_key).groupBy("merge")
        results = store(
            grouped.applyInArrow(_make_merge_fn(length, anchor_bytes), _PIECE_SCHEMA),
            scratch,
        )
        yield results.filter(isnull("group"))
        pieces = results.filter(isnotnull("group"))


def _anchor_runs(
    data: np.ndarray, mask: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that are selected by `mask` and share an anchor.

    Return the start, window count, anchor and anchor occurrence count of each run.
    """
    n_windows = max(len(data) - length + 1, 0)
    hashes = sliding_uint64(data) * GOLDEN_GAMMA
    width = 8
    while step := min(width, anchor_bytes - width):
        mixed = hashes[:-step] >> np.uint64(29)
        mixed ^= hashes[:-step]
        mixed += hashes[step:]
        mixed *= GOLDEN_GAMMA
        hashes, width = mixed, width + step
    anchors = hashes = hashes.view(np.int64)
    while step := min(width - anchor_bytes + 1, length - width):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step
    anchors = anchors[:n_windows]
    mask = mask[:n_windows]

    bounds = np.append(
        np.flatnonzero(run_start_mask(anchors) | run_start_mask(mask)), n_windows
    )
    starts = bounds[:-1][mask[bounds[:-1]]]
    ends = bounds[1:][mask[bounds[:-1]]]
    # In periodic text, the anchor re-enters the window before its previous occurrence slides out.
    entry_positions = np.flatnonzero(
        hashes[length - anchor_bytes :][:n_windows] == anchors
    )
    n_reentries = np.searchsorted(entry_positions, ends) - np.searchsorted(
        entry_positions, starts + 1
    )
    return starts, ends - starts, anchors[starts], n_reentries + 1


def _valid_window_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start positions whose `length`-byte window fits within one text."""
    return ranges_to_mask(
        offsets[-1], offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])
    )


def _compute_anchors(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=_HASH_BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        is_valid = _valid_window_mask(offsets, length)
        # Process very long texts in chunks. An anchor at a chunk boundary is counted twice, which
        # is harmless.
        for chunk_start in range(0, len(data), SLICE_BYTES):
            chunk = slice(chunk_start, chunk_start + SLICE_BYTES + length - 1)
            starts, windows, anchors, occurrences = _anchor_runs(
                data[chunk], is_valid[chunk], length, min(_ANCHOR_BYTES, length)
            )
            row = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": (chunk_start + starts - offsets[row]).astype(np.int32),
                    "windows": windows.astype(np.int32),
                    "anchor": anchors,
                    "occurrences": occurrences.astype(np.int32),
                }
            )


def _flatten_runs(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the batch row index of each run, followed by one array per run field."""
    row = segment_ids(
        sizes_to_offsets(batch["runs"].value_lengths().fill_null(0).to_numpy())
    )
    fields = batch["runs"].flatten().flatten()
    return [row, *(field.to_numpy().astype(np.int64) for field in fields)]


def _extract_run_bytes(
    data: np.ndarray, starts: np.ndarray, windows: np.ndarray, length: int
) -> pa.Array:
    sizes = windows + length - 1
    return binary_array(data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


def _extract_pieces(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs of the same group and extract their bytes in pieces of bounded size."""
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        row, start, windows, group = _flatten_runs(batch)
        is_new_span = (
            run_start_mask(row)
            | run_start_mask(group)
            | (start != np.roll(start + windows, 1))
        )
        first_runs = np.flatnonzero(is_new_span)
        merged_windows = np.add.reduceat(windows, first_runs)

        n_pieces = -(-merged_windows // _PIECE_WINDOWS)
        run = np.repeat(first_runs, n_pieces)
        piece_offset = concat_ranges(0, n_pieces) * _PIECE_WINDOWS
        row, start = row[run], start[run] + piece_offset
        windows = np.minimum(
            np.repeat(merged_windows, n_pieces) - piece_offset, _PIECE_WINDOWS
        )
        content = _extract_run_bytes(data, offsets[row] + start, windows, length)
        min_occurrences = np.full(len(run), 2)
        columns = [
            batch["doc_id"].take(row),
            start,
            windows,
            group[run],
            min_occurrences,
            content,
        ]
        yield pa.record_batch(columns, _PIECE_COLUMNS)


def _make_merge_fn(
    length: int, next_anchor_bytes: int
) -> Callable[[pa.Table], pa.Table]:
    """Build the `applyInArrow` function that runs one merge.

    It returns the duplicate windows and, for groups that were split, the pieces for the next round.
    """

    def merge(table: pa.Table) -> pa.Table:
        _, group = np.unique(table["group"].to_numpy(), return_inverse=True)
        is_candidate = np.bincount(group, table["occurrences"].to_numpy())[group] > 1
        table = table.filter(is_candidate | table["parts"].is_valid().to_numpy())
        if not len(table):
            return table.select(_PIECE_COLUMNS)
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])

        data, offsets = flatten_bytes(table["bytes"].combine_chunks())
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], END)
        is_duplicate = mark_repeated_substrings(symbols, length)[symbols != END]

        def build_rows(starts: np.ndarray, *columns: np.ndarray | pa.Array) -> pa.Table:
            piece = np.searchsorted(offsets, starts, "right") - 1
            start = table["start"].to_numpy()[piece] + starts - offsets[piece]
            return pa.table(
                [table["doc_id"].take(piece), start, *columns], _PIECE_COLUMNS
            )

        starts, ends = mask_to_ranges(is_duplicate)
        nulls = [
            pa.nulls(len(starts), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.binary())
        ]
        duplicates = build_rows(starts, ends - starts, *nulls)
        is_split = table["parts"].is_valid().to_numpy()
        if not is_split.any():
            return duplicates
        is_pending = (
            _valid_window_mask(offsets, length)
            & ~is_duplicate
            & np.repeat(is_split, np.diff(offsets))
        )
        starts, windows, *anchor_columns = _anchor_runs(
            data, is_pending, length, next_anchor_bytes
        )
        content = _extract_run_bytes(data, starts, windows, length)
        return pa.concat_tables(
            [duplicates, build_rows(starts, windows, *anchor_columns, content)]
        )

    return merge


def _remove_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        row, start, windows = _flatten_runs(batch)
        end = start + windows + length - 1
        is_new_span = run_start_mask(row) | (start > np.roll(end, 1))
        row = row[is_new_span]
        start = start[is_new_span]
        end = end[np.roll(is_new_span, -1)]

        span_offsets = np.searchsorted(row, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [start.astype(np.int32), end.astype(np.int32)], ["start", "end"]
        )
        kept_bytes = data[
            ~ranges_to_mask(len(data), offsets[row] + start, offsets[row] + end)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": list_array(spans, span_offsets),
                "kept": binary_array(
                    kept_bytes, offsets - sizes_to_offsets(end - start)[span_offsets]
                ),
            }
        )
