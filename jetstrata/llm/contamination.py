"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is represented by its three-word shingles and their offsets. A
document span matches the window if enough shingles (by default all) occur at the same offsets. If
at most `m` may be missing, at least one of any `m + 1` must be present, so only the `m + 1` that
are rarest in the corpus (the window's prefix) are joined to the documents. Length and position
filters then prune the candidates, and the rest are verified word by word.

The corpus is scanned twice, once to count shingles and once to probe, and its texts are never
shuffled. The benchmark can be any size because only its Bloom filters are broadcast.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    rank,
    sequence,
    sort_array,
    struct,
    transform,
)

from jetstrata.llm.arrays import (
    list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    slice_batches,
)
from jetstrata.llm.bloom import BloomFilter, build_bloom_filter
from jetstrata.llm.corpus import (
    join_packed_docs,
    limit_arrow_batch_size,
    row_key,
    positions_to_spans,
    share,
    store,
    text_or_empty,
)
from jetstrata.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    count_shingles,
    split_words,
)
from jetstrata.sources.scratch import working_folder

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
CONTAMINATED_PERCENT = 5


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment_percent: int = 100,
    contaminated_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `hits`, `item_ids` and `contaminated` per row of `docs`.

    `benchmark` must have `item_id` and `text` columns. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased. An item shorter than `window_words` forms a single
    window. `hits` holds the word spans covered by any window match, and a document is contaminated
    if they cover at least `contaminated_percent` of its words. Setting `containment_percent` below
    100 allows matches with some substituted words.

    Null and empty texts have no words. Each row is evaluated on its own text, of any length, even
    if its id is null or duplicated; `row_key` identifies the row. Items with a null id produce hits
    but are omitted from `item_ids`, and duplicate items are listed once. Other columns are ignored.
    An empty benchmark produces no hits, and empty `docs` produces an empty result.
    """
    if not 0 < containment_percent <= 100:
        raise ValueError("containment_percent must be from 1 to 100")
    limit_arrow_batch_size(docs)
    texts = docs.select(row_key(), text_or_empty())
    with working_folder(docs.sparkSession) as scratch_dir:
        windows = store(_build_benchmark_windows(benchmark, window_words), scratch_dir)
        max_window_sizes = _max_window_sizes(windows)
        shingle_counts = _count_shingles(texts, windows, list(max_window_sizes))
        prefixes = store(
            _select_prefix_shingles(windows, shingle_counts, containment_percent)
        )
    probes = store(_build_probes(texts, prefixes, max_window_sizes))

    covered = transform(
        collect_set("span"), lambda span: sequence(span.start, span.end - 1)
    )
    matches = (
        _verify_matches(probes, prefixes)
        .groupBy("row_key")
        .agg(
            sort_array(array_distinct(flatten(covered))).alias("positions"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    word_counts = probes.filter(isnull("shingle")).select("row_key", "n_words")
    positions = coalesce("positions", array())
    n_hit = F.size(positions).cast("long")
    meets_threshold = 100 * n_hit >= contaminated_percent * col("n_words")
    return word_counts.join(matches, "row_key", "left").select(
        "row_key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        positions_to_spans(positions).alias("hits"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
        "row_key",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of `docs` flagged by `detect_contamination`, leaving the rest unchanged."""
    report = detect_contamination(docs, benchmark, **options)
    contaminated_keys = store(
        report.filter("contaminated").select("row_key").distinct()
    )
    return join_packed_docs(docs, row_key(), contaminated_keys, "left_anti").select(
        "doc.*"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct sliding windows as `words` and `shingles` arrays."""

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], NON_ALPHANUMERIC)
            n_windows = count_shingles(words.counts, window_words)
            item_idx = segment_ids(sizes_to_offsets(n_windows))
            starts = concat_ranges(words.offsets[:-1], n_windows)
            sizes = np.minimum(words.counts, window_words)[item_idx]
            n_shingles = count_shingles(sizes, SHINGLE_WORDS)
            shingles = words.shingles(SHINGLE_WORDS)[concat_ranges(starts, n_shingles)]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_idx),
                    "words": list_array(
                        words.spelled(concat_ranges(starts, sizes)),
                        sizes_to_offsets(sizes),
                    ),
                    "shingles": list_array(
                        shingles.view(np.int64), sizes_to_offsets(n_shingles)
                    ),
                }
            )

    items = benchmark.select("item_id", text_or_empty())
    schema = f"{items.drop('text').schema.toDDL()}, words array<binary>, shingles array<long>"
    return items.mapInArrow(extract_windows, schema).distinct()


def _max_window_sizes(windows: DataFrame) -> dict[int, int]:
    """Map each shingle size to its maximum window size. Very short items have shorter shingles."""
    size = F.size("words")
    return dict(
        windows.groupBy(least(size, lit(SHINGLE_WORDS))).agg(F.max(size)).collect()
    )


def _candidate_shingles(
    words: TokenizedTexts, size: int, wanted: BloomFilter
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and hash of each full `size`-word shingle passing the filter."""
    shingles = words.shingles(size)
    starts = wanted.passing(shingles)
    text_idx = np.searchsorted(words.offsets, starts, "right") - 1
    in_bounds = starts + size <= words.offsets[text_idx + 1]
    return (
        text_idx[in_bounds],
        starts[in_bounds],
        shingles[starts[in_bounds]].view(np.int64),
    )


def _count_shingles(
    texts: DataFrame, windows: DataFrame, sizes: list[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across all documents."""
    shingles = windows.select(explode("shingles").alias("shingle"))
    bloom_filter = share(texts.sparkSession, build_bloom_filter(shingles, "shingle"))

    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], NON_ALPHANUMERIC)
            for size in sizes:
                *_, hashes = _candidate_shingles(words, size, bloom_filter.value)
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["shingle", "n"]
                )

    partial_counts = texts.select("text").mapInArrow(
        count_per_batch, "shingle long, n long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n").alias("occurrences"))


def _select_prefix_shingles(
    windows: DataFrame, shingle_counts: DataFrame, containment_percent: int
) -> DataFrame:
    """Select each window's `may_miss + 1` rarest shingles. Any match must contain at least one."""
    min_overlap = ceil(F.size("shingles") * containment_percent / 100)
    exploded = windows.select(
        "item_id",
        "words",
        (F.size("shingles") - min_overlap).alias("may_miss"),
        posexplode("shingles").alias("offset", "shingle"),
    )
    rarest_first = Window.partitionBy("item_id", "words").orderBy(
        "occurrences", "offset"
    )
    ranked = exploded.join(shingle_counts, "shingle", "left").withColumn(
        "n", rank().over(rarest_first)
    )
    return ranked.filter(col("n") <= col("may_miss") + 1).select(exploded.columns)


def _build_probes(
    texts: DataFrame, prefixes: DataFrame, longest: Mapping[int, int]
) -> DataFrame:
    """Emit a null-shingle row per document and a row with context per candidate prefix shingle."""
    bloom_filter = share(texts.sparkSession, build_bloom_filter(prefixes, "shingle"))
    return texts.mapInArrow(
        partial(_probe_batches, bloom_filter, longest),
        f"{texts.drop('text').schema.toDDL()}, n_words long, shingle long, position long,"
        " context_start long, context array<binary>",
    )


def _probe_batches(
    wanted: Broadcast, longest: Mapping[int, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    names = ["row_key", "n_words", "shingle", "position", "context_start", "context"]
    for batch in slice_batches(batches):
        words = split_words(batch["text"], NON_ALPHANUMERIC)
        nulls = [
            pa.nulls(len(batch), dtype)
            for dtype in [pa.int64()] * 3 + [pa.list_(pa.binary())]
        ]
        yield pa.record_batch([batch["row_key"], words.counts, *nulls], names)
        for size, window_words in longest.items():
            text_idx, word_idx, shingles = _candidate_shingles(
                words, size, wanted.value
            )
            offset = words.offsets[text_idx]
            start = np.maximum(word_idx + size - window_words, offset)
            length = (
                np.minimum(word_idx + window_words, words.offsets[text_idx + 1]) - start
            )
            context = list_array(
                words.spelled(concat_ranges(start, length)), sizes_to_offsets(length)
            )
            columns = [
                batch["row_key"].take(text_idx),
                words.counts[text_idx],
                shingles,
            ]
            yield pa.record_batch(
                [*columns, word_idx - offset, start - offset, context], names
            )


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates against their windows and return the word `span` of each match."""
    size = F.size("words")
    start = col("position") - col("offset")
    candidates = probes.join(prefixes, "shingle").filter(
        start.between(0, col("n_words") - size)
    )
    context_offset = greatest(start - col("context_start"), lit(0)).cast("int")
    doc_words = F.slice("context", context_offset + 1, size)
    is_match = (doc_words == col("words")) | (
        _count_missing_shingles(doc_words) <= col("may_miss")
    )
    span = struct(
        start.cast("int").alias("start"), (start + size).cast("int").alias("end")
    )
    return candidates.filter(is_match).select("row_key", "item_id", span.alias("span"))


def _count_missing_shingles(doc_words: Column) -> Column:
    def is_mismatch(start: Column) -> Column:
        return F.slice(doc_words, start, SHINGLE_WORDS) != F.slice(
            "words", start, SHINGLE_WORDS
        )

    n_shingles = greatest(F.size("words") - SHINGLE_WORDS + 1, lit(1))
    return F.size(F.filter(sequence(lit(1), n_shingles), is_mismatch))
