"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes its own partition, so building the index shuffles only the term counts needed for
global statistics. Queries are broadcast in bounded-size blocks, along with each term's global IDF.
Scores are therefore comparable across shards, and merging the per-shard results gives the exact
global top k. A first pass over an eighth of the shards sets a score threshold for each query, which
lets the remaining shards prune from the start and return few hits beyond the final results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    inline,
    lit,
    log1p,
    pmod,
    row_number,
    xxhash64,
)

from jetstrata.llm.arrays import (
    run_start_mask,
    list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    slice_batches,
)
from jetstrata.llm.corpus import (
    select_texts_with_id,
    limit_arrow_batch_size,
    deduplicate_by_id,
    share,
    store,
    text_or_empty,
)
from jetstrata.llm.wand import SCORE_UNIT, ScoredShard, build_scored_shard
from jetstrata.llm.words import NON_ALPHANUMERIC, split_words
from jetstrata.sources.scratch import working_folder

SHARD_WORDS = 2**21
BLOCK_TERMS = 2**21

_FIRST_PASS_DIVISOR = 8
_SHARD_DOCS = 2**15

# Each shard is one row of packed arrays. Documents are numbered in length order to keep block-max
# bounds tight. Term `i` has `counts[i]` postings, each a (document, term frequency) pair.
_ARRAY_DTYPES = {
    "doc_ids": "<i8",
    "lengths": "<u4",
    "terms": "<i8",
    "counts": "<u4",
    "docs": "<u2",
    "frequencies": "<u4",
}
_SHARD_SCHEMA = "shard long, n_docs long, n_words long, " + ", ".join(
    f"{name} binary" for name in _ARRAY_DTYPES
)
_TERM_SCHEMA = "term long, n_docs long"
_HIT_SCHEMA = "query_id long, doc_id long, units long"


@dataclass(frozen=True)
class Index:
    """An inverted index, with posting lists in `shards` and document frequencies in `terms`."""

    shards: DataFrame
    terms: DataFrame


@dataclass(frozen=True)
class _QueryBlock:
    """A block of tokenized queries that are broadcast together.

    Query `i` has the terms `terms[asked[offsets[i]:offsets[i + 1]]]` and minimum score `floors[i]`.
    """

    query_ids: np.ndarray
    offsets: np.ndarray
    asked: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    floors: np.ndarray


def build_index(
    docs: DataFrame, index_dir: str, shard_words: int = SHARD_WORDS
) -> Index:
    """Build an inverted index of `docs` in `index_dir`, which must not already contain one.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased, stored as
    64-bit hashes. Null or empty texts count as documents but match nothing. Rows with a null ID are
    dropped, and duplicate IDs keep the lexicographically greatest text. Other columns are ignored.
    """
    limit_arrow_batch_size(docs)
    spark = docs.sparkSession
    texts = deduplicate_by_id(select_texts_with_id(docs))
    shards = texts.mapInArrow(partial(_index_batches, shard_words), _SHARD_SCHEMA)
    shards.write.option("maxRecordsPerFile", 1).parquet(f"{index_dir}/shards")
    stored_shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{index_dir}/shards")
    counts = stored_shards.select("terms", "counts").mapInArrow(
        _term_counts, _TERM_SCHEMA
    )
    counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs")).write.parquet(
        f"{index_dir}/terms"
    )
    return open_index(spark, index_dir)


def open_index(spark: SparkSession, index_dir: str) -> Index:
    """Load the index that `build_index` wrote to `index_dir`."""
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{index_dir}/shards")
    return Index(shards, spark.read.schema(_TERM_SCHEMA).parquet(f"{index_dir}/terms"))


def search(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top `k` hits per query (`query_id`, `text`), with `rank`, `doc_id` and `score`.

    Each distinct query term contributes `idf * f * (k1 + 1) / (f + k1 * (1 - b + b * length /
    mean length))`, with `idf = ln(1 + (N - n + 0.5) / (n + 0.5))`, rounded up to a precision of
    about 1e-7. Ties are broken by ascending `doc_id`. Only documents containing a query term are
    returned, so a null or empty query, or an empty index, yields no rows. Queries are never
    truncated. Those with a null ID are dropped, and duplicate IDs keep the lexicographically
    greatest text.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be positive, k1 not negative, and b from 0 to 1")
    spark = queries.sparkSession
    n_docs, n_words = index.shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
    damping = k1 * (1 - b), k1 * b * n_docs / n_words if n_words else 0.0
    in_first_pass = pmod(xxhash64("shard"), lit(_FIRST_PASS_DIVISOR)) == 0

    with working_folder(spark) as scratch_dir, working_folder(spark) as hits_dir:

        def store_top_hits(shards: DataFrame, block: _QueryBlock) -> DataFrame:
            broadcast_block = share(spark, block)
            hit_lists = shards.mapInArrow(
                partial(_search_batches, broadcast_block, k, damping),
                "query_id long, doc_id array<long>, units array<long>",
            )
            hits = hit_lists.select("query_id", inline(arrays_zip("doc_id", "units")))
            top_hits = store(_top_k_hits(hits, k), hits_dir)
            broadcast_block.destroy()
            return top_hits

        for block in _query_blocks(
            queries, index, n_docs or 0, block_terms, scratch_dir
        ):
            first_pass_hits = store_top_hits(index.shards.where(in_first_pass), block)
            store_top_hits(
                index.shards.where(~in_first_pass),
                _raise_score_thresholds(block, first_pass_hits, k),
            )
        merged_hits = _top_k_hits(
            spark.read.schema(_HIT_SCHEMA).parquet(hits_dir, recursiveFileLookup=True),
            k,
        )
        score = col("units") * (SCORE_UNIT * (k1 + 1))
        return store(
            merged_hits.select("query_id", "rank", "doc_id", score.alias("score"))
        )


def _index_batches(
    shard_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bounded_batches = (
        batch.slice(start, _SHARD_DOCS)
        for batch in slice_batches(batches, limit=shard_words // 4)
        for start in range(0, len(batch), _SHARD_DOCS)
    )
    buffer, n_docs, n_words = [], 0, 0
    for batch in bounded_batches:
        words = split_words(batch["text"], NON_ALPHANUMERIC)
        buffer.append(
            (
                batch["doc_id"].to_numpy().copy(),
                words.counts,
                words.hashes.view(np.int64),
            )
        )
        n_docs = n_docs + len(batch)
        n_words = n_words + len(words.hashes)
        if n_words >= shard_words or n_docs >= _SHARD_DOCS:
            yield _build_inverted_shard(*map(np.concatenate, zip(*buffer, strict=True)))
            buffer, n_docs, n_words = [], 0, 0
    if buffer:
        yield _build_inverted_shard(*map(np.concatenate, zip(*buffer, strict=True)))


def _build_inverted_shard(
    doc_ids: np.ndarray, lengths: np.ndarray, word_hashes: np.ndarray
) -> pa.RecordBatch:
    length_order = np.lexsort([doc_ids, lengths])
    term_doc_keys, terms = pd.factorize(word_hashes, sort=True)
    term_doc_keys <<= 16
    term_doc_keys |= np.repeat(np.argsort(length_order).astype(np.uint16), lengths)
    term_doc_keys.sort()
    run_starts = np.flatnonzero(run_start_mask(term_doc_keys))
    postings = term_doc_keys[run_starts]
    arrays = {
        "doc_ids": doc_ids[length_order],
        "lengths": lengths[length_order],
        "terms": terms,
        "counts": np.bincount(postings >> 16),
        "docs": postings & 0xFFFF,
        "frequencies": np.diff(run_starts, append=len(term_doc_keys)),
    }
    metadata = {
        "shard": doc_ids.min(),
        "n_docs": len(doc_ids),
        "n_words": len(word_hashes),
    }
    packed = {
        name: arrays[name].astype(dtype).tobytes()
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.RecordBatch.from_pylist([metadata | packed])


def _unpack_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        names = _ARRAY_DTYPES.keys() & batch.schema.names
        for row in range(len(batch)):
            packed = {name: batch[name][row].as_buffer() for name in names}
            yield {
                name: np.frombuffer(packed[name], _ARRAY_DTYPES[name]) for name in names
            }


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _unpack_shards(batches):
        yield pa.record_batch(
            {"term": shard["terms"], "n_docs": shard["counts"].astype(np.int64)}
        )


def _query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"], NON_ALPHANUMERIC)
        query_ids = batch["query_id"].take(segment_ids(words.offsets))
        yield pa.record_batch(
            {"query_id": query_ids, "term": words.hashes.view(np.int64)}
        )


def _query_blocks(
    queries: DataFrame, index: Index, n_docs: int, block_terms: int, scratch_dir: str
) -> Iterator[_QueryBlock]:
    """Group whole queries into blocks of about `block_terms` terms, dropping unindexed terms."""
    texts = queries.select(col("query_id").cast("long"), text_or_empty()).dropna()
    query_terms = deduplicate_by_id(texts, "query_id").mapInArrow(
        _query_terms, "query_id long, term long"
    )
    idf = log1p((n_docs - col("n_docs") + 0.5) / (col("n_docs") + 0.5)).alias("weight")
    matched_terms = (
        query_terms.distinct().join(index.terms, "term").select("query_id", "term", idf)
    )
    matched_terms = store(matched_terms, scratch_dir)

    n_blocks = -(-matched_terms.count() // block_terms)
    partitioned_terms = matched_terms.withColumn(
        "block", pmod(xxhash64("query_id"), lit(max(n_blocks, 1)))
    )
    partitioned_terms.hint("rebalance", "block").write.partitionBy("block").parquet(
        f"{scratch_dir}/queries"
    )
    stored_terms = queries.sparkSession.read.schema(partitioned_terms.schema).parquet(
        f"{scratch_dir}/queries"
    )
    for block_id in range(n_blocks):
        block = (
            stored_terms.where(col("block") == block_id)
            .drop("block")
            .toArrow()
            .sort_by("query_id")
        )
        query_ids, sizes = np.unique(block["query_id"], return_counts=True)
        terms, first_indices, query_terms = np.unique(
            block["term"], return_index=True, return_inverse=True
        )
        weights = block["weight"].to_numpy()[first_indices]
        thresholds = np.zeros_like(query_ids)
        yield _QueryBlock(
            query_ids, sizes_to_offsets(sizes), query_terms, terms, weights, thresholds
        )


def _raise_score_thresholds(
    block: _QueryBlock, top_hits: DataFrame, k: int
) -> _QueryBlock:
    """Copy `block`, setting each query's threshold to its k-th score in `top_hits`, if any."""
    kth_hits = top_hits.where(col("rank") == k).toArrow()
    thresholds = block.floors.copy()
    thresholds[np.searchsorted(block.query_ids, kth_hits["query_id"])] = kth_hits[
        "units"
    ]
    return replace(block, floors=thresholds)


def _score_postings(
    shard: dict[str, np.ndarray], block: _QueryBlock, damping: tuple[float, float]
) -> ScoredShard:
    """Look up the shard's posting list for each term in `block` and score every posting."""
    start, end = (
        np.searchsorted(shard["terms"], block.terms, side) for side in ("left", "right")
    )
    offsets = sizes_to_offsets(shard["counts"])
    counts = offsets[end] - offsets[start]
    postings = concat_ranges(offsets[start], counts)
    docs = shard["docs"][postings]
    frequencies = shard["frequencies"][postings]
    term_scores = frequencies / (
        frequencies + (damping[0] + damping[1] * shard["lengths"])[docs]
    )
    term_scores *= np.repeat(block.weights, counts)
    return build_scored_shard(len(shard["doc_ids"]), counts, docs, term_scores)


def _search_batches(
    shared: Broadcast,
    k: int,
    damping: tuple[float, float],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` hits in a partition, carrying thresholds over between shards."""
    block = shared.value
    top_doc_ids, top_scores = np.zeros((2, len(block.query_ids), k), np.int64)
    for shard in _unpack_shards(batches):
        scored_shard = _score_postings(shard, block, damping)
        for query_idx, (start, end) in enumerate(pairwise(block.offsets.tolist())):
            thresholds = np.maximum(top_scores[query_idx], block.floors[query_idx])
            docs, scores = scored_shard.best(block.asked[start:end], thresholds)
            if (meets_threshold := scores >= thresholds[-1]).any():
                candidate_ids = np.concatenate(
                    [top_doc_ids[query_idx], shard["doc_ids"][docs[meets_threshold]]]
                )
                scores = np.concatenate(
                    [top_scores[query_idx], scores[meets_threshold]]
                )
                top_indices = np.lexsort([candidate_ids, -scores])[:k]
                top_doc_ids[query_idx], top_scores[query_idx] = (
                    candidate_ids[top_indices],
                    scores[top_indices],
                )
    is_hit = top_scores > 0
    offsets = sizes_to_offsets(is_hit.sum(axis=1))
    hit_lists = {
        "doc_id": list_array(top_doc_ids[is_hit], offsets),
        "units": list_array(top_scores[is_hit], offsets),
    }
    yield pa.record_batch({"query_id": block.query_ids, **hit_lists}).filter(
        is_hit[:, 0]
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("units"), "doc_id")
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
