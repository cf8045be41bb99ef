"""Near-duplicate document detection using MinHash LSH and exact Jaccard verification.

1. Deduplicate documents with identical shingle sets.
2. Bucket documents by the bands of their MinHash signatures. The most central member of a bucket is
   its pivot, and all buckets with the same pivot form a candidate group. A cluster of near
   duplicates thus ends up in roughly one candidate group, however many buckets it spans.
3. Compare each member with its pivot, which resolves most candidate groups in linear time.
4. A member that does not match the pivot may still match another member. Prune those with too many
   unique shingles to do so, and compare the others with the rest of the group in tiles of bounded
   size. Each tile emits only enough edges to preserve connectivity.
5. Compute the connected components of the edges.

Bucket sizes are not capped, so two similar documents that share a bucket always end up in the same
component. With the default bands, the probability that a pair shares no bucket is about 3e-7 at
exactly 85 percent similarity, and about 6e-5 at 80 percent.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_and,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from jetstrata.llm.arrays import (
    list_array,
    sizes_to_offsets,
    segment_ids,
    slice_batches,
)
from jetstrata.llm.components import connected_components
from jetstrata.llm.corpus import (
    join_findings,
    join_packed_docs,
    limit_arrow_batch_size,
    deduplicate_by_id,
    store,
    text_or_empty,
)
from jetstrata.llm.sketch import band_keys, compute_shingle_sets, minhash_signatures
from jetstrata.sources.scratch import working_folder

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 32
BAND_ROWS = 6

# Target number of shingles per tile side. Each member counts as at least 1/_MAX_TILE_MEMBERS of it.
TILE_SHINGLES = 2**19
_MAX_TILE_MEMBERS = 1024
_SHINGLE_BATCH_SIZE = 2048


def find_near_duplicates(
    docs: DataFrame,
    similarity_percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each document.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented
    as a set of 64-bit shingle hashes; a text shorter than `shingle_words` is a single shingle. Two
    documents share an edge if the Jaccard similarity of their full sets is at least
    `similarity_percent`. A component is identified by its minimum id, which is the document kept.
    When lowering the similarity threshold, lower `band_rows` too.

    A null or blank text has no shingles and no edges. A row with a null id has no component and is
    kept. Rows that share an id are deduplicated to the one with the maximum text value. Other
    columns are dropped, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs)
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), text_or_empty()))
    with working_folder(docs.sparkSession) as scratch:
        sketch_fn = partial(_sketch_batches, shingle_words, bands, band_rows)
        schema = "doc_id long, size long, digest binary, buckets array<long>"
        sketches = store(texts.mapInArrow(sketch_fn, schema), scratch)
        aggs = F.min("doc_id").alias("node"), first("buckets").alias("buckets")
        nodes = store(
            sketches.dropna().filter("size > 0").groupBy("digest").agg(*aggs), scratch
        )

        candidates = store(_assign_bucket_pivots(nodes, scratch), scratch)
        shingle_sets = store(
            _candidate_shingle_sets(texts, candidates, shingle_words), scratch
        )
        members = store(
            _compare_with_pivots(candidates, shingle_sets, similarity_percent), scratch
        )
        non_pivot_edges = _find_non_pivot_edges(
            members, similarity_percent, tile_shingles, scratch
        )
        edges = store(non_pivot_edges, scratch).union(
            members.filter("linked").select("pivot", "node")
        )
        roots = connected_components(edges, scratch)

        with_roots = sketches.join(nodes.join(roots, "node", "left"), "digest", "left")
        component = when(isnotnull("doc_id"), coalesce("root", "node", "doc_id"))
        return store(
            with_roots.select(
                "doc_id",
                col("size").alias("n_shingles"),
                component.alias("component_id"),
                component.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def remove_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` marks as kept, unchanged."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        find_near_duplicates(docs, **settings).filter("NOT kept").select("doc_id")
    )
    return join_packed_docs(docs, col("doc_id"), duplicate_ids, "left_anti").select(
        "doc.*"
    )


def _sketch_batches(
    shingle_words: int, bands: int, band_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
        buckets = band_keys(
            minhash_signatures(shingles, offsets, bands * band_rows), bands
        )
        digests = [
            hashlib.sha256(shingles[a:b]).digest()[:16] for a, b in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "digest": digests,
                "buckets": list_array(buckets.ravel(), bands * np.arange(len(offsets))),
            }
        )


def _assign_bucket_pivots(nodes: DataFrame, scratch: str) -> DataFrame:
    """Pair each `node` with the `pivot` of each of its buckets.

    The pivot is the member whose shared buckets have the largest total size.
    """
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = store(
        entries.groupBy("bucket").count().filter("count > 1"), scratch
    )
    members = store(entries.join(shared_buckets, "bucket"), scratch)
    scored = members.withColumn(
        "centrality", F.sum("count").over(Window.partitionBy("node"))
    )
    pivots = scored.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).node.alias("pivot")
    )
    with_pivots = members.join(store(pivots, scratch), "bucket")
    return with_pivots.filter("node != pivot").select("pivot", "node").distinct()


def _candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute full shingle sets for only the documents that are in a candidate group."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = list_array(
                *compute_shingle_sets(batch["text"], shingle_words)
            )
            yield pa.record_batch({"node": batch["doc_id"], "shingles": shingle_sets})

    doc_ids = candidates.select(
        explode(array("pivot", "node")).alias("doc_id")
    ).distinct()
    candidate_texts = join_findings(texts, doc_ids, "doc_id", "left_semi")
    return candidate_texts.mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def _meets_jaccard_threshold(
    total_size: Column | np.ndarray, diff_size: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    """Check whether Jaccard similarity is at least `percent`, using integer arithmetic.

    `total_size` is the sum of both set sizes; `diff_size` is the size of the symmetric difference.
    """
    return 100 * (total_size - diff_size) >= percent * (total_size + diff_size)


def _compare_with_pivots(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Diff each member against its pivot: `added` and `missing` shingles and a `linked` flag."""
    pairs = candidates.join(shingle_sets, "node").join(
        shingle_sets.toDF("pivot", "centre"), "pivot"
    )
    diffs = pairs.select(
        "pivot",
        "node",
        size("shingles").cast("long").alias("size"),
        array_except("shingles", "centre").alias("added"),
        array_except("centre", "shingles").alias("missing"),
    )
    added = size("added")
    missing = size("missing")
    is_linked = _meets_jaccard_threshold(
        2 * col("size") - added + missing, added + missing, percent
    )
    return diffs.withColumn("linked", is_linked)


def _find_non_pivot_edges(
    members: DataFrame, percent: int, tile_shingles: int, scratch: str
) -> DataFrame:
    """Find edges within candidate groups where at least one endpoint is not linked to the pivot."""
    candidates = store(_prune_candidates(members, percent, scratch), scratch)
    pivot_diff = concat("added", "missing")
    is_unlinked = ~col("linked")
    weight = greatest(size(pivot_diff) / tile_shingles, lit(1 / _MAX_TILE_MEMBERS))
    block_counts = candidates.groupBy("pivot").agg(
        ceil(F.sum(weight * is_unlinked.cast("int"))).alias("outer"),
        ceil(F.sum(weight * (~is_unlinked).cast("int"))).alias("inner"),
        count("*").alias("members"),
    )
    joined = candidates.join(
        store(block_counts.filter("outer > 0 AND members > 1"), scratch), "pivot"
    )

    # Blocks of unlinked members are numbered first and paired with every block. Linked members are
    # already connected through the pivot, so their blocks are not paired with each other.
    n_outer = col("outer")
    n_inner = col("inner")
    node_hash = xxhash64("node")
    block = when(is_unlinked, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    paired_blocks = sequence(
        lit(0), n_outer + when(is_unlinked, n_inner).otherwise(0) - 1
    )
    tiled = joined.select(
        "pivot",
        "node",
        "size",
        pivot_diff.alias("deviation"),
        block.alias("block"),
        explode(paired_blocks).alias("other"),
    )
    tile_key = struct("pivot", least("block", "other"), greatest("block", "other"))
    tiles = tiled.withColumn("place", tile_key).groupBy("place")
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, percent), "a long, b long"
    )


def _prune_candidates(members: DataFrame, percent: int, scratch: str) -> DataFrame:
    """Return members of unresolved groups, except those with too many unique shingles to match."""
    is_resolved = (bool_and("linked") | (count("*") < 2)).alias("settled")
    groups = members.groupBy("pivot").agg(F.min("size").alias("smallest"), is_resolved)
    unresolved = store(
        members.join(store(groups.filter("NOT settled"), scratch), "pivot"), scratch
    )
    shingle_counts = (
        unresolved.select("pivot", "node", explode("added").alias("shingle"))
        .groupBy("pivot", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
    )
    unique_counts = (
        shingle_counts.filter("holders = 1").groupBy("pivot", "node").count()
    )
    # Upper bound on similarity: the best possible match contains all of the member's non-unique
    # shingles and is as small as the group allows.
    max_overlap = col("size") - coalesce("count", lit(0))
    total_size = col("size") + greatest("smallest", max_overlap)
    joined = unresolved.join(unique_counts, ["pivot", "node"], "left")
    return joined.filter(
        _meets_jaccard_threshold(total_size, total_size - 2 * max_overlap, percent)
    ).select(members.columns)


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Compare the members of a tile and return edges from each to the root of its component.

    The symmetric difference of two sets equals that of their diffs against the pivot, so the full
    sets are not needed.
    """
    nodes, sizes, block = (tile[name].to_numpy() for name in ("node", "size", "block"))
    left = np.flatnonzero(block == block.min())
    right = np.flatnonzero(block == block.max())
    diffs = tile["deviation"].combine_chunks()
    lengths = diffs.value_lengths().to_numpy()
    overlaps = _intersection_sizes(
        diffs.flatten().to_numpy(), sizes_to_offsets(lengths), left, right
    )
    diff_sizes = lengths[left, None] + lengths[right] - 2 * overlaps
    a, b = np.nonzero(
        _meets_jaccard_threshold(sizes[left, None] + sizes[right], diff_sizes, percent)
    )
    root = _component_roots(len(nodes), left[a], right[b])
    is_non_root = root != np.arange(len(nodes))
    return pa.table({"a": nodes[is_non_root], "b": nodes[root[is_non_root]]})


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right sets using matrix multiplication."""
    _, column, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    row = segment_ids(offsets)[is_shared[column]]
    column = np.cumsum(is_shared)[column[is_shared[column]]] - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), _SHINGLE_BATCH_SIZE):
        width = min(_SHINGLE_BATCH_SIZE, is_shared.sum() - start)
        in_batch = (column >= start) & (column < start + width)
        incidence = np.zeros((len(offsets) - 1, width), np.float32)
        incidence[row[in_batch], column[in_batch] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given the edges (`a`, `b`)."""
    root = np.arange(n_nodes)
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root
