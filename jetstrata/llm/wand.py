"""Top-k retrieval within one index shard using block-max WAND (Ding and Suel, 2011).

A document can enter the top k only if the sum of its terms' upper bounds reaches the threshold, the
current k-th best score. Instead of advancing one cursor at a time, this check is vectorized over
all pivots in a shard. Short posting lists are scanned for exact scores. Long lists are not scanned:
each is assumed to contribute its maximum score for the document's block. A document is looked up in
the long lists only if its upper bound reaches the threshold. Candidates are scored in descending
order of upper bound, and each threshold increase prunes more of the rest.

Scores are fixed-point integers, so sums are exact in any order, rounding never makes a bound too
low, and duplicate texts get equal scores regardless of shard.
"""

from dataclasses import dataclass

import numpy as np

from jetstrata.llm.arrays import sizes_to_offsets, concat_ranges

SCORE_UNIT = 2.0**-24
BLOCK_DOCS = 8

# A posting list is long if it covers at least 1 / _LONG_LIST_DIVISOR of the shard's documents.
_LONG_LIST_DIVISOR = 6


@dataclass(frozen=True)
class ScoredShard:
    """Posting lists with per-posting scores, plus block maxima for the long lists.

    `long_rows` maps each term to its row in `lookup` and `block_max`, or -1 for a short list.
    """

    size: int
    offsets: np.ndarray
    docs: np.ndarray
    scores: np.ndarray
    long_rows: np.ndarray
    lookup: np.ndarray
    block_max: np.ndarray

    def best(
        self, terms: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unpruned documents and their scores for a query of distinct `terms`.

        `top_scores` holds the current top k scores, padded with zeros. The result includes every
        matching document that ties or beats the k-th best score across `top_scores` and this shard.
        """
        lookup_rows = self.long_rows[terms]
        short_terms = terms[lookup_rows < 0]
        lookup_rows = lookup_rows[lookup_rows >= 0]
        postings = concat_ranges(
            self.offsets[short_terms],
            self.offsets[short_terms + 1] - self.offsets[short_terms],
        )
        partial_scores = np.bincount(
            self.docs[postings], self.scores[postings], self.size
        ).astype(np.int64)
        block_bounds = self.block_max[lookup_rows].sum(axis=0, dtype=np.int64)
        upper_bounds = partial_scores + np.repeat(block_bounds, BLOCK_DOCS)[: self.size]

        k = len(top_scores)
        row_starts = lookup_rows * self.lookup.shape[1]
        pivots = np.flatnonzero(upper_bounds >= max(top_scores.min(), 1))
        pivots = pivots[np.argsort(-upper_bounds[pivots])]
        scores = partial_scores[pivots]
        n_scored = 0
        n_candidates = len(pivots)
        while n_scored < n_candidates:
            batch = slice(n_scored, min(4 * (n_scored + k), n_candidates))
            scores[batch] += self.lookup.take(row_starts[:, None] + pivots[batch]).sum(
                axis=0
            )
            top_scores = np.sort(np.concatenate([top_scores, scores[batch]]))[-k:]
            n_scored = batch.stop
            n_candidates = np.count_nonzero(upper_bounds[pivots] >= top_scores[0])
        return pivots[:n_scored], scores[:n_scored]


def build_scored_shard(
    n_docs: int, counts: np.ndarray, docs: np.ndarray, term_scores: np.ndarray
) -> ScoredShard:
    """Build a `ScoredShard` from posting lists whose lengths are given by `counts`.

    `docs` and `term_scores` hold each posting's document and score. Scores must not exceed 100.
    """
    scores = np.ceil(term_scores / SCORE_UNIT).astype(np.int32)
    offsets = sizes_to_offsets(counts)
    long_terms = np.flatnonzero(counts * _LONG_LIST_DIVISOR >= n_docs)
    long_rows = np.full(len(counts), -1)
    long_rows[long_terms] = np.arange(len(long_terms))

    n_blocks = -(-n_docs // BLOCK_DOCS)
    lookup = np.zeros((len(long_terms), n_blocks * BLOCK_DOCS), np.int32)
    for row, term in zip(lookup, long_terms, strict=True):
        postings = slice(offsets[term], offsets[term + 1])
        row[docs[postings]] = scores[postings]
    block_max = np.maximum.reduce([lookup[:, i::BLOCK_DOCS] for i in range(BLOCK_DOCS)])
    return ScoredShard(n_docs, offsets, docs, scores, long_rows, lookup, block_max)
