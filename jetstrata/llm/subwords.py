"""A fastText-style text classifier over bags of character n-grams (Joulin et al., 2017).

Each n-gram of each word is hashed to a row of an embedding table. A text is represented by its mean
embedding, which a linear softmax layer maps to class probabilities. Both are trained jointly.
Out-of-vocabulary words, such as misspellings, still share most n-grams with similar words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jetstrata.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    sizes_to_offsets,
    segment_ids,
    slice_batches,
)

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22
DIMENSIONS = 8
EPOCHS = 200

# Word delimiters. Other symbols are kept because they are often substituted for letters.
_SEPARATORS = b' \t\n\v\f\r.,;:?"()[]'
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Empty entries added to every bag, so one spurious n-gram cannot dominate a very short text.
_PADDING = 1600
# Cap each word's count at one, plus one per this many words in the text. Repeating a harmless word
# that resembles a predictive one therefore cannot skew the score, whatever the text length.
_WORDS_PER_REPEAT = 200
# Minimum log-likelihood ratio for a bucket to get an embedding. If too few or too many qualify,
# the top-ranked buckets are used.
_MIN_EVIDENCE = 8.0
_VOCABULARY_RANGE = 2**8, 2**15
# For feature selection, per-text n-gram counts are capped at this value and then log-scaled.
_MAX_COUNTED_REPEATS = 4
# Predictive words make up about 1% of a text, so their embeddings are scaled up to compensate.
_GAIN = 100
_LEARNING_RATE = 0.05
# Weight decay relative to the summed loss, so regularization weakens as the sample grows.
_PRIOR_PRECISION = 0.01


@dataclass(frozen=True)
class SubwordModel:
    """A binary softmax classifier with `embeddings` for the selected n-gram `buckets`.

    All other buckets map to the zero vector.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of class 1 for each text."""
        # Logits are linear in the mean embedding, so each bucket's margin can be precomputed.
        margins = np.zeros(2**BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        mean_margins = [np.empty(0)]
        for ngrams, offsets in _hash_ngrams(texts):
            char_margins = sum(margins.take(row) for row in ngrams)
            margin_sums = np.add.reduceat(char_margins, offsets[:-1], dtype=float)
            mean_margins.append(margin_sums / _bag_sizes(ngrams, offsets))
        return (
            1
            + np.tanh((np.concatenate(mean_margins) + self.bias[1] - self.bias[0]) / 2)
        ) / 2


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> SubwordModel:
    """Train a classifier on texts labelled 0 or 1, using balanced class weights.

    If either class is missing, the model always predicts the smoothed prior of class 1.
    """
    class_counts = np.bincount(labels, minlength=2)
    rng = np.random.default_rng(seed)
    output_weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2))
    if not class_counts.all():
        return SubwordModel(
            np.empty(0, int),
            np.empty((0, DIMENSIONS)),
            output_weights,
            np.log1p(class_counts),
        )

    # Embeddings are learned relative to a per-bucket scale, which downweights less specific ones.
    buckets, scales = _select_informative_buckets(texts, labels)
    text_indices, embedding_indices, feature_values = _build_averaging_matrix(
        texts, buckets
    )
    feature_values *= scales[embedding_indices]
    embeddings = np.zeros((len(buckets), DIMENSIONS))
    bias = np.zeros(2)
    targets = np.eye(2)[labels]
    sample_weights = 1 / (2 * class_counts[labels, None])
    weight_decay = _PRIOR_PRECISION / len(labels)
    optimizers = [
        _make_adam_step(weights, weight_decay)
        for weights in (embeddings, output_weights, bias)
    ]
    for _ in range(EPOCHS):
        logits = bias + _sparse_product(
            text_indices,
            embedding_indices,
            feature_values,
            embeddings @ output_weights,
            len(labels),
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        logit_grads = sample_weights * (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        )
        bucket_grads = _sparse_product(
            embedding_indices, text_indices, feature_values, logit_grads, len(buckets)
        )
        gradients = (
            bucket_grads @ output_weights.T,
            embeddings.T @ bucket_grads,
            logit_grads.sum(axis=0),
        )
        for step, gradient in zip(optimizers, gradients, strict=True):
            step(gradient)
    return SubwordModel(buckets, embeddings * scales[:, None], output_weights, bias)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's hash buckets, indexed by n-gram size and position, and its text offsets.

    An n-gram may include the spaces before and after its word. Bucket 0 means no n-gram.
    """
    for batch in slice_batches(
        [pa.record_batch({"text": texts.fill_null("")})], limit=2**17
    ):
        padded = pc.binary_join_element_wise("", pc.utf8_lower(batch["text"]), " ", " ")
        normalized = (
            flatten_bytes(padded)[0].tobytes().translate(_SEPARATORS_TO_SPACES)
            + b" " * NGRAM_SIZES[-1]
        )
        code_points = np.frombuffer(normalized.decode().encode("utf-32-le"), "<u4")
        offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        n_chars = offsets[-1]
        is_word_char = code_points != ord(" ")

        ngrams = np.empty((len(NGRAM_SIZES), n_chars), np.uint32)
        hashes = np.zeros(n_chars, np.uint32)
        within_word = np.ones(n_chars, bool)
        for size in range(1, NGRAM_SIZES[-1] + 1):
            hashes ^= hashes >> 15
            hashes += code_points[size - 1 :][:n_chars]
            hashes *= _HASH_MULTIPLIER
            if size > 2:
                within_word &= is_word_char[size - 2 :][:n_chars]
            if size in NGRAM_SIZES:
                np.multiply(
                    hashes >> 32 - BUCKET_BITS,
                    within_word,
                    out=ngrams[NGRAM_SIZES.index(size)],
                )
        ngrams *= _repeat_limit_mask(
            ngrams[0], np.flatnonzero(~is_word_char[:n_chars]), offsets
        )
        yield ngrams, offsets


def _repeat_limit_mask(
    trigrams: np.ndarray, space_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Flag the characters of words within the repeat limit, identifying words by their trigrams."""
    word_hashes = np.add.reduceat(trigrams, space_indices, dtype=np.uint32)
    text_indices = segment_ids(np.searchsorted(space_indices, offsets))
    repeat_limits = 1 + np.bincount(text_indices, word_hashes != 0) // _WORDS_PER_REPEAT
    keys = text_indices << 32 | word_hashes
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    prior_occurrences = np.empty_like(positions)
    prior_occurrences[order] = positions - np.maximum.accumulate(
        positions * run_start_mask(keys[order])
    )
    return np.repeat(
        prior_occurrences < repeat_limits[text_indices],
        np.diff(space_indices, append=len(trigrams)),
    )


def _bag_sizes(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ngrams_per_char = (ngrams != 0).sum(axis=0, dtype=np.uint8)
    return np.add.reduceat(ngrams_per_char, offsets[:-1], dtype=np.int64) + _PADDING


def _select_informative_buckets(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly overrepresented in class 1, with a scale factor for each."""
    bucket_counts = np.zeros((2, 2**BUCKET_BITS), np.float32)
    batch_start = 0
    for ngrams, offsets in _hash_ngrams(texts):
        keys = (segment_ids(offsets) << BUCKET_BITS | ngrams)[ngrams != 0]
        keys, counts = np.unique(keys, return_counts=True)
        text_indices, buckets = np.divmod(keys, 2**BUCKET_BITS)
        sublinear_tf = 1 + np.log(
            np.minimum(counts, _MAX_COUNTED_REPEATS), dtype=np.float32
        )
        np.add.at(
            bucket_counts.reshape(-1),
            labels[batch_start + text_indices] << BUCKET_BITS | buckets,
            sublinear_tf,
        )
        batch_start += len(offsets) - 1

    pos_buckets = np.flatnonzero(bucket_counts[1])
    neg_counts, pos_counts = bucket_counts[:, pos_buckets].astype(float)
    pos_rate = (pos_counts.sum() + 1) / (bucket_counts.sum(dtype=float) + 2)
    total_counts = pos_counts + neg_counts
    log_likelihood_ratio = pos_counts * np.log(pos_counts / (total_counts * pos_rate))
    log_likelihood_ratio += neg_counts * np.log(
        np.maximum(neg_counts, 1) / (total_counts * (1 - pos_rate))
    )
    log_odds_ratio = np.log(
        (pos_counts + pos_rate)
        / (neg_counts + 1 - pos_rate)
        * (1 - pos_rate)
        / pos_rate
    )
    candidates = np.flatnonzero(log_odds_ratio > 0)
    vocab_size = np.clip(
        np.count_nonzero(log_likelihood_ratio[candidates] >= _MIN_EVIDENCE),
        *_VOCABULARY_RANGE
    )
    selected = candidates[
        np.argsort(-log_likelihood_ratio[candidates], kind="stable")[:vocab_size]
    ]
    return (
        pos_buckets[selected],
        _GAIN
        * (log_odds_ratio[selected] / log_odds_ratio[selected].max(initial=1)) ** 2,
    )


def _build_averaging_matrix(texts: pa.Array, buckets: np.ndarray) -> list[np.ndarray]:
    """Build the averaging matrix in COO format: text indices, embedding indices and weights."""
    bucket_to_row = np.full(2**BUCKET_BITS, -1, np.int32)
    parts = []
    batch_start = 0
    bucket_to_row[buckets] = np.arange(len(buckets))
    for ngrams, offsets in _hash_ngrams(texts):
        ngram_rows = bucket_to_row[ngrams]
        keys = (segment_ids(offsets) << BUCKET_BITS | ngram_rows)[ngram_rows >= 0]
        keys, counts = np.unique(keys, return_counts=True)
        text_indices, embedding_indices = np.divmod(keys, 2**BUCKET_BITS)
        parts.append(
            (
                batch_start + text_indices,
                embedding_indices,
                counts / _bag_sizes(ngrams, offsets)[text_indices],
            )
        )
        batch_start += len(offsets) - 1
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix with `n_rows` rows by a dense matrix."""
    return np.column_stack(
        [
            np.bincount(rows, values * dense_column[columns], n_rows)
            for dense_column in dense.T
        ]
    )


def _make_adam_step(
    weights: np.ndarray, weight_decay: float
) -> Callable[[np.ndarray], None]:
    """Return a function that applies one in-place Adam update to `weights`, with weight decay."""
    first_moment, second_moment, n_steps = (
        np.zeros_like(weights),
        np.zeros_like(weights),
        0,
    )

    def step(gradient: np.ndarray) -> None:
        nonlocal first_moment, second_moment, n_steps
        gradient = gradient + weight_decay * weights
        first_moment, second_moment = (
            0.9 * first_moment + 0.1 * gradient,
            0.99 * second_moment + 0.01 * gradient**2,
        )
        n_steps += 1
        gradient_rms = np.sqrt(second_moment / (1 - 0.99**n_steps)) + 1e-12
        weights[...] -= (
            _LEARNING_RATE * first_moment / (1 - 0.9**n_steps) / gradient_rms
        )

    return step
