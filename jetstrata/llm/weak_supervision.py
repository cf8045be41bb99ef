"""Train a classifier with weak supervision, using labeler votes instead of ground-truth labels.

Examples are first aggregated into counts per combination of votes and features. The features have
low cardinality, so this table stays small regardless of the number of examples. Each training step
is an aggregation over it, and only the weights are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    col,
    concat,
    exists,
    exp,
    expr,
    flatten,
    lit,
    posexplode,
    transform,
    zip_with,
)

from jetstrata.llm.corpus import store
from jetstrata.sources.scratch import working_folder

# Prior probability that an example is positive when all labelers abstain.
CLASS_BALANCE = 0.15

# Each labeler has a prior of 45 correct votes out of 50, and its reliability is capped below 1.
_PRIOR_VOTES, _PRIOR_RELIABILITY = 50, 0.9
_RELIABILITY_RANGE = 0.5, 0.99
_RIDGE_PENALTY = 0.05
_MAX_ITERATIONS = 25
_TOLERANCE = 2e-3


@dataclass(frozen=True)
class WeakClassifier:
    """A fitted model with labeler accuracies and weights for the bias, votes and features."""

    reliabilities: tuple[float, ...]
    weights: tuple[float, ...]

    def probability(self, votes: Column, features: Column) -> Column:
        """Return the predicted probability of the positive class."""
        return _predict_probability(_feature_vector(votes, features), self.weights)


def train_from_votes(
    examples: DataFrame, num_labelers: int, num_features: int
) -> WeakClassifier:
    """Fit a classifier to the arrays `votes` (1 positive, -1 negative, 0 abstain) and `features`.

    Expectation-maximisation estimates reliabilities from labeler agreement. The weighted vote then
    provides confidence-weighted pseudo-labels for a logistic regression. The regression is
    initialised with the vote weights and regularised towards them, so signals that are rare in the
    corpus keep their prior weights. Empty input returns the priors.
    """
    with working_folder(examples.sparkSession) as scratch_dir:
        counts_df = store(
            examples.groupBy("votes", "features").count().repartition(1), scratch_dir
        )
        voted_df = counts_df.coalesce(1).filter(exists("votes", lambda vote: vote != 0))
        reliabilities = _estimate_reliabilities(voted_df, num_labelers)
        initial_weights = np.concatenate(
            [_vote_weights(reliabilities), np.zeros(num_features)]
        )
        weights = _fit_regression(voted_df, _posterior(reliabilities), initial_weights)
    return WeakClassifier(tuple(reliabilities.tolist()), tuple(weights.tolist()))


def _estimate_reliabilities(counts_df: DataFrame, num_labelers: int) -> np.ndarray:
    reliabilities = np.full(num_labelers, _PRIOR_RELIABILITY)
    vote_counts = _weighted_sums(
        counts_df, transform("votes", lambda vote: F.abs(vote)), num_labelers
    )
    for _ in range(_MAX_ITERATIONS):
        soft_labels_df = counts_df.withColumn(
            "truth", 2 * _posterior(reliabilities) - 1
        )
        agreement = _weighted_sums(
            soft_labels_df, transform("votes", lambda v: v * col("truth")), num_labelers
        )
        correct_votes = (
            vote_counts + agreement
        ) / 2 + _PRIOR_VOTES * _PRIOR_RELIABILITY
        prev_reliabilities = reliabilities
        reliabilities = np.clip(
            correct_votes / (vote_counts + _PRIOR_VOTES), *_RELIABILITY_RANGE
        )
        if np.abs(reliabilities - prev_reliabilities).max() < _TOLERANCE:
            break
    return reliabilities


def _fit_regression(
    counts_df: DataFrame, posterior: Column, start: np.ndarray
) -> np.ndarray:
    """Minimise mean weighted log loss plus an L2 penalty around `start` using Newton's method."""
    inputs, num_weights = col("inputs"), len(start)
    labelled_df = counts_df.select(
        _feature_vector(col("votes"), col("features")).alias("inputs"),
        F.round(posterior).alias("label"),
        (col("count") * F.abs(2 * posterior - 1)).alias("count"),
    )
    error = col("p") - col("label")
    variance = col("p") * (1 - col("p"))
    terms = concat(
        array(lit(1.0)),
        transform(inputs, lambda x: x * error),
        flatten(
            transform(inputs, lambda x: transform(inputs, lambda y: x * y * variance))
        ),
    )
    weights = start
    for _ in range(_MAX_ITERATIONS):
        predictions_df = labelled_df.withColumn(
            "p", _predict_probability(inputs, weights)
        )
        sums = _weighted_sums(predictions_df, terms, 1 + num_weights + num_weights**2)
        gradient, hessian = np.split(sums[1:] / (sums[0] + _PRIOR_VOTES), [num_weights])
        step = np.linalg.solve(
            hessian.reshape(num_weights, num_weights)
            + _RIDGE_PENALTY * np.eye(num_weights),
            gradient + _RIDGE_PENALTY * (weights - start),
        )
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _weighted_sums(counts_df: DataFrame, terms: Column, size: int) -> np.ndarray:
    """Sum the `terms` array element-wise across all rows, weighted by `count`."""
    exploded_df = counts_df.select("count", posexplode(terms).alias("index", "term"))
    sums = dict(
        exploded_df.groupBy("index").agg(F.sum(col("count") * col("term"))).collect()
    )
    return np.array([sums.get(index, 0) for index in range(size)], float)


def _vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    probabilities = np.concatenate([[CLASS_BALANCE], reliabilities])
    return np.log(probabilities / (1 - probabilities))


def _posterior(reliabilities: np.ndarray) -> Column:
    return _predict_probability(array_prepend("votes", 1), _vote_weights(reliabilities))


def _feature_vector(votes: Column, features: Column) -> Column:
    return concat(array(lit(1)), votes, features)


def _predict_probability(inputs: Column, weights: Sequence[float]) -> Column:
    weights_col = expr(
        f"array({', '.join(f'{float(weight)!r}D' for weight in weights)})"
    )
    products = zip_with(inputs, weights_col, lambda x, weight: x * weight)
    return 1 / (1 + exp(-aggregate(products, lit(0.0), lambda acc, x: acc + x)))
