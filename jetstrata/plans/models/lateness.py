"""Predict the probability of a late departure from features known before departure."""

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, from_json, get, lit, month, pmod

from jetstrata.columns import CARRIER, DATE, ORIGIN
from jetstrata.functions.clock import scheduled_hour
from jetstrata.functions.punctuality import flight_count, is_late
from jetstrata.plans.models.holdout import HOLDOUT_YEAR, split_at_year
from jetstrata.sources.scratch import materialise, working_folder

# Feature hashing bounds the model size regardless of the number of carrier and origin codes.
_FEATURE_CARDINALITIES = {"hour": 24, "month": 12, "carrier": 2**11, "origin": 2**13}
# Smoothing pseudo-count per category, which shrinks rare categories towards the overall late rate.
_PRIOR_FLIGHTS = 100


@dataclass(frozen=True)
class LatenessModel:
    """A logistic regression model on scheduled hour, month, carrier and origin.

    The log-odds of a late departure are the intercept `base` plus, for each feature, the entry in
    `effects` for the flight's category. Categories not seen in training contribute zero.
    """

    base: float
    effects: dict[str, list[float]]

    @classmethod
    def fit(cls, flights: DataFrame) -> "LatenessModel":
        """Target-encode each feature from its late rates, then fit a logistic regression.

        Flights with identical features and label are aggregated into one weighted row, which gives
        the same model without the optimiser iterating over every flight. If all flights have the
        same label, only the intercept is fitted.
        """
        label = is_late().cast("int").alias("label")
        counts = (
            flights.withColumns(_encode_features())
            .groupBy(*_FEATURE_CARDINALITIES, label)
            .agg(flight_count())
        )
        with working_folder(flights.sparkSession) as scratch_dir:
            counts = materialise(counts, scratch_dir)
            label_counts = dict(counts.groupBy("label").sum("flights").collect())
            base_rate = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
            if len(label_counts) < 2:
                return cls(_log_odds(base_rate), {})
            effects = _marginal_effects(counts, base_rate)
            features = array(
                *(_lookup_effect(effects[name], col(name)) for name in effects)
            )
            regression = LogisticRegression(
                weightCol="flights", regParam=1e-4, tol=1e-4
            )
            model = regression.fit(
                counts.withColumn("features", array_to_vector(features))
            )

        weights = dict(zip(effects, model.coefficients.toArray().tolist(), strict=True))
        weighted_effects = {
            name: [weights[name] * x for x in effects[name]] for name in effects
        }
        return cls(model.intercept, weighted_effects)

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add `late_probability` to each flight as a column expression, with no join or shuffle."""
        indices = _encode_features()
        effects = (
            _lookup_effect(values, indices[name])
            for name, values in self.effects.items()
        )
        log_odds = sum(effects, start=lit(self.base))
        return flights.withColumn("late_probability", 1 / (1 + exp(-log_odds)))


def _encode_features() -> dict[str, Column]:
    """Encode each feature as a zero-based category index."""
    return {
        "hour": scheduled_hour(),
        "month": month(DATE) - 1,
        "carrier": pmod(F.hash(CARRIER), lit(_FEATURE_CARDINALITIES["carrier"])),
        "origin": pmod(F.hash(ORIGIN), lit(_FEATURE_CARDINALITIES["origin"])),
    }


def _marginal_effects(counts: DataFrame, base_rate: float) -> dict[str, list[float]]:
    """Compute each category's smoothed log-odds offset from the base rate, feature by feature."""
    category_counts = (
        counts.unpivot(
            ["label", "flights"], list(_FEATURE_CARDINALITIES), "feature", "class"
        )
        .groupBy("feature", "class")
        .agg(F.sum("flights"), F.sum(col("flights") * col("label")))
    )
    effects = {
        feature: [0.0] * size for feature, size in _FEATURE_CARDINALITIES.items()
    }
    for feature, index, num_flights, num_late in category_counts.collect():
        smoothed_rate = (num_late + _PRIOR_FLIGHTS * base_rate) / (
            num_flights + _PRIOR_FLIGHTS
        )
        effects[feature][index] = _log_odds(smoothed_rate) - _log_odds(base_rate)
    return effects


def _lookup_effect(effects: list[float], index: Column) -> Column:
    # Pass the list as a single JSON literal to avoid sending each element to the JVM separately.
    return get(from_json(lit(json.dumps(effects)), "array<double>"), index)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def late_departure_classifier(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict the probability that each distinct flight in `year` departs at least 15 minutes late.

    The model is trained on earlier years only and uses only features known from the schedule.
    """
    train_df, test_df = split_at_year(spark, data_dir, year)
    return LatenessModel.fit(train_df).predict(test_df.withColumn("is_late", is_late()))
