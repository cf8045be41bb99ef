"""Regression model that predicts a flight's air time."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    struct,
)

from jetstrata.columns import AIR_TIME, DISTANCE, ROUTE
from jetstrata.operators.lookup import join_lookup
from jetstrata.operators.quantiles import median_and_mad
from jetstrata.plans.models.holdout import HOLDOUT_YEAR, split_at_year
from jetstrata.sources.scratch import materialise

# Points more than this many median absolute residuals from the initial fit are treated as outliers.
_OUTLIER_THRESHOLD = 6


class LinearModel(NamedTuple):
    """Air time as a linear function of distance."""

    base_minutes: float
    minutes_per_mile: float

    def at(self, distance: Column) -> Column:
        """Return the predicted air time in minutes for `distance` miles."""
        return self.base_minutes + self.minutes_per_mile * greatest(distance, lit(0))


@dataclass(frozen=True)
class AirTimeModel:
    """Per-route air time estimates, with a linear fallback for routes without reliable data.

    A per-route estimate captures prevailing winds and does not depend on a flight's reported
    distance, which may be wrong.
    """

    line: LinearModel
    routes: DataFrame

    @classmethod
    def fit(cls, flights: DataFrame) -> "AirTimeModel":
        """Fit the model to `flights`, using medians and majority votes to tolerate bad records."""
        valid = flights.filter((col(AIR_TIME) > 0) & (col(DISTANCE) > 0))
        points = materialise(
            median_and_mad(valid, [*ROUTE, DISTANCE], AIR_TIME).drop("mad")
        )
        line = _fit_robust_line(points)

        # A route gets its own estimate if most of its flights (at least two) share a distance,
        # which excludes placeholder codes. The linear model acts as a prior worth one flight.
        row_count = col("usual.rows")
        median = col("usual.median")
        minutes = (row_count * median + line.at(col("usual")[DISTANCE])) / (
            row_count + 1
        )
        routes = (
            points.groupBy(*ROUTE)
            .agg(
                F.max(struct("rows", DISTANCE, "median")).alias("usual"),
                F.sum("rows").alias("all_rows"),
            )
            .filter((row_count >= 2) & (row_count * 2 > col("all_rows")))
            .select(*ROUTE, minutes.alias("route_minutes"))
        )
        return cls(line, routes)

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add `predicted_air_time`, in minutes, to each flight."""
        prediction = coalesce("route_minutes", self.line.at(col(DISTANCE)))
        joined = join_lookup(flights, self.routes, ROUTE, "left")
        return joined.select(*flights.columns, prediction.alias("predicted_air_time"))


def _fit_robust_line(points: DataFrame) -> LinearModel:
    """Fit a least-squares line after removing outliers identified by a robust initial fit."""
    initial_fit = _fit_quartile_line(points)
    abs_residual = F.abs(col("median") - initial_fit.at(col(DISTANCE)))
    median_residual = points.agg(percentile_approx(abs_residual, 0.5)).first()[0] or 0.0
    inliers = points.filter(
        abs_residual <= _OUTLIER_THRESHOLD * max(median_residual, 1.0)
    )
    fitted = inliers.agg(
        regr_intercept("median", DISTANCE), regr_slope("median", DISTANCE)
    )
    intercept, slope = fitted.first()
    return initial_fit if slope is None else LinearModel(intercept, slope)


def _fit_quartile_line(points: DataFrame) -> LinearModel:
    quartiles = (percentile_approx(name, [0.25, 0.75]) for name in (DISTANCE, "median"))
    distances, air_times = points.agg(*quartiles).first()
    if distances is None:
        return LinearModel(0.0, 0.0)
    (dist_q1, dist_q3), (time_q1, time_q3) = distances, air_times
    # The slope is undefined if the distance quartiles are equal, so use a zero intercept.
    slope = (
        (time_q3 - time_q1) / (dist_q3 - dist_q1)
        if dist_q3 > dist_q1
        else time_q1 / dist_q1
    )
    return LinearModel(time_q1 - slope * dist_q1, slope)


def air_time_regression(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict air time from route and distance for each distinct flight in `year` (default 2019).

    The model is trained only on earlier years, so the actual air times give an out-of-sample test.
    """
    train, holdout = split_at_year(spark, data_dir, year)
    return AirTimeModel.fit(train).predict(holdout)
