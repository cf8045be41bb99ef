"""Airport-level models: hourly departure profile clustering and traffic forecasting."""

from statistics import median

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
)

from jetstrata.columns import DEP_TIME, MONTH, ORIGIN, YEAR
from jetstrata.functions.clock import minute_of_day, year_and_month
from jetstrata.functions.punctuality import flight_count
from jetstrata.plans import inputs
from jetstrata.plans.models.holdout import HOLDOUT_YEAR
from jetstrata.sources.scratch import materialise

# Exponential decay factor: each year's forecast weight relative to the following year.
_YEARLY_DECAY = 0.9
_KMEANS_SEEDS = range(1, 11)


def daily_profiles(flights: DataFrame, min_flights: int = 20) -> DataFrame:
    """Compute `departures`, `peak_hour` and `profile` (24 hourly flight shares) per origin."""
    hour = (minute_of_day(col(DEP_TIME)) / 60).cast("int")
    hourly_counts = flights.groupBy(ORIGIN, hour.alias("hour")).agg(flight_count())
    counts_by_hour = map_from_entries(collect_list(struct("hour", "flights")))
    hourly_shares = transform(
        sequence(lit(0), lit(23)),
        lambda h: coalesce(col("by_hour")[h], lit(0)) / col("departures"),
    )
    peak_hour = array_position("profile", array_max("profile")) - 1
    return (
        hourly_counts.groupBy(ORIGIN)
        .agg(F.sum("flights").alias("departures"), counts_by_hour.alias("by_hour"))
        .filter(col("departures") >= min_flights)
        .withColumn("profile", hourly_shares)
        .select(
            ORIGIN, "departures", peak_hour.cast("int").alias("peak_hour"), "profile"
        )
    )


def cluster_profiles(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Replace `profile` with a k-means `cluster_id`, capping `k` at the distinct profile count."""
    profiles = materialise(profiles)
    k = min(k, profiles.select("profile").distinct().count())
    if k < 2:
        return profiles.withColumn("cluster_id", lit(0)).drop("profile")

    features = profiles.withColumn("profile", array_to_vector(col("profile")))
    kmeans = KMeans(k=k, featuresCol="profile", predictionCol="cluster_id", maxIter=300)
    # A poor initialisation can leave a cluster empty; if so, retry with the next seed.
    for seed in _KMEANS_SEEDS:
        model = kmeans.setSeed(seed).setTol(0.0).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return model.transform(features).drop("profile")


def forecast_departures(flights: DataFrame, year: int) -> DataFrame:
    """Return monthly forecast and actual departures in `year` for origins active the year before.

    Per-airport monthly counts are too noisy to extrapolate, so the forecast is top-down: the
    network total is allocated by each airport's long-run share and by network-wide seasonality.
    """
    monthly_counts = materialise(
        flights.groupBy(ORIGIN, *year_and_month()).agg(flight_count())
    )
    weighted_flights = col("flights") * F.pow(_YEARLY_DECAY, year - 1 - col(YEAR))
    history = monthly_counts.filter(col(YEAR) < year).withColumn(
        "weight", weighted_flights
    )

    seasonality = dict(history.groupBy(MONTH).sum("weight").collect())
    total_weight = sum(seasonality.values()) or 1.0
    total = _forecast_total(dict(history.groupBy(YEAR).sum("flights").collect()), year)
    monthly_totals = lit(
        [total * seasonality.get(m, 0.0) / total_weight for m in range(1, 13)]
    )
    forecast = element_at(monthly_totals, col(MONTH)) * col("weight") / total_weight

    return (
        history.groupBy(ORIGIN)
        .agg(F.sum("weight").alias("weight"), F.max(YEAR).alias("last_flown"))
        .filter(col("last_flown") == year - 1)
        .withColumn(MONTH, explode(sequence(lit(1), lit(12))))
        .join(monthly_counts.filter(col(YEAR) == year), [ORIGIN, MONTH], "left")
        .select(
            ORIGIN,
            MONTH,
            coalesce("flights", lit(0)).alias("actual_departures"),
            forecast.alias("forecast_departures"),
        )
    )


def _forecast_total(totals: dict[int, int], year: int) -> float:
    """Extrapolate each of the last three years by the median yearly growth and return the median.

    Medians make the estimate robust to a year with partial coverage or a duplicate delivery.
    """
    yearly_deltas = [totals[y] - totals[y - 1] for y in totals if y - 1 in totals]
    growth = median(yearly_deltas) if len(yearly_deltas) >= 3 else 0
    recent_years = [y for y in range(year - 3, year) if y in totals]
    if len(recent_years) < 3:
        return totals.get(year - 1, 0)
    return max(0, median(totals[y] + growth * (year - y) for y in recent_years))


def airport_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster origins with at least 20 flights into five groups by hourly departure profile.

    Profiles use hourly shares rather than counts, so airport size does not affect the clustering.
    """
    return cluster_profiles(daily_profiles(inputs.read_clean_flights(spark, data_dir)))


def airport_traffic_forecast(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Forecast monthly departures per origin for `year` (default 2019), alongside the actuals.

    The forecast uses earlier years only. Origins with no flights in the previous year are excluded.
    """
    return forecast_departures(inputs.read_clean_flights(spark, data_dir), year)
