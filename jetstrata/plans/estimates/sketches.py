"""Fixed-size sketches for aggregations that would need too much memory to compute exactly."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    instr,
    least,
    left,
    length,
    lit,
    percentile_approx,
    pmod,
    substr,
    substring_index,
    xxhash64,
)

from jetstrata.columns import (
    CARRIER,
    DELAY,
    DEST,
    FLIGHT_NUMBER,
    ORIGIN,
    ROUTE,
    YEAR,
    YEAR_MONTH,
)
from jetstrata.functions.clock import flight_year, year_and_month
from jetstrata.functions.punctuality import flight_count
from jetstrata.plans import inputs
from jetstrata.sources.layer import Lake

SERVICE_SKETCHES = "service_sketches"

# 2**13 HyperLogLog registers: at most 8 KB per sketch, with a standard error of 1.2 percent.
_REGISTER_BITS = 13
# A frequent-items sketch with m counters has a count error of at most 3.5 / m of its input rows.
_ERROR_PER_COUNTER = 3.5
# Hash routes into this many sketches to avoid merging them all in a single task.
_ROUTE_SKETCHES = 32


def sketch_services(flights: DataFrame) -> DataFrame:
    """Count flights and build a HyperLogLog sketch of services per origin and year.

    A service is a combination of carrier, flight number and destination.
    """
    sketch = hll_sketch_agg(xxhash64(CARRIER, FLIGHT_NUMBER, DEST), _REGISTER_BITS)
    return flights.groupBy(ORIGIN, flight_year()).agg(
        flight_count(), sketch.alias("sketch")
    )


def estimate_services(sketches: DataFrame) -> DataFrame:
    """Estimate distinct services per origin and `period` (a year or 'all') from yearly sketches."""
    periods = explode(array(col(YEAR).cast("string"), lit("all")))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.withColumn("period", periods)
        .groupBy(ORIGIN, "period")
        .agg(
            F.sum("flights").alias("flights"),
            least(estimate, F.sum("flights")).alias("services"),
        )
    )


def estimate_delay_quantiles(
    flights: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 delay per month and carrier to within `rank_error`."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        DELAY, [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    estimates = [
        col("all")[index].alias(f"p{p}") for index, p in enumerate(percentiles)
    ]
    return (
        flights.groupBy(*year_and_month(), CARRIER)
        .agg(flight_count(), quantiles.alias("all"))
        .select(*YEAR_MONTH, CARRIER, "flights", *estimates)
    )


def estimate_busiest_routes(flights: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate flight counts for all routes with at least `min_share` of the flights.

    Routes down to half of `min_share` may also appear. The count error is at most `min_share / 4`
    of all flights, regardless of row order.
    """
    num_counters = 2 ** math.ceil(math.log2(_ERROR_PER_COUNTER / (min_share / 4)))
    # At most this many routes can reach the threshold, so the top-k limit never drops one.
    max_routes = math.ceil(2 / min_share)
    # Prefix the key with the origin's length so the two codes can be split unambiguously.
    route_key = concat(length(ORIGIN), lit(" "), *ROUTE)
    top_routes = call_function(
        "approx_top_k", route_key, lit(max_routes), lit(num_counters)
    )
    sketches = (
        flights.groupBy(pmod(F.hash(*ROUTE), lit(_ROUTE_SKETCHES)))
        .agg(flight_count(), top_routes.alias("frequent"))
        .withColumn("total_flights", F.sum("flights").over(Window.partitionBy()))
    )

    item = col("item")
    codes = substr(item, instr(item, " ") + 1)
    origin_length = substring_index(item, " ", 1).cast("int")
    return (
        sketches.select(inline("frequent"), "total_flights")
        .filter(col("count") >= 0.75 * min_share * col("total_flights"))
        .select(
            left(codes, origin_length).alias(ORIGIN),
            substr(codes, origin_length + 1).alias(DEST),
            col("count").alias("estimated_flights"),
            "total_flights",
        )
    )


def approx_distinct_services(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate each origin's distinct services per year and overall, from stored sketches.

    The sketches are mergeable, so other year ranges can be estimated without rescanning flights.
    """
    sketches = sketch_services(inputs.read_clean_flights(spark, data_dir))
    return estimate_services(
        Lake(spark, lake_dir).gold.write(sketches, SERVICE_SKETCHES)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delay per month and carrier.

    Each estimate is an observed delay within 0.1 percent of the true rank.
    """
    return estimate_delay_quantiles(inputs.read_clean_flights(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flight counts for routes with at least 0.2 percent of all flights.

    Memory use is independent of route cardinality. Routes down to 0.1 percent may also appear.
    """
    return estimate_busiest_routes(inputs.read_clean_flights(spark, data_dir))
