"""Maintain all silver flights in one table, partitioned by flight year and month."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from jetstrata.columns import (
    FILE_YEAR,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHT_SCHEMA,
    FLIGHT_VALUES,
    MONTH,
    YEAR,
    YEAR_MONTH,
)
from jetstrata.functions.clock import year_and_month
from jetstrata.functions.punctuality import total_delay
from jetstrata.operators.conform import clean
from jetstrata.operators.lookup import broadcast_if_small
from jetstrata.plans import inputs
from jetstrata.plans.silver.redelivered import years_to_replace
from jetstrata.sources.compaction import MAX_ROWS_PER_FILE, compact_months
from jetstrata.sources.layer import (
    Lake,
    Layer,
    Month,
    month_partition_filter,
    materialise_with_months,
    collect_months,
)
from jetstrata.sources.scratch import materialise, working_folder
from jetstrata.sources.tables import read_table

MONTHLY_FLIGHTS = "flights_by_month"

_SCHEMA = (
    f"{FLIGHT_SCHEMA}, source_file string, message_id bigint, sent_at timestamp_ntz,"
    f" outcome string, {YEAR} int, {MONTH} int"
)


class MonthlyFlights:
    """The partitioned silver flights table, from which gold is built.

    Every row records its lineage: either its `source_file`, or a feed report's `message_id`,
    `sent_at` and merge `outcome`. This makes every update idempotent.
    Reading or updating the table before it is built raises an error. Assumes a single writer.
    """

    def __init__(self, silver: Layer):
        self._silver = silver
        self._schema = StructType.fromDDL(_SCHEMA)

    def exists(self) -> bool:
        """Return whether the table has been built."""
        return self._silver.exists(MONTHLY_FLIGHTS)

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the table, pruning partitions to `months` if given."""
        if not self.exists():
            raise FileNotFoundError(
                f"{self._silver.path(MONTHLY_FLIGHTS)}: build silver first"
            )
        stored_df = self._silver.read(MONTHLY_FLIGHTS, self._schema)
        return (
            stored_df
            if months is None
            else stored_df.filter(month_partition_filter(months))
        )

    def rebuild(self, raw_df: DataFrame) -> None:
        """Clean `raw_df`, which must have a `source_file` column, and overwrite the table."""
        flights_df = clean(raw_df, keep=[inputs.parse_file_year(col("source_file"))])
        self._silver.write_by_month(self._from_files(flights_df), MONTHLY_FLIGHTS)

    def build_or_load(self, flights_df: DataFrame) -> None:
        """Build the table from clean flights with a `file_year`; use `load_files` if it exists."""
        if self.exists():
            self.load_files(flights_df)
        else:
            self._silver.write_by_month(self._from_files(flights_df), MONTHLY_FLIGHTS)

    def load_year(self, raw_df: DataFrame, year: int) -> set[Month]:
        """Clean the raw rows of one yearly file and load them with `load_files`."""
        with working_folder(self._silver.spark) as scratch_dir:
            flights_df = clean(raw_df, keep=[lit(year).alias(FILE_YEAR)])
            return self.load_files(materialise(flights_df, scratch_dir))

    def load_files(self, flights_df: DataFrame) -> set[Month]:
        """Load materialised clean flights, replacing existing rows with the same `file_year`.

        Rows from other files are preserved, even in shared partitions, as are merged reports,
        which take precedence over file rows. Only months where the incoming rows differ from the
        stored ones are rewritten and returned, so a retry writes nothing.
        """
        stored_df = self.read()
        incoming_df = self._from_files(flights_df)
        file_names = [
            inputs.canonical_file_name(year) for year in years_to_replace(flights_df)
        ]
        is_replaced = isnotnull("source_file") & col("source_file").isin(file_names)
        months = _find_changed_months(stored_df.filter(is_replaced), incoming_df)
        if months:
            retained_df = stored_df.filter(
                month_partition_filter(months) & ~is_replaced
            )
            reports_df = retained_df.filter(col("message_id").isNotNull())
            merged_df = retained_df.unionByName(
                _drop_replaced_flights(
                    incoming_df.filter(month_partition_filter(months)), reports_df
                )
            )
            self._silver.replace_months(
                merged_df, MONTHLY_FLIGHTS, emptied=months - collect_months(merged_df)
            )
        return months

    def merge_reports(self, feed_df: DataFrame) -> set[Month]:
        """Upsert each flight's latest clean report, replacing all stored rows for that flight.

        Reports no newer than the one already merged are ignored, so duplicate and out-of-order
        reports are safe. The affected partitions are read and joined once to determine both each
        report's outcome and the rows to retain. Returns the rewritten months.
        """
        stored_df = self.read()
        is_superseded = col("outranked")
        with working_folder(self._silver.spark) as scratch_dir:
            latest_df, feed_months = materialise_with_months(
                self._as_rows(_get_latest_records(feed_df)), scratch_dir
            )
            flagged_df = materialise(
                _flag_superseded_rows(
                    stored_df.filter(month_partition_filter(feed_months)), latest_df
                ),
                scratch_dir,
            )
            matched_df = (
                flagged_df.filter(is_superseded.isNotNull())
                .select(*FLIGHT_KEY, is_superseded)
                .distinct()
            )
            changes_df = (
                latest_df.join(matched_df, list(FLIGHT_KEY), "left")
                .filter(~is_superseded.eqNullSafe(False))
                .withColumn(
                    "outcome", when(is_superseded, "updated").otherwise("inserted")
                )
            )
            changes_df, months = materialise_with_months(changes_df, scratch_dir)
            if months:
                retained_df = flagged_df.filter(
                    month_partition_filter(months) & ~is_superseded.eqNullSafe(True)
                )
                merged_df = retained_df.unionByName(changes_df).select(
                    *self._schema.names
                )
                self._silver.replace_months(merged_df, MONTHLY_FLIGHTS)
        return months

    def compact(self, file_rows: int = MAX_ROWS_PER_FILE) -> set[Month]:
        """Compact small files and return the rewritten months."""
        return compact_months(
            self._silver, MONTHLY_FLIGHTS, self.read().schema, file_rows
        )

    def _from_files(self, flights_df: DataFrame) -> DataFrame:
        file_name = concat(col(FILE_YEAR).cast("string"), lit(".csv"))
        return self._as_rows(flights_df.withColumn("source_file", file_name))

    def _as_rows(self, flights_df: DataFrame) -> DataFrame:
        return flights_df.select("*", *year_and_month()).to(self._schema)


def _drop_replaced_flights(
    flights_df: DataFrame, replacements_df: DataFrame
) -> DataFrame:
    replaced_keys_df = broadcast_if_small(replacements_df.select(*FLIGHT_KEY))
    return flights_df.join(replaced_keys_df, list(FLIGHT_KEY), "left_anti")


def _find_changed_months(stored_df: DataFrame, incoming_df: DataFrame) -> set[Month]:
    """Find changed months by row count and hash sum, shuffling only monthly aggregates."""
    signed_df = stored_df.withColumn("sign", lit(-1)).unionByName(
        incoming_df.withColumn("sign", lit(1))
    )
    row_hash = xxhash64("source_file", *FLIGHT_COLUMNS).cast("decimal(28)")
    diff_df = signed_df.groupBy(*YEAR_MONTH).agg(
        F.sum("sign").alias("rows"), F.sum(col("sign") * row_hash).alias("hashes")
    )
    return collect_months(diff_df.filter((col("rows") != 0) | (col("hashes") != 0)))


def _get_latest_records(feed_df: DataFrame) -> DataFrame:
    latest = F.max(struct("sent_at", "message_id", *FLIGHT_VALUES))
    reports_df = clean(feed_df, keep=["message_id", "sent_at"])
    return (
        reports_df.groupBy(*FLIGHT_KEY)
        .agg(latest.alias("latest"))
        .select(*FLIGHT_KEY, "latest.*")
    )


def _flag_superseded_rows(stored_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Add `outranked`: whether a newer report supersedes the row, or null if no report matches."""
    version = struct("sent_at", "message_id")
    reports_df = broadcast_if_small(
        latest_df.select(*FLIGHT_KEY, version.alias("report"))
    )
    joined_df = stored_df.join(reports_df, list(FLIGHT_KEY), "left")
    return joined_df.select(
        *stored_df.columns, (col("report") > version).alias("outranked")
    )


def build_monthly_flights(
    spark: SparkSession, data_dir: str, silver: Layer
) -> MonthlyFlights:
    """Build the partitioned table from the clean flights of 2009 to 2019."""
    table = MonthlyFlights(silver)
    table.rebuild(inputs.read_raw_flights(spark, data_dir))
    return table


def silver_flights_by_month(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the clean flights partitioned by month to allow partition pruning.

    The flight date determines the partition, regardless of the source file.
    """
    table = build_monthly_flights(spark, data_dir, Lake(spark, lake_dir).silver)
    return table.read().select(*FLIGHT_COLUMNS, *YEAR_MONTH)


def silver_add_2020(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally load the 2020 file and return each month's row counts before and after.

    The load runs twice, so the result also shows that a retry creates no duplicates.
    """
    table = build_monthly_flights(spark, data_dir, Lake(spark, lake_dir).silver)
    raw_df = inputs.read_raw_flights(spark, data_dir, [2020])
    table.load_year(raw_df, 2020)
    table.load_year(raw_df, 2020)

    is_added = col("source_file") == inputs.canonical_file_name(2020)
    return (
        table.read()
        .groupBy(*YEAR_MONTH)
        .agg(
            count_if(~is_added).alias("rows_before"),
            count_if(is_added).alias("rows_added"),
            count("*").alias("rows_after"),
            total_delay(),
        )
    )


def silver_feed_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's late reports and corrections into the monthly table and return all rows.

    `outcome` is 'inserted' or 'updated' for a row from a report, and 'kept' for all others.
    """
    table = build_monthly_flights(spark, data_dir, Lake(spark, lake_dir).silver)
    table.merge_reports(read_table(spark, data_dir, "flight_feed"))
    return (
        table.read()
        .select(*FLIGHT_COLUMNS, "message_id", "outcome")
        .fillna({"outcome": "kept"})
    )
