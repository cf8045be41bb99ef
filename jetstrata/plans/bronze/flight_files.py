"""Jobs for the flight files delivered as CSV text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    format_string,
    lit,
    regexp_extract,
    sha1,
    size,
    sort_array,
    struct,
    when,
)

from jetstrata.columns import FILE_YEAR
from jetstrata.plans.bronze.deliveries import read_delivered_headers, land_flight_text
from jetstrata.plans.bronze.folder import resolve_canonical_names, read_flight_files
from jetstrata.plans.inputs import MISNAMED_FILES, canonical_file_name
from jetstrata.session import create_local_dataframe
from jetstrata.sources.csv_files import list_csv_files, read_headers
from jetstrata.sources.landing import escape_header, land_lines
from jetstrata.sources.layer import Lake
from jetstrata.sources.scratch import materialise, create_scratch_folder, working_folder
from jetstrata.sources.tables import read_table

TEXT_DELIVERY_FOLDER = "flight_files"


def bronze_land_flight_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the flight files delivered as text to bronze and read each back to verify it.

    Misnamed files get their canonical name. Returns one row per file with column and record counts.
    """
    folder = f"{Lake(spark, lake_dir).bronze_dir}/{TEXT_DELIVERY_FOLDER}"
    headers = read_delivered_headers(spark, data_dir)
    bronze_names = resolve_canonical_names(headers)
    land_lines(
        read_table(spark, data_dir, "flight_lines"),
        headers,
        folder,
        renamed=bronze_names,
    )

    landed_files = {file.name: file for file in list_csv_files(spark, folder)}
    manifest = create_local_dataframe(
        spark,
        [
            (name, bronze_name, len(landed_files[bronze_name].columns))
            for name, bronze_name in bronze_names.items()
        ],
        "file_name string, bronze_name string, column_count int",
    )
    records = read_flight_files(
        spark, map(landed_files.get, bronze_names.values()), every_line=True
    )
    counts = records.groupBy(col("file_name").alias("bronze_name")).count()
    return manifest.join(counts, "bronze_name", "left").select(
        "file_name",
        "bronze_name",
        regexp_extract("bronze_name", r"^([0-9]{4})\.csv\z", 1)
        .try_cast("int")
        .alias(FILE_YEAR),
        "column_count",
        coalesce("count", lit(0)).alias("record_count"),
    )


def compare_columns(headers: DataFrame) -> DataFrame:
    """Report missing and extra columns for each file in the output of `read_headers`.

    The baseline is the first file by name. Misnamed files sort by their canonical name, so they
    cannot become the baseline by accident.
    """
    files = materialise(headers.select("name", "columns"))
    name = col("name")
    canonical_names = (
        when(name == misnamed, canonical_file_name(year))
        for year, misnamed in MISNAMED_FILES.items()
    )
    baseline = files.agg(
        F.min(struct(coalesce(*canonical_names, name), name, "columns"))
    ).scalar()
    missing = array_except("baseline.columns", "columns")
    extra = array_except("columns", "baseline.columns")
    return files.withColumn("baseline", baseline).select(
        name.alias("file_name"),
        col("baseline.name").alias("baseline_file"),
        size("columns").alias("column_count"),
        (size(missing) + size(extra) == 0).alias("matches"),
        array_join(sort_array(missing), ",").alias("missing_columns"),
        array_join(sort_array(extra), ",").alias("extra_columns"),
    )


def flight_files_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each flight file's header with that of the first file.

    This pre-load check reads no records and returns one row per file with its missing and extra
    columns. Files are written, read and compared on the executors, so it scales to many files.
    """
    manifest = read_table(spark, data_dir, "flight_files").withColumn(
        "slot", sha1("file_name")
    )
    name_lookup = manifest.select(
        format_string("slot=%s", "slot").alias("name"), "file_name"
    )
    with working_folder(spark) as folder:
        header_lines = manifest.select("slot", escape_header(col("header_line")))
        header_lines.repartition(
            spark.sparkContext.defaultParallelism
        ).write.partitionBy("slot").text(f"{folder}/files")
        headers = read_headers(spark, [folder]).join(name_lookup, "name")
        return compare_columns(headers.withColumn("name", col("file_name")))


def read_flight_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nine raw fields of every record, resolving their positions from each file's header.

    Values are not cast or trimmed, so the result shows the actual file contents.
    """
    files = land_flight_text(spark, data_dir, create_scratch_folder(spark, "files"))
    return read_flight_files(spark, files, every_line=True)
