"""Text corpus table schemas and DataFrame helpers shared across operators."""

import pickle
from functools import reduce

from pyspark import Broadcast, cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    get,
    lit,
    max_by,
    pmod,
    shiftright,
    size,
    struct,
    to_json,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from jetstrata.operators.lookup import measure_size_bytes
from jetstrata.session import temporary_settings
from jetstrata.sources.scratch import materialise

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "pages": "page_id bigint, url string, html string",
}

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Findings up to this measured size are broadcast. Larger ones require shuffling texts.
FINDINGS_BROADCAST_BYTES = 2**24

# Size, in 64-bit words, of the Bloom filter that selects the texts to shuffle. Each key sets four
# bits in one word. Above the keys-per-word limit, most texts would pass as false positives.
FILTER_WORDS = 2**20
_MAX_KEYS_PER_BLOOM_WORD = 32

_MATERIALIZE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, casting the columns declared in `SCHEMAS` and preserving any others.

    A directory with no files is read as an empty table.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = StructType.fromDDL(SCHEMAS[name])
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(schema).parquet(path)
    present_fields = (field for field in schema if field.name in df.columns)
    return df.withColumns(
        {f.name: col(f.name).cast(f.dataType) for f in present_fields}
    )


def store(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize `df` to shared scratch storage and let Spark clean up upstream shuffle files.

    Materialize an aggregate before joining it back to its source rows. Spark splits a skewed join
    only if both sides come directly from a shuffle, and broadcasts only a side known to be small.
    """
    with temporary_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialise(df, scratch_dir)


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches to 4 MB in the session of `df`, unless a limit is already configured.

    With Spark's default of 64 MB, each running task holds several times that amount off-heap.
    The setting must stay in place because DataFrames are evaluated lazily.
    """
    conf = df.sparkSession.conf
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(conf_key, None) is None:
        conf.set(conf_key, "4m")


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order_col` and all null-key rows.

    In the expected case where ids are already unique, this costs one scan of the id column.
    """
    ids = rows.select(col(key).alias("id")).dropna()
    duplicate_ids = ids.groupBy("id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = store(duplicate_ids)
    packed = rows.select(col(key).alias("id"), struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[order_col], to_json("row"))).alias("row")
    deduplicated = (
        packed.join(duplicate_ids, "id", "left_semi").groupBy("id").agg(max_row)
    )
    return (
        packed.join(duplicate_ids, "id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for documents with a non-null id."""
    return docs.select(col("doc_id").cast("long"), text_or_empty()).dropna()


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Build a join key from `doc_id` and a text hash, so null or duplicate ids still match."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def join_findings(
    texts: DataFrame, findings: DataFrame, key: str, how: str
) -> DataFrame:
    """Join materialized `findings` to the much larger `texts`, shuffling as few texts as possible.

    Small findings are broadcast. For larger ones, a fixed-size Bloom filter is broadcast and only
    texts that pass it are shuffled. The result matches a regular left, semi or anti join.
    """
    if measure_size_bytes(findings) <= FINDINGS_BROADCAST_BYTES:
        return texts.join(broadcast(findings), key, how)
    if findings.count() > FILTER_WORDS * _MAX_KEYS_PER_BLOOM_WORD:
        return texts.join(findings, key, how)
    candidates, unmatched = split_by_bloom_filter(texts, findings, key)
    joined = candidates.join(findings, key, how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose key may be in `lookup` and the rest."""
    key_hash = xxhash64(col(key).cast(lookup.schema[key].dataType.simpleString()))
    word_idx = pmod(shiftright(key_hash, 24), lit(FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom = lookup.groupBy(word_idx.alias("filter_word")).agg(
        bit_or(bits).alias("filter_bits")
    )
    bloom = broadcast(store(bloom))
    might_contain = (word_idx == col("filter_word")) & (
        bits.bitwiseAND(col("filter_bits")) == bits
    )
    return rows.join(bloom, might_contain, "left_semi"), rows.join(
        bloom, might_contain, "left_anti"
    )


def join_packed_docs(
    docs: DataFrame, key: Column, findings: DataFrame, how: str
) -> DataFrame:
    """Join `docs` to `findings`, packing rows into a `doc` struct to avoid column name conflicts."""
    packed = docs.select(key, struct("*").alias("doc"))
    return join_findings(packed, findings, packed.columns[0], how)


def positions_to_spans(positions: Column) -> Column:
    """Merge consecutive values of a sorted, distinct array into half-open spans (`SPANS_TYPE`)."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )


def slices_outside_spans(items: Column, spans: Column) -> Column:
    """Return the slices of `items` before, between and after the sorted, disjoint `spans`."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(items))
    return zip_with(
        starts, ends, lambda start, end: F.slice(items, start + 1, end - start)
    )
