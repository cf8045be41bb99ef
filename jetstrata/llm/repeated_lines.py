"""Corpus-wide deduplication of repeated blocks of lines, such as menus and footers.

Texts are scanned with a sliding window of three lines. A window is a duplicate if it also occurs in
a document with a smaller id or earlier in the same document, and every line covered by a duplicate
is removed. Only 128-bit window hashes are compared. Map-side aggregation reduces a window shared by
millions of documents to its first occurrence within each task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from jetstrata.llm.corpus import (
    SPANS_TYPE,
    slices_outside_spans,
    select_texts_with_id,
    join_packed_docs,
    deduplicate_by_id,
    positions_to_spans,
    store,
)
from jetstrata.sources.scratch import working_folder

WINDOW_LINES = 3


def deduplicate_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return each input row as `doc`, with `n_lines`, `removed` line spans and remaining `text`.

    Lines are split on line feeds, indexed from 0 and compared exactly. Duplicates are detected on
    the original input, ignoring windows that contain only blank lines. Null and empty texts, texts
    shorter than one window and rows with a null id are left unchanged. Rows that share an id are
    deduplicated to the one with the maximum text value. Other columns do not affect matching, and
    empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    joined = join_packed_docs(
        docs, col("doc_id"), _find_repeated_spans(docs, window_lines), "left"
    )
    with_lines = joined.select("doc", "removed", split("doc.text", "\n").alias("lines"))
    deduped_text = array_join(
        flatten(slices_outside_spans(col("lines"), col("removed"))), "\n"
    )
    return with_lines.select(
        "doc",
        when(col("doc.text") != "", size("lines")).otherwise(0).alias("n_lines"),
        coalesce("removed", array().cast(SPANS_TYPE)).alias("removed"),
        when(isnull("removed"), col("doc.text")).otherwise(deduped_text).alias("text"),
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return `docs` with the texts from `deduplicate_lines`, dropping any that become blank."""
    deduped = deduplicate_lines(docs, window_lines)
    remaining = deduped.filter((size("removed") == 0) | col("text").rlike(r"\S"))
    updated_doc = col("doc").withField("text", col("text"))
    return remaining.select(updated_doc.alias("doc")).select("doc.*")


def _find_repeated_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the merged line spans to remove for each document that has duplicate windows."""
    with working_folder(docs.sparkSession) as scratch:
        windows = store(_hash_line_windows(docs, window_lines), scratch)
        position = struct("doc_id", "line")
        stats = windows.groupBy("window").agg(
            F.min(position).alias("first"), count("*").alias("n")
        )
        repeated_windows = store(stats.filter("n > 1"), scratch)
        duplicates = windows.join(repeated_windows, "window").filter(
            position != col("first")
        )
        covered = flatten(
            collect_list(sequence("line", col("line") + window_lines - 1))
        )
        lines = duplicates.groupBy("doc_id").agg(
            sort_array(array_distinct(covered)).alias("at")
        )
        return store(
            lines.select("doc_id", positions_to_spans(col("at")).alias("removed"))
        )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    with_lines = select_texts_with_id(docs).select(
        "doc_id", split("text", "\n").alias("lines")
    )
    last_start = size("lines") - window_lines
    blocks = transform(
        when(last_start >= 0, sequence(lit(0), last_start)),
        lambda start: array_join(F.slice("lines", start + 1, window_lines), "\n"),
    )
    windows = with_lines.select("doc_id", posexplode(blocks).alias("line", "block"))
    digest = unhex(substring(sha2("block", 256), 1, 32)).alias("window")
    return windows.filter(col("block").rlike(r"\S")).select("doc_id", "line", digest)
