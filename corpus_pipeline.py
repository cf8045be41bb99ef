"""Five-stage pipeline that converts raw documents into training tokens.

Each stage reads the previous stage's output and is materialized as Parquet before the next one
starts, so losing an executor requires recomputing at most the current stage.

All stages process full texts of any length and return an empty DataFrame for empty input. The first
four pass extra columns through unchanged, regardless of column name or null values.

`python corpus_pipeline.py DATA OUTPUT` checkpoints every stage and resumes after an interruption.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from jetstrata.llm.bpe import encode, load_vocabulary
from jetstrata.llm.contamination import remove_contaminated
from jetstrata.llm.corpus import read_corpus_table, store
from jetstrata.llm.jobs import toxicity_model
from jetstrata.llm.near_duplicates import remove_near_duplicates
from jetstrata.llm.repeated_lines import remove_repeated_lines
from jetstrata.llm.toxicity import remove_toxic
from jetstrata.session import build_session, create_local_dataframe
from jetstrata.sources.layer import Layer
from jetstrata.sources.scratch import working_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in `sf_dir`.

    Rows are scored independently, with null text treated as empty. Retained rows are unchanged.
    """
    return remove_toxic(docs, toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents that become blank.

    `n_chars` is recomputed. Rows with null or empty text or a null id are kept, and rows with the
    same id are collapsed into one.
    """
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Rows with no words or a null id are kept, and rows with the same id are collapsed into one.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in `sf_dir`.

    Rows are scored independently, with null text treated as empty. Retained rows are unchanged.
    """
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` per row. Null or empty text has no tokens."""
    encoded = encode(docs, load_vocabulary())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with working_folder(spark) as scratch_dir:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir), scratch_dir)
        return store(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Checkpoint each stage as `<stage>.parquet` in `output_dir` and return per-stage row counts.

    A checkpoint gets its final name only once fully written, so calling this again resumes an
    interrupted run: the first stage without a checkpoint and all later stages are recomputed.
    Checkpoints are not validated against the input, so use a new directory for different documents.
    """
    checkpoints = Layer(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    report, rows_in, reused = [], docs.count(), True
    for name, stage in STAGES:
        reused = reused and checkpoints.exists(name)
        docs = (
            checkpoints.read(name)
            if reused
            else checkpoints.write(stage(spark, docs, sf_dir), name)
        )
        rows_out = docs.count()
        report.append((name, rows_in, rows_out, reused))
        rows_in = rows_out
    return create_local_dataframe(
        spark, report, "stage string, rows_in long, rows_out long, reused boolean"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data", help="the folder of the corpus tables")
    parser.add_argument(
        "output", help="the folder for the stages; name it again to resume"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    run_with_checkpoints(spark, args.data, args.output).show()


if __name__ == "__main__":
    main()
