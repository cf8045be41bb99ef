"""Score documents for toxicity with a subword classifier trained on labelled documents.

The classifier is trained on a sample capped by row count and byte size. The resulting model is a
lookup table of at most a few megabytes, which tasks use to score full texts without a shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from jetstrata.llm.corpus import (
    select_texts_with_id,
    limit_arrow_batch_size,
    deduplicate_by_id,
    store,
    text_or_empty,
)
from jetstrata.llm.subwords import SubwordModel, fit
from jetstrata.sources.scratch import working_folder

TOXICITY_THRESHOLD = 0.7

# Per-class limits on the size of the training sample.
SAMPLE_ROWS = 3000
SAMPLE_BYTES = 12 * 2**20


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> SubwordModel:
    """Train the classifier on the documents listed in `labels` (`doc_id`, `toxic` 0 or 1).

    Full texts are sampled from each class in ID hash order, up to `sample_rows` rows or
    `sample_bytes` bytes. Rows with a null ID or label are ignored. Documents with conflicting
    labels count as toxic, and duplicate IDs keep the lexicographically greatest text. With no
    labels, the model scores every text 0.5.
    """
    texts = deduplicate_by_id(select_texts_with_id(docs))
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("long").alias("toxic")
    )
    sample_order = xxhash64("doc_id"), "doc_id"
    with working_folder(docs.sparkSession) as scratch_dir:
        matched_labels = store(
            doc_labels.join(texts, "doc_id", "left_semi"), scratch_dir
        )
        clean_labels, toxic_labels = (
            matched_labels.filter(col("toxic") == label)
            .orderBy(*sample_order)
            .limit(sample_rows)
            for label in (0, 1)
        )
        candidates = store(
            texts.join(broadcast(clean_labels.union(toxic_labels)), "doc_id"),
            scratch_dir,
        )
        cumulative_bytes = F.sum(octet_length("text")).over(
            Window.partitionBy("toxic").orderBy(*sample_order)
        )
        eligible_docs = candidates.filter(octet_length("text") <= sample_bytes)
        ids_within_budget = eligible_docs.select(
            "doc_id", (cumulative_bytes <= sample_bytes).alias("fits")
        ).filter("fits")
        sampled_docs = candidates.join(
            broadcast(ids_within_budget), "doc_id", "left_semi"
        )
        sample = (
            sampled_docs.withColumn("text", make_valid_utf8("text"))
            .toArrow()
            .sort_by("doc_id")
        )
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each row's `doc_id` and a toxicity `score` from 0 to 1, based only on its full text.

    Null and empty texts get the model's baseline score. Rows are scored independently, so null and
    duplicate IDs pass through. Other columns are dropped, and empty input yields an empty result.
    """
    limit_arrow_batch_size(docs)
    return docs.select("doc_id", _toxicity_score(model).alias("score"))


def remove_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    limit_arrow_batch_size(docs)
    return docs.filter(_toxicity_score(model) < threshold)


def _toxicity_score(model: SubwordModel) -> Column:
    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return score_udf(make_valid_utf8(text_or_empty()))
