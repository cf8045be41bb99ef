"""Personal data (PII) detection and masking by weak supervision, using only Spark built-ins.

Regex patterns extract candidate spans. Pattern, gazetteer and context labeling functions vote on
each span, and a classifier trained on the votes across the corpus assigns the final label. Email
addresses, along with IP addresses, card numbers and international phone numbers that pass
validation, are flagged by rule regardless of the classifier. Texts are scanned once, and only the
candidates are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from jetstrata.llm.corpus import (
    slices_outside_spans,
    join_packed_docs,
    row_key,
    positions_to_spans,
    store,
)
from jetstrata.llm.labelers import (
    PATTERNS,
    Gazetteer,
    build_labeling_functions,
    passes_check,
    span_features,
)
from jetstrata.llm.weak_supervision import train_from_votes

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = tuple(PATTERNS)

_CONTEXT_CHARACTERS = 48
_MIN_CANDIDATE_LENGTH = 5


def find_personal_data(
    docs: DataFrame, gazetteer: Gazetteer = Gazetteer(), threshold: float = 0.5
) -> DataFrame:
    """Detect personal data and return one row per span.

    The columns are `doc_id`, `kind`, `start`, `end`, `value`, `probability`, `by_rule` and
    `row_key`. Positions are zero-based code point offsets, with `end` exclusive. Within a kind,
    candidates are the leftmost non-overlapping matches. A candidate not flagged by rule needs a
    probability of at least `threshold` and must not be contained in a span flagged by rule.

    A null or empty text has no spans, and long texts are scanned in full. `row_key` identifies a
    span's source row even if its id is null or duplicated; rows with the same id and text are
    reported once. Other columns are ignored, and empty input produces empty output.
    """
    kind = col("kind")
    labelers = build_labeling_functions(gazetteer)
    features = span_features()
    by_rule = kind.isin(*RULE_KINDS) & coalesce(
        passes_check(kind, col("value")), lit(True)
    )
    model_inputs = {"votes": array(*labelers.values()), "features": array(*features)}
    featurized = _extract_candidates(docs).withColumns(
        model_inputs | {"by_rule": by_rule}
    )
    candidates = store(featurized.drop("before"))

    classifier = train_from_votes(candidates, len(labelers), len(features))
    probability = classifier.probability(col("votes"), col("features"))
    running_window = Window.partitionBy("row_key").orderBy("start")
    max_rule_end = F.max(col("end") * col("by_rule").cast("int")).over(running_window)
    scored = candidates.withColumn("probability", probability).withColumn(
        "ruled", max_rule_end
    )
    by_classifier = (col("probability") >= threshold) & (col("ruled") < col("end"))
    return scored.filter(col("by_rule") | by_classifier).select(
        "row_key.doc_id",
        "kind",
        "start",
        "end",
        "value",
        "probability",
        "by_rule",
        "row_key",
    )


def mask_personal_data(
    docs: DataFrame, spans: DataFrame, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the `find_personal_data` spans with `mask`, merging overlapping or adjacent ones."""
    covered = flatten(collect_list(sequence("start", col("end") - 1)))
    positions = spans.groupBy("row_key").agg(
        sort_array(array_distinct(covered)).alias("at")
    )
    merged_spans = positions.select(
        "row_key", positions_to_spans(col("at")).alias("stretches")
    )
    joined = join_packed_docs(docs, row_key(), store(merged_spans), "left")

    # Wrap the characters in a single-element array so the text is split once, not once per gap.
    chars = array(split("doc.text", ""))
    gaps = transform(
        chars, lambda items: slices_outside_spans(items, col("stretches"))
    )[0]
    masked = array_join(transform(gaps, lambda gap: array_join(gap, "")), mask)
    text = when(isnull("stretches"), col("doc.text")).otherwise(masked)
    return joined.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Extract the matches of every pattern, with their positions and preceding context (`before`).

    Spark's regex functions return the matches and the gaps between them, but no positions, so
    positions are computed as a running sum of match and gap lengths.
    """
    text = col("text")
    texts = docs.select(row_key(), "text", text.rlike("[0-9]").alias("has_digit"))
    matched = texts.select(
        "row_key", "text", *(_extract_matches(kind).alias(kind) for kind in KINDS)
    )

    def zip_with_gaps(kind: str) -> Column:
        pairs = arrays_zip(
            col(kind).alias("value"), split(text, PATTERNS[kind]).alias("gap")
        )
        return struct(
            lit(kind).alias("kind"), when(size(kind) > 0, pairs).alias("pairs")
        )

    by_kind = matched.select("row_key", inline(array(*map(zip_with_gaps, KINDS))))
    exploded = by_kind.select(
        "row_key", "kind", posexplode("pairs").alias("number", "pair")
    )
    matches = exploded.select(
        "row_key",
        "kind",
        "number",
        "pair.value",
        length("pair.gap").alias("gap"),
        right("pair.gap", lit(_CONTEXT_CHARACTERS)).alias("before"),
    )
    running_window = Window.partitionBy("row_key", "kind").orderBy("number")
    end = F.sum(col("gap") + length("value")).over(running_window).cast("int")
    with_offsets = matches.distinct().withColumn("end", end)
    return with_offsets.filter(length("value") >= _MIN_CANDIDATE_LENGTH).select(
        "row_key",
        "kind",
        expr("`end` - length(value) AS start"),
        "end",
        "value",
        "before",
    )


def _extract_matches(kind: str) -> Column:
    """Extract the regex matches for `kind`, using a cheap prefilter to skip most scans."""
    text = col("text")
    prefilters = {
        "email": text.contains("@"),
        "spelled_email": text.contains("[at") | text.contains("(at"),
        "name": lit(True),
    }
    matches = regexp_extract_all(text, lit(PATTERNS[kind]), 0)
    return when(prefilters.get(kind, col("has_digit")), matches)
