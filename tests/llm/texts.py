"""Helpers for small test corpora. All words, names, numbers and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jetstrata.session import create_local_dataframe

# Column names the operators use internally, added to test input to expose name collisions.
CONFLICTING_COLUMNS = (
    "doc row id row_key count start end kind value removed lines score node size group kept words"
    " n_words shingle term payload original secrets token_ids"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi su ré tü vo na pe ri zo ba".split()

    def make_word(word_id: int) -> str:
        return syllables[word_id % 12] + (
            make_word(word_id // 12) if word_id >= 12 else ""
        )

    return " ".join(make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, adding any missing `CONFLICTING_COLUMNS`."""
    df = create_local_dataframe(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows using `table`."""
    return table(spark, rows, "doc_id long, text string")


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Enumerate texts, then add null and blank texts, a null ID, and a duplicate row and ID."""
    rows = list(enumerate(texts))
    first_text = rows[0][1]
    return [
        *rows,
        (-1, None),
        (-2, ""),
        (-3, " \n\n\n\t"),
        (None, first_text),
        rows[0],
        (1, "!"),
    ]


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null ID to its text, in ID order. Duplicates keep the text that sorts last."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
