"""Tests for the subword toxicity classifier on held-out texts. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from jetstrata.llm import toxicity
from jetstrata.llm.subwords import fit
from jetstrata.llm.toxicity import score_toxicity, train_toxicity_model, remove_toxic
from tests.compare import rows
from tests.llm.texts import make_documents_df, generate_text, table, with_edge_case_rows

INSULTS = ["grumblewart", "snotgobbler", "blockwhiff", "dribblesnort"]
MISSPELT_INSULTS = ["grumbl3wart", "snottgobblers", "bl0ckwhiff", "dribbbblesnort"]


def make_text(seed, insults, num_words=120):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    if seed % 5 == 0:
        for position in rng.sample(
            range(num_words), num_words // rng.choice([20, 30, 40])
        ):
            words[position] = rng.choice(insults)
    return " ".join(words)


def make_labels_df(spark, labels):
    return table(spark, labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, with_edge_case_rows(make_text(n, INSULTS) for n in range(400))
    )
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    edge_case_labels = [(None, 1), (3, None), (-1, 0), (0, 0), (0, 1), (9999, 1)]
    return train_toxicity_model(
        docs_df, make_labels_df(spark, labels + edge_case_labels)
    )


@pytest.mark.parametrize(
    ("insults", "least_recall"), [(INSULTS, 1), (MISSPELT_INSULTS, 0.9)]
)
def test_classifies_held_out_texts(spark, model, insults, least_recall):
    docs_df = make_documents_df(
        spark, [(n, make_text(n, insults)) for n in range(1000, 1300)]
    )
    filtered_df = remove_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.filter("doc_id % 5 != 0").count() == 240
    assert 1 - filtered_df.filter("doc_id % 5 = 0").count() / 60 >= least_recall


@pytest.mark.parametrize("words", [150, 3000])
def test_repeated_lookalike_word_does_not_cause_false_positive(model, words):
    lookalike_text = f"{generate_text(1, words)} " + "Grumbles " * (words // 5)
    assert (
        model.probabilities(pa.array([lookalike_text]))[0] < toxicity.TOXICITY_THRESHOLD
    )


def test_batch_scores_match_individual_scores(model):
    texts = [
        INSULTS[0],
        INSULTS[0],
        "",
        None,
        *(make_text(n, INSULTS, 500) for n in range(6)),
    ]
    individual_scores = [
        model.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert list(model.probabilities(pa.array(texts))) == pytest.approx(
        individual_scores
    )


def test_ranks_held_out_texts_after_training_on_three_toxic_examples():
    texts = pa.array(make_text(n, INSULTS) for n in range(315))
    is_toxic = np.arange(315) % 5 == 0
    scores = fit(texts[:15], is_toxic[:15].astype(int)).probabilities(texts[15:])
    assert (scores[is_toxic[15:], None] > scores[~is_toxic[15:]]).mean() > 0.95


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("texts", [["", INSULTS[0]], [INSULTS[0], ""], ["", ""]])
def test_fit_handles_class_with_only_empty_texts(texts):
    clean_score, toxic_score = fit(pa.array(texts), np.array([0, 1])).probabilities(
        pa.array(texts)
    )
    assert 0 <= clean_score <= toxic_score <= 1


def test_scores_every_row_without_truncating_text(spark, model):
    toxic_suffix_text = generate_text(1, 100_000) + " " + " ".join(INSULTS * 1500)
    docs_df = make_documents_df(
        spark, with_edge_case_rows([make_text(5, INSULTS), toxic_suffix_text, "İß字😀"])
    )
    scores = rows(score_toxicity(docs_df, model))
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [None, 0, 0, 1]
    assert [doc_id for doc_id, score in scores if score < 0.3] == [-3, -2, -1, 1, 2]


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: sorted(labels))
    docs_df = make_documents_df(
        spark, [(n, "x" * (100 if n % 2 else 10)) for n in range(100)]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(100)])
    assert (
        train_toxicity_model(docs_df, labels_df, sample_rows=7, sample_bytes=350)
        == [0] * 7 + [1] * 3
    )


def test_handles_empty_input_and_uninformative_labels(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None)])
    empty_model = train_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert rows(score_toxicity(docs_df, empty_model)) == [(1, 0.5), (2, 0.5)]
    assert score_toxicity(make_documents_df(spark, []), empty_model).collect() == []
    uninformative_model = train_toxicity_model(
        docs_df, make_labels_df(spark, [(1, 0), (2, 1)])
    )
    assert remove_toxic(docs_df, uninformative_model).count() == 2
