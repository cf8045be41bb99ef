"""Test rule-based and weakly supervised PII detection. All names and numbers are fictitious."""

import random
import re

import pytest

from jetstrata.llm.personal_data import find_personal_data, mask_personal_data
from jetstrata.llm.weak_supervision import CLASS_BALANCE, train_from_votes
from jetstrata.session import create_local_dataframe
from tests.compare import get_physical_plan, rows
from tests.llm.texts import make_documents_df, generate_text, with_edge_case_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def luhn(value):
    digit_sums = (
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(digit_sums) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def test_rule_spans_match_reference_regexes(spark):
    fragments = "a@b.c _d@e.f 1.2.3.4 255. 256. 000. 0255 +1 (555) 4111111111111111 12 😀 x @ . -"
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*fragments.split(), " ", " ", "\n"], k=30))
        for _ in range(400)
    ]
    input_rows = with_edge_case_rows(texts)
    spans_df = find_personal_data(make_documents_df(spark, input_rows))
    expected = {
        (doc_id, kind, *match.span(), match[0])
        for doc_id, text in input_rows
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    }
    assert {kind for _, kind, *_ in expected} == set(RULES)
    rule_spans = rows(
        spans_df.where("by_rule").select("doc_id", "kind", "start", "end", "value")
    )
    assert sorted(rule_spans, key=str) == sorted(expected, key=str)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(spans_df))


def test_weak_supervision_extends_rules_without_false_positives(spark):
    positives = {
        "Dear Anna Weber, hello": ("name", "Anna Weber"),
        "ask Dr. Zorv Quillam": ("name", "Zorv Quillam"),
        "call (212) 555-0147 now": ("local_phone", "(212) 555-0147"),
        "or +1 (212) 555-0147": ("phone", "+1 (212) 555-0147"),
        "kim [at] example [dot] org": ("spelled_email", "kim [at] example [dot] org"),
        "SSN: 123-45-6789": ("national_id", "123-45-6789"),
        "to GB82 WEST 1234 5698 7654 32.": ("iban", "GB82 WEST 1234 5698 7654 32"),
        "born on 1990-02-03": ("birth_date", "1990-02-03"),
        "at 12 Fable Street": ("address", "12 Fable Street"),
    }
    negatives = [
        "General Public License",
        "Para Para Para",
        "on 1990-02-03",
        "version 1.2.3.400",
    ]
    negatives += [
        "order 4111111111111112",
        "GB82 WEST 1234 5698 7654 33",
        generate_text(1, 50).title(),
    ]
    spans_df = find_personal_data(
        make_documents_df(spark, enumerate([*positives, *negatives]))
    )
    assert rows(spans_df.select("doc_id", "kind", "value")) == [
        (n, *span) for n, span in enumerate(positives.values())
    ]


def test_long_character_runs_do_not_overflow_or_hang(spark):
    runs = [
        "a" * 400_000,
        "7" * 400_000,
        "1 " * 200_000,
        "x@" + "y." * 99_999,
        "+1" + "(" * 99_999,
    ]
    docs_df = make_documents_df(spark, enumerate(f"{run}\nb@c.de" for run in runs))
    spans_df = find_personal_data(docs_df).where("value = 'b@c.de'")
    assert rows(spans_df.select("doc_id", "start")) == [
        (n, len(r) + 1) for n, r in enumerate(runs)
    ]


def test_masking_merges_overlaps_and_keeps_other_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, "😀 1.2.3.4@b.org, 9.9.9.9"), (None, "a@b.org!"), (2, None)]
    )
    masked_df = mask_personal_data(docs_df, find_personal_data(docs_df), "#")
    assert masked_df.columns == docs_df.columns
    assert rows(masked_df.select("doc_id", "text")) == [
        (None, "#!"),
        (1, "😀 #, #"),
        (2, None),
    ]


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()


def test_learns_reliabilities_and_informative_feature_without_labels(spark):
    rng = random.Random(1)
    reliabilities = (0.95, 0.85, 0.75, 0.55)
    examples = []
    for _ in range(20_000):
        label = 1 if rng.random() < CLASS_BALANCE else -1
        votes = [
            rng.choices([label, -label, 0], [r, 1 - r, 0.4])[0] for r in reliabilities
        ]
        examples.append((votes, [int(label > 0), rng.randrange(2)]))
    train_df = create_local_dataframe(
        spark, examples, "votes array<int>, features array<int>"
    )
    classifier = train_from_votes(train_df, 4, 2)
    assert classifier.reliabilities == pytest.approx(reliabilities, abs=0.03)
    *_, signal_weight, noise_weight = classifier.weights
    assert signal_weight > max(noise_weight + 0.1, 0)
