"""Test ranks and quantiles against plain Python on skewed data (a third of rows are identical)."""

import math
import random
from itertools import groupby
from statistics import median

import pytest

from jetstrata.operators.quantiles import exact_percentiles, median_and_mad
from jetstrata.operators.ranking import top_n_distinct_values, with_global_row_number
from jetstrata.session import create_local_dataframe, temporary_settings
from tests.compare import rows


@pytest.fixture(scope="module")
def values():
    rng = random.Random(1)
    records = [(rng.choice("aaabbc"), rng.randint(-30, 30)) for _ in range(400)]
    records += [("a", 29)] * 200 + [("one", 5), ("far", 2**31 - 1), ("far", -(2**31))]
    return rng.sample(records, len(records))


@pytest.fixture
def frame(spark, values):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield create_local_dataframe(
            spark, values, "key string, value int"
        ).repartition(5)


@pytest.fixture
def by_key(values):
    groups = groupby(sorted(values), key=lambda row: row[0])
    return {key: [value for _, value in group] for key, group in groups}


def test_global_row_numbers_are_consecutive_across_partitions(frame, values):
    expected = [
        (row_number, *row) for row_number, row in enumerate(sorted(values), start=1)
    ]
    assert rows(with_global_row_number(frame, ["key", "value"])) == expected


def test_top_n_distinct_values_ignores_duplicates(frame, by_key):
    expected = [
        (key, value)
        for key, group in by_key.items()
        for value in sorted(set(group))[-4:]
    ]
    assert rows(top_n_distinct_values(frame, ["key"], "value", 4)) == expected


def test_percentiles_are_exact(frame, by_key):
    percentiles = (1, 50, 90, 100)
    expected = [
        (
            key,
            len(group),
            *(group[math.ceil(len(group) * p / 100) - 1] for p in percentiles),
        )
        for key, group in by_key.items()
    ]
    assert rows(exact_percentiles(frame, ["key"], "value", percentiles)) == expected


def test_median_and_mad_are_exact(frame, by_key):
    expected = [
        (
            key,
            len(group),
            median(group),
            median(abs(value - median(group)) for value in group),
        )
        for key, group in by_key.items()
    ]
    assert rows(median_and_mad(frame, ["key"], "value")) == expected
