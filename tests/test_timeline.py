"""Check that time-bucketed operators match a brute-force reference regardless of bucket size."""

import random

import pytest

from jetstrata.operators.timeline import with_next_event, with_range_sums
from jetstrata.session import create_local_dataframe
from tests.compare import rows

EVENT_SCHEMA = "key string, minute bigint, side string, weight int"


def generate_events(seed, count):
    rng = random.Random(seed)
    return [
        (
            rng.choice("aaab"),
            rng.randint(-150, 150),
            rng.choice("xy"),
            rng.randint(-3, 9),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("block_minutes", [7, 4096])
@pytest.mark.parametrize("reach", [(-20, -1), (5, 30), (-3, 3)])
def test_range_sums(spark, reach, block_minutes):
    events = generate_events(1, 300)

    def sum_weights_in_range(key, minute, sides):
        return sum(
            weight
            for event_key, event_minute, side, weight in events
            if event_key == key
            and side in sides
            and reach[0] <= event_minute - minute <= reach[1]
        )

    result_df = with_range_sums(
        create_local_dataframe(spark, events, EVENT_SCHEMA),
        ["key"],
        reach,
        sums={"all": "weight", "same_side": "weight"},
        narrowed_by={"same_side": "side"},
        block_minutes=block_minutes,
    )
    expected = [
        (*row, sum_weights_in_range(*row[:2], "xy"), sum_weights_in_range(*row[:3]))
        for row in events
    ]
    assert rows(result_df) == sorted(expected)


@pytest.mark.parametrize("block_minutes", [4, 65536])
def test_next_event_has_unbounded_lookahead(spark, block_minutes):
    events = generate_events(2, 60) * 2 + [("a", 10**9, "x", 0)]
    probes = [row[:2] for row in generate_events(3, 200)] + [
        ("b", 151),
        ("unknown", 0),
        events[0][:2],
    ]

    def find_next_event(key, minute):
        return min(
            (row[1:] for row in events if row[0] == key and row[1] >= minute),
            default=None,
        )

    result_df = with_next_event(
        create_local_dataframe(spark, probes, "key string, minute bigint"),
        create_local_dataframe(spark, events, EVENT_SCHEMA),
        ["key"],
        block_minutes,
    )
    assert rows(result_df) == [
        (*probe, find_next_event(*probe)) for probe in sorted(probes)
    ]
