"""Test knock-on delay chains on small synthetic schedules."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from typing import NamedTuple

from jetstrata.columns import FLIGHT_NUMBER
from jetstrata.plans.departures.knock_on import (
    knock_on_delay_chains,
    trace_delay_chains,
)
from tests.compare import run_reference_sql, rows
from tests.made_up import make_raw_flight, make_raw_df


class Leg(NamedTuple):
    """A one-hour flight with departure and arrival delay `late`. Times are minutes from midnight."""

    number: int
    origin: str
    dest: str
    due: int
    late: int
    inherited: int = 0
    carrier: str = "X1"

    def raw(self, **overrides):
        scheduled_at = datetime(2018, 5, 1) + timedelta(minutes=self.due)
        fields = {
            "fl_date": f"{scheduled_at:%Y-%m-%d}",
            "op_carrier": self.carrier,
            "op_carrier_fl_num": str(self.number),
            "origin": self.origin,
            "dest": self.dest,
            "crs_dep_time": f"{scheduled_at:%H%M}",
            "crs_elapsed_time": "60.0",
            "dep_delay": str(self.late),
            "arr_delay": str(self.late),
            "late_aircraft_delay": str(self.inherited),
        }
        return make_raw_flight(**fields | overrides)


def collect_delay_chains(spark, raw_records):
    chains_df = trace_delay_chains(make_raw_df(spark, "flights_wide", raw_records))
    return rows(chains_df.select(FLIGHT_NUMBER, "delayed_flights", "knock_on_minutes"))


def brute_force_delay_chains(legs):
    parents = {}
    for leg in sorted(legs, key=lambda leg: (leg.due, leg.number)):
        inbound = [
            other
            for other in legs
            if (other.carrier, other.dest) == (leg.carrier, leg.origin)
            and 20 <= leg.due - (other.due + 60) <= 180
        ]
        parent = min(inbound, key=lambda x: (-x.due, x.late, x.number), default=None)
        parent_has_arrived = (
            parent and parent.due + 60 + parent.late <= leg.due + leg.late
        )
        if leg.inherited and parent_has_arrived and parent not in parents.values():
            parents[leg] = parent

    delays_by_root = defaultdict(list)
    for leg, parent in parents.items():
        root = parent
        while root in parents:
            root = parents[root]
        delays_by_root[root.number].append(min(leg.inherited, parent.late))
    return sorted(
        (number, len(minutes), sum(minutes))
        for number, minutes in delays_by_root.items()
    )


def test_overnight_chain_is_attributed_to_root_flight_despite_noisy_records(spark):
    rotation = [
        Leg(1, "A", "B", 1300, late=90),
        Leg(2, "B", "C", 1400, late=70, inherited=60),
        Leg(3, "C", "A", 1500, late=95, inherited=95),
    ]
    unrelated_leg = Leg(4, "C", "B", 1310, late=30)
    noisy_records = [
        unrelated_leg.raw(op_carrier="X2"),
        unrelated_leg.raw(cancelled="1.0"),
        unrelated_leg.raw(arr_delay="-4.0"),
        unrelated_leg.raw(crs_dep_time="soon"),
        rotation[1].raw(arr_delay="1.0"),
        {},
    ]
    assert collect_delay_chains(
        spark, [leg.raw() for leg in rotation] * 3 + noisy_records
    ) == [(1, 2, 60 + 70)]


def test_chains_match_brute_force_on_dense_schedule(spark):
    rng = random.Random(1)
    legs = [
        Leg(
            number,
            *rng.choices("AAABCD", k=2),
            due=rng.randrange(0, 3000, 10),
            late=rng.randint(1, 90),
            inherited=rng.choice([0, 10, 80]),
            carrier=rng.choice(["X1", "X1", "X2"]),
        )
        for number in range(500)
    ]
    expected = brute_force_delay_chains(legs)
    assert max(length for _, length, _ in expected) >= 3
    assert collect_delay_chains(spark, [leg.raw() for leg in legs]) == expected


def test_chain_totals_do_not_exceed_reported_late_aircraft_delay(spark, any_dir):
    chains_pdf = knock_on_delay_chains(spark, any_dir).toPandas()
    reported_pdf = run_reference_sql(
        any_dir,
        """SELECT late_aircraft_delay_int AS minutes FROM judged_rows
        WHERE table_name = 'flights_wide' AND late_aircraft_delay_int > 0""",
    )
    assert chains_pdf.knock_on_minutes.gt(0).all()
    assert chains_pdf.knock_on_minutes.sum() <= reported_pdf.minutes.sum()
    assert chains_pdf.delayed_flights.sum() <= len(reported_pdf)
