"""Tests for hub closure impact and booking pace on small, hand-verifiable bookings."""

import datetime as dt

from legwork.operators.pace import compute_booking_pace
from legwork.operators.rebooking import compute_closure_impact
from legwork.sources.schemas import DELIVERIES, SEGMENT_CHANGES
from tests.support import (
    executed_plan,
    make_df,
    utc_timestamp,
    make_masters,
    collect_sorted_rows,
)
from tests.test_markets import DAY, make_journey, make_legs


def test_hub_closure_rebooks_transfers_on_shortest_alternative_routing(either_plan):
    route_km = {
        "AH": 1,
        "HB": 1,
        "HC": 1,
        "HD": 1,
        "AB": 900,
        "AX": 100,
        "XB": 200,
        "XC": 400,
        "XD": 50,
        "AD": 0,
    }
    legs = make_legs(
        either_plan,
        make_journey("has a nonstop", "AHB") * 2,
        make_journey("has one stop", "AHC"),
        make_journey("stays overnight", "AHC", days=[DAY, "2024-01-06"]),
        make_journey("is stranded", "AHD"),
        make_journey("turns back", "AHA"),
        make_journey("nonstop", "AB"),
        make_journey("through another hub", "AXB"),
        make_journey("next day", "XC", days=["2024-01-06"]),
        make_journey("too late", "XD", days=["2024-01-07"]),
        make_journey("too early", "XD", days=["2024-01-04"]),
        make_journey("without a distance", "AD"),
    )
    distances = make_masters(
        either_plan, [(*route, float(km)) for route, km in route_km.items()]
    ).distances()
    day = dt.date.fromisoformat(DAY)
    assert collect_sorted_rows(compute_closure_impact(legs, distances)) == [
        ("H", day, 4, 1, 2, 1, 1300.0),
        ("X", day, 1, 1, 0, 0, 2.0),
    ]


def test_booking_pace_counts_legs_by_point_in_time_state(either_plan):
    def make_leg(booking_id: str, dest: str, day: str = "2024-03-31") -> tuple:
        return booking_id, 1, "A", dest, "EY", day

    deliveries = [
        (*make_leg("always", "B"), None),
        (*make_leg("late", "C"), utc_timestamp("2024-03-24 23:59:59")),
        (*make_leg("later", "C"), utc_timestamp("2024-03-25")),
        (*make_leg("cancelled", "D"), utc_timestamp("2024-01-01")),
        (*make_leg("cancelled", "D"), utc_timestamp("2024-03-30")),
        (*make_leg("moved", "E"), utc_timestamp("2024-01-01")),
    ]
    changes = [
        (1, utc_timestamp("2024-03-20"), "U", *make_leg("cancelled", "D")),
        (2, utc_timestamp("2024-03-20"), "D", "cancelled", 1),
        (3, utc_timestamp("2024-03-28"), "U", *make_leg("moved", "E", "2024-04-02")),
        (4, utc_timestamp("2024-01-01"), "d", "always", 1),
    ]
    tables = make_df(either_plan, DELIVERIES, deliveries * 2), make_df(
        either_plan, SEGMENT_CHANGES, changes * 2
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            compute_booking_pace(*tables, days_before=(0, 7, 30))
        )
    ] == [
        *(("B", "2024-03", days, 1, 1) for days in (0, 7, 30)),
        ("C", "2024-03", 0, 2, 2),
        ("C", "2024-03", 7, 1, 1),
        ("D", "2024-03", 30, 1, 0),
        ("E", "2024-03", 7, 1, 0),
        ("E", "2024-03", 30, 1, 0),
        ("E", "2024-04", 0, 1, 1),
    ]


def test_booking_pace_plan_has_two_shuffles_and_no_joins(messy):
    plan = executed_plan(
        compute_booking_pace(messy.read(DELIVERIES), messy.read(SEGMENT_CHANGES))
    )
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
