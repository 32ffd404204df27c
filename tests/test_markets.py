"""Tests for market and traffic metrics on small, hand-verifiable bookings with ties, nulls and duplicates."""

import datetime as dt
from itertools import combinations

import pytest

from legwork.operators import audits, markets, network, quality, traffic, trips
from legwork.sources.schemas import DELIVERIES, LOCATION_AREAS
from tests.support import (
    KM_PER_DEGREE,
    make_df,
    utc_timestamp,
    make_masters,
    collect_sorted_rows,
)

DAY = "2024-01-05"


def make_journey(booking_id: str, stops, carriers=None, days=None) -> list[tuple]:
    """Build one leg per pair of consecutive stops. If `stops` is a string, each character is an airport code."""
    routes = list(zip(stops, stops[1:]))
    details = zip(routes, carriers or ["EY"] * len(routes), days or [DAY] * len(routes))
    return [
        (booking_id, 10 * seq, *route, carrier, day)
        for seq, (route, carrier, day) in enumerate(details, 1)
    ]


def make_legs(spark, *journeys: list[tuple]):
    return make_df(spark, DELIVERIES, [leg for legs in journeys for leg in legs])


def test_prorates_by_distance_and_excludes_journeys_with_invalid_legs(either_plan):
    published = [
        ("A", "B", 100.0),
        ("B", "C", 300.0),
        ("A", "C", 360.0),
        ("B", "D", 0.0),
        ("A", "D", 50.0),
    ]
    legs = make_legs(
        either_plan,
        make_journey("shared", "ABC", ["EY", "K1"]) * 2,
        make_journey("alone", "AB"),
        make_journey("no carrier", "ABC", ["EY", None]),
        make_journey("zero leg", "ABD"),
        make_journey("no od distance", "BC") + [("no od distance", 20, "A", "B", "EY")],
    )
    shares = trips.prorate_by_carrier(
        legs, make_masters(either_plan, published).distances()
    )
    assert collect_sorted_rows(shares) == [
        ("EY", 2, 200.0, 1.25, 190.0),
        ("K1", 1, 300.0, 0.75, 270.0),
    ]


def test_route_composition_counts_distinct_journeys_and_breaks_ties_by_market_code(
    either_plan,
):
    other_journeys = [
        make_journey(stops, stops) for stops in ("ABD", "ABC", "ABA", "XY")
    ]
    assert collect_sorted_rows(
        markets.compute_route_composition(
            make_legs(either_plan, make_journey("twice", "AB") * 2, *other_journeys)
        )
    ) == [
        ("A", "B", 3, 1, 3, "A", "C", 1),
        ("B", "C", 1, 0, 1, "A", "C", 1),
        ("B", "D", 1, 0, 1, "A", "D", 1),
        ("X", "Y", 1, 1, 1, None, None, 0),
    ]


def test_hub_flows_require_same_or_next_day_transfer_and_treat_null_carriers_as_unequal(
    either_plan,
):
    legs = make_legs(
        either_plan,
        make_journey("same day", "AHB") * 2,
        make_journey("overnight", "AHB", [None, None], [DAY, "2024-01-06"]),
        make_journey("interline", "CHB", ["EY", "K1"]),
        make_journey("stopover", "AHB", days=[DAY, "2024-01-07"]),
        make_journey("backwards", "AHB", days=[DAY, "2024-01-04"]),
        make_journey("undated", "AHB", days=[DAY, "OPEN"]),
        make_journey("from nowhere", [None, "H", "B"]),
    )
    assert collect_sorted_rows(traffic.compute_hub_flows(legs)) == [
        ("H", "A", "B", 2, 1, 1, 2 / 3),
        ("H", "C", "B", 1, 0, 0, 1 / 3),
    ]


def test_carrier_pair_lift_counts_bookings_and_excludes_those_without_a_carrier(spark):
    carriers = [
        ["K1", "EY", "K1"],
        ["EY", "K1", "ey"],
        ["EY", None, "EY"],
        ["K2"] * 3,
        [None] * 3,
    ]
    legs = make_legs(
        spark,
        *(
            make_journey(str(i), "ABCD", leg_carriers)
            for i, leg_carriers in enumerate(carriers)
        ),
    )
    assert collect_sorted_rows(traffic.compute_carrier_pair_lift(legs)) == [
        ("EY", "K1", 2, 3, 2, pytest.approx(4 / 3)),
        ("EY", "ey", 1, 3, 1, pytest.approx(4 / 3)),
        ("K1", "ey", 1, 2, 1, pytest.approx(2)),
    ]


def test_carrier_pair_lift_emits_each_pair_once_across_chunks(spark):
    carriers = [f"C{i:03}" for i in range(2 * traffic.CARRIERS_PER_CHUNK + 1)]
    legs = make_legs(
        spark, make_journey("placeholder", "A" * (len(carriers) + 1), carriers)
    )
    assert collect_sorted_rows(traffic.compute_carrier_pair_lift(legs)) == [
        (*pair, 1, 1, 1, 1.0) for pair in combinations(carriers, 2)
    ]


def test_unserved_market_uses_shortest_positive_routing_and_breaks_ties_by_code(
    either_plan,
):
    published = [("A", via, km) for via, km in zip("BCDE", (0.0, 4.0, 3.0, 9.0))] + [
        ("A", "Z", 6.0)
    ]
    published += [(via, "Z", km) for via, km in zip("BCDE", (1.0, 3.0, 4.0, 9.0))]
    routings = ["ABZ", "ACZ", "ADZ", "AEZ", "AB", "PQR", "ABA"]
    legs = make_legs(either_plan, *(make_journey(stops, stops) for stops in routings))
    unserved = network.find_markets_without_nonstop(
        legs, make_masters(either_plan, published).distances()
    )
    assert collect_sorted_rows(unserved) == [
        ("A", "Z", 4, 6.0, "C", 7.0),
        ("P", "R", 1, None, None, None),
    ]


def test_top_routings_use_latest_leg_version_and_break_ties_by_code(either_plan):
    rebooked = make_journey("rebooked", "AY") + [
        ("rebooked", 10, "A", "Z", "EY", DAY, utc_timestamp(DAY))
    ]
    other_journeys = [
        make_journey(str(stops), stops)
        for stops in ("AZ", "ACZ", "ABZ", ["A", None, "Z"], "ABA")
    ]
    assert collect_sorted_rows(
        markets.get_top_routings(make_legs(either_plan, rebooked, *other_journeys))
    ) == [
        ("A", "Z", 1, "A-Z", 2, 0.4),
        ("A", "Z", 2, "A-?-Z", 1, 0.2),
        ("A", "Z", 3, "A-B-Z", 1, 0.2),
    ]


def test_area_flows_use_min_country_and_min_region_and_default_to_unknown(spark):
    areas = make_df(
        spark,
        LOCATION_AREAS,
        [("A", "C2", "R1"), ("A", "C1", "R2"), ("B", None, "R1"), (None, "C9", "R9")],
    )
    legs = make_legs(
        spark,
        make_journey("1", "AB") * 2,
        make_journey("2", "AXB"),
        make_journey("3", "ABA"),
        make_journey("4", [None, "B"]),
    )
    assert collect_sorted_rows(
        markets.aggregate_area_flows(
            legs, areas, make_masters(spark, [("A", "B", 5.0)]).distances()
        )
    ) == [
        ("all", "all", "all", 4, 2, 10.0),
        ("country", "C1", "C1", 1, 0, None),
        ("country", "C1", "unknown", 2, 2, 10.0),
        ("country", "unknown", "unknown", 1, 0, None),
        ("region", "R1", "R1", 3, 2, 10.0),
        ("region", "unknown", "R1", 1, 0, None),
    ]


def test_backtracking_counts_only_journeys_where_route_moves_away_from_destination(
    either_plan,
):
    equator_locations = [
        (code, "0.0.0N", f"{lon}.0.0E") for code, lon in zip("WBAZ", (0, 2, 5, 9))
    ]
    masters = make_masters(
        either_plan, locations=equator_locations, exceptions=[("A", "B"), ("W", "A")]
    )
    routings = ["ABW", "AWZ", "ABA", "AB?"]
    legs = make_legs(
        either_plan,
        make_journey("twice", "ABZ") * 2,
        *(make_journey(stops, stops) for stops in routings),
    )
    assert collect_sorted_rows(
        audits.find_backtracking_routes(
            legs, masters.distances().airports, masters.exceptions()
        )
    ) == [
        ("A", "B", 3, 2, pytest.approx(3 * KM_PER_DEGREE), True),
        ("A", "W", 1, 1, pytest.approx(5 * KM_PER_DEGREE), False),
    ]


def test_exception_is_sole_reason_only_when_no_other_exception_matches(either_plan):
    exception_pairs = [("A", "B"), ("A", "B"), ("B", "C"), ("B", "A"), (None, "B")]
    legs = make_legs(
        either_plan,
        make_journey("twice", "AB") * 2,
        make_journey("both", "ABC"),
        make_journey("lower case", "aB"),
    )
    usage = audits.audit_exception_usage(
        legs, make_masters(either_plan, exceptions=exception_pairs).exceptions()
    )
    assert collect_sorted_rows(usage) == [
        ("A", "B", 2, 3, 2, 1),
        ("B", "A", 1, 0, 0, 0),
        ("B", "C", 1, 1, 1, 0),
    ]


def test_rolling_windows_span_calendar_days_not_rows(spark):
    days = {"a": (1, 1, 8), "b": (1,), "c": (7,), "d": (29,)}
    legs = make_legs(
        spark,
        *(
            make_journey(booking_id, "AB", days=[f"2024-01-{day:02d}"])
            for booking_id in days
            for day in (*days[booking_id], 32)
        ),
    )
    assert collect_sorted_rows(traffic.compute_rolling_departures(legs)) == [
        ("A", dt.date(2024, 1, 1), 2, 2, 2, 0),
        ("A", dt.date(2024, 1, 7), 1, 3, 3, 0),
        ("A", dt.date(2024, 1, 8), 1, 2, 4, 2),
        ("A", dt.date(2024, 1, 29), 1, 1, 3, 0),
    ]


def test_surface_gaps_are_case_sensitive_and_ignore_null_codes(either_plan):
    routes = {
        1: ("A", "B"),
        5: ("C", "D"),
        6: ("d", None),
        9: ("E", "F"),
        10: ("F", "G"),
    }
    legs = make_legs(
        either_plan, [("b", seq, *route) for seq, route in routes.items()] * 2
    )
    distances = make_masters(
        either_plan, [("B", "C", 7.0), ("d", "D", 1.0)]
    ).distances()
    assert collect_sorted_rows(trips.find_surface_gaps(legs, distances)) == [
        ("b", 5, "B", "C", 7.0),
        ("b", 6, "D", "d", None),
    ]


def test_journey_size_profile_measures_itinerary_text_repeated_per_report_row(spark):
    legs = make_legs(
        spark,
        make_journey("b", "ABC"),
        make_journey("a", "AB") * 2,
        make_journey("silent", "AB", [None]),
    )
    itinerary_length = len("EY B EY C")
    assert collect_sorted_rows(quality.profile_journey_sizes(legs)) == [
        (1, 1, 1, 0.0, "silent", 1),
        (2, 2, 4, 4.0 * itinerary_length, "a", 2),
    ]
