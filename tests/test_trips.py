"""Test splitting journeys into trips, using bookings small enough to verify by hand."""

import math
from unittest import mock

from legwork.operators import circuity, trips
from legwork.operators.circuity import build_directional_trips
from legwork.plans.trips import trips_by_circuity
from legwork.scaling.limits import GROUP_ROWS
from legwork.sources.schemas import DELIVERIES
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_df,
    utc_timestamp,
    make_masters,
    collect_sorted_rows,
    make_session,
)

# Synthetic airports along the equator, named by their longitude.
EQUATOR = [(f"E{longitude}", "0.0.0N", f"{longitude}.0.0E") for longitude in range(100)]

# Outbound via E10 with an overnight connection, returning a week later. The second leg was rebooked.
ROUND_TRIP = [
    ("b", 1, "E0", "E10", "K1", "2024-01-01", utc_timestamp("2023-12-01")),
    ("b", 2, "E10", "E99", "K2", "2024-01-01", utc_timestamp("2023-12-01")),
    ("b", 2, "E10", "E20", "EY", "2024-01-02", utc_timestamp("2023-12-02")),
    ("b", 5, "E20", "E10", "EY", "2024-01-09", None),
    ("b", 6, "E10", "E0", "EY", "2024-01-09", None),
]


def make_inputs(spark, legs):
    return (
        make_df(spark, DELIVERIES, legs),
        make_masters(spark, locations=EQUATOR).distances(),
    )


def test_stopover_circuity_and_turnaround_splits_agree_on_simple_round_trip(spark):
    inputs = make_inputs(spark, ROUND_TRIP)
    expected = [("E0", "E20", 2), ("E20", "E0", 2)]
    assert (
        collect_sorted_rows(
            trips.split_trips_at_stopovers(*inputs), "trip_orig", "trip_dest", "n_legs"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            build_directional_trips(*inputs), "trip_orig", "trip_dest", "n_legs"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            trips.split_round_trips(*inputs), "od_orig", "od_dest", "n_legs"
        )
        == expected
    )


def test_stopover_ends_online_run(spark):
    runs_df = trips.find_online_runs(*make_inputs(spark, ROUND_TRIP)).drop(
        "pnrhash", "online_km"
    )
    assert collect_sorted_rows(runs_df) == [
        (2, 1, "E10", "E20", "K1", None),
        (5, 2, "E20", "E0", None, None),
    ]


def test_direct_distance_edge_cases_are_consistent_for_short_and_long_chains(
    either_plan,
):
    same_trip_by_km = {
        math.nan: True,
        math.inf: True,
        134.0: True,
        133.0: False,
        0.0: False,
        -1.0: False,
        None: False,
    }
    legs = []
    published_distances = [("A", "B", 100.0)]
    expected = []
    for direct_km, is_same_trip in same_trip_by_km.items():
        stops = ["A", "B", str(direct_km), "Z"]
        published_distances += [
            ("B", str(direct_km), 100.0),
            ("A", str(direct_km), direct_km),
            (str(direct_km), "Z", 100.0),
        ]
        for n_legs in (2, 3):
            legs += [
                (f"{direct_km} {n_legs}", seq, *stops[seq : seq + 2])
                for seq in range(n_legs)
            ]
            expected.append((f"{direct_km} {n_legs}", 2 if is_same_trip else 1))
    trips_df = build_directional_trips(
        make_df(either_plan, DELIVERIES, legs),
        make_masters(either_plan, published_distances).distances(),
    )
    assert collect_sorted_rows(
        trips_df.where("trip_no = 1"), "pnrhash", "n_legs"
    ) == sorted(expected)


def test_only_journeys_with_at_least_three_connected_legs_are_processed_in_python(
    spark,
):
    short_chain_legs = [
        ("short", 1, "E0", "E1"),
        ("short", 2, "E1", "E2"),
        ("short", 3, "E5", "E6"),
        ("short", 4, "E6", "E5"),
    ]
    with mock.patch.object(
        circuity, "_cut_by_walking", wraps=circuity._cut_by_walking
    ) as python_split_spy:
        trips_df = build_directional_trips(
            *make_inputs(spark, ROUND_TRIP + short_chain_legs)
        )
    assert collect_sorted_rows(
        python_split_spy.call_args.args[0].rows.select("pnrhash").distinct()
    ) == [("b",)]
    assert collect_sorted_rows(
        trips_df.where("pnrhash = 'short'"), "trip_no", "n_legs"
    ) == [(1, 2), (2, 1), (3, 1)]


def test_circuity_is_measured_from_current_trip_origin(either_plan):
    stops = ["E0", "E30", "E28", "E10", "E5", "E6"]
    legs = [
        ("b", seq, orig, dest) for seq, (orig, dest) in enumerate(zip(stops, stops[1:]))
    ]
    trips_df = build_directional_trips(*make_inputs(either_plan, legs))
    assert collect_sorted_rows(trips_df, "trip_no", "trip_orig", "trip_dest") == [
        (1, "E0", "E28"),
        (2, "E28", "E6"),
    ]


def test_trip_can_span_all_partitions_of_oversized_journey(spark):
    settings = {
        GROUP_ROWS.key: 5,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 4,
    }
    legs = [
        ("b", longitude, f"E{longitude}", f"E{longitude + 1}")
        for longitude in range(60)
    ]
    assert collect_sorted_rows(
        build_directional_trips(*make_inputs(make_session(spark, settings), legs))
    ) == [("b", 1, 0, 60, "E0", "E60")]


def test_messy_journeys_match_reference_when_split_across_partitions(spark, messy_dir):
    session = make_session(
        spark,
        {GROUP_ROWS.key: 10, "spark.sql.adaptive.coalescePartitions.enabled": False},
    )
    assert_same_rows(
        trips_by_circuity(session, messy_dir),
        run_reference_query("trips_by_circuity", messy_dir),
    )


def test_identical_journeys_match_on_ordered_flights_not_sequence_numbers(spark):
    outbound = ("E0", "E1", "EY", "2024-01-01")
    inbound = ("E1", "E0", "EY", "2024-01-02")
    legs = [
        ("a", 1, *outbound),
        ("a", 2, *inbound),
        ("b", 4, *outbound),
        ("b", 4, *outbound),
        ("b", 9, *inbound),
    ]
    legs += [
        ("swapped", 1, *inbound),
        ("swapped", 2, *outbound),
        ("undated", 1, *outbound[:3]),
        ("undated too", 1, *outbound[:3]),
    ]
    assert collect_sorted_rows(
        trips.find_identical_journeys(make_df(spark, DELIVERIES, legs))
    ) == [("a", "a", 2, 2), ("b", "a", 2, 2)]
