"""Tests for estimating airport positions from published distances, using held-out airports and synthetic data."""

import itertools
import math
import statistics
from collections import defaultdict

from legwork.models.positions import estimate_positions
from legwork.operators.masters import Airports
from legwork.plans.models import airport_position_recovery
from tests.support import make_masters, collect_sorted_rows, sql_rows

VALID_POSITIONS_SQL = (
    "SELECT code, lat, lon FROM positions WHERE abs(lat) <= 90 AND abs(lon) <= 180"
)
ANCHORS = {
    "P": (10, 170),
    "Q": (-20, -175),
    "R": (30, -160),
    "S": (-5, 160),
    "T": (25, 178),
    "U": (0, -150),
}


def km_between(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = map(math.radians, a), map(math.radians, b)
    cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(
        lat2
    ) * math.cos(lon2 - lon1)
    return 6371 * math.acos(max(-1, min(1, cosine)))


def evidence_by_code(data_dir: str) -> dict[str, list[tuple]]:
    anchors = {
        code for code, *_ in sql_rows(VALID_POSITIONS_SQL, data_dir) if code >= "C"
    }
    anchor_distances = defaultdict(list)
    for orig, dest, km in sql_rows(
        "FROM published WHERE km > 0 AND isfinite(km)", data_dir
    ):
        for code, other_code in ((orig, dest), (dest, orig)):
            if other_code in anchors:
                anchor_distances[code].append((other_code, km))
    return anchor_distances


def test_returns_every_non_anchor_airport_and_requires_three_anchors_to_estimate(
    either_plan, messy_dir
):
    located_codes = {code for code, *_ in sql_rows(VALID_POSITIONS_SQL, messy_dir)}
    anchor_distances = evidence_by_code(messy_dir)
    codes = {
        code
        for row in sql_rows("FROM distance_master", messy_dir)
        for code in row[:2]
        if code is not None
    }
    rows = collect_sorted_rows(airport_position_recovery(either_plan, messy_dir))
    assert [row[:3] for row in rows] == [
        (
            code,
            "test" if code in located_codes else "fill",
            len(dict(anchor_distances[code])),
        )
        for code in sorted(codes)
        if code not in located_codes or code < "C"
    ]
    for _, _, n_anchors, lat, lon in rows:
        assert (
            (lat, lon) == (None, None)
            if n_anchors < 3
            else abs(lat) <= 90 and abs(lon) <= 180
        )


def test_estimates_match_held_out_positions_and_published_distances_within_tolerance(
    spark, medium_dir
):
    positions = {
        code: position for code, *position in sql_rows(VALID_POSITIONS_SQL, medium_dir)
    }
    anchor_distances = evidence_by_code(medium_dir)
    position_errors_km = []
    median_relative_errors = []
    for code, split, n_anchors, *estimate in airport_position_recovery(
        spark, medium_dir
    ).collect():
        if n_anchors >= 10 and split == "test":
            position_errors_km.append(km_between(estimate, positions[code]))
        elif n_anchors >= 10:
            relative_errors = (
                abs(km_between(estimate, positions[anchor]) / km - 1)
                for anchor, km in anchor_distances[code]
            )
            median_relative_errors.append(statistics.median(relative_errors))
    assert statistics.mean(km <= 50 for km in position_errors_km) >= 0.8
    assert statistics.mean(error <= 0.05 for error in median_relative_errors) >= 0.9


def test_estimate_near_antimeridian_ignores_outlier_distance_and_held_out_coordinates(
    spark,
):
    positions = {"A": (5, 179.9), **ANCHORS}
    published = [
        (a, b, 1.04 * km_between(positions[a], positions[b]))
        for a, b in itertools.combinations(positions, 2)
    ]
    published += [
        ("P", "A", 10 * km_between(positions["P"], positions["A"])),
        ("Q", "A", 0.0),
        ("Z", None, 5.0),
    ]

    def collect_estimates(held_out_position: tuple) -> list[tuple]:
        locations = [
            (
                code,
                f"{abs(lat)}.00.00{'NS'[lat < 0]}",
                f"{abs(lon)}.00.00{'EW'[lon < 0]}",
            )
            for code, (lat, lon) in {"A": held_out_position, **ANCHORS}.items()
        ]
        masters = make_masters(spark, published * 2, locations)
        return collect_sorted_rows(
            estimate_positions(
                masters.distance_master, Airports(masters.location_master), "C"
            )
        )

    test_row, fill_row = collect_estimates((60, 10))
    assert (
        test_row[:3] == ("A", "test", 6)
        and km_between(test_row[3:], positions["A"]) < 1
    )
    assert fill_row == ("Z", "fill", 0, None, None)
    assert collect_estimates((5, 179)) == [test_row, fill_row]
