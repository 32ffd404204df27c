"""Test each audit finding and repair using injected data quality errors."""

from legwork.operators.audits import (
    audit_distances,
    audit_locations,
    audit_code_coverage,
)
from legwork.operators.repair import repair_legs
from legwork.sources.schemas import LEGS, MASTER_PAIR
from tests.support import KM_PER_DEGREE, make_df, make_masters, collect_sorted_rows


def test_distance_audit_reports_expected_findings(spark):
    cases = {
        ("A", "B"): ([120.0, 120.0], "asymmetric"),
        ("B", "A"): ([1200.0], "implausible"),
        ("A", "A"): ([0.0], "ok"),
        ("A", "C"): ([None], "no_distance"),
        ("A", "D"): ([5.0, 6.0], "conflict"),
        ("A", "E"): ([-1.0], "not_positive"),
        ("C", "A"): ([5.0], "no_reverse"),
    }
    distances = [
        (*pair, km) for pair, (km_values, _) in cases.items() for km in km_values
    ]
    masters = make_masters(
        spark, distances, [("A", "0.0.0", "0.0.0"), ("B", "1.0.0", "0.0.0")]
    )
    audit = audit_distances(
        make_df(spark, LEGS), masters.distance_master, masters.distances().airports
    )
    assert collect_sorted_rows(audit, *MASTER_PAIR, "finding") == sorted(
        (*pair, finding) for pair, (_, finding) in cases.items()
    )


def test_location_audit_detects_wrong_coordinates_from_published_distances(spark):
    # True latitudes in degrees south; all airports lie on the same meridian.
    true_latitudes = {"A": 10, "B": 20, "C": 30, "D": 40, "NOLETTER": 35, "TYPO": 25}
    distances = [
        (a, b, 1.05 * KM_PER_DEGREE * abs(true_latitudes[a] - true_latitudes[b]))
        for a in "ABCD"
        for b in true_latitudes
    ]
    locations = [
        (code, f"{true_latitudes[code]}.0.0S", "50.0.0E") for code in "ABCD"
    ] + [
        ("NOLETTER", "35.0.0", "50.0.0E"),
        ("TYPO", "25.0.0S", "150.0.0E"),
        ("WORDS", "unknown", "50.0.0E"),
        ("POLE", "95.0.0N", "50.0.0E"),
        ("ALONE", "5.0.0N", "50.0.0E"),
    ]
    legs = make_df(spark, LEGS, [("b", 1, "A", "B"), ("b", 2, "NOLETTER", "ALONE")])
    audit = audit_locations(legs, make_masters(spark, distances, locations).distances())
    assert collect_sorted_rows(
        audit.where("finding != 'ok'"),
        "ap_cd_val",
        "finding",
        "sign_to_flip",
        "fallback_uses",
    ) == [
        ("ALONE", "unchecked", None, 1),
        ("NOLETTER", "wrong_hemisphere", "latitude", 1),
        ("POLE", "out_of_range", None, 0),
        ("TYPO", "misplaced", None, 0),
        ("WORDS", "no_position", None, 0),
    ]


def test_suggestions_normalize_only_spaces_and_ascii_case(spark):
    airports = (
        make_masters(spark, locations=[("ABC", "0.0.0", "0.0.0"), ("ÄBC", None, None)])
        .distances()
        .airports
    )
    legs = make_df(
        spark,
        LEGS,
        [("b", 1, " abc ", "ABC"), ("b", 2, "äbc", "ÄBC"), ("b", 3, "\tABC", None)],
    )
    assert collect_sorted_rows(
        audit_code_coverage(legs, airports), "code", "status", "suggestion"
    ) == [
        ("\tABC", "absent", None),
        (" abc ", "absent", "ABC"),
        ("ABC", "located", None),
        ("ÄBC", "no_position", None),
        ("äbc", "absent", None),
    ]


def test_repairs_only_unambiguous_values(either_plan):
    locations = make_masters(
        either_plan, locations=[("ABC",), ("ABC",), ("DEF",), ("def",)]
    ).location_master
    unrepairable_legs = [
        ("b", 3, "xyz", "def", None, "31/02/2024"),
        ("b", 4, "", None, "", "OPEN"),
    ]
    legs = [
        ("b", 1, "abc", "DEF ", "ey ", "17/06/2024"),
        ("b", 2, "ABC", "DEF", "EY", "09NOV23"),
        *unrepairable_legs,
    ]
    assert collect_sorted_rows(
        repair_legs(make_df(either_plan, LEGS, legs), locations)
    ) == [
        (
            "b",
            1,
            "ABC",
            "DEF",
            "EY",
            "2024-06-17",
            "orig_ap_cd,destn_ap_cd,opt_aln_cd,fl_dt",
        ),
        ("b", 2, "ABC", "DEF", "EY", "2023-11-09", "fl_dt"),
        *((*leg, None) for leg in unrepairable_legs),
    ]
