"""Tests for column expressions, covering known values and malformed input that must not raise errors."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, unix_seconds

from legwork.functions.dates import (
    parse_flight_date,
    format_year_month,
    to_utc_date,
    utc_midnight,
)
from legwork.functions.geo import (
    dms_to_degrees,
    great_circle_km,
    register_sql_functions,
)
from legwork.functions.labels import leg_id, pair_label, stop_label
from legwork.functions.lists import fingerprint, collect_ordered_list
from legwork.functions.numbers import differs_by, is_positive_finite
from legwork.sources.schemas import LEGS, ROUTE
from tests.support import (
    KM_PER_DEGREE,
    executed_plan,
    make_df,
    utc_timestamp,
    make_session,
    table,
    collect_values,
)

POINTS_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"


def test_dms_to_degrees_parses_signed_and_unsigned(spark):
    expected_signed = {
        "24.25.59N": 24.433056,
        "00.27.41W": -0.461389,
        "33.56.46s": -33.946111,
        "151.10.38": 151.177222,
        "1.2.3West": 1.034167,
        "1.2.3NW": -1.034167,
        "195.61.61E": 196.033611,
    }
    df = table(spark, "dms string", [(text,) for text in expected_signed])
    assert collect_values(df, dms_to_degrees("dms")) == pytest.approx(
        list(expected_signed.values()), abs=1e-6
    )
    expected_unsigned = [abs(degrees) for degrees in expected_signed.values()]
    assert collect_values(df, dms_to_degrees("dms", signed=False)) == pytest.approx(
        expected_unsigned, abs=1e-6
    )


def test_dms_to_degrees_returns_null_for_malformed_input(either_plan):
    # Synthetic malformed coordinates.
    malformed = [
        None,
        "",
        "abc",
        "12.34",
        "1.2.3.4N",
        " 1.2.3N",
        "1.2.3N\n",
        "-1.2.3",
        "1°2'3\"N",
        "١.٢.٣",
        "1.2.3Ñ",
    ]
    parsed = collect_values(
        table(either_plan, "dms string", [(text,) for text in malformed]),
        dms_to_degrees("dms"),
    )
    assert parsed == [None] * len(malformed)


def test_great_circle_matches_known_distances(spark):
    expected = {
        (24.433056, 54.651111, 51.4775, -0.461389): 5516.773,
        (24.433056, 54.651111, -33.946111, 151.177222): 12061.376,
        (0.0, 0.0, 0.0, 90.0): 10007.543,
        (12.5, 30.0, -12.5, -150.0): 20015.087,
        (0.0, 179.5, 0.0, -179.5): KM_PER_DEGREE,
        (48.0, 11.0, 48.0, 11.0): 0.0,
        (100.0, 0.0, 80.0, 180.0): 0.0,
        (None, 0.0, 1.0, 1.0): None,
        (0.0, 0.0, 1.0, None): None,
    }
    km = collect_values(
        table(spark, POINTS_SCHEMA, list(expected)),
        great_circle_km("lat1", "lon1", "lat2", "lon2"),
    )
    assert km == pytest.approx(list(expected.values()), abs=1e-3)


def test_great_circle_matches_vector_formula_and_is_symmetric(spark):
    rng = random.Random(0)
    pairs = [
        tuple(rng.uniform(-limit, limit) for limit in (90, 180, 90, 180))
        for _ in range(300)
    ]
    pairs += [(lat, lon, -lat, lon + 180) for lat, lon, _, _ in pairs]
    lat1, lon1, lat2, lon2 = np.radians(pairs).T
    a = np.stack(
        [np.cos(lat1) * np.cos(lon1), np.cos(lat1) * np.sin(lon1), np.sin(lat1)], axis=1
    )
    b = np.stack(
        [np.cos(lat2) * np.cos(lon2), np.cos(lat2) * np.sin(lon2), np.sin(lat2)], axis=1
    )
    angles = np.arctan2(np.linalg.norm(np.cross(a, b), axis=1), (a * b).sum(axis=1))

    points = table(spark, POINTS_SCHEMA, pairs)
    forward_km = collect_values(points, great_circle_km("lat1", "lon1", "lat2", "lon2"))
    assert forward_km == pytest.approx(6371 * angles, abs=1e-3)
    assert forward_km == collect_values(
        points, great_circle_km("lat2", "lon2", "lat1", "lon1")
    )
    assert max(forward_km) <= math.pi * 6371


def test_sql_functions_are_inlined(spark):
    session = make_session(spark, {})
    register_sql_functions(session)
    table(session, "dms string", [("01.30.00S",), ("junk",)]).createTempView("t")
    result = session.sql(
        "SELECT dms_to_degrees(dms, false), great_circle_km(dms_to_degrees(dms), 0, 0.5, 0) FROM t"
    )
    assert [tuple(row) for row in result.collect()] == [
        (1.5, pytest.approx(2 * KM_PER_DEGREE)),
        (None, None),
    ]
    assert "Python" not in executed_plan(result)


def test_parse_flight_date_accepts_only_valid_iso_dates(either_plan):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        None,
        "",
        "OPEN",
        "2023-02-29",
        "2024-1-5",
        "2024",
        " 2024-01-05",
        "2024-01-05T10:00",
        "17/06/2024",
    ]
    df = table(either_plan, "fl_dt string", [(text,) for text in valid + invalid])
    assert collect_values(df, parse_flight_date().cast("string")) == valid + [
        None
    ] * len(invalid)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Pacific/Kiritimati"])
def test_dates_use_utc_regardless_of_session_time_zone(spark, zone):
    timestamps = [
        (utc_timestamp("2023-12-31 23:59:59.999999"),),
        (utc_timestamp("1969-12-31 23:59:59.5"),),
    ]
    df = table(
        make_session(spark, {"spark.sql.session.timeZone": zone}),
        "at timestamp",
        timestamps,
    )
    assert collect_values(df, to_utc_date("at")) == [
        dt.date(2023, 12, 31),
        dt.date(1969, 12, 31),
    ]
    assert collect_values(df, format_year_month(to_utc_date("at"))) == [
        "2023-12",
        "1969-12",
    ]
    assert collect_values(df, unix_seconds(utc_midnight(to_utc_date("at")))) == [
        utc_timestamp("2023-12-31").timestamp(),
        -86_400,
    ]


def test_labels_propagate_nulls_and_allow_empty_strings(spark):
    legs = make_df(
        spark,
        LEGS,
        [("b", 1, "AAA", "", "EY", "OPEN"), ("b", 2, None, "BBB", None, "OPEN")],
    )
    assert collect_values(legs, leg_id()) == ["b-OPEN-1-EY", None]
    assert collect_values(legs, pair_label(*ROUTE)) == ["AAA-", None]
    assert collect_values(legs, stop_label()) == ["EY ", None]


def test_numeric_predicates_handle_null_nan_and_infinity(spark):
    pairs = [
        (1.0, 1.0005),
        (1.0, 1.002),
        (None, None),
        (0.0, None),
        (math.inf, math.inf),
        (math.nan, 1.0),
    ]
    df = table(spark, "a double, b double", pairs)
    assert collect_values(df, differs_by("a", "b", 0.001)) == [
        False,
        True,
        False,
        True,
        False,
        True,
    ]
    assert collect_values(df, is_positive_finite("a")) == [
        True,
        True,
        None,
        False,
        False,
        False,
    ]


def test_collect_ordered_list_skips_null_items_and_sorts_null_keys_first(spark):
    df = table(
        spark,
        "place int, item string",
        [(2, "c"), (None, "z"), (1, None), (1, "b"), (2, "c")],
    )
    assert collect_values(df, collect_ordered_list(col("item"), ["place"])) == [
        ["z", "b", "c", "c"]
    ]


def test_fingerprints_match_only_for_equal_sequences(spark):
    sequences = {
        "one": [("A", "B"), ("C", "D")],
        "same": [("A", "B"), ("C", "D")],
        "reversed": [("C", "D"), ("A", "B")],
        "shifted": [("AB", ""), ("C", "D")],
        "doubled": [("A", "B"), ("A", "B")],
        "also doubled": [("C", "D"), ("C", "D")],
    }
    rows = [
        (name, position, *item)
        for name, items in sequences.items()
        for position, item in enumerate(items)
    ]
    df = table(spark, "name string, place int, x string, y string", rows)
    fingerprints = dict(
        df.groupBy("name").agg(fingerprint("place", "x", "y")).collect()
    )
    assert fingerprints.pop("same") == fingerprints["one"]
    assert len(set(fingerprints.values())) == len(fingerprints)
