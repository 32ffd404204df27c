"""Tests for the true OD report and the job that writes it, using small, hand-verifiable bookings."""

import logging
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from legwork.jobs.report import REPORT_TABLE, run_report
from legwork.operators import journeys, true_od
from legwork.operators.masters import ConflictingKeyError
from legwork.operators.true_od import (
    JOURNEY_TOTAL_OPTIONS,
    LITERAL_OPTIONS,
    STANDARD_OPTIONS,
    ReportOptions,
)
from legwork.plans.dataset import Dataset
from legwork.sources.schemas import LEGS, SchemaError
from legwork.views import STAGES
from tests.support import (
    KM_PER_DEGREE,
    make_df,
    utc_timestamp,
    make_masters,
    collect_sorted_rows,
    write_dataset,
)

# Airports, bookings and distances are synthetic. WWW and EEE are one degree west and east of the prime meridian.
DISTANCES = [("AAA", "BBB", 100.0), ("BBB", "CCC", 500.0), ("AAA", "CCC", 550.0)]
LOCATIONS = [("WWW", "00.00.00N", "01.00.00W"), ("EEE", "00.00.00N", "01.00.00E")]
CONNECTION = [
    ("b", 2, "BBB", "CCC", "K1", "2024-01-06"),
    ("b", 1, "AAA", "BBB", "EY", "2024-01-05"),
]
UNPUBLISHED = [("u", 1, "WWW", "EEE", "EY", "OPEN")]


def report(spark, legs, options=STANDARD_OPTIONS, distances=DISTANCES, exceptions=()):
    masters = make_masters(spark, distances, LOCATIONS, exceptions)
    return true_od.true_od_report(make_df(spark, LEGS, legs), masters, options)


def choices(report_df):
    return collect_sorted_rows(
        report_df, "SegSequenceNumber", "true_od", "true_od_distance"
    )


class TestReportRows:
    def test_connecting_journey_has_expected_values_in_all_columns(self, spark):
        rows = sorted(
            tuple(row.values())
            for row in report(spark, CONNECTION).toArrow().to_pylist()
        )
        journey_fields = ("AAAEY BBB K1 CCC", "AAA", "CCC")
        first_leg_ts = utc_timestamp("2024-01-05")
        second_leg_ts = utc_timestamp("2024-01-06")
        assert rows == [
            (
                "b-2024-01-05-1-EY",
                first_leg_ts,
                "EY",
                "b",
                1,
                "AAA-CCC",
                "AAA-CCC",
                "AAA-CCC",
                550.0,
                *journey_fields,
                550.0,
            ),
            (
                "b-2024-01-06-2-K1",
                second_leg_ts,
                "K1",
                "b",
                2,
                "BBB-CCC",
                None,
                "AAA-CCC",
                None,
                *journey_fields,
                500.0,
            ),
        ]

    def test_exception_on_any_leg_assigns_journey_od_to_all_legs(self, spark):
        result = report(spark, CONNECTION, exceptions=[("BBB", "CCC"), ("BBB", "CCC")])
        assert choices(result) == [(1, "AAA-CCC", 550.0), (2, "AAA-CCC", 550.0)]

    def test_journey_total_options_apply_same_decision_to_all_legs(self, spark):
        assert collect_sorted_rows(
            report(spark, CONNECTION, JOURNEY_TOTAL_OPTIONS),
            "true_od",
            "journey_operating",
        ) == [
            ("AAA-BBB", "AAA EY BBB K1 CCC"),
            ("BBB-CCC", "AAA EY BBB K1 CCC"),
        ]

    def test_falls_back_to_great_circle_for_null_or_reverse_only_distance(self, spark):
        result = report(
            spark, UNPUBLISHED, distances=[("WWW", "EEE", None), ("EEE", "WWW", 5.0)]
        )
        assert choices(result) == [(1, "WWW-EEE", pytest.approx(2 * KM_PER_DEGREE))]

    def test_literal_options_ignore_hemispheres_and_keep_leg_labels(self, spark):
        result = report(spark, CONNECTION + UNPUBLISHED, LITERAL_OPTIONS)
        assert choices(result) == [
            (1, "AAA-BBB", 550.0),
            (1, "WWW-EEE", 0.0),
            (2, "BBB-CCC", 500.0),
        ]

    def test_null_first_origin_is_not_skipped(self, spark):
        result = report(spark, [("b", 1, None, "BBB", "EY"), CONNECTION[0]])
        columns = [
            "point_of_commencement",
            "online_od_itinerary",
            "journey_operating",
            "true_od_distance",
        ]
        assert collect_sorted_rows(result, *columns) == [
            (None, None, None, None),
            ("BBB", None, None, 500.0),
        ]

    def test_own_carrier_is_configurable(self, spark):
        result = report(spark, CONNECTION, ReportOptions(own_carrier="K1"))
        assert collect_sorted_rows(result, "online_od", "online_od_distance") == [
            (None, None),
            ("BBB-CCC", 550.0),
        ]

    def test_strict_dates_reject_invalid_date_but_allow_null(self, spark):
        strict_options = ReportOptions(strict_dates=True)
        assert collect_sorted_rows(
            report(spark, [("b", 1, "AAA", "BBB", "EY", None)], strict_options),
            "PNRCreateDate",
        ) == [(None,)]
        with pytest.raises(Exception, match="invalid flight date: OPEN"):
            report(spark, UNPUBLISHED, strict_options).collect()

    def test_collapsed_report_repeats_itinerary_and_converts_null_to_empty_string(
        self, spark
    ):
        legs = [("twice", 1, "AAA", "BBB", "EY")] * 2 + [
            ("unknown", 1, None, "BBB", "EY")
        ] * 2
        collapsed = true_od.build_collapsed_report(
            make_df(spark, LEGS, legs), make_masters(spark)
        )
        assert collect_sorted_rows(collapsed, "journey_operating") == [
            ("",),
            ("AAAEY BBB EY BBB AAAEY BBB EY BBB",),
        ]


class TestLookups:
    def test_tied_sequence_numbers_share_a_running_distance(self, either_plan):
        legs = [
            ("b", 1, "A", "B"),
            ("b", 2, "B", "C"),
            ("b", 2, "B", "D"),
            ("b", 3, "D", "E"),
        ]
        masters = make_masters(
            either_plan, [("A", "B", 1.0), ("B", "C", 2.0), ("B", "D", 4.0)]
        )
        running_distances = journeys.compute_running_distances(
            make_df(either_plan, LEGS, legs), masters.distances()
        )
        assert collect_sorted_rows(running_distances, "running_km", "journey_km") == [
            (1.0, 7.0),
            (7.0, 7.0),
            (7.0, 7.0),
            (7.0, 7.0),
        ]

    def test_conflicting_master_key_resolves_to_min_fans_out_or_raises(self, spark):
        legs = make_df(spark, LEGS, [("b", 1, "A", "B")])
        masters = make_masters(
            spark, [("A", "B", 9.0), ("A", "B", -1.0)], exceptions=[("A", "B")] * 2
        )
        assert collect_sorted_rows(
            true_od.explain_od_decisions(legs, masters),
            "true_od_distance",
            "is_break_sum",
        ) == [(-1.0, 1)]

        matches = journeys.join_all_master_matches(
            legs, masters.distance_master, masters.exceptions()
        )
        combinations = [
            (2, leg_km, od_km) for leg_km in (-1.0, 9.0) for od_km in (-1.0, 9.0)
        ]
        assert collect_sorted_rows(
            matches, "is_break_sum", "segment_distance", "od_distance"
        ) == sorted(combinations * 2)

        with pytest.raises(ConflictingKeyError, match="'airport_origin_code': 'A'"):
            masters.require_no_conflicts()
        make_masters(spark, DISTANCES * 2, LOCATIONS * 2).require_no_conflicts()


class TestReportJob:
    @pytest.fixture
    def inputs(self, spark, tmp_path):
        tables = {
            "pnr_segments": [
                *CONNECTION,
                *CONNECTION,
                *UNPUBLISHED,
                ("lost", 1, "AAA", "???"),
            ],
            "distance_master": DISTANCES,
            "location_master": LOCATIONS,
        }
        return Dataset(spark, write_dataset(tmp_path / "in", tables)).report_inputs()

    def test_paths_and_counts_are_logged(self, spark, inputs, tmp_path, caplog):
        with caplog.at_level(logging.INFO, "legwork"):
            run = run_report(spark, inputs, str(tmp_path), collapse=True)
        assert run.metrics == {
            "pnr_segments": 6,
            "distance_master": 3,
            "location_master": 2,
            "backtrack_master": 0,
            "missing_segment_distance": 2,
            "missing_od_distance": 2,
            "unresolved_segment_distance": 1,
            "unresolved_od_distance": 1,
            "output": 4,
        }
        assert all(
            f"{name}: {count} rows" in caplog.text
            for name, count in run.metrics.items()
        )
        assert inputs.segments in caplog.text and inputs.backtrack_master in caplog.text

    def test_invalid_input_or_failed_write_preserves_previous_report(
        self, spark, inputs, tmp_path
    ):
        output_dir = str(tmp_path)
        original_rows = collect_sorted_rows(run_report(spark, inputs, output_dir).rows)
        with pytest.raises(SchemaError, match="backtrack_master"):
            run_report(
                spark,
                replace(inputs, backtrack_master=inputs.location_master),
                output_dir,
            )
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            run_report(
                spark,
                replace(inputs, distance_master=f"{output_dir}/missing"),
                output_dir,
            )
        assert (
            collect_sorted_rows(spark.read.parquet(f"{output_dir}/{REPORT_TABLE}"))
            == original_rows
        )

        with pytest.raises(Exception, match="invalid flight date"):
            run_report(spark, inputs, output_dir, ReportOptions(strict_dates=True))
        assert (
            collect_sorted_rows(spark.read.parquet(f"{output_dir}/{REPORT_TABLE}"))
            == original_rows
        )

        assert (
            collect_sorted_rows(
                run_report(spark, inputs, output_dir, JOURNEY_TOTAL_OPTIONS).rows
            )
            != original_rows
        )
        (backup_dir,) = (tmp_path / "_replaced").iterdir()
        assert collect_sorted_rows(spark.read.parquet(str(backup_dir))) == original_rows
        assert (
            collect_sorted_rows(run_report(spark, inputs, output_dir).rows)
            == original_rows
        )
