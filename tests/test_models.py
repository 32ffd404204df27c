"""Tests for the models: evaluation set coverage, accuracy on held-out data, and absence of data leakage."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from legwork.models.anomalies import extract_journey_traits, score_journey_anomalies
from legwork.models.cancellation import backtest_cancellations, build_booking_features
from legwork.models.demand import forecast_departures
from legwork.models.onward import backtest_onward_destinations
from legwork.models.patterns import FEATURES, cluster_journeys, build_journey_features
from legwork.models.published_distance import fit_distance_model
from legwork.operators.traffic import count_daily_departures
from legwork.plans import models
from legwork.plans.dataset import Dataset
from legwork.sources.schemas import DELIVERIES, LEGS, SEGMENT_CHANGES
from tests.support import (
    assert_same_rows,
    make_df,
    utc_timestamp,
    make_masters,
    collect_sorted_rows,
    sql_rows,
    table,
    collect_values,
)


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in sorted(rows)]


class TestPublishedDistance:
    def test_pairs_with_nonzero_distance_get_split_and_positive_estimate(
        self, spark, messy_dir
    ):
        expected = sql_rows(
            """SELECT orig, dest, direct.km, published.km,
                      if(published.km > 0 AND isfinite(published.km),
                         if(least(orig, dest) < 'C', 'test', 'train'), 'fill')
               FROM (SELECT orig, dest FROM published UNION SELECT orig_ap_cd, destn_ap_cd FROM pnr_segments)
               JOIN great_circles AS direct USING (orig, dest) LEFT JOIN published USING (orig, dest)
               WHERE direct.km > 0""",
            messy_dir,
        )
        rows = collect_sorted_rows(models.distance_fallback_model(spark, messy_dir))
        assert [row[:-1] for row in rows] == approx_rows(expected)
        assert all(0 < row[-1] < math.inf for row in rows)

    def test_held_out_error_is_at_most_half_of_great_circle_baseline(
        self, spark, small_dir
    ):
        test_pdf = (
            models.distance_fallback_model(spark, small_dir)
            .where("data_split = 'test'")
            .toPandas()
        )
        model_error, baseline_error = (
            (test_pdf[column] / test_pdf.master_km - 1).abs().median()
            for column in ("predicted_km", "great_circle_km")
        )
        assert len(test_pdf) >= 1000 and model_error <= baseline_error / 2

    def test_fit_is_robust_to_unit_and_scale_errors(self, spark):
        error_factors = [1, 1, 1, 1, 1, 1, 1, 1, 0.62, 10]
        pairs = [
            (km, (40 + 1.03 * km) * error_factors[km % 10]) for km in range(100, 9000)
        ]
        model = fit_distance_model(
            table(spark, "great_circle_km double, master_km double", pairs)
        )
        assert (model.fixed_km, model.factor) == (
            pytest.approx(40, abs=2),
            pytest.approx(1.03, abs=0.002),
        )


class TestDemand:
    def test_returns_actual_and_baseline_for_every_airport_and_day(
        self, spark, either_dir
    ):
        expected = sql_rows(
            """WITH daily AS (
                   SELECT orig_ap_cd AS code, flight_day - DATE '2024-11-04' AS n, count(DISTINCT pnrhash) AS bookings
                   FROM dated_rows GROUP BY ALL)
               SELECT grid.code, DATE '2024-11-04' + grid.n::INT, coalesce(a.bookings, 0), coalesce(b.bookings, 0)
               FROM (SELECT DISTINCT code, unnest(range(28)) AS n FROM daily WHERE daily.n < 0) AS grid
               LEFT JOIN daily AS a ON a.code = grid.code AND a.n = grid.n
               LEFT JOIN daily AS b ON b.code = grid.code AND b.n = grid.n % 7 - 7
               WHERE grid.code IS NOT NULL""",
            either_dir,
        )
        rows = collect_sorted_rows(models.airport_demand_forecast(spark, either_dir))
        assert [row[:-1] for row in rows] == sorted(expected)
        assert all(0 <= row[-1] < math.inf for row in rows)

    @pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
    def test_forecast_beats_seasonal_naive_baseline(self, spark, request, tables):
        forecast_pdf = models.airport_demand_forecast(
            spark, request.getfixturevalue(tables)
        ).toPandas()
        assert forecast_pdf.actual.sum() >= 1000
        assert ((forecast_pdf.forecast - forecast_pdf.actual) ** 2).sum() < (
            (forecast_pdf.baseline - forecast_pdf.actual) ** 2
        ).sum()

    def test_future_flights_do_not_leak_into_forecast(self, spark, small_dir):
        departures_df = count_daily_departures(Dataset(spark, small_dir).read(LEGS))
        cutoff_date = dt.date(2024, 11, 4)
        history_df = departures_df.where(col("flight_date") < cutoff_date)
        assert_same_rows(
            *(
                forecast_departures(df, cutoff_date).drop("actual")
                for df in (departures_df, history_df)
            )
        )

    def test_fits_seasonality_of_busy_airports_and_level_of_new_airport(self, spark):
        cutoff_date, rows = dt.date(2024, 11, 4), []
        for offset in range(-500, 28):
            date = cutoff_date + dt.timedelta(days=offset)
            seasonality = 0.4 * math.sin(2 * math.pi * offset / 365)
            level = 15_000 if date.weekday() == 4 else 10_000
            rows += [
                ("NORTH", date, int(level * (1 - seasonality))),
                ("SOUTH", date, int(level * (1 + seasonality))),
            ]
            rows += [("NEW", date, level)] * (offset > -100)
        departures_df = table(
            spark, "orig_ap_cd string, flight_date date, bookings bigint", rows
        )
        forecast, actual = zip(
            *collect_sorted_rows(
                forecast_departures(departures_df, cutoff_date), "forecast", "actual"
            )
        )
        assert forecast == pytest.approx(actual, rel=0.02)

    def test_forecast_uses_full_demand_history(self, spark):
        cutoff_date = dt.date(2024, 11, 4)

        def get_forecast_totals(*overrides: tuple) -> dict[str, float]:
            daily_bookings = {("STEADY", offset): 100 for offset in range(-800, 0)} | {
                (code, offset): n for code, offset, n in overrides
            }
            rows = [
                (code, cutoff_date + dt.timedelta(days=offset), n)
                for (code, offset), n in daily_bookings.items()
            ]
            departures_df = table(
                spark, "orig_ap_cd string, flight_date date, bookings bigint", rows
            )
            return dict(
                forecast_departures(departures_df, cutoff_date)
                .groupBy("orig_ap_cd")
                .sum("forecast")
                .collect()
            )

        assert get_forecast_totals() == {"STEADY": pytest.approx(2800)}
        assert get_forecast_totals(("DORMANT", -2000, 500))["DORMANT"] > 0
        peak_two_years_ago = [("STEADY", offset - 728, 200) for offset in range(28)]
        assert get_forecast_totals(*peak_two_years_ago)["STEADY"] > 3000


class TestOnwardDestination:
    CASES = """WITH cases AS (
        SELECT pnrhash, inbound.seg_seq_nbr, inbound.destn_ap_cd AS hub, onward.destn_ap_cd AS actual_next,
               inbound.flight_day >= DATE '2024-07-01' AS is_test
        FROM legs AS inbound JOIN legs AS onward USING (pnrhash)
        WHERE onward.leg_no = inbound.leg_no + 1 AND onward.connects AND actual_next IS NOT NULL)"""

    def test_every_held_out_transfer_gets_a_prediction(self, spark, messy_dir):
        expected = sql_rows(
            f"{self.CASES} SELECT * EXCLUDE (is_test) FROM cases WHERE is_test",
            messy_dir,
        )
        rows = collect_sorted_rows(models.onward_destination_model(spark, messy_dir))
        assert [row[:-1] for row in rows] == sorted(expected)
        assert rows and all(row[-1] is not None for row in rows)

    def test_accuracy_beats_most_frequent_destination_per_hub(self, spark, large_dir):
        top_destinations = sql_rows(
            f"""{self.CASES} SELECT hub, first(actual_next ORDER BY n DESC, actual_next)
                FROM (SELECT hub, actual_next, count(*) AS n FROM cases WHERE NOT is_test GROUP BY ALL) GROUP BY hub""",
            large_dir,
        )
        predictions_pdf = models.onward_destination_model(spark, large_dir).toPandas()
        assert len(predictions_pdf) >= 10_000
        baseline = predictions_pdf.hub.map(dict(top_destinations))
        assert (predictions_pdf.predicted_next == predictions_pdf.actual_next).sum() > (
            baseline == predictions_pdf.actual_next
        ).sum()

    def test_backs_off_to_coarser_contexts_without_label_leakage(self, spark):
        def make_transfer(
            booking: str, orig: str, hub: str, dest: str, day: str
        ) -> list[tuple]:
            return [
                (booking, 1, orig, hub, "EY", day),
                (booking, 2, hub, dest, "EY", day),
            ]

        train_cases = [
            ("t1", "A", "HUB", "X"),
            ("t2", "B", "HUB", "Y"),
            ("t3", "B", "HUB", "Y"),
        ]
        test_cases = [
            ("seen", "A", "HUB", "Z"),
            ("new origin", "C", "HUB", "Z"),
            ("new hub", "A", "OTHER", "Z"),
        ]
        legs = [
            leg for case in train_cases for leg in make_transfer(*case, "2024-06-30")
        ]
        legs += [
            leg for case in test_cases for leg in make_transfer(*case, "2024-07-01")
        ]
        predictions_df = backtest_onward_destinations(
            make_df(spark, DELIVERIES, legs), dt.date(2024, 7, 1)
        )
        assert collect_sorted_rows(predictions_df, "pnrhash", "predicted_next") == [
            ("new hub", "Y"),
            ("new origin", "Y"),
            ("seen", "X"),
        ]


class TestCancellation:
    def test_every_held_out_booking_gets_label_and_probability(self, spark, either_dir):
        expected = sql_rows(
            """SELECT pnrhash, bool_and(change_type IS NOT DISTINCT FROM 'D')
               FROM pnr_segments LEFT JOIN last_changes USING (pnrhash, seg_seq_nbr)
               GROUP BY pnrhash HAVING min(rec_ts) >= '2024-05-01'""",
            either_dir,
        )
        rows = collect_sorted_rows(models.booking_cancellation_model(spark, either_dir))
        assert [row[:-1] for row in rows] == sorted(expected)
        assert rows and all(0 <= row[-1] <= 1 for row in rows)

    def test_held_out_predictions_meet_auc_and_calibration_thresholds(
        self, spark, large_dir
    ):
        bookings_pdf = models.booking_cancellation_model(spark, large_dir).toPandas()
        cancelled_count = bookings_pdf.cancelled.sum()
        active_count = (~bookings_pdf.cancelled).sum()
        roc_auc = (
            bookings_pdf.probability.rank()[bookings_pdf.cancelled].mean()
            - (cancelled_count + 1) / 2
        ) / active_count
        assert min(cancelled_count, active_count) >= 200 and roc_auc >= 0.65
        assert (
            1 / 1.5
            <= bookings_pdf.probability.mean() / bookings_pdf.cancelled.mean()
            <= 1.5
        )

    def test_long_lead_times_have_distinct_feature_values(self, spark):
        legs = [
            (day, 1, "A", "B", "EY", day, utc_timestamp("2020-01-01"))
            for day in ("2021-06-01", "2024-06-01")
        ]
        assert collect_sorted_rows(
            build_booking_features(make_df(spark, DELIVERIES, legs)), "root_lead"
        ) == [(23.0,), (41.0,)]

    def test_changes_to_held_out_bookings_do_not_affect_their_scores(
        self, spark, small_dir
    ):
        dataset = Dataset(spark, small_dir)
        cutoff_date = dt.date(2024, 5, 1)
        legs_df = dataset.read(DELIVERIES)
        changes_df = dataset.read(SEGMENT_CHANGES)
        scored_df = backtest_cancellations(legs_df, changes_df, cutoff_date)
        masked_scored_df = backtest_cancellations(
            legs_df, changes_df.join(scored_df, "pnrhash", "left_anti"), cutoff_date
        )
        assert any(collect_values(scored_df, "cancelled")) and not any(
            collect_values(masked_scored_df, "cancelled")
        )
        assert_same_rows(
            masked_scored_df.drop("cancelled"), scored_df.drop("cancelled")
        )


class TestPatterns:
    def test_builds_features_for_every_booking(self, spark, messy_dir):
        expected = sql_rows(
            """SELECT pnrhash, ln(count(*)),
                      ln(1 + sum(if(segment_distance > 0 AND isfinite(segment_distance), segment_distance, 0))),
                      ln(1 + coalesce(max(flight_day) - min(flight_day), 0)), avg(if(opt_aln_cd = 'EY', 1, 0))
               FROM measured_rows GROUP BY pnrhash""",
            messy_dir,
        )
        assert collect_sorted_rows(
            models.journey_clusters(spark, messy_dir).drop("cluster_no")
        ) == approx_rows(expected)

    @pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "large_dir"])
    def test_assigns_journeys_to_nearest_of_six_compact_clusters(
        self, spark, request, tables
    ):
        journeys_pdf = models.journey_clusters(
            spark, request.getfixturevalue(tables)
        ).toPandas()
        scaled_pdf = journeys_pdf[FEATURES] / journeys_pdf[FEATURES].std()
        centroids_pdf = scaled_pdf.groupby(journeys_pdf.cluster_no).mean()
        squared_distances = (
            (scaled_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy()) ** 2
        ).sum(axis=2)
        assert list(centroids_pdf.index) == list(range(6))
        assert (
            squared_distances.argmin(axis=1) == journeys_pdf.cluster_no
        ).mean() >= 0.98
        within_cluster_sse = squared_distances[
            np.arange(len(scaled_pdf)), journeys_pdf.cluster_no
        ].sum()
        assert (
            within_cluster_sse
            <= 0.35 * ((scaled_pdf - scaled_pdf.mean()) ** 2).to_numpy().sum()
        )

    def test_handles_fewer_distinct_journeys_than_clusters(self, spark):
        legs_df = make_df(spark, LEGS, [("a", 1), ("b", 1), ("c", 1), ("c", 2)])
        clustered_df = cluster_journeys(
            build_journey_features(legs_df, make_masters(spark).distances())
        )
        assert collect_sorted_rows(clustered_df, "pnrhash", "cluster_no") == [
            ("a", 0),
            ("b", 0),
            ("c", 1),
        ]


class TestAnomalies:
    def test_injected_anomalies_rank_above_all_normal_journeys(self, spark):
        def journey(
            booking: str,
            arrives: str = "HUB",
            leaves: str = "HUB",
            day: str = "2024-01-05",
        ) -> list[tuple]:
            return [
                (booking, 1, "A", arrives, "EY", "2024-01-05"),
                (booking, 2, leaves, "B", "EY", day),
            ]

        longitudes = {"A": 0, "HUB": 10, "NEAR": 11, "B": 20, "FAR": 120, "LISTED": 121}
        locations = [
            (code, "0.0.0N", f"{degrees}.0.0E") for code, degrees in longitudes.items()
        ]
        masters = make_masters(spark, locations=locations, exceptions=[("A", "LISTED")])
        legs = [leg for number in range(50) for leg in journey(f"usual {number}")]
        legs += journey("detour", "FAR", "FAR") + journey(
            "listed detour", "LISTED", "LISTED"
        )
        legs += journey("gap", leaves="NEAR") + journey("backwards", day="2024-01-01")
        traits_df = extract_journey_traits(
            make_df(spark, DELIVERIES, legs), masters.distances(), masters.exceptions()
        )
        scores = {
            row.pnrhash: row for row in score_journey_anomalies(traits_df).collect()
        }

        top_anomalies = {
            booking for booking, row in scores.items() if row.review_rank <= 4
        }
        assert top_anomalies == {"detour", "listed detour", "gap", "backwards"}
        assert scores["detour"].review_rank == 1
        assert scores["detour"].detour_score > 3 and scores[
            "listed detour"
        ].detour_score == pytest.approx(0)
        assert (scores["gap"].main_reason, scores["backwards"].main_reason) == (
            "surface_gap",
            "date_order",
        )

    def test_larger_of_two_extreme_detours_ranks_first(self, spark):
        detour_ratios = {
            **{f"usual {number}": 1 for number in range(20)},
            "far": 250,
            "farther": 5000,
        }
        legs = [
            (booking, 1, "A", f"X{ratio}") for booking, ratio in detour_ratios.items()
        ]
        legs += [
            (booking, 2, f"X{ratio}", "B") for booking, ratio in detour_ratios.items()
        ]
        published_distances = [
            (orig, dest, float(detour_ratios[booking]))
            for booking, _, orig, dest in legs
        ] + [("A", "B", 2.0)]
        masters = make_masters(spark, published_distances)
        traits_df = extract_journey_traits(
            make_df(spark, DELIVERIES, legs), masters.distances(), masters.exceptions()
        )
        ranked_rows = collect_sorted_rows(
            score_journey_anomalies(traits_df), "review_rank", "pnrhash", "detour"
        )
        assert ranked_rows[:2] == [(1, "farther", 5000.0), (2, "far", 250.0)]

    def test_every_messy_booking_is_scored_and_ranked(self, either_plan, messy_dir):
        scored_pdf = models.unusual_journey_scores(either_plan, messy_dir).toPandas()
        assert sorted(zip(scored_pdf.pnrhash)) == sorted(
            sql_rows("SELECT pnrhash FROM current_journeys", messy_dir)
        )
        assert np.isfinite(scored_pdf.score).all() and (scored_pdf.score >= 0).all()
        assert (
            scored_pdf.review_rank
            == scored_pdf.score.rank(method="min", ascending=False)
        ).all()
