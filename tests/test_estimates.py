"""Check that sketches and samples match exact results within their error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from legwork.operators.journeys import sample_journeys
from legwork.operators.sketches import (
    estimate_bookings_by_period,
    find_frequent_itineraries,
    build_monthly_booking_sketches,
)
from legwork.operators.true_od import true_od_report
from legwork.plans import markets
from legwork.plans.dataset import Dataset
from legwork.plans.upkeep import journey_sample
from legwork.sources.schemas import LEGS, SEGMENTS
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    sql_rows,
    collect_values,
)


class TestBookingSketches:
    def test_estimates_are_within_five_percent_for_every_period(
        self, spark, either_dir
    ):
        exact_counts = sql_rows(
            "SELECT orig_ap_cd, period, count(DISTINCT pnrhash)"
            " FROM (SELECT *, unnest([fl_dt[:7], fl_dt[:4], 'all']) AS period FROM dated_rows)"
            " WHERE orig_ap_cd IS NOT NULL AND flight_day IS NOT NULL GROUP BY ALL",
            either_dir,
        )
        expected = [
            (airport, period, pytest.approx(n, rel=0.05, abs=2))
            for airport, period, n in sorted(exact_counts)
        ]
        assert (
            collect_sorted_rows(markets.approx_bookings_per_airport(spark, either_dir))
            == expected
        )

    def test_high_cardinality_sketch_stays_small_and_counts_distinct_bookings(
        self, spark
    ):
        legs = spark.range(400_000).selectExpr(
            "string(id div 2) AS pnrhash",
            "'HUB' AS orig_ap_cd",
            "if(id % 2 = 0, '2024-01-31', '2024-02-01') AS fl_dt",
        )
        sketches = build_monthly_booking_sketches(legs)
        assert max(collect_values(sketches, length("sketch"))) < 17_000
        assert (
            collect_values(estimate_bookings_by_period(sketches), "bookings")
            == [pytest.approx(200_000, rel=0.05)] * 4
        )


def test_approx_quantiles_are_within_rank_error(spark, either_dir):
    distances = dict(
        sql_rows(
            "SELECT IssueAirlineCode, list(true_od_distance ORDER BY true_od_distance) FROM report"
            " WHERE IssueAirlineCode IS NOT NULL AND true_od_distance IS NOT NULL GROUP BY ALL",
            either_dir,
        )
    )
    estimates = markets.approx_true_od_quantiles(spark, either_dir).collect()
    assert {row.carrier: row.n_rows for row in estimates} == {
        carrier: len(km) for carrier, km in distances.items()
    }
    for carrier, n, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, km in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            ranks = (
                np.flatnonzero(
                    np.isclose(distances[carrier], km, rtol=1e-6, equal_nan=True)
                )
                + 1
            )
            assert np.abs(ranks - probability * n).min() <= 0.002 * n + 1


class TestFrequentItineraries:
    @staticmethod
    def check(spark, data_dir: str) -> None:
        query = "SELECT od_orig || coalesce(stops, '') FROM delivered_journeys WHERE od_orig IS NOT NULL"
        exact_counts = Counter(itinerary for (itinerary,) in sql_rows(query, data_dir))
        estimates = dict(markets.approx_frequent_itineraries(spark, data_dir).collect())
        n = exact_counts.total()
        frequent = {
            itinerary for itinerary, count in exact_counts.items() if count >= 0.001 * n
        }
        assert frequent and frequent <= estimates.keys()
        for itinerary, count in estimates.items():
            assert exact_counts[itinerary] >= 0.0005 * n
            assert abs(count - exact_counts[itinerary]) <= 0.0005 * n

    def test_error_bounds_hold_with_far_more_itineraries_than_counters(
        self, spark, large_dir
    ):
        self.check(spark, large_dir)

    def test_error_bounds_hold_on_messy_tables(self, either_plan, messy_dir):
        self.check(either_plan, messy_dir)

    def test_excludes_placeholder_booking(self, spark):
        legs = spark.range(60_000).selectExpr(
            "if(id % 3 = 0, 'placeholder', string(id)) AS pnrhash",
            "int(id) AS seg_seq_nbr",
            "'A' AS orig_ap_cd",
            "'B' AS destn_ap_cd",
            "'EY' AS opt_aln_cd",
        )
        assert collect_sorted_rows(find_frequent_itineraries(legs)) == [
            ("AEY B", 40_000)
        ]

    def test_pruned_long_journeys_count_toward_support_denominator(self, either_plan):
        legs = [(f"short {i}", 1, "A", "B" if i < 4 else "C", "EY") for i in range(10)]
        legs += [
            (f"long {i}", seq, "A", str(i), "EY") for i in range(2) for seq in range(30)
        ]
        assert collect_sorted_rows(
            find_frequent_itineraries(make_df(either_plan, LEGS, legs), support=0.5)
        ) == [("AEY C", 6)]


class TestSample:
    def test_samples_whole_bookings_at_ten_percent_for_every_size(
        self, spark, either_dir
    ):
        segments = Dataset(spark, either_dir).read(SEGMENTS)
        sample = journey_sample(spark, either_dir)
        assert_same_rows(sample, segments.join(sample, "pnrhash", "left_semi"))
        sizes, sampled_sizes = (
            Counter(Counter(collect_values(df, "pnrhash")).values())
            for df in (segments, sample)
        )
        for n, n_sampled in [
            (sizes.total(), sampled_sizes.total()),
            *((sizes[size], sampled_sizes[size]) for size in sizes),
        ]:
            assert abs(n_sampled - 0.1 * n) <= 1.5 * math.sqrt(n) + 1

    def test_sample_report_is_subset_of_full_report(self, messy):
        segments = messy.read(SEGMENTS)
        masters = messy.masters()
        sample = sample_journeys(segments, 0.3, seed=7)
        is_sampled = col("PNR").isin(collect_values(sample, "pnrhash"))
        assert_same_rows(
            true_od_report(sample, masters),
            true_od_report(segments, masters).where(is_sampled),
        )

    def test_sampling_depends_only_on_rate_and_seed(self, messy):
        def sample_pnrs(df, *args) -> set[str]:
            return set(collect_values(sample_journeys(df, *args), "pnrhash"))

        segments = messy.read(SEGMENTS)
        assert (
            sample_pnrs(segments)
            == sample_pnrs(segments.union(segments).repartition(5))
            != sample_pnrs(segments, 0.1, 1)
        )
        assert (
            set()
            == sample_pnrs(segments, 0.0)
            < sample_pnrs(segments)
            < sample_pnrs(segments, 0.5)
        )
        assert sample_pnrs(segments, 1.0) == set(collect_values(segments, "pnrhash"))
        with pytest.raises(ValueError):
            sample_journeys(segments, 10)
