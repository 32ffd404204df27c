"""Machine learning queries. Predictive models return predictions alongside actual values for held-out data."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from legwork.models.anomalies import extract_journey_traits, score_journey_anomalies
from legwork.models.cancellation import backtest_cancellations
from legwork.models.demand import forecast_departures
from legwork.models.onward import backtest_onward_destinations
from legwork.models.patterns import cluster_journeys, build_journey_features
from legwork.models.positions import estimate_positions
from legwork.models.published_distance import estimate_distances
from legwork.operators.traffic import count_daily_departures
from legwork.plans.dataset import Dataset
from legwork.sources.schemas import DELIVERIES, DISTANCE_MASTER, LEGS, SEGMENT_CHANGES


def distance_fallback_model(
    spark: SparkSession, data_dir: str, test_codes_before: str = "C"
) -> DataFrame:
    """Estimate the published distance of each listed or flown airport pair from its great-circle distance."""
    data = Dataset(spark, data_dir)
    return estimate_distances(
        data.read(LEGS), data.read(DISTANCE_MASTER), data.airports(), test_codes_before
    )


def airport_position_recovery(
    spark: SparkSession, data_dir: str, test_codes_before: str = "C"
) -> DataFrame:
    """Estimate missing or invalid airport positions from published distances."""
    data = Dataset(spark, data_dir)
    return estimate_positions(
        data.read(DISTANCE_MASTER), data.airports(), test_codes_before
    )


def airport_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2024, 11, 4)
) -> DataFrame:
    """Forecast four weeks of daily departing bookings per airport, alongside the actual counts."""
    return forecast_departures(
        count_daily_departures(Dataset(spark, data_dir).read(LEGS)), first_day
    )


def onward_destination_model(
    spark: SparkSession, data_dir: str, first_test_day: dt.date = dt.date(2024, 7, 1)
) -> DataFrame:
    """Return the predicted and actual next airport for connecting passengers."""
    return backtest_onward_destinations(
        Dataset(spark, data_dir).read(DELIVERIES), first_test_day
    )


def booking_cancellation_model(
    spark: SparkSession, data_dir: str, first_test_day: dt.date = dt.date(2024, 5, 1)
) -> DataFrame:
    """Return the predicted cancellation probability and actual outcome for each booking in the test period."""
    data = Dataset(spark, data_dir)
    return backtest_cancellations(
        data.read(DELIVERIES), data.read(SEGMENT_CHANGES), first_test_day
    )


def journey_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bookings into six travel patterns."""
    data = Dataset(spark, data_dir)
    return cluster_journeys(build_journey_features(data.read(LEGS), data.distances()))


def unusual_journey_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bookings by anomaly score, based on routing, detour, dates and gaps relative to their market."""
    data = Dataset(spark, data_dir)
    return score_journey_anomalies(
        extract_journey_traits(
            data.read(DELIVERIES), data.distances(), data.exceptions()
        )
    )
