"""Queries on each booking's trip structure, based on the latest version of its legs."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import trips
from legwork.operators.circuity import build_directional_trips
from legwork.plans.dataset import Dataset
from legwork.sources.schemas import DELIVERIES


def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per booking with its endpoints, dates, trip type, flown distance and detour."""
    data = Dataset(spark, data_dir)
    return trips.summarize_journeys(data.read(DELIVERIES), data.distances())


def journey_surface_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surface gaps, where a leg's origin differs from the previous leg's destination."""
    data = Dataset(spark, data_dir)
    return trips.find_surface_gaps(data.read(DELIVERIES), data.distances())


def trips_by_stopover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split journeys into trips at stopovers and surface gaps."""
    data = Dataset(spark, data_dir)
    return trips.split_trips_at_stopovers(data.read(DELIVERIES), data.distances())


def trips_by_circuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split journeys into trips wherever adding the next leg would exceed the circuity threshold."""
    data = Dataset(spark, data_dir)
    return build_directional_trips(data.read(DELIVERIES), data.distances())


def round_trip_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split round trips into outbound and return ODs at their farthest stop."""
    data = Dataset(spark, data_dir)
    return trips.split_round_trips(data.read(DELIVERIES), data.distances())


def online_od_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive own-carrier legs, with the preceding and following partner carriers."""
    data = Dataset(spark, data_dir)
    return trips.find_online_runs(data.read(DELIVERIES), data.distances())


def carrier_distance_proration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate journeys and OD distance across carriers by distance flown."""
    data = Dataset(spark, data_dir)
    return trips.prorate_by_carrier(data.read(DELIVERIES), data.distances())


def identical_itinerary_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find separate bookings with identical flights, which indicate travel parties or duplicate bookings."""
    return trips.find_identical_journeys(Dataset(spark, data_dir).read(DELIVERIES))
