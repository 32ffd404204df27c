"""Data quality reports for the legs and the master tables."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import audits, quality
from legwork.plans.dataset import Dataset
from legwork.sources.schemas import (
    BACKTRACK_MASTER,
    DISTANCE_MASTER,
    LEGS,
    LOCATION_MASTER,
)


def distance_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, conflicting, implausible and one-directional distances, with the traffic on each pair."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_distances(
        dataset.read(LEGS), dataset.read(DISTANCE_MASTER), dataset.airports()
    )


def location_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airports whose coordinates are missing or inconsistent with published distances, and the affected legs."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_locations(dataset.read(LEGS), dataset.distances())


def airport_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which booked airport codes resolve to a location, with their traffic and suggested spelling."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_code_coverage(dataset.read(LEGS), dataset.airports())


def backtrack_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic affected by each exception pair, to identify unused and redundant entries."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_exception_usage(dataset.read(LEGS), dataset.exceptions())


def backtrack_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that lead away from the final destination, as candidates for the exception list."""
    dataset = Dataset(spark, data_dir)
    return audits.find_backtracking_routes(
        dataset.read(LEGS), dataset.airports(), dataset.exceptions()
    )


def report_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report ids that are shared by multiple rows and so cannot serve as a unique key."""
    return quality.find_id_collisions(Dataset(spark, data_dir).read(LEGS))


def journey_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile journey sizes and the itinerary text each size adds to the report, to detect placeholder bookings."""
    return quality.profile_journey_sizes(Dataset(spark, data_dir).read(LEGS))


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and the most frequent value of each string column the report reads."""
    dataset = Dataset(spark, data_dir)
    schemas = (LEGS, DISTANCE_MASTER, LOCATION_MASTER, BACKTRACK_MASTER)
    return quality.profile_text_columns(
        {schema.name: dataset.read(schema) for schema in schemas}
    )
