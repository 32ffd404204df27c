"""Streaming queries that run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from legwork.plans.dataset import Dataset
from legwork.scaling.scratch import create_scratch_dir
from legwork.sources.schemas import DELIVERIES, LEGS, SEGMENT_CHANGES
from legwork.streaming.changes import latest_change_stream, quick_cancellation_stream
from legwork.streaming.journeys import od_totals_stream, report_stream
from legwork.streaming.legs import enrichment_stream, missing_distance_stream


def stream_true_od_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the true OD report, updating each journey as its legs arrive."""
    data = Dataset(spark, data_dir)
    return report_stream(
        data.stream(LEGS), data.masters(), create_scratch_dir(spark)
    ).catch_up()


def stream_leg_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate delivered legs and enrich each with its distance and exception flag."""
    data = Dataset(spark, data_dir)
    return enrichment_stream(
        data.stream(DELIVERIES), data.masters(), create_scratch_dir(spark)
    ).catch_up()


def stream_missing_distance_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming legs with no published distance, or no distance at all, over one-week sliding windows."""
    data = Dataset(spark, data_dir)
    return missing_distance_stream(
        data.stream(DELIVERIES), data.distances(), create_scratch_dir(spark)
    ).catch_up()


def stream_od_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain journey counts per OD, reassigning a journey when a new leg changes its endpoints."""
    return od_totals_stream(
        Dataset(spark, data_dir).stream(LEGS), create_scratch_dir(spark)
    ).catch_up()


def stream_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest state of each changed leg, including deletions."""
    changes = Dataset(spark, data_dir).stream(SEGMENT_CHANGES)
    return latest_change_stream(changes, create_scratch_dir(spark)).catch_up()


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect legs that were deleted within a day of being written."""
    data = Dataset(spark, data_dir)
    deliveries = data.stream(DELIVERIES)
    changes = data.stream(SEGMENT_CHANGES)
    return quick_cancellation_stream(
        deliveries, changes, create_scratch_dir(spark)
    ).catch_up()
