"""Ingestion, cleaning and maintenance of the input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from legwork.jobs.distances import DistanceStore, fill_distance_gaps
from legwork.jobs.legs import FeedStore, LegStore, validate_journeys
from legwork.jobs.retention import BookingArchive
from legwork.operators.changes import build_change_history, latest_versions
from legwork.operators.journeys import sample_journeys
from legwork.operators.repair import repair_legs
from legwork.plans.dataset import Dataset
from legwork.scaling.scratch import create_scratch_dir
from legwork.sources.schemas import (
    DISTANCE_MASTER,
    DISTANCE_REVISIONS,
    LEGS,
    LOCATION_MASTER,
    SEGMENT_CHANGES,
    SEGMENT_FEED,
    SEGMENTS,
)
from legwork.sources.tables import write_table


def segment_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV lines into a typed table and a quarantine table, and return each line's status."""
    store = FeedStore(spark, create_scratch_dir(spark))
    store.ingest(Dataset(spark, data_dir).read(SEGMENT_FEED))
    return store.lines()


def segments_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise padded or lower-case codes and inconsistent date formats, and write the repaired legs."""
    data = Dataset(spark, data_dir)
    repaired_legs = repair_legs(data.read(SEGMENTS), data.read(LOCATION_MASTER))
    return write_table(repaired_legs, f"{create_scratch_dir(spark)}/repaired_segments")


def journey_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid journeys to separate tables, and return validation error counts per booking."""
    data = Dataset(spark, data_dir)
    return validate_journeys(
        data.read(SEGMENTS), data.read(LOCATION_MASTER), create_scratch_dir(spark)
    )


def segments_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated leg table with the latest row per booking and sequence number."""
    latest_legs = latest_versions(Dataset(spark, data_dir).read(SEGMENTS))
    return write_table(latest_legs, f"{create_scratch_dir(spark)}/current_segments")


def segments_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into a stored copy of the legs."""
    data = Dataset(spark, data_dir)
    store = LegStore(spark, create_scratch_dir(spark))
    store.initialize(data.read(LEGS))
    store.merge(data.read(SEGMENT_CHANGES), SEGMENT_CHANGES.name)
    return store.legs.read()


def segment_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of the changed legs with its validity period (SCD Type 2)."""
    history = build_change_history(Dataset(spark, data_dir).read(SEGMENT_CHANGES))
    return write_table(history, f"{create_scratch_dir(spark)}/segment_history")


def journey_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a deterministic sample of complete bookings as a leg table that the report can read."""
    sampled_legs = sample_journeys(Dataset(spark, data_dir).read(SEGMENTS), rate, seed)
    return write_table(
        sampled_legs, Dataset(spark, create_scratch_dir(spark)).path(SEGMENTS)
    )


def distance_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the effective-dated revisions into a stored copy of the distance master."""
    data = Dataset(spark, data_dir)
    store = DistanceStore(spark, create_scratch_dir(spark))
    store.initialize(data.read(DISTANCE_MASTER))
    store.revise(data.read(DISTANCE_REVISIONS), DISTANCE_REVISIONS.name)
    return store.master.read()


def distance_master_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a distance master with gaps filled by great-circle distances, and return the pairs that were missing."""
    data = Dataset(spark, data_dir)
    return fill_distance_gaps(
        data.read(LEGS), data.distances(), create_scratch_dir(spark)
    )


def booking_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2023, 7, 1)
) -> DataFrame:
    """Purge bookings ending before ``cutoff`` from stored legs, changes and report; return deleted and retained counts."""
    data = Dataset(spark, data_dir)
    archive = BookingArchive(spark, create_scratch_dir(spark))
    archive.initialize(data.read(SEGMENTS), data.read(SEGMENT_CHANGES), data.masters())
    return archive.purge(cutoff)
