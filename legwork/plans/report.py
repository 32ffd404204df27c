"""Queries for the true OD report and its variants, backfills, incremental updates and restatements."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from legwork.jobs.backfill import MonthlyReport
from legwork.jobs.incremental import IncrementalReport
from legwork.jobs.report import REPORT_TABLE, run_report
from legwork.operators import true_od
from legwork.operators.revisions import apply_revisions
from legwork.plans.dataset import Dataset
from legwork.scaling.scratch import create_scratch_dir
from legwork.sources.schemas import DISTANCE_REVISIONS, LEGS, SEGMENT_CHANGES

# Cutoffs between the first and second batch of the backfill and incremental queries.
LAST_MONTH_OF_FIRST_RUN = "2023-12"
START_OF_SECOND_LOAD = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)


def true_od_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job and return one row per leg, labelled with its own airports or its journey's OD."""
    return run_report(
        spark, Dataset(spark, data_dir).report_inputs(), create_scratch_dir(spark)
    ).rows


def true_od_report_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report, ignoring coordinate hemispheres and labelling each leg with its own airports."""
    inputs = Dataset(spark, data_dir).report_inputs()
    return run_report(
        spark, inputs, create_scratch_dir(spark), true_od.LITERAL_OPTIONS
    ).rows


def true_od_report_journey_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report with one OD decision per booking, based on the total distance flown."""
    inputs = Dataset(spark, data_dir).report_inputs()
    return run_report(
        spark, inputs, create_scratch_dir(spark), true_od.JOURNEY_TOTAL_OPTIONS
    ).rows


def true_od_report_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report, merging duplicate rows and concatenating their itinerary strings."""
    inputs = Dataset(spark, data_dir).report_inputs()
    return run_report(spark, inputs, create_scratch_dir(spark), collapse=True).rows


def true_od_report_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report on the latest version of each leg, so redelivered legs are not double-counted."""
    inputs = Dataset(spark, data_dir).report_inputs()
    return run_report(spark, inputs, create_scratch_dir(spark), current_only=True).rows


def report_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job and return the counts of rows read, rows missing a distance and rows written."""
    return run_report(
        spark, Dataset(spark, data_dir).report_inputs(), create_scratch_dir(spark)
    ).metrics_table()


def true_od_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report by month in two runs (through 2023, then the rest) and summarise the stored table."""
    data = Dataset(spark, data_dir)
    legs, masters = data.read(LEGS), data.masters()
    monthly_report = MonthlyReport(spark, f"{create_scratch_dir(spark)}/{REPORT_TABLE}")
    monthly_report.build(legs, masters, last_month=LAST_MONTH_OF_FIRST_RUN)
    monthly_report.build(legs, masters)
    return monthly_report.summary()


def true_od_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report, then apply changes in two incremental batches: before 2024 and from 2024 onward."""
    data = Dataset(spark, data_dir)
    changes = data.read(SEGMENT_CHANGES)
    is_first_batch = col("change_ts") < START_OF_SECOND_LOAD
    incremental_report = IncrementalReport(
        create_scratch_dir(spark), data.read(LEGS), data.masters()
    )
    incremental_report.apply(changes.where(is_first_batch), "first")
    incremental_report.apply(changes.where(~is_first_batch), "second")
    return incremental_report.report.read()


def true_od_report_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report, then recompute the journeys affected by the distance revisions."""
    data = Dataset(spark, data_dir)
    masters = data.masters()
    incremental_report = IncrementalReport(
        create_scratch_dir(spark), data.read(LEGS), masters
    )
    incremental_report.restate(
        apply_revisions(masters.distance_master, data.read(DISTANCE_REVISIONS)),
        "revisions",
    )
    return incremental_report.report.read()


def true_od_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each leg is replaced by its journey's OD, along with the inputs to that decision."""
    data = Dataset(spark, data_dir)
    return true_od.explain_od_decisions(data.read(LEGS), data.masters())


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows that would change if the distance revisions were applied."""
    data = Dataset(spark, data_dir)
    masters = data.masters()
    revised_distances = apply_revisions(
        masters.distance_master, data.read(DISTANCE_REVISIONS)
    )
    return true_od.find_restated_rows(data.read(LEGS), masters, revised_distances)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the differences between the standard and literal reports per carrier."""
    data = Dataset(spark, data_dir)
    return true_od.reconcile_report_variants(data.read(LEGS), data.masters())
