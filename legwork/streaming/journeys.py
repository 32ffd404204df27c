"""Streaming jobs that update a journey's result whenever another of its legs arrives.

A journey is never final, so its state is stored alongside the output, in a table clustered by booking.
The state table is written before the output, and each batch looks up its bookings in the version preceding
its own commit, so a batch replayed after a failure at any point produces the same rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from legwork.jobs.report import REPORT_TABLE, replace_journeys
from legwork.operators.journeys import OD_COLUMNS, first_leg, last_leg
from legwork.operators.masters import Masters
from legwork.operators.true_od import REPORT_SCHEMA, STANDARD_OPTIONS, ReportOptions
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import LEGS
from legwork.sources.versioned import VersionedTable
from legwork.streaming.runner import StreamJob, create_versioned_table_job

TOTALS_SCHEMA = "od_orig string, od_dest string, journeys bigint, leg_rows bigint"


def _append_and_read_bookings(batch_df: DataFrame, path: str, label: str) -> DataFrame:
    """Append a batch to the state table and return all rows for its bookings, flagging the batch's as ``is_new``."""
    state_table = VersionedTable(batch_df.sparkSession, path, cluster_by="pnrhash")
    if not state_table.has(label):
        state_table.keep_few_versions()
        state_table.append(batch_df, label)
    new_rows = state_table.written_by(label).withColumn("is_new", lit(True))
    existing_rows = state_table.rows_with(new_rows.select("pnrhash"), before=label)
    return (
        new_rows
        if existing_rows is None
        else materialize(
            existing_rows.withColumn("is_new", lit(False)).unionByName(new_rows)
        )
    )


def report_stream(
    legs: DataFrame,
    masters: Masters,
    output_dir: str,
    options: ReportOptions = STANDARD_OPTIONS,
) -> StreamJob:
    """Incrementally update the true OD report, replacing all rows of each journey affected by a batch."""

    def write_batch(
        batch_df: DataFrame, report_table: VersionedTable, label: str
    ) -> None:
        affected_legs = _append_and_read_bookings(batch_df, f"{output_dir}/legs", label)
        # Most bookings in a batch are new and replace nothing, so readers need not look for their old rows.
        updated_keys = affected_legs.where("NOT is_new").select("pnrhash")
        replace_journeys(
            report_table,
            label,
            affected_legs.drop("is_new"),
            masters,
            options,
            updated_keys,
        )

    return create_versioned_table_job(
        legs.select(*LEGS.columns), output_dir, REPORT_TABLE, REPORT_SCHEMA, write_batch
    )


def _compute_od_deltas(endpoints: DataFrame) -> DataFrame:
    """Return delta rows that add each journey to its current OD and retract it from its previous OD, if any."""

    def build_delta(sign: int, condition: Column) -> Column:
        return struct(
            F.min(when(condition, col("first_leg")))["orig_ap_cd"].alias("od_orig"),
            F.max(when(condition, col("last_leg")))["destn_ap_cd"].alias("od_dest"),
            lit(sign).cast("long").alias("journeys"),
            (sign * F.sum(when(condition, col("n_rows")))).alias("leg_rows"),
        )

    deltas = endpoints.groupBy("pnrhash").agg(
        array(build_delta(1, lit(True)), build_delta(-1, ~col("is_new"))).alias("moves")
    )
    return deltas.select(inline("moves")).dropna(subset=OD_COLUMNS)


def od_totals_stream(legs: DataFrame, output_dir: str) -> StreamJob:
    """Maintain journey and row counts per OD, moving each updated journey from its old OD to its new one."""

    def write_batch(
        batch_df: DataFrame, totals_table: VersionedTable, label: str
    ) -> None:
        endpoints = batch_df.groupBy("pnrhash").agg(
            first_leg().alias("first_leg"),
            last_leg().alias("last_leg"),
            count("*").alias("n_rows"),
        )
        deltas = _compute_od_deltas(
            _append_and_read_bookings(endpoints, f"{output_dir}/journey_ends", label)
        )
        if totals_table.exists():
            deltas = deltas.unionByName(totals_table.read())
        totals = deltas.groupBy(*OD_COLUMNS).agg(
            F.sum("journeys").alias("journeys"), F.sum("leg_rows").alias("leg_rows")
        )
        totals_table.overwrite(totals.where("journeys > 0"), label)

    return create_versioned_table_job(
        legs, output_dir, "od_totals", TOTALS_SCHEMA, write_batch
    )
