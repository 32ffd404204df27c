"""Streams over the change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    inline,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
)

from legwork.operators.changes import DELETE, latest_changes
from legwork.scaling.joins import null_safe_anti_join
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import LEG_KEY
from legwork.sources.versioned import VersionedTable
from legwork.streaming.runner import StreamJob, create_versioned_table_job

# The time within which a deletion counts is cut into this many periods, each with a state of its own. That
# spreads a much changed leg over many keys.
PERIODS_PER_WINDOW = 4


def latest_change_stream(changes: DataFrame, folder: str) -> StreamJob:
    """Keep the latest state of every changed leg. Deletions stay, so a late, older change revives nothing."""
    latest = latest_changes(changes)

    def store(batch: DataFrame, table: VersionedTable, label: str) -> None:
        table.upsert(batch, LEG_KEY, label)

    return create_versioned_table_job(
        latest, folder, "latest_changes", latest.schema, store, output_mode="update"
    )


def quick_cancellation_stream(
    deliveries: DataFrame, changes: DataFrame, folder: str, hours: int = 24
) -> StreamJob:
    """Append every deletion that follows the writing of its leg within ``hours``, once per version of the leg.

    Either side may arrive first and any time later, so both are remembered, as sets in one keyed state. Repeats
    fall away before the shuffle, a leg is stored once, and only the rare deletions go to several periods.
    """

    def period(instant: str) -> Column:
        return floor(unix_seconds(instant) / (hours * 3600 // PERIODS_PER_WINDOW))

    periods_before = sequence(
        period("change_ts") - PERIODS_PER_WINDOW, period("change_ts")
    )
    written = deliveries.where("rec_ts IS NOT NULL").select(
        *LEG_KEY, period("rec_ts").alias("period"), "rec_ts"
    )
    deleted = changes.where(col("change_type") == DELETE).select(
        *LEG_KEY,
        explode(periods_before).alias("period"),
        struct("change_id", "change_ts").alias("deletion"),
    )
    known = (
        written.unionByName(deleted, allowMissingColumns=True)
        .groupBy(*LEG_KEY, "period")
        .agg(
            collect_set("rec_ts").alias("written"),
            collect_set("deletion").alias("deletions"),
        )
    )
    matches = (
        known.select("*", inline("deletions"))
        .select("change_id", explode("written").alias("rec_ts"), *LEG_KEY, "change_ts")
        .where(
            (unix_micros("change_ts") - unix_micros("rec_ts")).between(
                0, hours * 3600 * 1_000_000
            )
        )
    )

    def store(batch: DataFrame, table: VersionedTable, label: str) -> None:
        # A key that is touched again repeats its earlier matches.
        batch = materialize(batch, changes.sparkSession)
        match = ["change_id", "rec_ts"]
        stored = table.rows_with(batch.select(*match))
        table.append(
            (
                batch
                if stored is None
                else null_safe_anti_join(batch, stored.select(*match), match)
            ),
            label,
        )

    return create_versioned_table_job(
        matches,
        folder,
        "quick_cancellations",
        matches.schema,
        store,
        "update",
        cluster_by="change_id",
    )
