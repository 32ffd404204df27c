"""Streaming jobs that process each incoming leg independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, window

from legwork.functions.dates import to_utc_date, utc_midnight
from legwork.operators.masters import Distances, Masters
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import DELIVERIES, ROUTE
from legwork.sources.versioned import VersionedTable
from legwork.streaming.runner import StreamJob, create_versioned_table_job

ENRICHED_DELIVERIES = DELIVERIES.plus(segment_distance="double", is_break="boolean")


def enrichment_stream(
    deliveries: DataFrame, masters: Masters, output_dir: str
) -> StreamJob:
    """Append each delivery with its distance and exception flag, dropping duplicates however late they arrive.

    Deduplication uses an aggregation because, unlike ``dropDuplicates``, it combines duplicates before the
    shuffle. A delivery is new if it was first and last seen in the same batch.
    """
    timestamped = deliveries.select(
        *DELIVERIES.columns, current_timestamp().alias("batch_time")
    )
    deduplicated = timestamped.groupBy(*DELIVERIES.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def write_batch(batch_df: DataFrame, table: VersionedTable, label: str) -> None:
        # Use the original session: a stateful stream's session disables AQE, which joins on skewed routes need.
        new_deliveries = materialize(batch_df.where("is_new"), deliveries.sparkSession)
        with_distance = masters.distances().with_km(
            new_deliveries, ROUTE, "segment_distance"
        )
        table.append(
            masters.exceptions()
            .with_flag(with_distance)
            .select(*ENRICHED_DELIVERIES.columns),
            label,
        )

    return create_versioned_table_job(
        deduplicated,
        output_dir,
        "enriched_legs",
        ENRICHED_DELIVERIES.ddl,
        write_batch,
        output_mode="update",
    )


def missing_distance_stream(
    deliveries: DataFrame, distances: Distances, output_dir: str, window_days: int = 7
) -> StreamJob:
    """Count legs with no published distance, or no distance at all, in sliding windows starting each UTC midnight.

    The stream aggregates by day, so its state is one row per calendar day and each leg is counted once instead
    of once per window. The sliding windows are rolled up from the daily counts.
    """
    dated_legs = deliveries.where("rec_ts IS NOT NULL").select(
        to_utc_date("rec_ts").alias("day"), *ROUTE
    )
    count_exprs = {
        "n_rows": count("*"),
        "missing_rows": count_if(col("source") != "master"),
        "unresolved_rows": count_if(col("source") == "none"),
    }
    by_day = distances.with_km(dated_legs, ROUTE, "km", "source").groupBy("day")
    daily_counts = by_day.agg(*(expr.alias(name) for name, expr in count_exprs.items()))

    def aggregate_windows(df: DataFrame) -> DataFrame:
        by_window = df.groupBy(
            window(utc_midnight(col("day")), f"{window_days} days", "1 day")
        )
        totals = by_window.agg(*(F.sum(name).alias(name) for name in count_exprs))
        return totals.selectExpr("window.start AS window_start", *count_exprs)

    def write_batch(batch_df: DataFrame, table: VersionedTable, label: str) -> None:
        table.overwrite(aggregate_windows(batch_df), label)

    schema = "window_start timestamp, " + ", ".join(
        f"{name} bigint" for name in count_exprs
    )
    return create_versioned_table_job(
        daily_counts,
        output_dir,
        "missing_distances",
        schema,
        write_batch,
        output_mode="complete",
    )
