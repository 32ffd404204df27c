"""Booking pace: legs booked per route at fixed lead times, reconstructed from deliveries and the change log."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    unix_date,
    when,
)

from legwork.functions.dates import parse_flight_date, format_year_month, to_utc_date
from legwork.operators.changes import DELETE, has_valid_change_type
from legwork.scaling.groups import Groups, last_value
from legwork.sources.schemas import LEG_KEY, LEG_VALUES, ROUTE

DAYS_BEFORE = (0, 7, 14, 30, 60, 90, 180)

# Sentinel effective day for deliveries with a null timestamp.
_MIN_DAY_NUMBER = -(2**31)


def compute_booking_pace(
    deliveries: DataFrame,
    changes: DataFrame,
    days_before: Collection[int] = DAYS_BEFORE,
) -> DataFrame:
    """Count booked legs (``legs_held``) and retained legs per route, flight month and ``days_before`` departure.

    A leg is retained if its final state has the same route and date. Each state is checked only at the requested
    offsets from its flight date, which avoids daily snapshots. Duplicates and arrival order do not affect the result.
    """
    states = build_leg_state_history(deliveries, changes).select(
        "since", "until", "state.*", expr("state <=> final AS is_kept")
    )
    valid_states = states.withColumn("day", parse_flight_date()).dropna(
        subset=[*ROUTE, "day"]
    )
    with_lead_times = valid_states.withColumn(
        "days_before", explode(lit(sorted(set(days_before))).cast("array<int>"))
    )
    as_of_day = unix_date("day") - col("days_before")
    active_states = with_lead_times.where(
        (as_of_day >= col("since"))
        & (col("until").isNull() | (as_of_day < col("until")))
    )
    return active_states.groupBy(
        *ROUTE, format_year_month(col("day")).alias("flight_month"), "days_before"
    ).agg(count("*").alias("legs_held"), count_if("is_kept").alias("legs_kept"))


def build_leg_state_history(deliveries: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each leg's end-of-day (UTC) ``state`` history, with validity intervals ``[since, until)`` in epoch days.

    A state holds the route and flight date, or is null after a delete. ``final`` is the leg's latest state. The
    change log is authoritative from a leg's first change onward, so later deliveries get an empty interval.
    """
    delivery_versions = _to_leg_versions(
        deliveries, "rec_ts", lit(None).cast("long"), lit(True)
    )
    valid_changes = changes.where(has_valid_change_type())
    change_versions = _to_leg_versions(
        valid_changes, "change_ts", col("change_id"), col("change_type") != DELETE
    )
    versions = delivery_versions.withColumn("is_change", lit(0)).union(
        change_versions.withColumn("is_change", lit(1))
    )
    state = when(
        col("version.exists"),
        struct(*(f"version.{column}" for column in [*ROUTE, "fl_dt"])),
    )
    daily_states = (
        Groups.of(versions, LEG_KEY)
        .aggregate("is_change", "since", version=F.max("version"))
        .with_columns(state=state)
        .with_next("next_day", "since")
        .with_totals(
            first_change=expr("min(if(is_change = 1, since, NULL))"),
            final=last_value("state"),
        )
    )
    until_expr = "if(is_change = 1, next_day, least(next_day, first_change)) AS until"
    return daily_states.rows.selectExpr(*LEG_KEY, "since", until_expr, "state", "final")


def _to_leg_versions(
    df: DataFrame, timestamp_col: str, change_id: Column, exists: Column
) -> DataFrame:
    """Convert each row to a ``version`` struct that sorts oldest to newest, with its effective epoch day ``since``."""
    version = struct(
        col(timestamp_col).alias("at"),
        change_id.alias("change_id"),
        *LEG_VALUES,
        exists.alias("exists"),
    )
    effective_day = coalesce(
        unix_date(to_utc_date(timestamp_col)), lit(_MIN_DAY_NUMBER)
    )
    return df.select(*LEG_KEY, effective_day.alias("since"), version.alias("version"))
