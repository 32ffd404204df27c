"""Deduplicate redelivered or rebooked legs and process the change data capture (CDC) log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from legwork.scaling.groups import Groups
from legwork.scaling.sieves import split_by_keys
from legwork.sources.schemas import LEG_KEY, LEG_VALUES, LEGS, SEGMENTS

INSERT, UPDATE, DELETE = "I", "U", "D"

# Sort key for the deliveries of a leg. The row that sorts last is the current version.
DELIVERY_ORDER = ["rec_ts", *LEG_VALUES]

# Sort key for the changes to a leg, from earliest to latest.
CHANGE_ORDER = ["change_ts", "change_id"]


def latest_versions(segments: DataFrame) -> DataFrame:
    """Return the latest row per booking and sequence number. ``n_rows`` is the row count before deduplication."""
    current = F.max(struct(*DELIVERY_ORDER, "remarks")).alias("current")
    versions = segments.groupBy(*LEG_KEY).agg(current, count("*").alias("n_rows"))
    return versions.select(*LEG_KEY, "current.*", "n_rows").select(
        *SEGMENTS.columns, "n_rows"
    )


def has_valid_change_type() -> Column:
    """Return whether a change is an insert, update or delete. The result is never null."""
    return coalesce(col("change_type").isin(INSERT, UPDATE, DELETE), lit(False))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per leg from batch or streaming input. Value columns are null for ``deleted`` legs."""
    last_change = F.max(struct(*CHANGE_ORDER, "change_type", *LEG_VALUES)).alias("last")
    latest = (
        changes.where(has_valid_change_type())
        .groupBy(*LEG_KEY)
        .agg(last_change)
        .select(*LEG_KEY, "last.*")
    )
    is_deleted = col("change_type") == DELETE
    value_columns = [
        when(~is_deleted, col(column)).alias(column) for column in LEG_VALUES
    ]
    return latest.select(
        *LEG_KEY, *value_columns, "change_id", "change_ts", is_deleted.alias("deleted")
    )


def get_upserted_legs(changes: DataFrame) -> DataFrame:
    """Return the legs whose latest change is an insert or update, with that change's ``change_id``."""
    return (
        latest_changes(changes)
        .where(~col("deleted"))
        .select(*LEGS.columns, "change_id")
    )


def merge_changes(legs: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``legs``. Unchanged legs keep all their rows and have a null ``change_id``."""
    changed_keys = changes.where(has_valid_change_type()).select(*LEG_KEY).dropna()
    unchanged_legs = split_by_keys(legs.select(*LEGS.columns), changed_keys).others
    return unchanged_legs.unionByName(
        get_upserted_legs(changes), allowMissingColumns=True
    )


def build_change_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per insert or update, valid until the leg's next change."""
    by_leg = Groups.of(changes.where(has_valid_change_type()), LEG_KEY, CHANGE_ORDER)
    history = by_leg.transform(lambda df: df.distinct()).with_next(
        "next", struct("change_ts", "change_type")
    )
    return history.rows.where(col("change_type") != DELETE).selectExpr(
        "change_id",
        *LEGS.columns,
        "change_ts AS valid_from",
        "next.change_ts AS valid_to",
        "next.change_type AS ended_by",
    )
