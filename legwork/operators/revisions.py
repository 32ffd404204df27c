"""Effective-dated revisions to the distance master. A revision with a null distance deletes its airport pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
)

from legwork.functions.dates import parse_flight_date
from legwork.operators.journeys import OD_COLUMNS, aggregate_journeys
from legwork.operators.masters import PublishedDistances, get_min_distances
from legwork.scaling.joins import prepare_join_side, null_safe_anti_join
from legwork.scaling.ranking import greatest_row
from legwork.sources.schemas import LEG_KEY, MASTER_PAIR, ROUTE


def is_usable_revision() -> Column:
    """Return whether a revision has both airports and a ``valid_from`` date."""
    return expr(
        " AND ".join(f"{column} IS NOT NULL" for column in [*MASTER_PAIR, "valid_from"])
    )


def get_revised_pairs(revisions: DataFrame) -> DataFrame:
    """Return the distance and id of each pair's latest revision, excluding deleted pairs."""
    latest_revisions = greatest_row(
        revisions.where(is_usable_revision()),
        MASTER_PAIR,
        ["valid_from", "revision_id"],
    )
    return latest_revisions.where("distance_in_km IS NOT NULL").select(
        *MASTER_PAIR, "distance_in_km", "revision_id"
    )


def apply_revisions(distance_master: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per pair with all revisions applied. Unrevised pairs have a null ``revision_id``."""
    revised_pairs = (
        revisions.where(is_usable_revision()).select(*MASTER_PAIR).distinct()
    )
    unrevised_pairs = null_safe_anti_join(
        get_min_distances(distance_master), revised_pairs, MASTER_PAIR
    )
    return unrevised_pairs.unionByName(
        get_revised_pairs(revisions), allowMissingColumns=True
    )


def find_changed_pairs(old_master: DataFrame, new_master: DataFrame) -> DataFrame:
    """Return the pairs whose published distance differs between two masters or exists in only one."""
    old = get_min_distances(old_master).toDF(*MASTER_PAIR, "old_km")
    new = get_min_distances(new_master)
    return (
        old.join(new, MASTER_PAIR, "full")
        .where("old_km IS DISTINCT FROM distance_in_km")
        .select(*MASTER_PAIR)
    )


def find_bookings_on_pairs(legs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``pnrhash`` of each journey with a leg or OD in ``pairs``, in one scan. Pairs must be distinct."""
    pair_lookup = prepare_join_side(pairs.withColumn("listed", lit(True)))
    flagged_legs = legs.join(pair_lookup.toDF(*ROUTE, "leg_listed"), ROUTE, "left")
    journeys = aggregate_journeys(flagged_legs, leg_listed=bool_or("leg_listed")).join(
        pair_lookup.toDF(*OD_COLUMNS, "od_listed"), OD_COLUMNS, "left"
    )
    return journeys.where("leg_listed OR od_listed").select("pnrhash")


def _time_bucket(date_col: str) -> Column:
    """Return a date's equal-width bucket in the route's revision date range. Later and null dates use the last one."""
    return expr(
        f"floor(datediff(least({date_col}, last_day), first_day) / stretch_days)"
    )


def join_distances_as_of(
    legs: DataFrame, published: PublishedDistances, revisions: DataFrame
) -> DataFrame:
    """As-of join each leg to the revision and published distance in effect on its flight date.

    Revisions become non-overlapping validity periods, so each leg matches at most one and the legs are not
    shuffled. The range between a route's first and last revision is split into as many buckets as the route
    has revisions, and the bucket is part of the join key. A leg on a frequently revised route is therefore
    compared only with the few periods near its date.
    """
    valid_revisions = revisions.where(is_usable_revision()).withColumnsRenamed(
        dict(zip(MASTER_PAIR, ROUTE))
    )
    route_window = Window.partitionBy(*ROUTE)
    periods = (
        greatest_row(valid_revisions, [*ROUTE, "valid_from"], ["revision_id"])
        .withColumns(
            {
                "valid_to": lead("valid_from").over(route_window.orderBy("valid_from")),
                "first_day": F.min("valid_from").over(route_window),
                "last_day": F.max("valid_from").over(route_window),
                "n_periods": count("*").over(route_window),
            }
        )
        .withColumn(
            "stretch_days", expr("datediff(last_day, first_day) div n_periods + 1")
        )
    )
    bucket_specs = periods.where("valid_to IS NULL").select(
        *ROUTE, "first_day", "last_day", "stretch_days"
    )
    bucketed_periods = periods.select(
        col("orig_ap_cd").alias("period_orig"),
        col("destn_ap_cd").alias("period_dest"),
        explode(sequence(_time_bucket("valid_from"), _time_bucket("valid_to"))).alias(
            "period_stretch"
        ),
        *("valid_from", "valid_to", "revision_id", "distance_in_km"),
    )
    join_condition = expr(
        "orig_ap_cd = period_orig AND destn_ap_cd = period_dest AND stretch = period_stretch"
        " AND day >= valid_from AND (valid_to IS NULL OR day < valid_to)"
    )
    return (
        published.with_km(legs, ROUTE, "master_km")
        .join(prepare_join_side(bucket_specs), ROUTE, "left")
        .withColumn("day", parse_flight_date())
        .withColumn("stretch", _time_bucket("day"))
        .join(prepare_join_side(bucketed_periods), join_condition, "left")
        .withColumn(
            "published_km", expr("if(revision_id IS NULL, master_km, distance_in_km)")
        )
        .select(*LEG_KEY, *ROUTE, "fl_dt", "revision_id", "published_km")
    )
