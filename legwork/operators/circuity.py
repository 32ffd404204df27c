"""Segment journeys into directional trips, breaking wherever the next leg would exceed the circuity limit.

A leg extends the current trip if it starts where the previous leg ended, does not return to the trip's origin,
and keeps the distance flown within ``max_circuity`` times the direct distance from that origin. The origin
depends on every earlier trip break, so the rule can only be expressed as a window function for chains of up to two
linked legs. All distance comparisons follow Spark semantics, where NaN is greater than any other number.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lead, lit, struct, when

from legwork.functions.geo import EARTH_RADIUS_KM
from legwork.operators import kernels
from legwork.operators.masters import Distances
from legwork.operators.trips import get_current_legs, leg_sequence_aggregates
from legwork.scaling import slices
from legwork.scaling.groups import Groups, first_value
from legwork.scaling.joins import collect_if_small
from legwork.scaling.limits import get_shuffle_partitions
from legwork.scaling.python_tasks import register_module_by_value
from legwork.scaling.ranking import greatest_row
from legwork.scaling.scratch import materialize
from legwork.scaling.slices import SLICE_COLUMN
from legwork.sources.schemas import LEG_KEY, ROUTE


def build_directional_trips(
    deliveries: DataFrame, distances: Distances, max_circuity: float = 1.5
) -> DataFrame:
    """Return one row per directional trip, numbered within its journey. Dates do not affect trip breaks."""
    linked_expr = "coalesce(orig_ap_cd = previous.destn_ap_cd AND km + previous.km IS NOT NULL, false) AS linked"
    legs = (
        get_current_legs(deliveries)
        .transform(distances.with_km, ROUTE, "km")
        .with_previous("previous", struct(*ROUTE, "km"))
        .transform(
            lambda df: df.selectExpr(*LEG_KEY, *ROUTE, "km", linked_expr, "previous")
        )
    )
    short_chain_legs, legs = _split_off_short_chains(legs)
    published = collect_if_small(
        distances.published.pairs.where("distance_in_km IS NOT NULL")
    )
    positions = collect_if_small(distances.airports.positions)
    if published is None or positions is None:
        trips = _segment_with_joins(legs, distances, max_circuity)
    else:
        trips = _cut_by_walking(legs, published, positions, max_circuity)
    columns = [
        "pnrhash",
        col("trip_no").cast("int"),
        "first_seq",
        "n_legs",
        "trip_orig",
        "trip_dest",
    ]
    return (
        _segment_short_chains(short_chain_legs, distances, max_circuity)
        .select(*columns)
        .union(trips.select(*columns))
    )


def _is_within_circuity_limit(max_circuity: float) -> Column:
    """Return whether this leg can extend the trip from ``start`` (never null). ``trip_km`` must include the leg."""
    can_extend = (col("destn_ap_cd") != col("start")) & (
        col("trip_km") <= max_circuity * col("direct_km")
    )
    return coalesce(can_extend, lit(False))


def _split_off_short_chains(legs: Groups) -> tuple[Groups, Groups]:
    """Split journeys into regular-sized ones with at most two legs per linked chain, and all others."""
    regular_legs = replace(legs, oversized=None).with_previous("was_linked", "linked")
    flagged = regular_legs.with_totals(
        has_long_chain=bool_or(expr("linked AND was_linked"))
    )
    long_chain_legs = flagged.rows.where("has_long_chain").select(
        *legs.ordinary.columns
    )
    return flagged.where("NOT has_long_chain"), replace(legs, ordinary=long_chain_legs)


def _segment_short_chains(
    legs: Groups, distances: Distances, max_circuity: float
) -> DataFrame:
    """Segment chains of up to two legs in one pass, since the second leg can only extend the first leg's trip."""
    return (
        legs.with_columns(
            start=col("previous.orig_ap_cd"), trip_km=col("previous.km") + col("km")
        )
        .transform(distances.with_km, ["start", "destn_ap_cd"], "direct_km")
        .with_running_sum(
            "trip_no",
            (~(col("linked") & _is_within_circuity_limit(max_circuity))).cast("int"),
        )
        .aggregate("trip_no", **leg_sequence_aggregates("trip"))
        .rows
    )


def _as_single_leg_trips(legs: DataFrame) -> DataFrame:
    """Convert each leg to a single-leg trip."""
    return legs.selectExpr(
        "pnrhash",
        "bigint(previous IS NULL) AS trip_no",
        "seg_seq_nbr AS first_seq",
        "1L AS n_legs",
        "orig_ap_cd AS trip_orig",
        "destn_ap_cd AS trip_dest",
        "km",
        "linked",
    )


def _cut_by_walking(
    legs: Groups, published: pa.Table, positions: pa.Table, max_circuity: float
) -> DataFrame:
    """Segment trips with a sequential scan of each sorted partition, using broadcast master tables for lookups."""
    register_module_by_value(kernels)
    broadcast_masters = legs.ordinary.sparkSession.sparkContext.broadcast(
        (published, positions)
    )

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernels.segment_trips(
            batches,
            kernels.PairDistanceLookup(*broadcast_masters.value, EARTH_RADIUS_KM),
            max_circuity,
        )

    def segment_partitions(trips: DataFrame, *group_keys: str) -> DataFrame:
        return trips.sortWithinPartitions(*group_keys, "first_seq").mapInArrow(
            segment_batches, trips.schema
        )

    trips = segment_partitions(_as_single_leg_trips(legs.ordinary), "pnrhash")
    return (
        trips
        if legs.oversized is None
        else trips.unionByName(
            _segment_in_slices(_as_single_leg_trips(legs.oversized), segment_partitions)
        )
    )


def _get_carryover_trips(trips: DataFrame) -> DataFrame:
    """Return the last trip of each journey slice, reassigned to the start of the next slice."""
    next_slice = lead(SLICE_COLUMN).over(
        Window.partitionBy("pnrhash").orderBy(SLICE_COLUMN)
    )
    last_trips = greatest_row(trips, ["pnrhash", SLICE_COLUMN], ["first_seq"])
    carryover = last_trips.withColumns(
        {SLICE_COLUMN: next_slice, "linked": lit(False), "trip_no": lit(1)}
    )
    return materialize(carryover.dropna(subset=SLICE_COLUMN))


def _segment_in_slices(
    legs: DataFrame, segment_partitions: Callable[..., DataFrame]
) -> DataFrame:
    """Segment the slices of oversized journeys in parallel, seeding each with an estimated carryover trip.

    Iterates until the carryover trips reach a fixed point. Two iterations are usually enough, because everything
    after the first unconditional trip break in a slice is independent of the carryover.
    """
    legs = slices.with_slice_id(legs, ["pnrhash", "first_seq"])
    carryover = _get_carryover_trips(legs)
    while True:
        by_slice = legs.unionByName(carryover).repartition(
            get_shuffle_partitions(legs.sparkSession), "pnrhash", SLICE_COLUMN
        )
        trips = materialize(segment_partitions(by_slice, "pnrhash", SLICE_COLUMN))
        previous_carryover = carryover
        carryover = _get_carryover_trips(trips)
        if carryover.exceptAll(previous_carryover).isEmpty():
            break
    # A carryover trip appears in both slices. Deduplicate by keeping the later row, which is complete.
    deduplicated = greatest_row(trips, ["pnrhash", "first_seq"], [SLICE_COLUMN]).drop(
        SLICE_COLUMN
    )
    return slices.with_running_sum(
        deduplicated, ["pnrhash"], "first_seq", "trip_no", lit(1)
    )


def _segment_with_joins(
    legs: Groups, distances: Distances, max_circuity: float
) -> DataFrame:
    """Segment one trip per chain of linked legs in each iteration. Used when the masters are too large to broadcast."""
    seq = col("seg_seq_nbr")
    breaks_trip = (seq > col("start_seq")) & ~_is_within_circuity_limit(max_circuity)
    remaining = legs.with_running_sum("chain_no", (~col("linked")).cast("int")).rows
    assigned_dfs = []
    while True:
        with_breaks = materialize(
            Groups.of(remaining, ["pnrhash", "chain_no"], ["seg_seq_nbr"])
            .with_running_sum("trip_km", "km")
            .with_totals(start=first_value("orig_ap_cd"), start_seq=F.min(seq))
            .transform(distances.with_km, ["start", "destn_ap_cd"], "direct_km")
            .with_totals(cut_seq=F.min(when(breaks_trip, seq)))
            .rows
        )
        assigned_dfs.append(
            with_breaks.where(col("cut_seq").isNull() | (seq < col("cut_seq")))
        )
        remaining = with_breaks.where(seq >= col("cut_seq")).select(*remaining.columns)
        if remaining.isEmpty():
            break
    assigned = Groups.of(reduce(DataFrame.unionByName, assigned_dfs), ["pnrhash"])
    return (
        assigned.aggregate("start_seq", **leg_sequence_aggregates("trip"))
        .with_running_sum("trip_no", lit(1))
        .rows
    )
