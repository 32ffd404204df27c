"""Journey and trip transformations based on the current version of each leg."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from legwork.functions.dates import parse_flight_date
from legwork.functions.lists import fingerprint
from legwork.operators.changes import DELIVERY_ORDER
from legwork.operators.journeys import OD_COLUMNS, od_aggregates, with_endpoints
from legwork.operators.masters import Distances
from legwork.operators.true_od import OWN_CARRIER
from legwork.scaling.groups import Groups
from legwork.scaling.ranking import greatest_row
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import DELIVERIES, LEG_KEY, LEG_VALUES, ROUTE

# A gap of more than this many days between consecutive legs is a stopover, not a transfer.
MAX_TRANSFER_DAYS = 1

# Number of hash fingerprints used to compare journeys. Three make collisions negligible even for 10**12 journeys.
NUM_FINGERPRINTS = 3


def get_current_legs(deliveries: DataFrame) -> Groups:
    """Return the latest version of each leg with its flight ``day``, grouped by booking in sequence order."""
    journeys = Groups.of(
        deliveries.select(*DELIVERIES.columns), ["pnrhash"], ["seg_seq_nbr"]
    )
    return journeys.transform(greatest_row, LEG_KEY, DELIVERY_ORDER).with_columns(
        day=parse_flight_date()
    )


def with_connections(legs: Groups) -> Groups:
    """Add the ``previous`` leg, the ``wait_days`` since it, and whether this leg ``connects`` to it."""
    is_same_airport = col("orig_ap_cd") == col("previous.destn_ap_cd")
    is_within_transfer_limit = col("wait_days").between(0, MAX_TRANSFER_DAYS)
    return (
        legs.with_previous(
            "previous", struct("seg_seq_nbr", *ROUTE, "opt_aln_cd", "day")
        )
        .with_columns(wait_days=datediff("day", "previous.day"))
        .with_columns(
            connects=coalesce(is_same_airport & is_within_transfer_limit, lit(False))
        )
    )


def find_transfers(deliveries: DataFrame) -> DataFrame:
    """Return one row per pair of connecting legs. ``seg_seq_nbr`` and ``day`` come from the inbound leg."""
    return (
        with_connections(get_current_legs(deliveries))
        .rows.where("connects")
        .selectExpr(
            "pnrhash",
            "previous.seg_seq_nbr",
            "previous.day",
            "previous.orig_ap_cd AS from_airport",
            "orig_ap_cd AS hub",
            "destn_ap_cd AS to_airport",
            "previous.opt_aln_cd AS inbound_carrier",
            "opt_aln_cd AS outbound_carrier",
            "wait_days",
        )
    )


def leg_sequence_aggregates(prefix: str) -> dict[str, Column]:
    """Return aggregate expressions for consecutive legs: first sequence number, leg count, origin and destination."""
    return {
        "first_seq": F.min("seg_seq_nbr"),
        "n_legs": count("*"),
        f"{prefix}_orig": min_by("orig_ap_cd", "seg_seq_nbr"),
        f"{prefix}_dest": max_by("destn_ap_cd", "seg_seq_nbr"),
    }


def flown_km() -> Column:
    """Return an aggregate expression that sums ``km``, or is null if any leg's distance is null."""
    return when(count("km") == count("*"), F.sum("km"))


def circuity() -> Column:
    """Return the ratio of flown distance to OD distance, or null for round trips and invalid distances."""
    return expr(
        "if(od_km > 0 AND od_orig != od_dest, try_divide(flown_km, od_km), NULL)"
    )


def summarize_journeys(deliveries: DataFrame, distances: Distances) -> DataFrame:
    """Return one row per booking with its endpoints, dates, flown distance, circuity and journey type (``shape``)."""
    legs = get_current_legs(deliveries).transform(distances.with_km, ROUTE, "km")
    journeys = legs.aggregate(
        n_legs=count("*"),
        first_date=F.min("day"),
        last_date=F.max("day"),
        flown_km=flown_km(),
        **od_aggregates(),
    )
    journey_type = expr(
        "CASE WHEN od_orig IS NULL OR od_dest IS NULL THEN 'unknown' WHEN od_orig = od_dest THEN 'round_trip'"
        " WHEN n_legs = 1 THEN 'nonstop' ELSE 'multi_leg' END"
    )
    return (
        distances.with_km(journeys.rows, OD_COLUMNS, "od_km")
        .withColumns({"circuity": circuity(), "shape": journey_type})
        .select(
            "pnrhash",
            "n_legs",
            *OD_COLUMNS,
            "od_km",
            "first_date",
            "last_date",
            "flown_km",
            "circuity",
            "shape",
        )
    )


def find_surface_gaps(deliveries: DataFrame, distances: Distances) -> DataFrame:
    """Find legs whose origin differs from the previous leg's destination, with the distance between the two."""
    legs = get_current_legs(deliveries).with_previous("arrived_at", "destn_ap_cd").rows
    gaps = legs.withColumnRenamed("orig_ap_cd", "resumed_at").where(
        "arrived_at != resumed_at"
    )
    endpoint_cols = ["arrived_at", "resumed_at"]
    return distances.with_km(gaps, endpoint_cols, "gap_km").select(
        *LEG_KEY, *endpoint_cols, "gap_km"
    )


def split_trips_at_stopovers(deliveries: DataFrame, distances: Distances) -> DataFrame:
    """Split journeys into trips wherever a leg does not connect to the previous one."""
    legs = with_connections(get_current_legs(deliveries))
    numbered_legs = legs.with_running_sum("trip_no", (~col("connects")).cast("int"))
    trips = numbered_legs.aggregate("trip_no", **leg_sequence_aggregates("trip")).rows
    return distances.with_km(trips, ["trip_orig", "trip_dest"], "trip_km").select(
        "pnrhash",
        col("trip_no").cast("int"),
        "first_seq",
        "n_legs",
        "trip_orig",
        "trip_dest",
        "trip_km",
    )


def find_online_runs(
    deliveries: DataFrame, distances: Distances, own_carrier: str = OWN_CARRIER
) -> DataFrame:
    """Find runs of connecting legs operated by ``own_carrier``, with the inbound and outbound connecting carriers."""
    is_own = col("own")
    connects_from_own = col("from_own")
    legs = with_connections(get_current_legs(deliveries)).with_columns(
        own=col("opt_aln_cd").eqNullSafe(own_carrier),
        from_own=col("connects") & col("previous.opt_aln_cd").eqNullSafe(own_carrier),
    )
    # The partner leg that follows a run is grouped with it only to populate ``carrier_after``.
    own_seq = when(is_own, col("seg_seq_nbr"))
    runs = (
        legs.where(is_own | connects_from_own)
        .with_running_sum("run_no", (~connects_from_own).cast("int"))
        .aggregate(
            "run_no",
            first_seq=F.min(own_seq),
            n_legs=count(own_seq),
            online_orig=min_by("orig_ap_cd", own_seq),
            online_dest=max_by("destn_ap_cd", own_seq),
            carrier_before=F.max(
                when(col("connects") & ~connects_from_own, col("previous.opt_aln_cd"))
            ),
            carrier_after=F.max(when(~is_own, col("opt_aln_cd"))),
        )
    )
    endpoint_cols = ["online_orig", "online_dest"]
    return distances.with_km(runs.rows, endpoint_cols, "online_km").select(
        "pnrhash",
        "first_seq",
        "n_legs",
        *endpoint_cols,
        "online_km",
        "carrier_before",
        "carrier_after",
    )


def split_round_trips(deliveries: DataFrame, distances: Distances) -> DataFrame:
    """Split each round trip into an ``out`` and a ``back`` OD at the stop farthest from the origin."""
    numbered_legs = get_current_legs(deliveries).with_running_sum("leg_no", lit(1))
    legs_with_od = with_endpoints(numbered_legs, all_legs=count("*"))
    stops = legs_with_od.where("od_orig = od_dest AND destn_ap_cd != od_orig")
    stops_with_km = stops.transform(
        distances.with_km, ["od_orig", "destn_ap_cd"], "km"
    ).where("km IS NOT NULL")
    farthest_stop = max_by(
        struct("od_orig", "destn_ap_cd", "leg_no", "all_legs"),
        struct("km", -col("leg_no")),
    )
    directional_ods = (
        stops_with_km.aggregate(turn=farthest_stop)
        .rows.select("pnrhash", "turn.*")
        .selectExpr(
            "pnrhash",
            "stack(2, 'out', od_orig, destn_ap_cd, leg_no, 'back', destn_ap_cd, od_orig, all_legs - leg_no)"
            " AS (direction, od_orig, od_dest, n_legs)",
        )
    )
    return distances.with_km(directional_ods, OD_COLUMNS, "od_km").select(
        "pnrhash", "direction", *OD_COLUMNS, "n_legs", "od_km"
    )


def prorate_by_carrier(deliveries: DataFrame, distances: Distances) -> DataFrame:
    """Prorate journeys and their OD distance across operating carriers by distance flown.

    A journey is included only if its OD distance is known and every leg has a carrier and a positive distance.
    """
    legs = get_current_legs(deliveries).transform(distances.with_km, ROUTE, "km")
    is_valid_leg = expr("coalesce(km > 0 AND opt_aln_cd IS NOT NULL, false)")
    carrier_distances = (
        with_endpoints(legs, journey_km=F.sum("km"), sound=bool_and(is_valid_leg))
        .where("sound")
        .transform(distances.with_km, OD_COLUMNS, "od_km")
        .aggregate(
            "opt_aln_cd",
            km=F.sum("km"),
            journey_km=F.max("journey_km"),
            od_km=F.max("od_km"),
        )
        .rows.where("od_km IS NOT NULL")
    )
    share = col("km") / col("journey_km")
    return carrier_distances.groupBy("opt_aln_cd").agg(
        count("*").alias("journeys"),
        F.sum("km").alias("flown_km"),
        F.sum(share).alias("journey_shares"),
        F.sum(share * col("od_km")).alias("prorated_od_km"),
    )


def find_identical_journeys(deliveries: DataFrame) -> DataFrame:
    """Find bookings with exactly the same flights as another, with the id and size of their duplicate group.

    Journeys are compared by hash fingerprint, which avoids collecting legs into lists and pairwise comparisons.
    """
    is_complete = bool_and(
        expr(" AND ".join(f"{column} IS NOT NULL" for column in LEG_VALUES))
    )
    numbered_legs = get_current_legs(deliveries).with_running_sum("leg_no", lit(1))
    fingerprints = {
        f"print_{seed}": fingerprint("leg_no", *LEG_VALUES, seed=seed)
        for seed in range(NUM_FINGERPRINTS)
    }
    journeys = numbered_legs.aggregate(
        n_legs=count("*"), complete=is_complete, **fingerprints
    )
    complete_journeys = materialize(journeys.rows.where("complete").drop("complete"))
    groups = Groups.of(complete_journeys, [*fingerprints, "n_legs"], ["pnrhash"])
    grouped_journeys = groups.with_totals(
        group_id=F.min("pnrhash"), group_size=count("*")
    ).rows
    return grouped_journeys.where("group_size > 1").select(
        "pnrhash", "group_id", "group_size", "n_legs"
    )
