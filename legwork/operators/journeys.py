"""Journey operators on raw legs. All rows of a booking are used, including duplicates and superseded versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from legwork.functions.labels import stop_label
from legwork.operators.masters import Airports, Distances, ExceptionList
from legwork.scaling.groups import Groups, OrderedAggregate, first_value, last_value
from legwork.scaling.joins import prepare_join_side
from legwork.sources.schemas import LEG_KEY, MASTER_PAIR, ROUTE

# Break sequence number ties by airport and carrier codes so that results do not depend on input order.
TRAVEL_ORDER = ["seg_seq_nbr", *ROUTE, "opt_aln_cd"]

OD_COLUMNS = ["od_orig", "od_dest"]

# Number of hash buckets used for deterministic sampling.
SAMPLING_STEPS = 1 << 40


def group_into_journeys(legs: DataFrame) -> Groups:
    """Group legs by booking, in travel order. Legs with a null booking reference form one journey."""
    return Groups.of(legs, ["pnrhash"], TRAVEL_ORDER)


def od_totals() -> dict[str, OrderedAggregate]:
    """Return ordered aggregates for a journey's first origin and last destination."""
    return {"od_orig": first_value("orig_ap_cd"), "od_dest": last_value("destn_ap_cd")}


def with_endpoints(journeys: Groups, **totals: Column | OrderedAggregate) -> Groups:
    """Add the journey's first origin and last destination as ``od_orig`` and ``od_dest``, without skipping nulls.

    ``point_of_commencement`` and ``point_of_finish`` fall back to the leg's own airport when the endpoint is null.
    Any additional journey-level ``totals`` are computed in the same pass.
    """
    return journeys.with_totals(**od_totals(), **totals).with_columns(
        point_of_commencement=coalesce("od_orig", "orig_ap_cd"),
        point_of_finish=coalesce("od_dest", "destn_ap_cd"),
    )


def break_count() -> Column:
    """Return an aggregate that counts a journey's rows flagged ``is_break``."""
    return count_if("is_break")


def journey_km() -> OrderedAggregate:
    """Return an ordered aggregate for a journey's final ``running_km``."""
    return last_value("running_km")


def with_leg_km(journeys: Groups, distances: Distances) -> Groups:
    """Add the leg's ``segment_distance`` and its ``segment_source``."""
    return journeys.transform(
        distances.with_km, ROUTE, "segment_distance", "segment_source"
    )


def with_od_km(journeys: Groups, distances: Distances) -> Groups:
    """Add ``od_distance`` and its ``od_source``. Requires the ``od_orig`` and ``od_dest`` columns."""
    return journeys.transform(distances.with_km, OD_COLUMNS, "od_distance", "od_source")


def with_running_km(journeys: Groups) -> Groups:
    """Add ``running_km``, the cumulative sum of non-null ``segment_distance`` through each row's sequence number."""
    return journeys.with_running_sum("running_km", "segment_distance")


def with_stops(journeys: Groups) -> Groups:
    """Add ``stops``, the journey's carriers and destinations as one string; null if no leg has both."""
    return journeys.with_joined_text("stops", stop_label(), " ")


def itinerary_text(stops: Column | str, separator: str = "") -> Column:
    """Concatenate ``od_orig`` and any stops. The result is null if the origin is null."""
    return when(col("od_orig").isNotNull(), concat_ws(separator, "od_orig", stops))


def first_leg() -> Column:
    """Return an aggregate for the sequence number and origin of a journey's first row."""
    return F.min(struct("seg_seq_nbr", "orig_ap_cd"))


def last_leg() -> Column:
    """Return an aggregate for the sequence number and route of a journey's last row."""
    return F.max(struct("seg_seq_nbr", *ROUTE))


def od_aggregates() -> dict[str, Column]:
    """Return aggregates for a journey's ``od_orig`` and ``od_dest``."""
    return {"od_orig": first_leg()["orig_ap_cd"], "od_dest": last_leg()["destn_ap_cd"]}


def aggregate_journeys(legs: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate legs to one row per journey, with its OD and any additional ``measures``.

    Partial aggregation runs before the shuffle, so a task receives at most one row per journey from
    each input partition.
    """
    aggregates = {**od_aggregates(), **measures}
    return legs.groupBy("pnrhash").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def build_itineraries(journeys: Groups) -> DataFrame:
    """Return one row per journey with its carriers and stops in travel order, as an array and as a string."""
    itineraries = journeys.aggregate_with_list(
        "journey_itinerary", stop_label(), n_rows=count("*"), **od_totals()
    )
    operating = itinerary_text(array_join("journey_itinerary", " "))
    return itineraries.select(
        "pnrhash", "n_rows", "journey_itinerary", operating.alias("journey_operating")
    )


def flag_backtracking(legs: DataFrame, exceptions: ExceptionList) -> DataFrame:
    """Flag legs on the exception list and add the number of flagged rows in each journey."""
    flagged = (
        group_into_journeys(legs)
        .transform(exceptions.with_flag)
        .with_totals(is_break_sum=break_count())
    )
    return flagged.rows.select(*LEG_KEY, *ROUTE, "is_break", "is_break_sum")


def compute_running_distances(legs: DataFrame, distances: Distances) -> DataFrame:
    """Return each leg with its distance, the cumulative distance and the journey total."""
    with_distances = with_running_km(
        with_leg_km(group_into_journeys(legs), distances)
    ).with_totals(journey_km=journey_km())
    return with_distances.rows.select(
        *LEG_KEY, *ROUTE, "segment_distance", "running_km", "journey_km"
    )


def compute_leg_distances(legs: DataFrame, distances: Distances) -> DataFrame:
    """Return each leg with its segment distance, its OD distance and the source of each."""
    with_distances = with_od_km(
        with_leg_km(with_endpoints(group_into_journeys(legs)), distances), distances
    )
    return with_distances.rows.select(
        *LEG_KEY,
        *ROUTE,
        *OD_COLUMNS,
        "segment_distance",
        "segment_source",
        "od_distance",
        "od_source",
    )


def get_leg_coordinates(legs: DataFrame, airports: Airports) -> DataFrame:
    """Return each leg with the origin and destination coordinates of both the leg and its journey."""
    code_cols = {
        "origin": "orig_ap_cd",
        "dest": "destn_ap_cd",
        "od_origin": "od_orig",
        "od_dest": "od_dest",
    }
    df = with_endpoints(group_into_journeys(legs)).rows
    for prefix, code_col in code_cols.items():
        df = airports.with_position(df, code_col, prefix)
    return df.select(
        *LEG_KEY,
        *ROUTE,
        *OD_COLUMNS,
        *(f"{prefix}_{axis}" for prefix in code_cols for axis in ("lat", "lon")),
    )


def join_all_master_matches(
    legs: DataFrame, distance_master: DataFrame, exceptions: ExceptionList
) -> DataFrame:
    """Return each leg once per combination of matching master rows, with no fallback for missing distances.

    This shows the join fan-out that duplicate master keys would cause in the report without deduplication.
    """
    with_listings = group_into_journeys(legs).transform(
        lambda df: df.join(prepare_join_side(exceptions.routes), ROUTE, "left")
    )
    with_break_counts = with_endpoints(
        with_listings, is_break_sum=F.sum(coalesce("listings", lit(0)))
    )
    distance_lookup = prepare_join_side(
        distance_master.select(*MASTER_PAIR, "distance_in_km")
    )
    return (
        with_break_counts.rows.join(
            prepare_join_side(
                exceptions.backtrack_master.select("orig", "dest").toDF(*ROUTE)
            ),
            ROUTE,
            "left",
        )
        .join(distance_lookup.toDF(*ROUTE, "segment_distance"), ROUTE, "left")
        .join(distance_lookup.toDF(*OD_COLUMNS, "od_distance"), OD_COLUMNS, "left")
        .select(
            *LEG_KEY,
            *ROUTE,
            *OD_COLUMNS,
            "is_break_sum",
            "segment_distance",
            "od_distance",
        )
    )


def sample_journeys(legs: DataFrame, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for a deterministic pseudorandom sample of bookings.

    Selection depends only on the booking reference and the seed, so the filter needs no shuffle,
    and each sample is a subset of any larger sample with the same seed.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    hash_bucket = pmod(xxhash64(lit(seed).cast("long"), "pnrhash"), lit(SAMPLING_STEPS))
    return legs.where(hash_bucket < int(rate * SAMPLING_STEPS))
