"""True origin and destination (OD) resolution and the per-leg report built on it.

A leg is reported under its journey's OD, instead of its own airports, if the journey uses a route on the
exception list, or if the OD distance exceeds the distance flown.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    raise_error,
    when,
)

from legwork.functions.dates import parse_flight_date, utc_midnight
from legwork.functions.labels import leg_id, pair_label
from legwork.functions.numbers import differs_by
from legwork.operators.journeys import (
    OD_COLUMNS,
    group_into_journeys,
    break_count,
    itinerary_text,
    journey_km,
    with_endpoints,
    with_leg_km,
    with_od_km,
    with_running_km,
    with_stops,
)
from legwork.operators.masters import Distances, Masters
from legwork.scaling.groups import Groups
from legwork.sources.schemas import LEG_KEY, ROUTE

# Default code of the carrier whose legs count as online.
OWN_CARRIER = "EY"

# The report schema that downstream consumers expect.
REPORT_SCHEMA = (
    "id string, PNRCreateDate timestamp, IssueAirlineCode string, PNR string, SegSequenceNumber int,"
    " true_od string, online_od string, online_od_itinerary string, online_od_distance double,"
    " journey_operating string, point_of_commencement string, point_of_finish string, true_od_distance double"
)
ITINERARY = "journey_operating"

# Tolerance for treating distances as equal when comparing two versions of the report.
KM_TOLERANCE = 0.001


@dataclass(frozen=True)
class ReportOptions:
    """Configuration for the true OD report.

    own_carrier: the carrier whose legs populate the ``online_od`` and ``online_od_distance`` columns.
    signed_coordinates: whether south and west are negative in great-circle distances.
    label_with_leg: whether ``true_od`` keeps the leg's own airports even when the OD is selected.
    whole_journey: whether the OD distance is compared with the journey total instead of the running total.
    origin_separator: the separator between the origin and the first stop in ``journey_operating``.
    strict_dates: whether an invalid non-null flight date fails the run instead of becoming null.
    """

    own_carrier: str = OWN_CARRIER
    signed_coordinates: bool = True
    label_with_leg: bool = False
    whole_journey: bool = False
    origin_separator: str = ""
    strict_dates: bool = False


STANDARD_OPTIONS = ReportOptions()
LITERAL_OPTIONS = ReportOptions(signed_coordinates=False, label_with_leg=True)
JOURNEY_TOTAL_OPTIONS = ReportOptions(whole_journey=True, origin_separator=" ")


def _with_journey_metrics(
    journeys: Groups, masters: Masters, distances: Distances, itinerary: bool = False
) -> Groups:
    # Order matters for performance. With lookups first and journey-level aggregates last, Spark needs one
    # sort, one pass for the running sum and one pass for everything else.
    enriched_legs = with_running_km(
        with_leg_km(journeys.transform(masters.exceptions().with_flag), distances)
    )
    if itinerary:
        enriched_legs = with_stops(enriched_legs)
    return with_endpoints(
        enriched_legs, is_break_sum=break_count(), journey_km=journey_km()
    )


def _with_true_od(
    legs_with_metrics: Groups, distances: Distances, options: ReportOptions
) -> Groups:
    flown_km = col("journey_km" if options.whole_journey else "running_km")
    use_od = (col("is_break_sum") > 0) | (col("od_distance") > flown_km)

    def select_od_or_leg(od_col: str, leg_col: str) -> Column:
        return F.expr(f"if(use_od, {od_col}, {leg_col})")

    label = (
        pair_label(*ROUTE)
        if options.label_with_leg
        else pair_label("true_orig", "true_dest")
    )
    return (
        with_od_km(legs_with_metrics, distances)
        .with_columns(use_od=use_od)
        .with_columns(
            true_orig=select_od_or_leg("od_orig", "orig_ap_cd"),
            true_dest=select_od_or_leg("od_dest", "destn_ap_cd"),
            true_od_distance=select_od_or_leg("od_distance", "segment_distance"),
        )
        .with_columns(true_od=label)
    )


def resolve_true_od_groups(
    journeys: Groups,
    masters: Masters,
    options: ReportOptions = STANDARD_OPTIONS,
    itinerary: bool = False,
) -> Groups:
    """Add the ``use_od`` flag, the resulting true OD and the supporting metrics to each leg.

    ``use_od`` is null if a distance is unknown and no exception applies; the leg then keeps its own values.
    With ``itinerary``, rows also include their journey's ``stops``, which :func:`format_report` requires.
    """
    distances = masters.distances(options.signed_coordinates)
    return _with_true_od(
        _with_journey_metrics(journeys, masters, distances, itinerary),
        distances,
        options,
    )


def resolve_true_od_journeys(
    journeys: Groups,
    masters: Masters,
    options: ReportOptions = STANDARD_OPTIONS,
    itinerary: bool = False,
) -> DataFrame:
    """Return the result of :func:`resolve_true_od_groups` as a DataFrame."""
    return resolve_true_od_groups(journeys, masters, options, itinerary).rows


def resolve_true_od_legs(
    legs: DataFrame,
    masters: Masters,
    options: ReportOptions = STANDARD_OPTIONS,
    itinerary: bool = False,
) -> DataFrame:
    """Group legs into journeys and apply :func:`resolve_true_od_journeys`."""
    return resolve_true_od_journeys(
        group_into_journeys(legs), masters, options, itinerary
    )


def explain_od_decisions(
    legs: DataFrame, masters: Masters, options: ReportOptions = STANDARD_OPTIONS
) -> DataFrame:
    """Select the columns of :func:`resolve_true_od_legs` that explain each leg's true OD decision."""
    metric_cols = ["od_distance", "running_km", "is_break_sum"]
    result_cols = ["use_od", "true_orig", "true_dest", "true_od_distance"]
    return resolve_true_od_legs(legs, masters, options).select(
        *LEG_KEY, *ROUTE, *metric_cols, *result_cols
    )


def _flight_timestamp(strict: bool) -> Column:
    flight_date = parse_flight_date()
    if strict:
        invalid_date_error = raise_error(concat(lit("invalid flight date: "), "fl_dt"))
        flight_date = coalesce(
            flight_date, when(col("fl_dt").isNotNull(), invalid_date_error)
        )
    return utc_midnight(flight_date)


def _report_columns(options: ReportOptions) -> dict[str, Column]:
    is_own = col("opt_aln_cd") == options.own_carrier
    return {
        "id": leg_id(),
        "PNRCreateDate": _flight_timestamp(options.strict_dates),
        "IssueAirlineCode": col("opt_aln_cd"),
        "PNR": col("pnrhash"),
        "SegSequenceNumber": col("seg_seq_nbr"),
        "true_od": col("true_od"),
        "online_od": when(is_own, col("true_od")),
        "online_od_itinerary": pair_label(*OD_COLUMNS),
        "online_od_distance": when(is_own, col("od_distance")),
        ITINERARY: itinerary_text("stops", options.origin_separator),
        "point_of_commencement": col("point_of_commencement"),
        "point_of_finish": col("point_of_finish"),
        "true_od_distance": col("true_od_distance"),
    }


def format_report(
    resolved_legs: DataFrame, options: ReportOptions = STANDARD_OPTIONS
) -> DataFrame:
    """Select the thirteen report columns from legs resolved with ``itinerary=True``."""
    return resolved_legs.select(
        *(column.alias(name) for name, column in _report_columns(options).items())
    )


def true_od_report(
    legs: DataFrame, masters: Masters, options: ReportOptions = STANDARD_OPTIONS
) -> DataFrame:
    """Build the report with one row per input row. The legs are shuffled once and sorted once."""
    return format_report(
        resolve_true_od_legs(legs, masters, options, itinerary=True), options
    )


def collapse_duplicate_rows(
    resolved_legs: Groups,
    options: ReportOptions = STANDARD_OPTIONS,
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate legs that produce the same report row, adding a ``copies`` count and any extra ``aggregates``.

    All rows of a journey share its itinerary, so oversized journeys are deduplicated before that string is added.
    Each task holds its aggregated rows in memory, so the journeys should come from :meth:`Groups.in_small_tasks`.
    """
    group_cols = [
        column.alias(name)
        for name, column in _report_columns(options).items()
        if name != ITINERARY
    ]
    agg_exprs = [
        expr.alias(name) for name, expr in {"copies": count("*"), **aggregates}.items()
    ]
    return resolved_legs.transform(
        lambda df: df.groupBy("pnrhash", "od_orig", "stops", *group_cols).agg(
            *agg_exprs
        )
    ).rows


def format_collapsed_report(
    collapsed_rows: DataFrame, options: ReportOptions = STANDARD_OPTIONS
) -> DataFrame:
    """Select the report columns from :func:`collapse_duplicate_rows` output, repeating the itinerary once per copy."""
    columns = _report_columns(options)
    repeated_itinerary = array_join(
        array_repeat(columns[ITINERARY], col("copies").cast("int")), " "
    )
    return collapsed_rows.withColumn(ITINERARY, repeated_itinerary).select(*columns)


def build_collapsed_report(
    legs: DataFrame, masters: Masters, options: ReportOptions = STANDARD_OPTIONS
) -> DataFrame:
    """Build the deduplicated report, in which ``journey_operating`` repeats the itinerary once per original row."""
    resolved_legs = resolve_true_od_groups(
        group_into_journeys(legs).in_small_tasks(legs.count()),
        masters,
        options,
        itinerary=True,
    )
    return format_collapsed_report(
        collapse_duplicate_rows(resolved_legs, options), options
    )


def _resolve_old_and_new_od(
    legs: DataFrame,
    masters: Masters,
    options: ReportOptions,
    new_distances: Distances,
    new_options: ReportOptions,
) -> DataFrame:
    """Resolve each leg under two configurations in one shuffle, adding ``old_`` and ``new_`` labels and distances."""
    distances = masters.distances(options.signed_coordinates)
    old = _with_true_od(
        _with_journey_metrics(group_into_journeys(legs), masters, distances),
        distances,
        options,
    ).with_columns(old_true_od=col("true_od"), old_distance=col("true_od_distance"))
    new = _with_true_od(
        with_running_km(with_leg_km(old, new_distances)).with_totals(
            journey_km=journey_km()
        ),
        new_distances,
        new_options,
    )
    return new.rows.withColumnsRenamed(
        {"true_od": "new_true_od", "true_od_distance": "new_distance"}
    )


def _label_changed() -> Column:
    return ~col("old_true_od").eqNullSafe(col("new_true_od"))


def _distance_changed() -> Column:
    return differs_by("old_distance", "new_distance", KM_TOLERANCE)


def find_restated_rows(
    legs: DataFrame,
    masters: Masters,
    revised_master: DataFrame,
    options: ReportOptions = STANDARD_OPTIONS,
) -> DataFrame:
    """Find legs whose true OD or distance changes when ``revised_master`` replaces the distance master."""
    revised_distances = replace(masters, distance_master=revised_master).distances(
        options.signed_coordinates
    )
    return (
        _resolve_old_and_new_od(legs, masters, options, revised_distances, options)
        .where(_label_changed() | _distance_changed())
        .select(
            *LEG_KEY,
            *ROUTE,
            "old_true_od",
            "new_true_od",
            "old_distance",
            "new_distance",
        )
    )


def reconcile_report_variants(legs: DataFrame, masters: Masters) -> DataFrame:
    """Count label and distance differences between the standard and literal reports per carrier."""
    comparison = _resolve_old_and_new_od(
        legs,
        masters,
        STANDARD_OPTIONS,
        masters.distances(LITERAL_OPTIONS.signed_coordinates),
        LITERAL_OPTIONS,
    )
    return comparison.groupBy(coalesce("opt_aln_cd", lit("?")).alias("carrier")).agg(
        count("*").alias("n_rows"),
        count_if(_label_changed()).alias("label_changes"),
        count_if(_distance_changed()).alias("distance_changes"),
        coalesce(F.sum("old_distance"), lit(0.0)).alias("report_km"),
        coalesce(F.sum("new_distance"), lit(0.0)).alias("literal_km"),
    )
