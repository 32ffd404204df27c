"""Expose the report's inputs, intermediate stages and functions to analysts through Spark SQL."""

from pyspark.sql import DataFrame

from legwork.functions.geo import register_sql_functions
from legwork.operators.journeys import OD_COLUMNS
from legwork.operators.masters import Masters, airport_positions, get_min_distances
from legwork.operators.true_od import (
    STANDARD_OPTIONS,
    ReportOptions,
    format_report,
    resolve_true_od_legs,
)
from legwork.sources.schemas import LEGS

# Report stages in order, each mapped to the columns it adds to the previous stage.
STAGES = {
    "legs_with_od": [*OD_COLUMNS, "point_of_commencement", "point_of_finish"],
    "legs_with_breaks": ["is_break", "is_break_sum"],
    "legs_with_distances": [
        "segment_distance",
        "segment_source",
        "od_distance",
        "od_source",
    ],
    "legs_with_flown_km": ["running_km", "journey_km"],
    "legs_with_decision": [
        "use_od",
        "true_orig",
        "true_dest",
        "true_od",
        "true_od_distance",
    ],
}


def build_report_stages(
    legs_df: DataFrame, masters: Masters, options: ReportOptions = STANDARD_OPTIONS
) -> dict[str, DataFrame]:
    """Return every report stage keyed by name, from the aggregated master tables to the final report.

    The leg-level stages are projections of a single query plan, and Spark prunes the joins and windows
    that a stage does not use.
    """
    stages = {
        "airport_positions": airport_positions(
            masters.location_master, options.signed_coordinates
        ),
        "pair_distances": get_min_distances(masters.distance_master),
    }
    resolved_df = resolve_true_od_legs(legs_df, masters, options, itinerary=True)
    columns = list(legs_df.columns)
    for stage, added_columns in STAGES.items():
        columns += added_columns
        stages[stage] = resolved_df.selectExpr(*columns)
    return {**stages, "true_od_report": format_report(resolved_df, options)}


def register_views(
    legs_df: DataFrame, masters: Masters, options: ReportOptions = STANDARD_OPTIONS
) -> list[str]:
    """Register the SQL functions and a temp view for each input and stage, and return the view names."""
    register_sql_functions(legs_df.sparkSession)
    views = {
        LEGS.name: legs_df,
        **masters.tables(),
        **build_report_stages(legs_df, masters, options),
    }
    for name, view_df in views.items():
        view_df.createOrReplaceTempView(name)
    return list(views)
