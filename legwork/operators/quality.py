"""Data quality checks and profiling for booking legs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    struct,
    xxhash64,
)

from legwork.functions.dates import parse_flight_date
from legwork.functions.labels import leg_id, stop_label
from legwork.scaling.joins import prepare_join_side
from legwork.scaling.scratch import materialize
from legwork.scaling.sieves import split_by_keys
from legwork.sources.schemas import LEG_KEY, LEG_VALUES, ROUTE

QUALITY_CHECKS = [
    "missing_codes",
    "bad_dates",
    "unknown_airports",
    "conflicting_numbers",
]


def check_journey_quality(legs: DataFrame, location_master: DataFrame) -> DataFrame:
    """Count failures of each quality check per booking, and set ``quarantined`` if there are any.

    The first three checks count rows. ``conflicting_numbers`` counts sequence numbers that were
    delivered with different values; exact duplicates are not conflicts.
    """
    conflicts = _find_conflicting_leg_keys(legs).select(
        "pnrhash", lit(True).alias("conflicting_numbers")
    )
    known_airports = prepare_join_side(
        location_master.select("ap_cd_val", lit(True)).distinct()
    )
    for code_col in ROUTE:
        legs = legs.join(
            known_airports.toDF(code_col, f"{code_col}_listed"), code_col, "left"
        )

    has_missing_code = " OR ".join(
        f"coalesce({code_col}, '') = ''" for code_col in [*ROUTE, "opt_aln_cd"]
    )
    has_unknown_airport = " OR ".join(
        f"({code_col} != '' AND {code_col}_listed IS NULL)" for code_col in ROUTE
    )
    flagged = legs.select(
        "pnrhash",
        lit(True).alias("n_rows"),
        expr(has_missing_code).alias("missing_codes"),
        parse_flight_date().isNull().alias("bad_dates"),
        expr(has_unknown_airport).alias("unknown_airports"),
    )
    counts = (count_if(flag).alias(flag) for flag in ["n_rows", *QUALITY_CHECKS])
    by_journey = (
        flagged.unionByName(conflicts, allowMissingColumns=True)
        .groupBy("pnrhash")
        .agg(*counts)
    )
    return by_journey.withColumn("quarantined", greatest(*QUALITY_CHECKS) > 0)


def _find_conflicting_leg_keys(legs: DataFrame) -> DataFrame:
    """Return the leg keys that were delivered with conflicting values.

    Duplicate keys are rare, so they are detected by hash first and only their full rows are shuffled and compared.
    """
    hashed = legs.select(*LEG_KEY, *LEG_VALUES, xxhash64(*LEG_KEY).alias("key_hash"))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().where("count > 1").select("key_hash")
    )
    leg_values = struct(*LEG_VALUES)
    by_key = split_by_keys(hashed, duplicate_hashes).matched.groupBy(*LEG_KEY)
    return (
        by_key.agg((F.min(leg_values) != F.max(leg_values)).alias("differs"))
        .where("differs")
        .select(*LEG_KEY)
    )


def find_id_collisions(legs: DataFrame) -> DataFrame:
    """Find report IDs shared by multiple rows. ``n_routes`` above 1 means that different legs share the ID."""
    by_route = (
        legs.groupBy(leg_id().alias("id"), *ROUTE).count().where("id IS NOT NULL")
    )
    by_id = by_route.groupBy("id").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_routes")
    )
    return by_id.where("n_rows > 1")


def profile_journey_sizes(legs: DataFrame) -> DataFrame:
    """Bucket journeys by row count in powers of two, with the amount of text each bucket adds to the report.

    The report repeats a journey's stops on each of its rows, so ``stop_characters`` grows quadratically with
    journey size, and one placeholder booking reference can produce more text than all real ones. This detects
    such skew in advance, using partial aggregation and without building any itinerary strings.
    """
    journeys = legs.groupBy("pnrhash").agg(
        count("*").alias("n"),
        coalesce(F.sum(length(stop_label()) + 1) - 1, lit(0)).alias("characters"),
    )
    return journeys.groupBy(
        expr("shiftleft(1L, length(bin(n)) - 1)").alias("rows_from")
    ).agg(
        count("*").alias("journeys"),
        F.sum("n").alias("n_rows"),
        expr("sum(double(n) * characters)").alias("stop_characters"),
        expr("min_by(pnrhash, struct(-n, pnrhash))").alias("largest_booking"),
        F.max("n").alias("largest_rows"),
    )


def _unpivot_text_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot string columns to one row per value, plus a zero-weight row per column so empty tables are profiled."""
    string_cols = [column for column, sql_type in df.dtypes if sql_type == "string"]
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("weight")
    )
    weighted = df.select(*string_cols, lit(1).alias("weight")).unionByName(
        placeholder, allowMissingColumns=True
    )
    return weighted.unpivot("weight", string_cols, "column_name", "value").withColumn(
        "table_name", lit(table_name)
    )


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, blank and distinct counts and the most frequent value of each string column in one scan."""
    unpivoted = reduce(
        DataFrame.unionByName,
        (_unpivot_text_columns(table_name, df) for table_name, df in tables.items()),
    )
    value_counts = unpivoted.groupBy("table_name", "column_name", "value").agg(
        F.sum("weight").alias("n")
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"),
        expr("sum(if(value IS NULL, n, 0))").alias("n_null"),
        expr("sum(if(trim(value) = '', n, 0))").alias("n_blank"),
        count("value").alias("n_distinct"),
        expr("min_by(value, struct(-n, value)) FILTER (WHERE value IS NOT NULL)").alias(
            "top_value"
        ),
        expr("max(if(value IS NULL, 0, n))").alias("top_rows"),
    )
