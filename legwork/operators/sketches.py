"""Approximate aggregations using fixed-size sketches, where an exact result would shuffle every booking."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    trunc,
    xxhash64,
)

from legwork.functions.dates import format_year_month
from legwork.functions.labels import stop_label
from legwork.operators.journeys import (
    group_into_journeys,
    build_itineraries,
    od_aggregates,
)
from legwork.operators.traffic import get_valid_departures
from legwork.scaling.groups import Groups

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (10, 50, 90, 99)

# Counters per reportable item. Keeps the count error below a quarter of the reporting threshold.
COUNTERS_PER_ITEM = 12

# Frequency sketches are merged in two stages so that no task receives a sketch from every partition.
MERGE_GROUPS = 256


def build_monthly_booking_sketches(legs: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of departing bookings per airport and month."""
    by_airport_month = get_valid_departures(legs).groupBy(
        "orig_ap_cd", trunc("flight_date", "month").alias("month")
    )
    sketches = by_airport_month.agg(
        hll_sketch_agg(xxhash64("pnrhash"), HLL_PRECISION).alias("sketch")
    )
    return sketches.select(
        "orig_ap_cd", format_year_month(col("month")).alias("flight_month"), "sketch"
    )


def estimate_bookings_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bookings per airport by month, year and ``all``, using only the monthly sketches."""
    period = explode(array("flight_month", substring("flight_month", 1, 4), lit("all")))
    by_airport_period = sketches.withColumn("flight_period", period).groupBy(
        "orig_ap_cd", "flight_period"
    )
    return by_airport_period.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("bookings")
    )


def estimate_true_od_quantiles(resolved_legs: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of the legs' true OD distance per operating carrier."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx("true_od_distance", fractions, QUANTILE_ACCURACY)
    by_carrier = resolved_legs.where("opt_aln_cd IS NOT NULL").groupBy(
        col("opt_aln_cd").alias("carrier")
    )
    return by_carrier.agg(
        count("true_od_distance").alias("n_rows"),
        *(
            quantiles[index].alias(f"p{percentile}_km")
            for index, percentile in enumerate(PERCENTILES)
        ),
    ).where("n_rows > 0")


def _prune_long_journeys(journeys: Groups, support: float) -> tuple[Groups, int]:
    """Drop oversized journeys too long to be frequent. Return the remaining journeys and the number dropped.

    An itinerary with ``k`` stops needs ``k`` rows per journey, so the total row count bounds its frequency.
    Pruning avoids building itinerary strings that cannot reach ``support``.
    """
    if journeys.oversized is None:
        return journeys, 0
    sizes = journeys.aggregate(
        n_rows=count("*"), n_stops=count(stop_label()), **od_aggregates()
    )
    n_rows, n_journeys = sizes.rows.agg(F.sum("n_rows"), count("od_orig")).first()
    is_too_long = col("n_stops") * support * n_journeys > n_rows
    candidates = (
        journeys.with_totals(n_stops=count(stop_label()))
        .oversized.where(~is_too_long)
        .drop("n_stops")
    )
    return (
        replace(journeys, oversized=candidates),
        sizes.oversized.where(is_too_long & col("od_orig").isNotNull()).count(),
    )


def find_frequent_itineraries(legs: DataFrame, support: float = 0.001) -> DataFrame:
    """Find every itinerary whose share of all journeys is at least ``support``, and none below half of that.

    The count error is at most a quarter of ``support`` times the number of journeys. Only sketches are
    shuffled, because there can be nearly as many distinct itineraries as journeys.
    """
    n_counters = int(COUNTERS_PER_ITEM / support)
    journeys, n_pruned = _prune_long_journeys(group_into_journeys(legs), support)
    partial_sketches = (
        build_itineraries(journeys)
        .where("journey_operating IS NOT NULL")
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(journey_operating, {n_counters})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    # Spark fails when combining zero sketches. With a dummy grouping key, empty input yields no groups instead.
    merged_sketch = partial_sketches.groupBy(col("total") > 0).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {n_counters})) AS (itinerary, journeys)",
        "total",
    )
    return estimates.where(
        col("journeys") >= 0.75 * support * (col("total") + n_pruned)
    ).drop("total")
