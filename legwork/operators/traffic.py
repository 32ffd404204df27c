"""Traffic metrics by airport and by carrier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    unix_date,
)

from legwork.functions.dates import parse_flight_date
from legwork.operators.trips import find_transfers
from legwork.scaling.joins import prepare_join_side
from legwork.scaling.limits import get_shuffle_partitions
from legwork.scaling.scratch import materialize

# Chunk size for expanding a carrier set into pairs. Each carrier in a chunk is paired with all later ones in the set.
CARRIERS_PER_CHUNK = 64


def get_valid_departures(legs: DataFrame) -> DataFrame:
    """Return the booking, origin and ``flight_date`` of legs with an origin and a valid date."""
    departures = legs.select(
        "pnrhash", "orig_ap_cd", parse_flight_date().alias("flight_date")
    )
    return departures.where("orig_ap_cd IS NOT NULL AND flight_date IS NOT NULL")


def count_daily_departures(legs: DataFrame) -> DataFrame:
    """Count distinct departing ``bookings`` per airport and day."""
    by_airport_day = get_valid_departures(legs).groupBy("orig_ap_cd", "flight_date")
    return by_airport_day.agg(count_distinct("pnrhash").alias("bookings"))


def compute_rolling_departures(legs: DataFrame) -> DataFrame:
    """Return departing bookings with rolling sums over calendar days, one row per airport and day."""
    airport_window = Window.partitionBy("orig_ap_cd").orderBy("day_no")

    def rolling_sum(start: int, end: int) -> Column:
        return coalesce(
            F.sum("bookings").over(airport_window.rangeBetween(start, end)), lit(0)
        )

    rolling_cols = {
        "bookings_7d": rolling_sum(-6, 0),
        "bookings_28d": rolling_sum(-27, 0),
        "bookings_week_before": rolling_sum(-7, -7),
    }
    daily_counts = count_daily_departures(legs).withColumn(
        "day_no", unix_date("flight_date")
    )
    return daily_counts.withColumns(rolling_cols).drop("day_no")


def compute_hub_flows(deliveries: DataFrame) -> DataFrame:
    """Count transfers by hub, origin and destination, with each flow's share of the hub's total."""
    flows = materialize(
        find_transfers(deliveries)
        .dropna(subset=["from_airport", "to_airport"])
        .groupBy("hub", "from_airport", "to_airport")
        .agg(
            count("*").alias("connections"),
            count_if(col("wait_days") > 0).alias("overnight"),
            count_if(col("inbound_carrier") == col("outbound_carrier")).alias(
                "same_carrier"
            ),
        )
    )
    # Join the totals back to avoid a skewed window partition: the largest hub can hold most of the flows.
    hub_totals = flows.groupBy("hub").agg(F.sum("connections").alias("hub_connections"))
    flows_with_totals = flows.join(prepare_join_side(hub_totals), "hub")
    return flows_with_totals.selectExpr(
        *flows.columns, "connections / hub_connections AS hub_share"
    )


def compute_carrier_pair_lift(legs: DataFrame) -> DataFrame:
    """Compute the shared booking count and co-occurrence lift for each pair of carriers.

    Bookings are pre-aggregated by carrier set, whose size is bounded by the number of carrier codes. Each
    distinct set is then expanded into pairs once, however many bookings have it. A placeholder booking may
    contain every carrier code, so sets are split into chunks that are expanded by different tasks.
    """
    carriers = sort_array(collect_set("opt_aln_cd")).alias("carriers")
    bookings = legs.where("opt_aln_cd IS NOT NULL").groupBy("pnrhash").agg(carriers)
    carrier_sets = materialize(
        bookings.groupBy("carriers").agg(count("*").alias("bookings"))
    )
    exploded_carriers = carrier_sets.select(
        "bookings", explode("carriers").alias("carrier")
    )
    carrier_totals = prepare_join_side(
        exploded_carriers.groupBy("carrier").agg(F.sum("bookings"))
    )
    pair_counts = (
        carrier_sets.selectExpr(
            "*", f"explode(sequence(1, size(carriers), {CARRIERS_PER_CHUNK})) AS run"
        )
        .selectExpr("bookings", "slice(carriers, run, size(carriers)) AS carriers")
        .repartition(get_shuffle_partitions(legs.sparkSession), "carriers")
        .selectExpr(
            "*",
            f"posexplode(slice(carriers, 1, {CARRIERS_PER_CHUNK})) AS (place, carrier_a)",
        )
        .withColumn(
            "carrier_b", explode(expr("slice(carriers, place + 2, size(carriers))"))
        )
        .groupBy("carrier_a", "carrier_b")
        .agg(F.sum("bookings").alias("shared_bookings"))
    )
    total_bookings = carrier_sets.agg(F.sum("bookings")).scalar()
    return (
        pair_counts.join(carrier_totals.toDF("carrier_a", "bookings_a"), "carrier_a")
        .join(carrier_totals.toDF("carrier_b", "bookings_b"), "carrier_b")
        .withColumn(
            "lift", expr("shared_bookings / bookings_a / bookings_b") * total_bookings
        )
        .select(
            "carrier_a",
            "carrier_b",
            "shared_bookings",
            "bookings_a",
            "bookings_b",
            "lift",
        )
    )
