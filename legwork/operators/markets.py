"""Traffic by market. A market is a journey's OD pair where the origin and destination are non-null and differ."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    month,
    struct,
    trunc,
    when,
    year,
)

from legwork.functions.dates import parse_flight_date, format_year_month
from legwork.operators.journeys import (
    OD_COLUMNS,
    group_into_journeys,
    aggregate_journeys,
    od_totals,
    with_endpoints,
)
from legwork.operators.masters import Distances
from legwork.operators.trips import get_current_legs
from legwork.operators.true_od import OWN_CARRIER
from legwork.scaling.joins import prepare_join_side
from legwork.scaling.ranking import top_n_per_key
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import ROUTE

IS_MARKET = "od_orig != od_dest"

# Number of proportional fitting iterations between lineage truncations.
ITERATIONS_PER_PLAN = 5


def compute_market_sizes(legs: DataFrame) -> DataFrame:
    """Return one row per market with its number of ``journeys``."""
    return (
        aggregate_journeys(legs)
        .where(IS_MARKET)
        .groupBy(*OD_COLUMNS)
        .agg(count("*").alias("journeys"))
    )


def get_top_destinations(legs: DataFrame, n: int = 5) -> DataFrame:
    """Return each origin's ``n`` largest markets, with their share of all journeys from that origin."""
    # After aggregation, each origin has one row per destination, so window partitions stay small at any volume.
    share = col("journeys") / F.sum("journeys").over(Window.partitionBy("od_orig"))
    markets = compute_market_sizes(legs).withColumn("origin_share", share)
    top_markets = top_n_per_key(
        markets, ["od_orig"], [desc("journeys"), "od_dest"], n, "dest_rank"
    )
    return top_markets.select(
        "od_orig", "dest_rank", "od_dest", "journeys", "origin_share"
    )


def compute_own_carrier_shares(
    legs: DataFrame, own_carrier: str = OWN_CARRIER
) -> DataFrame:
    """Count the journeys in each market that ``own_carrier`` operates fully, partially or not at all."""
    is_own_carrier = col("opt_aln_cd").eqNullSafe(own_carrier)
    journeys = aggregate_journeys(
        legs, all_own=bool_and(is_own_carrier), any_own=bool_or(is_own_carrier)
    ).where(IS_MARKET)
    return journeys.groupBy(*OD_COLUMNS).agg(
        count("*").alias("journeys"),
        count_if("all_own").alias("online_journeys"),
        count_if(expr("any_own AND NOT all_own")).alias("shared_journeys"),
        count_if(expr("NOT any_own")).alias("offline_journeys"),
        (count_if("any_own") / count("*")).alias("own_share"),
    )


def get_top_routings(deliveries: DataFrame, n: int = 3) -> DataFrame:
    """Return each market's ``n`` most frequent airport sequences, with their market share."""
    stop = coalesce("destn_ap_cd", lit("?"))
    journeys = (
        get_current_legs(deliveries)
        .aggregate_with_list("stops", stop, **od_totals())
        .where(IS_MARKET)
    )
    routing = concat_ws("-", "od_orig", "stops").alias("routing")
    # The number of routings per market is unbounded, so compute totals with an aggregate instead of a window.
    routings = materialize(
        journeys.groupBy(*OD_COLUMNS, routing).agg(count("*").alias("journeys"))
    )
    totals = routings.groupBy(*OD_COLUMNS).agg(
        F.sum("journeys").alias("market_journeys")
    )
    top_routings = top_n_per_key(
        routings, OD_COLUMNS, [desc("journeys"), "routing"], n, "routing_rank"
    )
    return top_routings.join(totals, OD_COLUMNS).selectExpr(
        *OD_COLUMNS,
        "routing_rank",
        "routing",
        "journeys",
        "journeys / market_journeys AS market_share",
    )


def compute_route_composition(legs: DataFrame) -> DataFrame:
    """Break down each route's journeys into local and connecting traffic, and find its largest feeder market."""
    journey_routes = (
        with_endpoints(group_into_journeys(legs))
        .where(IS_MARKET)
        .aggregate(*ROUTE, *OD_COLUMNS, n_rows=count("*"))
    )
    flows = (
        journey_routes.rows.dropna(subset=ROUTE)
        .groupBy(*ROUTE, *OD_COLUMNS)
        .agg(count("*").alias("n"))
    )
    journey_count = col("n")
    is_local = expr("od_orig = orig_ap_cd AND od_dest = destn_ap_cd")
    top_feeder = F.min(when(~is_local, struct(-journey_count, *OD_COLUMNS)))
    return flows.groupBy(*ROUTE).agg(
        F.sum(journey_count).alias("journeys"),
        F.sum(when(is_local, journey_count).otherwise(0)).alias("local_journeys"),
        count("*").alias("n_markets"),
        top_feeder["od_orig"].alias("feed_orig"),
        top_feeder["od_dest"].alias("feed_dest"),
        F.max(when(is_local, 0).otherwise(journey_count)).alias("feed_journeys"),
    )


def aggregate_area_flows(
    legs: DataFrame, location_areas: DataFrame, distances: Distances
) -> DataFrame:
    """Aggregate the count and OD distance of all journeys by country pair, by region pair and overall."""
    areas = prepare_join_side(
        location_areas.groupBy("ap_cd_val").agg(F.min("country_cd"), F.min("region_cd"))
    )
    od_flows = distances.with_km(
        aggregate_journeys(legs).groupBy(*OD_COLUMNS).agg(count("*").alias("n")),
        OD_COLUMNS,
        "km",
    )
    flows_by_level = (
        od_flows.join(
            areas.toDF("od_orig", "orig_country", "orig_region"), "od_orig", "left"
        )
        .join(areas.toDF("od_dest", "dest_country", "dest_region"), "od_dest", "left")
        .selectExpr(
            "stack(3, 'country', orig_country, dest_country, 'region', orig_region, dest_region,"
            " 'all', 'all', 'all') AS (area_level, orig_area, dest_area)",
            "n",
            "km",
        )
        .fillna("unknown")
    )
    return flows_by_level.groupBy("area_level", "orig_area", "dest_area").agg(
        F.sum("n").alias("journeys"),
        expr("sum(if(km IS NULL, 0, n))").alias("measured_journeys"),
        expr("sum(n * km)").alias("od_km"),
    )


def aggregate_monthly_true_od_traffic(
    true_od_legs: DataFrame, own_carrier: str = OWN_CARRIER
) -> DataFrame:
    """Aggregate legs by their assigned true OD and flight month, adding bookings for the same month a year earlier."""
    monthly_traffic = (
        true_od_legs.groupBy(
            "true_od", trunc(parse_flight_date(), "month").alias("month")
        )
        .agg(
            count("*").alias("leg_rows"),
            count_if(col("opt_aln_cd") == own_carrier).alias("online_rows"),
            count_distinct("pnrhash").alias("bookings"),
            avg("true_od_distance").alias("mean_km"),
        )
        .dropna(subset=["true_od", "month"])
    )
    month_index = year("month") * 12 + month("month")
    prior_year_window = (
        Window.partitionBy("true_od").orderBy(month_index).rangeBetween(-12, -12)
    )
    return monthly_traffic.select(
        "true_od",
        format_year_month(col("month")).alias("flight_month"),
        *("leg_rows", "online_rows", "bookings", "mean_km"),
        coalesce(F.sum("bookings").over(prior_year_window), lit(0)).alias(
            "bookings_year_before"
        ),
    )


def balance_od_matrix(
    legs: DataFrame, base_year: int, target_year: int, iterations: int = 20
) -> DataFrame:
    """Scale base-year markets to match target-year airport totals using iterative proportional fitting (IPF).

    A journey belongs to the year of its earliest valid flight date. Fitting runs on market counts, with
    one row per OD pair, so its cost does not grow with the number of bookings.
    """
    journeys = aggregate_journeys(legs, year=year(F.min(parse_flight_date()))).where(
        IS_MARKET
    )
    matrix = journeys.groupBy(*OD_COLUMNS).agg(
        count_if(col("year") == base_year).alias("base_journeys"),
        count_if(col("year") == target_year).alias("actual_journeys"),
    )
    targets = {
        f"{od_col}_target": F.sum("actual_journeys").over(Window.partitionBy(od_col))
        for od_col in OD_COLUMNS
    }
    matrix = matrix.withColumns(targets).where("base_journeys > 0")
    matrix = matrix.withColumn(
        "projected_journeys", col("base_journeys").cast("double")
    )
    scaling_exprs = [
        expr(
            "projected_journeys"
            f" * coalesce(try_divide({od_col}_target, sum(projected_journeys) OVER (PARTITION BY {od_col})), 0)"
        )
        for od_col in OD_COLUMNS
    ]
    for iteration in range(iterations):
        if iteration % ITERATIONS_PER_PLAN == 0:
            matrix = materialize(matrix)
        for scaling_expr in scaling_exprs:
            matrix = matrix.withColumn("projected_journeys", scaling_expr)
    return matrix.select(
        *OD_COLUMNS, "base_journeys", "actual_journeys", "projected_journeys"
    )
