"""Data quality checks on the master tables, weighted by the traffic that depends on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from legwork.functions.geo import great_circle_km
from legwork.functions.labels import normalize_code
from legwork.operators.journeys import (
    group_into_journeys,
    aggregate_journeys,
    with_endpoints,
)
from legwork.operators.masters import (
    Airports,
    Distances,
    ExceptionList,
    PublishedDistances,
)
from legwork.scaling.groups import Groups
from legwork.scaling.joins import prepare_join_side, with_keys
from legwork.sources.schemas import MASTER_PAIR, ROUTE

# Lower and upper bounds on a plausible ratio of published to great-circle distance.
PLAUSIBLE_RATIOS = (0.9, 1.5)

# Candidate (lat, lon) expressions for a position, keyed by the coordinate whose sign is flipped.
COORDINATE_SIGN_FLIPS = {
    "latitude": ("-own_lat", "own_lon"),
    "longitude": ("own_lat", "-own_lon"),
    "both": ("-own_lat", "-own_lon"),
}

# A leg backtracks if it increases the distance to the final destination by more than this.
BACKTRACK_THRESHOLD_KM = 1.0


def find_missing_pairs(legs: DataFrame, distances: Distances) -> DataFrame:
    """Return the booked routes and ODs that have no published distance, with their great-circle distance."""
    leg_pairs = legs.selectExpr(*ROUTE, "1 AS is_leg", "0 AS is_od")
    od_pairs = aggregate_journeys(legs).selectExpr("od_orig", "od_dest", "0", "1")
    booked_pairs = (
        leg_pairs.union(od_pairs)
        .toDF(*MASTER_PAIR, "is_leg", "is_od")
        .dropna()
        .groupBy(*MASTER_PAIR)
        .agg(F.sum("is_leg").alias("leg_rows"), F.sum("is_od").alias("od_journeys"))
    )
    missing_pairs = distances.published.with_km(booked_pairs, MASTER_PAIR, "km").where(
        "km IS NULL"
    )
    enriched = distances.airports.with_km(missing_pairs, MASTER_PAIR, "great_circle_km")
    return enriched.select(*MASTER_PAIR, "leg_rows", "od_journeys", "great_circle_km")


def audit_distances(
    legs: DataFrame, distance_master: DataFrame, airports: Airports
) -> DataFrame:
    """Return each pair in the distance master with its traffic and the first check it fails, if any."""
    pairs = (
        distance_master.dropna(subset=MASTER_PAIR)
        .groupBy(*MASTER_PAIR)
        .agg(
            count("*").alias("master_rows"),
            F.min("distance_in_km").alias("min_km"),
            F.max("distance_in_km").alias("max_km"),
        )
    )
    traffic = legs.groupBy(*ROUTE).count().toDF(*MASTER_PAIR, "leg_rows")
    pairs = pairs.join(traffic, MASTER_PAIR, "left").fillna({"leg_rows": 0})
    pairs = PublishedDistances(distance_master).with_km(
        pairs, MASTER_PAIR[::-1], "reverse_km"
    )
    km = col("min_km")
    reverse_km = col("reverse_km")
    direct_km = col("great_circle_km")
    min_ratio, max_ratio = PLAUSIBLE_RATIOS
    finding = (
        when(km.isNull(), "no_distance")
        .when(km < col("max_km"), "conflict")
        .when((km <= 0) & (col(MASTER_PAIR[0]) != col(MASTER_PAIR[1])), "not_positive")
        .when(~km.between(min_ratio * direct_km, max_ratio * direct_km), "implausible")
        .when(reverse_km.isNull(), "no_reverse")
        .when(reverse_km != km, "asymmetric")
        .otherwise("ok")
    )
    metric_columns = [
        "master_rows",
        "leg_rows",
        "min_km",
        "max_km",
        "reverse_km",
        "great_circle_km",
    ]
    enriched = airports.with_km(pairs, MASTER_PAIR, "great_circle_km")
    return enriched.select(*MASTER_PAIR, *metric_columns, finding.alias("finding"))


def _score_sign_flips(distances: Distances) -> DataFrame:
    """For each code with coordinates, count the published distances that fit its position and its best sign flip."""
    pairs = distances.published.pairs.toDF("a", "b", "km").where("km > 0 AND a != b")
    endpoints = pairs.selectExpr("stack(2, a, b, b, a) AS (ap_cd_val, partner)", "km")
    for code_column, prefix in [("ap_cd_val", "own"), ("partner", "far")]:
        endpoints = distances.airports.with_position(endpoints, code_column, prefix)
    min_ratio, max_ratio = PLAUSIBLE_RATIOS

    def count_plausible(lat: str, lon: str) -> Column:
        direct_km = great_circle_km(lat, lon, "far_lat", "far_lon")
        return count_if(col("km").between(min_ratio * direct_km, max_ratio * direct_km))

    flip_scores = [
        struct(count_plausible(*point).alias("pairs"), lit(axis).alias("axis"))
        for axis, point in COORDINATE_SIGN_FLIPS.items()
    ]
    return (
        endpoints.dropna()
        .groupBy("ap_cd_val")
        .agg(
            count("*").alias("checked_pairs"),
            count_plausible("own_lat", "own_lon").alias("fitting_pairs"),
            greatest(*flip_scores).alias("mirror"),
        )
    )


def audit_locations(legs: DataFrame, distances: Distances) -> DataFrame:
    """Return each code in the location master with the first check its position fails, if any.

    A coordinate can parse and still be wrong, for instance when its hemisphere letter is missing, so positions are
    cross-checked against published distances. A position that fits fewer than half of them is ``misplaced``, or
    ``wrong_hemisphere`` if it fits most of them after negating ``sign_to_flip``. ``fallback_uses`` counts the
    endpoints of legs without a published distance, whose reported distance depends on the position.
    """
    airports = distances.airports
    fallback_routes = distances.published.with_km(
        legs.groupBy(*ROUTE).count(), ROUTE, "km"
    ).where("km IS NULL")
    endpoints = fallback_routes.select(
        explode(array(*ROUTE)).alias("ap_cd_val"), "count"
    )
    fallback_counts = endpoints.groupBy("ap_cd_val").agg(
        F.sum("count").alias("fallback_uses")
    )
    codes = airports.location_master.select("ap_cd_val").dropna().distinct()
    count_columns = ["fallback_uses", "checked_pairs", "fitting_pairs"]
    finding = (
        when(col("own_lat").isNull(), "no_position")
        .when(expr("abs(own_lat) > 90 OR abs(own_lon) > 180"), "out_of_range")
        .when(expr("checked_pairs = 0"), "unchecked")
        .when(expr("2 * fitting_pairs >= checked_pairs"), "ok")
        .when(expr("2 * mirror.pairs > checked_pairs"), "wrong_hemisphere")
        .otherwise("misplaced")
    )
    return (
        airports.with_position(codes, "ap_cd_val", "own")
        .join(fallback_counts, "ap_cd_val", "left")
        .join(_score_sign_flips(distances), "ap_cd_val", "left")
        .fillna(0, count_columns)
        .withColumn("finding", finding)
        .withColumn(
            "sign_to_flip", expr("if(finding = 'wrong_hemisphere', mirror.axis, NULL)")
        )
        .select("ap_cd_val", *count_columns, "finding", "sign_to_flip")
    )


def audit_code_coverage(legs: DataFrame, airports: Airports) -> DataFrame:
    """Return each booked airport code with its traffic, location lookup status and any suggested correction."""
    code_usage = (
        legs.select("pnrhash", explode(array(*ROUTE)).alias("code"))
        .where("code IS NOT NULL")
        .groupBy("code")
        .agg(count("*").alias("uses"), count_distinct("pnrhash").alias("journeys"))
    )
    master_counts = prepare_join_side(
        airports.location_master.groupBy("ap_cd_val").count()
    )
    return (
        airports.with_position(code_usage, "code", "code")
        .join(master_counts.toDF("code", "master_rows"), "code", "left")
        .withColumn("tidied", normalize_code("code"))
        .join(master_counts.toDF("tidied", "tidied_rows"), "tidied", "left")
        .selectExpr(
            "code",
            "uses",
            "journeys",
            "CASE WHEN code_lat IS NOT NULL THEN 'located'"
            " WHEN master_rows > 0 THEN 'no_position' ELSE 'absent' END AS status",
            "coalesce(master_rows, 0) AS master_rows",
            "if(master_rows IS NULL AND tidied_rows > 0, tidied, NULL) AS suggestion",
        )
    )


def audit_exception_usage(legs: DataFrame, exceptions: ExceptionList) -> DataFrame:
    """Count the leg rows and journeys that match each exception pair, and the journeys that match only that pair."""
    matched_legs = with_keys(
        legs.select("pnrhash", *ROUTE), exceptions.routes.select(*ROUTE)
    )
    by_journey = (
        Groups.of(matched_legs, ["pnrhash"])
        .aggregate(*ROUTE, leg_rows=count("*"))
        .with_totals(listed_routes=count("*"))
    )
    usage = by_journey.rows.groupBy(*ROUTE).agg(
        F.sum("leg_rows").alias("leg_rows"),
        count("*").alias("journeys"),
        count_if(col("listed_routes") == 1).alias("sole_journeys"),
    )
    routes_with_usage = exceptions.routes.join(usage, ROUTE, "left").fillna(0)
    return routes_with_usage.toDF(
        "orig", "dest", "master_rows", "leg_rows", "journeys", "sole_journeys"
    )


def find_backtracking_routes(
    legs: DataFrame, airports: Airports, exceptions: ExceptionList
) -> DataFrame:
    """Return the routes on which one-way travellers move away from their final destination."""
    one_way_legs = with_endpoints(group_into_journeys(legs)).rows.where(
        "od_orig != od_dest"
    )
    for code_column, prefix in [
        ("orig_ap_cd", "from"),
        ("destn_ap_cd", "to"),
        ("od_dest", "goal"),
    ]:
        one_way_legs = airports.with_position(one_way_legs, code_column, prefix)
    km_before, km_after = (
        great_circle_km(f"{end}_lat", f"{end}_lon", "goal_lat", "goal_lon")
        for end in ("from", "to")
    )
    backtrack_km = when(col("change_km") > BACKTRACK_THRESHOLD_KM, col("change_km"))
    routes = (
        one_way_legs.withColumn("change_km", km_after - km_before)
        .groupBy(*ROUTE)
        .agg(
            count("change_km").alias("judged_rows"),
            count(backtrack_km).alias("backtrack_rows"),
            avg(backtrack_km).alias("mean_setback_km"),
        )
    )
    return exceptions.with_flag(routes.where("backtrack_rows > 0"), "listed")
