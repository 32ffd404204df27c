"""Route network analysis. Legs are reduced to distinct routes before running any graph algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from legwork.functions.numbers import is_positive_finite
from legwork.operators import kernels
from legwork.operators.graphs import shortest_paths, connected_components, pagerank
from legwork.operators.journeys import OD_COLUMNS
from legwork.operators.markets import compute_market_sizes
from legwork.operators.masters import Distances
from legwork.scaling.joins import collect_if_small, prepare_join_side
from legwork.scaling.limits import get_shuffle_partitions
from legwork.scaling.python_tasks import register_module_by_value
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import ROUTE

IS_LINK = "orig_ap_cd != destn_ap_cd"


def get_flown_routes(legs: DataFrame, distances: Distances) -> DataFrame:
    """Return the distinct routes with non-null airport codes, along with their distance in ``km``."""
    return distances.with_km(
        legs.select(*ROUTE).dropna().distinct(), ROUTE, "km"
    ).select(*ROUTE, "km")


def find_shortest_routings(legs: DataFrame, distances: Distances) -> DataFrame:
    """Find the shortest distance and the fewest legs for each market over the flown routes.

    Markets are partitioned by origin and searched against a broadcast copy of the routes. If there
    are too many routes to broadcast, the search falls back to iterative joins.
    """
    edges = get_flown_routes(legs.where(IS_LINK), distances).where(
        is_positive_finite("km")
    )
    markets = compute_market_sizes(legs)
    collected_edges = collect_if_small(edges)
    if collected_edges is None:
        markets = materialize(markets)
        paths = shortest_paths(materialize(edges), markets.select("od_orig"))
        return markets.join(
            paths.toDF(*OD_COLUMNS, "shortest_km", "fewest_legs"), OD_COLUMNS, "left"
        )
    register_module_by_value(kernels)
    broadcast_edges = legs.sparkSession.sparkContext.broadcast(collected_edges)
    # Partitions are small but compute-heavy, so set their number explicitly to keep AQE from coalescing them.
    num_partitions = min(
        get_shuffle_partitions(legs.sparkSession),
        1 + len(collected_edges["orig_ap_cd"].unique()),
    )
    by_origin = markets.repartition(num_partitions, "od_orig").sortWithinPartitions(
        "od_orig"
    )
    return by_origin.mapInArrow(
        lambda batches: kernels.route_markets(
            batches, kernels.RouteGraph(broadcast_edges.value)
        ),
        "od_orig string, od_dest string, journeys bigint, shortest_km double, fewest_legs int",
    )


def find_markets_without_nonstop(legs: DataFrame, distances: Distances) -> DataFrame:
    """Return markets with no nonstop leg, along with their shortest one-stop routing and its ``via`` airport.

    Candidate connections come from the endpoint with fewer routes, which avoids fanning out over
    all of a hub's routes when a market starts or ends at one.
    """
    routes = materialize(get_flown_routes(legs, distances))
    unserved_markets = materialize(
        compute_market_sizes(legs).join(
            prepare_join_side(routes.toDF(*OD_COLUMNS, "km")), OD_COLUMNS, "left_anti"
        )
    )
    adjacency = routes.where("km > 0").selectExpr(
        "stack(2, true, orig_ap_cd, destn_ap_cd, false, destn_ap_cd, orig_ap_cd) AS (leaving, airport, via)",
        "km",
    )
    degrees = prepare_join_side(
        adjacency.groupBy("airport").agg(count_if("leaving"), count_if(~col("leaving")))
    )
    adjacency = prepare_join_side(adjacency)
    oriented_markets = (
        unserved_markets.join(
            degrees.toDF("od_orig", "ways_out", "_unused_in"), "od_orig"
        )
        .join(degrees.toDF("od_dest", "_unused_out", "ways_in"), "od_dest")
        .withColumn("near_leaves", expr("ways_out <= ways_in"))
        .selectExpr(
            *OD_COLUMNS,
            "near_leaves",
            "NOT near_leaves AS far_leaves",
            "if(near_leaves, od_orig, od_dest) AS near",
            "if(near_leaves, od_dest, od_orig) AS far",
        )
    )
    # The join fans out each market into candidate connections, so repartition first to distribute the work.
    best_connections = (
        oriented_markets.repartition(
            get_shuffle_partitions(legs.sparkSession), *OD_COLUMNS
        )
        .join(
            adjacency.toDF("near_leaves", "near", "via", "near_km"),
            ["near_leaves", "near"],
        )
        .join(
            adjacency.toDF("far_leaves", "far", "via", "far_km"),
            ["far_leaves", "far", "via"],
        )
        .groupBy(*OD_COLUMNS)
        .agg(expr("min(struct(near_km + far_km AS via_km, via)) AS best"))
    )
    with_distances = distances.with_km(
        unserved_markets.join(best_connections, OD_COLUMNS, "left"), OD_COLUMNS, "od_km"
    )
    return with_distances.select(
        *OD_COLUMNS, "journeys", "od_km", "best.via", "best.via_km"
    )


def find_carrier_components(legs: DataFrame) -> DataFrame:
    """Label each carrier's airports with their connected component in that carrier's route network."""
    carrier_routes = (
        legs.where(IS_LINK)
        .where("opt_aln_cd IS NOT NULL")
        .select("opt_aln_cd", *ROUTE)
        .distinct()
    )
    edges = carrier_routes.selectExpr(
        *(
            f"struct(opt_aln_cd, {code_col} AS airport) AS {code_col}"
            for code_col in ROUTE
        )
    )
    members = connected_components(edges).selectExpr(
        "node.*", "component.airport AS component"
    )
    component_sizes = members.groupBy("opt_aln_cd", "component").agg(
        count("*").alias("component_size")
    )
    with_sizes = members.join(
        prepare_join_side(component_sizes), ["opt_aln_cd", "component"]
    )
    return with_sizes.select("opt_aln_cd", "airport", "component", "component_size")


def compute_airport_pagerank(legs: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's PageRank ``score``, weighting routes by their number of distinct bookings."""
    edges = legs.where(IS_LINK).groupBy(*ROUTE).agg(count_distinct("pnrhash"))
    return pagerank(edges, damping).withColumnRenamed("node", "airport")
