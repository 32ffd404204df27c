"""Pairwise airport distances and metropolitan area clustering."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
)

from legwork.functions.geo import EARTH_RADIUS_KM, great_circle_km
from legwork.operators.graphs import connected_components
from legwork.operators.markets import compute_market_sizes
from legwork.operators.masters import Airports
from legwork.scaling.joins import prepare_join_side
from legwork.scaling.scratch import materialize

# Target number of airports along each side of a distance matrix tile.
AIRPORTS_PER_TILE = 256

METRO_RADIUS_KM = 80.0

# Grid cells per radius. Must exceed sqrt(3) so that any two points in the same cell are neighbours,
# and stay below 2 so that neighbours are at most two cells apart.
CELLS_PER_RADIUS = 1.9


def build_distance_matrix(airports: Airports) -> DataFrame:
    """Compute the great-circle distance for every unordered pair of airports with coordinates.

    The output size is inherently quadratic. It is computed with a tiled equi-join, so that no task
    holds more than two tiles' airports and the load is balanced across tasks.
    """
    positions = materialize(airports.positions)
    n_tiles = max(1, math.ceil(positions.count() / AIRPORTS_PER_TILE))
    tiled = positions.withColumns(
        {
            "own": pmod(F.hash("code"), lit(n_tiles)),
            "other": explode(sequence(lit(0), lit(n_tiles - 1))),
        }
    )
    join_keys = ["tile_a", "tile_b"]
    n_partitions = max(n_tiles, positions.sparkSession.sparkContext.defaultParallelism)
    left = tiled.toDF("airport_a", "lat_a", "lon_a", *join_keys).repartition(
        n_partitions, *join_keys
    )
    right = tiled.toDF("airport_b", "lat_b", "lon_b", *reversed(join_keys)).repartition(
        n_partitions, *join_keys
    )
    pairs = left.join(right.hint("merge"), join_keys).where("airport_a < airport_b")
    km = great_circle_km("lat_a", "lon_a", "lat_b", "lon_b")
    return pairs.select("airport_a", "airport_b", km.alias("great_circle_km"))


def cluster_metro_areas(
    airports: Airports, radius_km: float = METRO_RADIUS_KM
) -> DataFrame:
    """Map each ``code`` with coordinates to its ``area``, the minimum code in its single-linkage cluster.

    Airports within ``radius_km`` are neighbours. They are bucketed into a 3D grid, which needs no special case for
    the poles or the antimeridian. Airports in the same cell are always neighbours, and one close pair is enough
    to connect two nearby cells, which avoids quadratic work in dense clusters.
    """
    if not 1 <= radius_km <= EARTH_RADIUS_KM:
        raise ValueError(
            f"the radius must lie between 1 km and that of the Earth, not {radius_km}"
        )
    cell_size = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2) / CELLS_PER_RADIUS
    grid_width = 2 * (math.ceil(1 / cell_size) + 3)
    axes = [
        "cos(radians(lat)) * cos(radians(lon))",
        "cos(radians(lat)) * sin(radians(lon))",
        "sin(radians(lat))",
    ]
    cell_id = sum(
        floor(expr(axis) / cell_size) * grid_width**dim for dim, axis in enumerate(axes)
    )
    offsets = [
        x + y * grid_width + z * grid_width**2
        for x, y, z in product(range(-2, 3), repeat=3)
    ]

    gridded = materialize(airports.positions.withColumn("cell", cell_id))
    points = gridded.select("cell", "lat", "lon").distinct()
    probes = points.withColumn(
        "offset", explode(lit([offset for offset in offsets if offset > 0]))
    )
    join_condition = expr("cell + offset = near_cell") & (
        great_circle_km("lat", "lon", "near_lat", "near_lon") <= radius_km
    )
    matches = probes.join(
        prepare_join_side(points.toDF("near_cell", "near_lat", "near_lon")),
        join_condition,
        "left_semi",
    )
    clusters = connected_components(
        matches.selectExpr("cell", "cell + offset AS near_cell")
    )

    members = gridded.join(
        prepare_join_side(clusters.toDF("cell", "cluster")), "cell", "left"
    )
    members = members.select("code", coalesce("cluster", "cell").alias("cluster"))
    labels = members.groupBy("cluster").agg(F.min("code").alias("area"))
    return materialize(
        members.join(
            prepare_join_side(labels, no_larger_than=gridded), "cluster"
        ).select("code", "area")
    )


def aggregate_metro_markets(
    legs: DataFrame, airports: Airports, radius_km: float = METRO_RADIUS_KM
) -> DataFrame:
    """Count journeys and markets between metropolitan areas. A code without coordinates forms its own area."""
    areas = prepare_join_side(cluster_metro_areas(airports, radius_km))
    return (
        compute_market_sizes(legs)
        .join(areas.toDF("od_orig", "orig_area"), "od_orig", "left")
        .join(areas.toDF("od_dest", "dest_area"), "od_dest", "left")
        .groupBy(
            coalesce("orig_area", "od_orig").alias("orig_area"),
            coalesce("dest_area", "od_dest").alias("dest_area"),
        )
        .agg(F.sum("journeys").alias("journeys"), count("*").alias("n_markets"))
    )
