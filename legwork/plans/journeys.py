"""Standalone queries for the report's intermediate steps: endpoints, flags, positions, distances and itineraries."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import journeys, masters
from legwork.operators.geography import build_distance_matrix
from legwork.operators.revisions import join_distances_as_of
from legwork.plans.dataset import Dataset
from legwork.sources.schemas import (
    DISTANCE_MASTER,
    DISTANCE_REVISIONS,
    LEGS,
    LOCATION_MASTER,
    SEGMENTS,
)
from legwork.views import register_views

ROUTE_DISTANCES_SQL = """
WITH decoded AS (
    SELECT ap_cd_val, dms_to_degrees(latitude) AS lat, dms_to_degrees(longitude) AS lon FROM location_master
), points AS (
    SELECT ap_cd_val, min(struct(lat, lon)) AS point
    FROM decoded
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY ap_cd_val
), routes AS (
    SELECT orig_ap_cd, destn_ap_cd, count(*) AS n_rows
    FROM pnr_segments
    WHERE orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL
    GROUP BY orig_ap_cd, destn_ap_cd
)
SELECT routes.*,
       distance_in_km AS master_km,
       great_circle_km(a.point.lat, a.point.lon, b.point.lat, b.point.lon) AS great_circle_km
FROM routes
LEFT JOIN pair_distances ON airport_origin_code = orig_ap_cd AND airport_destination_code = destn_ap_cd
LEFT JOIN points AS a ON a.ap_cd_val = orig_ap_cd
LEFT JOIN points AS b ON b.ap_cd_val = destn_ap_cd
"""


def journey_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg with its journey's first origin and last destination."""
    return journeys.with_endpoints(
        journeys.group_into_journeys(Dataset(spark, data_dir).read(SEGMENTS))
    ).rows


def journey_backtrack_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg with an exception list flag and the number of flagged legs in its journey."""
    data = Dataset(spark, data_dir)
    return journeys.flag_backtracking(data.read(LEGS), data.exceptions())


def master_lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per leg and matching master row, showing the join fan-out from duplicate master keys."""
    data = Dataset(spark, data_dir)
    return journeys.join_all_master_matches(
        data.read(LEGS), data.read(DISTANCE_MASTER), data.exceptions()
    )


def running_journey_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg with its journey's cumulative and total distance."""
    data = Dataset(spark, data_dir)
    return journeys.compute_running_distances(data.read(LEGS), data.distances())


def journey_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey's carriers and stops in travel order."""
    return journeys.build_itineraries(
        journeys.group_into_journeys(Dataset(spark, data_dir).read(LEGS))
    )


def location_dms_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location master row with its coordinates in decimal degrees."""
    return masters.decode_coordinates(Dataset(spark, data_dir).read(LOCATION_MASTER))


def airport_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical position of each airport code, used for all great-circle distances."""
    return masters.airport_positions(Dataset(spark, data_dir).read(LOCATION_MASTER))


def leg_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg with the coordinates of its own endpoints and its journey's endpoints."""
    data = Dataset(spark, data_dir)
    return journeys.get_leg_coordinates(data.read(LEGS), data.airports())


def great_circle_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise great-circle distances between all airports with known coordinates."""
    return build_distance_matrix(Dataset(spark, data_dir).airports())


def leg_distances_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg with its published leg and OD distances, falling back to great-circle distances."""
    data = Dataset(spark, data_dir)
    return journeys.compute_leg_distances(data.read(LEGS), data.distances())


def leg_distance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg with the published distance as of its flight date."""
    data = Dataset(spark, data_dir)
    published_distances = masters.PublishedDistances(data.read(DISTANCE_MASTER))
    return join_distances_as_of(
        data.read(LEGS), published_distances, data.read(DISTANCE_REVISIONS)
    )


def sql_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the distances of all flown routes using the library's Spark SQL views and functions."""
    data = Dataset(spark, data_dir)
    register_views(data.read(SEGMENTS), data.masters())
    return spark.sql(ROUTE_DISTANCES_SQL)
