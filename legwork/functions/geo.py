"""Coordinate parsing and great-circle distance.

Each formula is defined once, as a SQL expression. The column functions and the SQL functions created by
:func:`register_sql_functions` share that expression, so they stay consistent.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0

# degrees.minutes.seconds with an optional letter suffix, e.g. 07.05.31S.
DMS_PATTERN = r"\A([0-9]+)\.([0-9]+)\.([0-9]+)[A-Za-z]*\z"


def _degrees_sql(dms: str, signed: str) -> str:
    degrees, minutes, seconds = (
        f"try_cast(regexp_extract({dms}, r'{DMS_PATTERN}', {group}) AS DOUBLE)"
        for group in (1, 2, 3)
    )
    sign = f"if({signed} AND right({dms}, 1) IN ('S', 'W', 's', 'w'), -1, 1)"
    return f"({degrees} + {minutes} / 60 + {seconds} / 3600) * {sign}"


def _great_circle_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    # Floating-point error can push the haversine just outside [0, 1]. least() and greatest() clamp it but
    # skip nulls, so check for null coordinates first.
    return (
        f"CASE WHEN {lat1} + {lon1} + {lat2} + {lon2} IS NOT NULL"
        f" THEN 2 * {EARTH_RADIUS_KM}D * asin(sqrt(least(greatest({haversine}, 0), 1))) END"
    )


def dms_to_degrees(column: str, signed: bool = True) -> Column:
    """Convert a degrees-minutes-seconds column to decimal degrees, returning null for malformed values.

    South and west are negative unless ``signed`` is false. Values are not range-checked.
    """
    return expr(_degrees_sql(column, str(signed)))


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the haversine distance for the named coordinate columns (in degrees), or null if any is null."""
    return expr(_great_circle_sql(lat1, lon1, lat2, lon2))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``dms_to_degrees(dms [, signed])`` and ``great_circle_km(lat1, lon1, lat2, lon2)`` in Spark SQL.

    The optimizer inlines these SQL UDFs, so they do not need a Python worker.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION dms_to_degrees(dms STRING, signed BOOLEAN DEFAULT true)"
        f" RETURNS DOUBLE RETURN {_degrees_sql('dms', 'signed')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION"
        " great_circle_km(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)"
        f" RETURNS DOUBLE RETURN {_great_circle_sql('lat1', 'lon1', 'lat2', 'lon2')}"
    )
