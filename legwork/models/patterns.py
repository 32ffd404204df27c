"""Travel patterns: k-means clustering of journeys by leg count, distance, duration and own-carrier share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    expr,
    floor,
    lit,
    ln,
    log1p,
    stddev_pop,
    when,
)

from legwork.functions.dates import parse_flight_date
from legwork.functions.numbers import is_positive_finite
from legwork.operators.masters import Distances
from legwork.operators.true_od import OWN_CARRIER
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import ROUTE

FEATURES = ["log_legs", "log_km", "log_days", "own_share"]

# Grid cell width in standard deviations. Journeys in the same cell are fitted as one weighted point.
CELL_WIDTH = 0.05


def build_journey_features(
    legs: DataFrame, distances: Distances, own_carrier: str = OWN_CARRIER
) -> DataFrame:
    """Return one row per booking with the four features. Distance and duration default to 0 when unknown."""
    enriched_legs = distances.with_km(legs, ROUTE, "km").withColumn(
        "day", parse_flight_date()
    )
    features = enriched_legs.groupBy("pnrhash").agg(
        ln(count("*")).alias("log_legs"),
        log1p(F.sum(when(is_positive_finite("km"), col("km")))).alias("log_km"),
        log1p(datediff(F.max("day"), F.min("day"))).alias("log_days"),
        avg(col("opt_aln_cd").eqNullSafe(own_carrier).cast("int")).alias("own_share"),
    )
    return features.fillna(0.0)


def cluster_journeys(features: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Cluster on features scaled to unit variance and add ``cluster_no``. Cluster 0 has the fewest legs.

    Centroids are fitted to the weighted means of fine grid cells, so k-means iterates over a table
    whose size depends on the spread of the features rather than on the number of journeys.
    """
    features = materialize(features)
    stddevs = features.select(*(stddev_pop(name) for name in FEATURES)).first()
    scaled_cols = [
        col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(FEATURES, stddevs)
    ]
    cells = features.groupBy(*(floor(value / CELL_WIDTH) for value in scaled_cols)).agg(
        array(*(avg(value) for value in scaled_cols)).alias("point"),
        count("*").alias("weight"),
    )
    cells = materialize(cells.select("point", "weight"))
    centroids = [cell.point for cell in cells.take(k + 1)] or [[0.0] * len(FEATURES)]
    if len(centroids) > k:
        points = cells.withColumn("features", array_to_vector("point"))
        model = KMeans(k=k, weightCol="weight", seed=seed, maxIter=100, tol=1e-3).fit(
            points
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    points = features.withColumn("_point", array(*scaled_cols))
    squared_distances_sql = ", ".join(
        " + ".join(
            f"pow(_point[{axis}] - {coord!r}D, 2)"
            for axis, coord in enumerate(centroid)
        )
        for centroid in sorted(centroids)
    )
    nearest_cluster = expr("int(array_position(_gaps, array_min(_gaps)) - 1)").alias(
        "cluster_no"
    )
    return points.withColumn("_gaps", expr(f"array({squared_distances_sql})")).select(
        *features.columns, nearest_cluster
    )
