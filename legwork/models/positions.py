"""Estimate missing airport coordinates by trilateration from published distances to airports with known positions."""

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, log

from legwork.functions.geo import EARTH_RADIUS_KM, great_circle_km
from legwork.operators.masters import Airports, get_min_distances
from legwork.scaling.joins import prepare_join_side
from legwork.scaling.limits import get_shuffle_partitions
from legwork.scaling.python_tasks import register_module_by_value
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import MASTER_PAIR

register_module_by_value(sys.modules[__name__])

# Two anchors are ambiguous: their distances fit two mirror-image positions.
MIN_ANCHORS = 3

# The solver optimizes NUM_STARTS initial guesses at once. TOLERANCES is the decreasing per-iteration schedule for
# the relative error at which a distance starts to be treated as an outlier.
NUM_STARTS = 24
TOLERANCES = np.geomspace(0.3, 0.02, 12).tolist() + [0.02] * 8

# Added to both distances in a ratio so that rounding error does not dominate short distances.
SLACK_KM = 30.0


def estimate_positions(
    distance_master: DataFrame, airports: Airports, test_codes_before: str = ""
) -> DataFrame:
    """Estimate the position of every non-anchor airport in the distance master.

    Anchors are airports with in-range coordinates, excluding codes that sort before ``test_codes_before``. Those are
    held out for evaluation with ``data_split`` set to ``test``; all other output rows are labelled ``fill``. The
    estimate is null for codes with valid distances to fewer than three anchors.

    Each code is fitted in a single task from at most two rows per anchor, regardless of duplicates in the master.
    """
    valid_positions = materialize(
        airports.positions.where("abs(lat) <= 90 AND abs(lon) <= 180")
    )
    is_test = col("code") < test_codes_before
    anchors = prepare_join_side(valid_positions.where(~is_test))
    pairs = (
        get_min_distances(distance_master)
        .toDF("code", "anchor", "km")
        .where("km > 0 AND km < double('inf')")
    )
    symmetric_pairs = pairs.union(pairs.select("anchor", "code", "km"))
    observations = materialize(
        symmetric_pairs.join(
            anchors.toDF("anchor", "anchor_lat", "anchor_lon"), "anchor"
        )
    )
    distance_ratio = _median_distance_ratio(observations.join(anchors, "code"))

    def fit_group(group: pa.Table) -> pa.Table:
        return _fit_position(distance_ratio, group)

    to_fit = observations.join(anchors, "code", "left_anti").repartition(
        get_shuffle_partitions(valid_positions.sparkSession), "code"
    )
    fitted = to_fit.groupBy("code").applyInArrow(
        fit_group, "code string, n_anchors long, lat double, lon double"
    )
    codes = (
        distance_master.select(explode(array(*MASTER_PAIR)).alias("code"))
        .dropna()
        .distinct()
    )
    test_codes = prepare_join_side(
        valid_positions.where(is_test).select("code", lit("test").alias("data_split"))
    )
    estimates = (
        codes.join(anchors, "code", "left_anti")
        .join(test_codes, "code", "left")
        .join(fitted, "code", "left")
    )
    return estimates.selectExpr(
        "code AS ap_cd_val",
        "coalesce(data_split, 'fill') AS data_split",
        "coalesce(n_anchors, 0) AS n_anchors",
        "lat AS est_latitude",
        "lon AS est_longitude",
    )


def _median_distance_ratio(anchor_pairs: DataFrame) -> float:
    """Return the median published to great-circle distance ratio. Rounding bounds the median's input cardinality."""
    direct_km = great_circle_km("lat", "lon", "anchor_lat", "anchor_lon")
    (median,) = (
        anchor_pairs.where(direct_km > 0)
        .agg(F.median(F.round(log("km") - log(direct_km), 4)))
        .first()
    )
    return float(np.exp(median or 0.0))


def _fit_position(distance_ratio: float, observations: pa.Table) -> pa.Table:
    observations = observations.sort_by([("anchor", "ascending"), ("km", "ascending")])
    n_anchors, position = len(observations["anchor"].unique()), [None, None]
    if n_anchors >= MIN_ANCHORS:
        lat, lon = (
            np.radians(observations[column].to_numpy())
            for column in ("anchor_lat", "anchor_lon")
        )
        anchors = np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        x, y, z = _trilaterate(
            anchors, observations["km"].to_numpy() / EARTH_RADIUS_KM / distance_ratio
        )
        position = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    coordinates = [pa.array([degrees], pa.float64()) for degrees in position]
    return pa.table(
        [observations["code"][:1], pa.array([n_anchors]), *coordinates],
        ["code", "n_anchors", "lat", "lon"],
    )


def _trilaterate(anchors: np.ndarray, angles: np.ndarray) -> np.ndarray:
    """Find the unit vector that minimizes the Cauchy loss of the relative errors in its angles to the anchors.

    Each initial guess is solved from three distances, then refined by reweighted Gauss-Newton steps on the sphere.
    """
    slack = SLACK_KM / EARTH_RADIUS_KM

    def normalize(vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.where(norms > 1e-12, vectors / np.maximum(norms, 1e-12), anchors[0])

    def compute_angles_and_residuals(
        points: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        predicted = np.arccos(np.clip(points @ anchors.T, -1, 1))
        return predicted, np.log(predicted + slack) - np.log(angles + slack)

    triples = (
        np.random.RandomState(0)
        .random_sample((NUM_STARTS, len(angles)))
        .argsort(axis=1)[:, :3]
    )
    points = normalize(
        np.einsum(
            "sij,sj->si", np.linalg.pinv(anchors[triples]), np.cos(angles[triples])
        )
    )
    for tolerance in TOLERANCES:
        predicted, residuals = compute_angles_and_residuals(points)
        tangents = np.cos(predicted)[..., None] * points[:, None] - anchors
        jacobian = (
            tangents
            / (np.maximum(np.sin(predicted), 1e-9) * (predicted + slack))[..., None]
        )
        weighted_jt = (
            jacobian / (1 + (residuals / tolerance) ** 2)[..., None]
        ).transpose(0, 2, 1)
        steps = np.linalg.solve(
            weighted_jt @ jacobian + 1e-3 * np.eye(3),
            weighted_jt @ residuals[..., None],
        )
        points = normalize(points - steps[..., 0])
    return points[
        np.log1p((compute_angles_and_residuals(points)[1] / TOLERANCES[-1]) ** 2)
        .sum(axis=1)
        .argmin()
    ]
