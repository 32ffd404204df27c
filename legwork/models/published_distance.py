"""Predict published distances from great-circle distances.

A published distance adds a fixed allowance for departure and approach, and a proportional one for
airways. The master also contains outliers (distances in miles or ten times too large) that would distort a
least-squares fit, so the model is fitted to medians.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    when,
)

from legwork.functions.numbers import is_positive_finite
from legwork.operators.masters import Airports
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import MASTER_PAIR, ROUTE

# Log-scale bands per doubling of distance. This gives fewer than 60 bands from 1 km to half the Earth's circumference.
BANDS_PER_DOUBLING = 4


@dataclass(frozen=True)
class LinearDistanceModel:
    """Linear model of published distance: ``fixed_km + factor * great_circle_km``."""

    fixed_km: float = 0.0
    factor: float = 1.0

    def predict(self, great_circle_km: Column | np.ndarray) -> Column | np.ndarray:
        return self.fixed_km + self.factor * great_circle_km


def fit_distance_model(pairs: DataFrame) -> LinearDistanceModel:
    """Regress ``master_km`` on ``great_circle_km``. Return the identity model if ``pairs`` is empty."""
    band = floor(log2(greatest("great_circle_km", lit(1.0))) * BANDS_PER_DOUBLING)
    band_stats = pairs.groupBy(band).agg(
        percentile_approx("great_circle_km", 0.5),
        percentile_approx(col("master_km") / col("great_circle_km"), 0.5),
        count("*"),
    )
    _, direct_km, ratios, weights = (
        np.array(sorted(band_stats.collect()), dtype=float).reshape(-1, 4).T
    )
    published_km = direct_km * ratios

    # A least-absolute-deviations line passes through two of the points, or through one point and the origin.
    candidates = [
        LinearDistanceModel(),
        *(LinearDistanceModel(factor=float(factor)) for factor in ratios),
    ]
    for i, j in combinations(range(len(direct_km)), 2):
        factor = (published_km[j] - published_km[i]) / (direct_km[j] - direct_km[i])
        candidates.append(
            LinearDistanceModel(
                float(published_km[i] - factor * direct_km[i]), float(factor)
            )
        )
    valid_models = [
        model for model in candidates if model.fixed_km >= 0 and model.factor > 0
    ]
    return min(
        valid_models,
        key=lambda model: weights
        @ np.abs(np.log(model.predict(direct_km) / published_km)),
    )


def estimate_distances(
    legs: DataFrame,
    distance_master: DataFrame,
    airports: Airports,
    test_codes_before: str,
) -> DataFrame:
    """Compute ``predicted_km`` for every airport pair in the master or legs with a positive great-circle distance.

    ``data_split`` is ``fill`` for pairs without a valid published distance. Of the rest, pairs with a code that
    sorts before ``test_codes_before`` are held out as ``test``, so that the test set contains unseen airports.
    """
    all_pairs = distance_master.unionByName(
        legs.select(*ROUTE).toDF(*MASTER_PAIR), allowMissingColumns=True
    )
    pairs = all_pairs.groupBy(*MASTER_PAIR).agg(
        F.min("distance_in_km").alias("master_km")
    )
    train_or_test = when(least(*MASTER_PAIR) < test_codes_before, "test").otherwise(
        "train"
    )
    split = when(is_positive_finite("master_km"), train_or_test).otherwise("fill")
    pairs = materialize(
        airports.with_km(pairs, MASTER_PAIR, "great_circle_km")
        .where("great_circle_km > 0")
        .select(*MASTER_PAIR, "great_circle_km", "master_km", split.alias("data_split"))
    )
    model = fit_distance_model(pairs.where("data_split = 'train'"))
    return pairs.withColumn("predicted_km", model.predict(col("great_circle_km")))
