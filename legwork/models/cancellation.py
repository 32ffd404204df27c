"""Cancellation probability prediction, using logistic regression on booking features."""

import datetime as dt
import math
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, datediff, exp, lit

from legwork.functions.dates import parse_flight_date, to_utc_date
from legwork.operators.changes import latest_changes
from legwork.operators.journeys import aggregate_journeys
from legwork.operators.true_od import OWN_CARRIER
from legwork.scaling.joins import join_group_values, with_keys
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import LEG_KEY

# Features have low cardinality, so any number of bookings aggregates into a small weighted table.
FEATURES = {
    "log_lead": "ceil(4 * ln(1 + greatest(lead_days, 0))) / 4",
    "root_lead": "ceil(sqrt(greatest(lead_days, 0)))",
    "log_legs": "ceil(4 * ln(n_rows)) / 4",
    "is_return": "int(od_orig <=> od_dest)",
    "uses_own_carrier": "int(any_own)",
}

REGULARIZATION = 1e-4


@dataclass(frozen=True)
class CancellationModel:
    """A fitted model that scores the output of :func:`build_booking_features`."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    def probability(self) -> Column:
        logit = sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-logit))


def build_booking_features(
    deliveries: DataFrame, own_carrier: str = OWN_CARRIER
) -> DataFrame:
    """Return each booking's features and its ``booked_on`` date."""
    bookings = aggregate_journeys(
        deliveries,
        booked_on=to_utc_date(F.min("rec_ts")),
        first_flight=F.min(parse_flight_date()),
        n_rows=count("*"),
        any_own=bool_or(col("opt_aln_cd").eqNullSafe(own_carrier)),
    ).withColumn("lead_days", datediff("first_flight", "booked_on"))
    feature_exprs = [f"double({expr}) AS {name}" for name, expr in FEATURES.items()]
    return bookings.selectExpr("pnrhash", "booked_on", *feature_exprs)


def build_labeled_bookings(deliveries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each booking's features with a ``cancelled`` label, true if every leg's latest change is a delete.

    Only the few bookings with a deleted leg are joined to the changes at leg level.
    """
    deletions = materialize(
        latest_changes(changes).where("deleted").select(*LEG_KEY, "deleted")
    )
    legs = join_group_values(
        with_keys(deliveries.select(*LEG_KEY), deletions.select("pnrhash")),
        deletions,
        LEG_KEY,
    )
    labels = legs.groupBy("pnrhash").agg(
        (count("deleted") == count("*")).alias("cancelled")
    )
    return (
        build_booking_features(deliveries)
        .join(labels, "pnrhash", "left")
        .fillna({"cancelled": False})
    )


def fit_cancellation_model(bookings: DataFrame) -> CancellationModel:
    """Fit a model to labelled bookings, falling back to a smoothed base rate if either class is missing."""
    feature_counts = materialize(bookings.groupBy("cancelled", *FEATURES).count())
    class_counts = dict(feature_counts.groupBy("cancelled").sum("count").collect())
    if len(class_counts) < 2:
        return CancellationModel(
            math.log((class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1))
        )
    training_data = feature_counts.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("cancelled").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, tol=1e-5
    ).fit(training_data)
    return CancellationModel(
        model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    )


def backtest_cancellations(
    deliveries: DataFrame, changes: DataFrame, first_test_day: dt.date
) -> DataFrame:
    """Score bookings made on or after ``first_test_day`` (UTC) with a model trained on all other bookings."""
    bookings = materialize(build_labeled_bookings(deliveries, changes))
    is_test = col("booked_on") >= first_test_day
    model = fit_cancellation_model(bookings.where(~is_test | col("booked_on").isNull()))
    return bookings.where(is_test).select(
        "pnrhash", "cancelled", model.probability().alias("probability")
    )
