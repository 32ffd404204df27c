"""A backoff model that predicts a transfer's next destination from the most specific context seen in training."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from legwork.operators.trips import find_transfers
from legwork.scaling.joins import prepare_join_side
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import LEG_KEY

# Context columns of a transfer in backoff order, from most to least specific.
CONTEXT_KEYS = [["hub", "from_airport"], ["hub", "inbound_carrier"], ["hub"]]


def fit_onward_counts(transfers: DataFrame) -> DataFrame:
    """Fit the model by counting transfers to each destination, per context and per hub."""
    counts = materialize(
        transfers.groupBy(
            "hub", "from_airport", "inbound_carrier", "to_airport"
        ).count()
    )
    hub_counts = counts.groupBy("hub", "to_airport").agg(F.sum("count").alias("at_hub"))
    return materialize(
        counts.join(prepare_join_side(hub_counts), ["hub", "to_airport"])
    )


def _most_frequent_destination(
    counts: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Return the most frequent destination per context, breaking ties by hub frequency, then lowest airport code."""
    totals = counts.groupBy(*keys, "to_airport").agg(
        F.sum("count").alias("n"), F.max("at_hub").alias("at_hub")
    )
    return totals.groupBy(*keys).agg(
        expr("min_by(to_airport, struct(-n, -at_hub, to_airport))").alias(output_col)
    )


def with_predicted_next(arrivals: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``predicted_next`` to rows with a ``hub``, ``from_airport`` and ``inbound_carrier``."""
    prediction_cols = [f"_guess_{level}" for level in range(len(CONTEXT_KEYS))]
    for keys, prediction_col in zip(CONTEXT_KEYS, prediction_cols):
        # Predictions are far smaller than the counts. Materializing exposes their size, so arrivals need no shuffle.
        arrivals = arrivals.join(
            prepare_join_side(
                materialize(_most_frequent_destination(counts, keys, prediction_col))
            ),
            keys,
            "left",
        )
    global_fallback = _most_frequent_destination(counts, [], "overall").scalar()
    return arrivals.withColumn(
        "predicted_next", coalesce(*prediction_cols, global_fallback)
    ).drop(*prediction_cols)


def backtest_onward_destinations(
    deliveries: DataFrame, first_test_day: dt.date
) -> DataFrame:
    """Train on transfers before ``first_test_day`` and return predicted and actual destinations from that day on."""
    transfers = materialize(
        find_transfers(deliveries)
        .where("to_airport IS NOT NULL")
        .drop("outbound_carrier", "wait_days")
    )
    is_test = col("day") >= first_test_day
    predictions = with_predicted_next(
        transfers.where(is_test), fit_onward_counts(transfers.where(~is_test))
    )
    return predictions.selectExpr(
        *LEG_KEY, "hub", "to_airport AS actual_next", "predicted_next"
    )
