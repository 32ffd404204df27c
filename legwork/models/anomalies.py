"""Anomaly scores for journeys, relative to the other journeys in the same market.

A journey has four traits: routing, detour, out-of-order dates and surface gaps. The probability of each
trait is a leave-one-out estimate from the *other* journeys in the market, smoothed towards a network-wide
prior so that sparse markets fall back on the overall distribution. A trait's score is its surprisal,
``-ln(probability)``, and the journey's score is the sum of its trait scores.

A round trip has no OD distance, so its market runs from its origin to its farthest stop.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    map_from_entries,
    max_by,
    struct,
)

from legwork.functions.lists import fingerprint
from legwork.operators.journeys import with_endpoints
from legwork.operators.masters import Distances, ExceptionList
from legwork.operators.trips import get_current_legs, flown_km, with_connections
from legwork.scaling.joins import join_group_values, prepare_join_side
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import ROUTE

MARKET_KEY = ["market_orig", "market_dest", "is_return"]

# Weight of the network-wide prior in each market, as a pseudo-count of journeys.
NETWORK_PRIOR_WEIGHT = 5

# SQL for each trait's integer level; the fewer journeys reach a level, the higher the surprisal. Routings
# are compared by airport sequence within a market, and by number of legs across the network. Detours
# covered by the exception list are not penalized.
TRAIT_LEVELS = {
    "routing": "n_legs",
    "detour": "if(has_exception, 0, floor(8 * log2(greatest(detour, 1))))",
    "date_order": "backward_dates",
    "surface_gap": "surface_gaps",
}


def extract_journey_traits(
    deliveries: DataFrame, distances: Distances, exceptions: ExceptionList
) -> DataFrame:
    """Return one row per booking with its market and the traits used for anomaly scoring."""
    legs = (
        with_endpoints(with_connections(get_current_legs(deliveries)))
        .with_running_sum("leg_no", lit(1))
        .transform(exceptions.with_flag)
        .transform(distances.with_km, ROUTE, "km")
        .transform(distances.with_km, ["od_orig", "destn_ap_cd"], "reach_km")
        .with_columns(is_return=expr("coalesce(od_orig = od_dest, false)"))
    )
    farthest_or_last = expr("struct(if(is_return, reach_km, NULL), seg_seq_nbr)")
    journeys = legs.aggregate(
        market_orig=F.max("od_orig"),
        is_return=F.max("is_return"),
        goal=max_by(struct("destn_ap_cd", "reach_km"), farthest_or_last),
        routing=fingerprint("leg_no", coalesce("destn_ap_cd", lit("?"))),
        n_legs=count("*"),
        flown_km=flown_km(),
        backward_dates=count_if(col("wait_days") < 0),
        surface_gaps=count_if(col("orig_ap_cd") != col("previous.destn_ap_cd")),
        has_exception=bool_or("is_break"),
    )
    return journeys.rows.selectExpr(
        "pnrhash",
        "market_orig",
        "goal.destn_ap_cd AS market_dest",
        "is_return",
        "routing",
        "n_legs",
        "if(goal.reach_km > 0, try_divide(flown_km, goal.reach_km * if(is_return, 2, 1)), NULL) AS detour",
        "backward_dates",
        "surface_gaps",
        "has_exception",
    )


def _trait_level_sql(trait: str) -> str:
    """Return SQL for a struct of the trait's index and the journey's level for that trait."""
    return f"named_struct('trait', {list(TRAIT_LEVELS).index(trait)}, 'level', bigint({TRAIT_LEVELS[trait]}))"


def _with_tail_counts(counts: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add ``at_least``, the number of journeys at or above each cell's level, and the ``total`` for its trait."""
    by_level = Window.partitionBy(*partition_cols, "cell.trait").orderBy(
        desc("cell.level")
    )
    all_levels = by_level.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "at_least": F.sum("count").over(by_level),
            "total": F.sum("count").over(all_levels),
        }
    )


def fit_market_baselines(journeys: DataFrame) -> DataFrame:
    """Return each market's size and ``habits``: a map of trait level to market tail count and network probability."""
    cells = journeys.selectExpr(
        *MARKET_KEY,
        f"explode(array({', '.join(map(_trait_level_sql, TRAIT_LEVELS))})) AS cell",
    )
    counts = materialize(cells.groupBy(*MARKET_KEY, "cell").count())
    join_keys = ["is_return", "cell"]
    network_counts = _with_tail_counts(
        counts.groupBy(*join_keys).agg(F.sum("count").alias("count")), ["is_return"]
    )
    network_priors = network_counts.selectExpr(
        *join_keys, "at_least / total AS network_chance"
    )
    map_entry = struct("cell", struct("at_least", "network_chance"))
    return materialize(
        _with_tail_counts(counts, MARKET_KEY)
        .join(prepare_join_side(network_priors), join_keys)
        .groupBy(*MARKET_KEY)
        .agg(
            F.max("total").alias("market_journeys"),
            map_from_entries(collect_list(map_entry)).alias("habits"),
        )
    )


def _surprisal(trait: str) -> Column:
    baseline = f"habits[{_trait_level_sql(trait)}]"
    match_count = "routing_journeys" if trait == "routing" else f"{baseline}.at_least"
    return expr(
        f"ln((market_journeys - 1 + {NETWORK_PRIOR_WEIGHT}) / ({match_count} - 1 + {NETWORK_PRIOR_WEIGHT} * {baseline}.network_chance))"
    )


def score_journey_anomalies(journey_traits: DataFrame) -> DataFrame:
    """Add a score per trait, their sum as ``score``, the ``main_reason`` and a one-based ``review_rank``.

    The sum is rounded to two decimals, and tied scores share a rank. Ranks therefore come from a table of
    a few thousand distinct scores instead of a global sort of the journeys.
    """
    journeys = materialize(journey_traits)
    routing_key = ["routing", *MARKET_KEY]
    routing_counts = journeys.groupBy(*routing_key).agg(
        count("*").alias("routing_journeys")
    )
    enriched = join_group_values(
        join_group_values(journeys, materialize(routing_counts), routing_key),
        fit_market_baselines(journeys),
        MARKET_KEY,
    )

    trait_scores = {f"{trait}_score": _surprisal(trait) for trait in TRAIT_LEVELS}
    reasons_sql = ", ".join(
        f"struct({trait}_score AS score, '{trait}' AS trait)" for trait in TRAIT_LEVELS
    )
    scored = materialize(
        enriched.withColumns(trait_scores).selectExpr(
            *journey_traits.drop("routing").columns,
            "market_journeys",
            "routing_journeys",
            *trait_scores,
            f"round({' + '.join(trait_scores)}, 2) AS score",
            f"greatest({reasons_sql}).trait AS main_reason",
        )
    )
    higher_scores_window = Window.orderBy(desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1).alias(
        "review_rank"
    )
    ranks = scored.groupBy("score").count().select("score", rank)
    return scored.join(prepare_join_side(materialize(ranks)), "score").select(
        *scored.columns, "review_rank"
    )
