"""Rebooking impact on connecting passengers when an airport closes for a day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, row_number

from legwork.operators.masters import Distances
from legwork.operators.trips import (
    MAX_TRANSFER_DAYS,
    get_current_legs,
    with_connections,
)
from legwork.scaling.joins import prepare_join_side
from legwork.scaling.limits import get_shuffle_partitions
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import ROUTE

# Identifies a rebooking request, independent of the original hub.
REBOOKING_KEY = ["from_airport", "to_airport", "flight_date"]


def compute_closure_impact(deliveries: DataFrame, distances: Distances) -> DataFrame:
    """Count transfers per hub and day by rebooking outcome: ``nonstop``, ``one_stop`` via another hub, or ``stranded``.

    A flight is any route and day with a current leg booked on it and a valid distance; carriers and seat capacity
    are ignored. ``substitute_km`` sums each rebooked passenger's shortest alternative. Passengers who turn back at the
    hub need no rebooking and are excluded. The legs are shuffled once, and all later steps use aggregated counts.
    """
    inbound_exprs = [
        "if(connects, previous.orig_ap_cd, NULL) AS from_airport",
        "if(connects, previous.day, NULL) AS arrival",
    ]
    legs = with_connections(get_current_legs(deliveries)).rows.where(
        "orig_ap_cd != destn_ap_cd AND day IS NOT NULL"
    )
    leg_counts = materialize(
        legs.groupBy(*ROUTE, "day", *map(expr, inbound_exprs)).count()
    )

    flights = distances.with_km(
        leg_counts.select(*ROUTE, "day").distinct(), ROUTE, "km"
    )
    flights = materialize(
        flights.where("km > 0 AND km < double('inf')")
        .select(*ROUTE, "day", "km")
        .toDF(*REBOOKING_KEY, "km")
    )
    transfers = leg_counts.where(
        "from_airport NOT IN (orig_ap_cd, destn_ap_cd)"
    ).selectExpr(
        "orig_ap_cd AS hub",
        "from_airport",
        "destn_ap_cd AS to_airport",
        "arrival AS flight_date",
        "count AS n",
    )
    one_stop_routes = materialize(
        _find_two_shortest_one_stop_routes(
            transfers.select(*REBOOKING_KEY).distinct(), flights
        )
    )
    alternatives = transfers.join(
        prepare_join_side(flights), REBOOKING_KEY, "left"
    ).join(prepare_join_side(one_stop_routes), REBOOKING_KEY, "left")
    alternatives = alternatives.withColumn(
        "stop_km", expr("if(best_via = hub, second_km, best_km)")
    )
    return alternatives.groupBy("hub", "flight_date").agg(
        F.sum("n").alias("connections"),
        expr("sum(if(km IS NOT NULL, n, 0))").alias("nonstop"),
        expr("sum(if(km IS NULL AND stop_km IS NOT NULL, n, 0))").alias("one_stop"),
        expr("sum(if(km IS NULL AND stop_km IS NULL, n, 0))").alias("stranded"),
        expr("sum(n * least(km, stop_km))").alias("substitute_km"),
    )


def _find_two_shortest_one_stop_routes(
    requests: DataFrame, flights: DataFrame
) -> DataFrame:
    """Find the two shortest one-stop routes for each rebooking request.

    The routes connect at different airports, so one remains available whichever hub closes. The search expands from
    the endpoint with fewer flights that day and joins the other flight on its full key. This avoids fanning out
    over all of a hub's flights for every small destination requested from it.
    """
    start_dates_expr = (
        f"explode(sequence(date_sub(flight_date, {MAX_TRANSFER_DAYS}), flight_date))"
    )
    departures = flights.selectExpr(
        "true AS departs",
        "from_airport AS near",
        "flight_date",
        "to_airport AS via",
        "km",
    )
    arrivals = flights.selectExpr(
        "false", "to_airport", start_dates_expr, "from_airport", "km"
    ).distinct()
    segments = materialize(departures.union(arrivals))
    flight_counts = materialize(
        segments.groupBy("departs", "near", "flight_date").count()
    )

    for endpoint, direction_filter in (
        ("from_airport", "departs"),
        ("to_airport", "NOT departs"),
    ):
        counts = flight_counts.where(direction_filter).selectExpr(
            f"near AS {endpoint}", "flight_date", f"count AS {endpoint}_flights"
        )
        requests = requests.join(prepare_join_side(counts), [endpoint, "flight_date"])
    endpoint_exprs = [
        "if(departs, from_airport, to_airport) AS near",
        "if(departs, to_airport, from_airport) AS far",
    ]
    directed_requests = requests.selectExpr(
        *REBOOKING_KEY, "from_airport_flights <= to_airport_flights AS departs"
    ).selectExpr("*", *endpoint_exprs)
    connecting_segments = segments.selectExpr(
        "NOT departs AS departs", "near AS far", "flight_date", "via", "km AS other_km"
    )
    routes = (
        directed_requests.repartition(
            get_shuffle_partitions(requests.sparkSession), *REBOOKING_KEY
        )
        .join(prepare_join_side(segments), ["departs", "near", "flight_date"])
        .join(
            prepare_join_side(connecting_segments),
            ["departs", "far", "flight_date", "via"],
        )
        .selectExpr(*REBOOKING_KEY, "via", "km + other_km AS km")
    )
    ranked = routes.withColumn(
        "place",
        row_number().over(Window.partitionBy(*REBOOKING_KEY).orderBy("km", "via")),
    )
    return (
        ranked.where("place <= 2")
        .groupBy(*REBOOKING_KEY)
        .agg(
            min_by("via", "place").alias("best_via"),
            F.min("km").alias("best_km"),
            expr("min(km) FILTER (WHERE place = 2)").alias("second_km"),
        )
    )
