"""Traffic queries by market, route, airport and carrier."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import markets, sketches, traffic
from legwork.operators.pace import compute_booking_pace
from legwork.operators.true_od import resolve_true_od_legs
from legwork.plans.dataset import Dataset
from legwork.scaling.scratch import create_scratch_dir
from legwork.sources.schemas import DELIVERIES, LEGS, LOCATION_AREAS, SEGMENT_CHANGES
from legwork.sources.tables import write_table


def true_od_market_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly traffic per true OD, with a year-over-year comparison."""
    data = Dataset(spark, data_dir)
    return markets.aggregate_monthly_true_od_traffic(
        resolve_true_od_legs(data.read(LEGS), data.masters())
    )


def top_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five final destinations for each journey origin."""
    return markets.get_top_destinations(Dataset(spark, data_dir).read(LEGS))


def own_carrier_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each market's journeys by whether the own carrier flies all, some or none of the legs."""
    return markets.compute_own_carrier_shares(Dataset(spark, data_dir).read(LEGS))


def market_top_routings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent routings in each market."""
    return markets.get_top_routings(Dataset(spark, data_dir).read(DELIVERIES))


def route_od_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's local and connecting traffic and its largest feeder market."""
    return markets.compute_route_composition(Dataset(spark, data_dir).read(LEGS))


def country_region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate journeys and OD distance by country pair, by region pair and overall."""
    data = Dataset(spark, data_dir)
    return markets.aggregate_area_flows(
        data.read(LEGS), data.read(LOCATION_AREAS), data.distances()
    )


def od_matrix_balancing(
    spark: SparkSession, data_dir: str, base_year: int = 2023
) -> DataFrame:
    """Balance the base year's OD matrix to the next year's airport totals and compare it with actual bookings."""
    return markets.balance_od_matrix(
        Dataset(spark, data_dir).read(LEGS), base_year, base_year + 1
    )


def route_booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each route's booked legs at fixed lead times before departure, and how many stayed booked."""
    data = Dataset(spark, data_dir)
    return compute_booking_pace(data.read(DELIVERIES), data.read(SEGMENT_CHANGES))


def hub_connection_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transfers at each airport by inbound origin and onward destination."""
    return traffic.compute_hub_flows(Dataset(spark, data_dir).read(DELIVERIES))


def interline_carrier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bookings shared by each pair of operating carriers."""
    return traffic.compute_carrier_pair_lift(Dataset(spark, data_dir).read(LEGS))


def airport_rolling_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily departing bookings per airport, with 7-day and 28-day rolling totals."""
    return traffic.compute_rolling_departures(Dataset(spark, data_dir).read(LEGS))


def approx_bookings_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly booking sketches per airport and use them to estimate monthly, yearly and overall counts."""
    monthly_sketches = sketches.build_monthly_booking_sketches(
        Dataset(spark, data_dir).read(LEGS)
    )
    return sketches.estimate_bookings_by_period(
        write_table(monthly_sketches, f"{create_scratch_dir(spark)}/booking_sketches")
    )


def approx_true_od_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of true OD distance per carrier."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_true_od_quantiles(
        resolve_true_od_legs(data.read(LEGS), data.masters())
    )


def approx_frequent_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itineraries that account for at least 0.1% of all journeys, with approximate counts."""
    return sketches.find_frequent_itineraries(Dataset(spark, data_dir).read(LEGS))
