"""Queries over the route network built from booked legs."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import network
from legwork.operators.geography import aggregate_metro_markets
from legwork.operators.rebooking import compute_closure_impact
from legwork.plans.dataset import Dataset
from legwork.sources.schemas import DELIVERIES, LEGS


def unserved_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets with demand but no nonstop leg, and their shortest one-stop routing."""
    data = Dataset(spark, data_dir)
    return network.find_markets_without_nonstop(data.read(LEGS), data.distances())


def market_shortest_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's shortest-path distance and minimum leg count over the flown routes."""
    data = Dataset(spark, data_dir)
    return network.find_shortest_routings(data.read(LEGS), data.distances())


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's route network."""
    return network.find_carrier_components(Dataset(spark, data_dir).read(LEGS))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the network of booked traffic."""
    return network.compute_airport_pagerank(Dataset(spark, data_dir).read(LEGS))


def metro_area_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate journeys between metropolitan areas, formed by clustering airports within 80 km of one another."""
    data = Dataset(spark, data_dir)
    return aggregate_metro_markets(data.read(LEGS), data.airports())


def hub_closure_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rebookable and stranded transfers per airport and day if that airport were to close."""
    data = Dataset(spark, data_dir)
    return compute_closure_impact(data.read(DELIVERIES), data.distances())
