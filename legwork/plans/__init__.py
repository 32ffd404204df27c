"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a job write its tables to a scratch directory that is deleted when the Spark application exits.
To keep the tables, run the job directly, from :mod:`legwork.jobs` or the command line.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from legwork.plans import (
    audits,
    journeys,
    markets,
    models,
    network,
    releases,
    report,
    streams,
    trips,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in (
            report,
            releases,
            journeys,
            upkeep,
            audits,
            trips,
            markets,
            network,
            models,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }
