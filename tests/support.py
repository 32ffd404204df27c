"""Helpers to build small tables and to compare results."""

import datetime as dt
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from legwork.operators.masters import Masters
from legwork.paths import StoragePath
from legwork.plans.definitions import get_query_sql, with_shared_ctes
from legwork.scaling.limits import BROADCAST_BYTES, BROADCAST_ROWS, GROUP_ROWS
from legwork.sources import schemas
from legwork.sources.schemas import Layout

LOCATIONS = schemas.LOCATION_MASTER.plus(country_cd="string", region_cd="string")
LAYOUTS = [
    schemas.SEGMENTS,
    schemas.DISTANCE_MASTER,
    LOCATIONS,
    schemas.BACKTRACK_MASTER,
    schemas.SEGMENT_CHANGES,
    schemas.SEGMENT_FEED,
    schemas.DISTANCE_REVISIONS,
]

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Limits so low that small tables take the plans meant for huge ones, in an unaccommodating session.
LOW_LIMIT_SETTINGS = {
    GROUP_ROWS.key: 2,
    BROADCAST_BYTES.key: 0,
    BROADCAST_ROWS.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": False,
}

KM_PER_DEGREE = math.pi * 6371 / 180


def utc_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def make_arrow_table(layout: Layout, rows: Sequence[tuple]) -> pa.Table:
    """Rows in a layout. Short rows are filled up with nulls."""
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in layout.types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(layout.columns, row)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, layout: Layout, rows: Sequence[tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(layout, rows))


def table(spark: SparkSession, schema: str, rows: Sequence[tuple] = ()) -> DataFrame:
    """Rows under a schema such as ``"key string, value int"``."""
    return make_df(
        spark,
        Layout("table", dict(column.split() for column in schema.split(","))),
        rows,
    )


def make_masters(
    spark: SparkSession, distances=(), locations=(), exceptions=()
) -> Masters:
    return Masters(
        make_df(spark, schemas.DISTANCE_MASTER, distances),
        make_df(spark, schemas.LOCATION_MASTER, locations),
        make_df(spark, schemas.BACKTRACK_MASTER, exceptions),
    )


def write_dataset(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all seven tables; those that are not given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for layout in LAYOUTS:
        pq.write_table(
            make_arrow_table(layout, tables.get(layout.name, ())),
            folder / f"{layout.name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """The chosen columns, or all, as sorted tuples with nulls first."""
    rows = [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(rows: DataFrame, expression: Column | str) -> list:
    """An expression's value on each row, in the order of the rows."""
    return [value for (value,) in rows.select(expression).collect()]


def run_duckdb(statement: str, data_dir: str) -> pa.Table:
    # Without a temporary folder, a statement that outgrows its memory fails instead of filling the disk.
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for layout in LAYOUTS:
            connection.execute(
                f"CREATE VIEW {layout.name} AS FROM '{data_dir}/{layout.name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(query: str, data_dir: str) -> pa.Table:
    """What a query should return, by its SQL definition."""
    return run_duckdb(get_query_sql(query), data_dir)


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Rows of a DuckDB statement that may use the shared terms of the SQL definitions."""
    return [
        tuple(row.values())
        for row in run_duckdb(with_shared_ctes(statement), data_dir).to_pylist()
    ]


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            column = pa.array(
                [repr(value) for value in column.to_pylist()], pa.string()
            )
        elif pa.types.is_timestamp(column.type) and column.type.tz:
            column = column.cast(ARROW_TYPES["timestamp"])
        columns[name] = column
    floating = [
        name for name, column in columns.items() if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {
            name: pc.round(column, 4) if name in floating else column
            for name, column in columns.items()
        }
    )
    order = [
        (name, "ascending")
        for name in sorted(columns, key=lambda name: name in floating)
    ]
    return pa.table(columns).take(pc.sort_indices(keys, order))


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Same columns, types and rows in any order. Only floating-point columns may differ, by rounding."""
    got = _normalize_table(actual.toArrow())
    wanted = _normalize_table(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert got.schema == wanted.schema
    assert got.num_rows == wanted.num_rows
    for name in wanted.column_names:
        if pa.types.is_floating(wanted[name].type):
            assert got[name].is_null() == wanted[name].is_null(), name
            np.testing.assert_allclose(
                got[name], wanted[name], rtol=1e-8, atol=1e-9, err_msg=name
            )
        else:
            assert got[name].equals(wanted[name]), name


def make_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """A session on the same Spark with views and settings of its own."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def executed_plan(result: DataFrame) -> str:
    """Run a query and return the plan that Spark ended up with."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sum_plan_metric(result: DataFrame, node_name: str, metric: str) -> int:
    """Run a query and add up a metric over the nodes of its final plan that have this name."""

    def total(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return total(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return total(node.plan())
        own = (
            node.metrics().apply(metric).value()
            if node.nodeName().strip() == node_name
            else 0
        )
        return own + sum(
            total(node.children().apply(child))
            for child in range(node.children().size())
        )

    execution = result._jdf.queryExecution()
    execution.toRdd().count()
    return total(execution.executedPlan())


def shuffled_rows(result: DataFrame) -> int:
    return _sum_plan_metric(result, "Exchange", "shuffleRecordsWritten")


def shuffled_bytes(result: DataFrame) -> int:
    """The size, before compression, of all that a query's shuffles move."""
    return _sum_plan_metric(result, "Exchange", "dataSize")


def scanned_rows(result: DataFrame) -> int:
    """The rows that a query decodes from Parquet, after files, row groups and pages have been skipped."""
    return _sum_plan_metric(result, "Scan parquet", "numOutputRows")


@contextmanager
def measured_writes(measure: Callable[[DataFrame], int]) -> Iterator[list[int]]:
    """Yield a list that receives the measure of every query that the block writes out."""
    measures, write = [], ClassicDataFrame.write

    def measure_and_write(rows: DataFrame):
        measures.append(measure(rows.select("*")))
        return write.fget(rows)

    with mock.patch.object(ClassicDataFrame, "write", property(measure_and_write)):
        yield measures


def rows_per_task(result: DataFrame) -> list[int]:
    """How many of a query's rows each task of its last stage produces."""
    tasks = result.select("*", spark_partition_id().alias("task")).toArrow()["task"]
    return pc.value_counts(tasks).field("counts").to_pylist()


class SimulatedStop(Exception):
    """Stands for the application being killed."""


@contextmanager
def stopped_before_marker(part_of_path: str) -> Iterator[None]:
    """Expect the block to die at the worst moment: with its data written, just before it marks that as done."""
    touch = StoragePath.touch

    def touch_or_stop(path: StoragePath) -> None:
        if part_of_path in str(path):
            raise SimulatedStop(SimulatedStop.__name__)
        touch(path)

    with mock.patch.object(StoragePath, "touch", touch_or_stop), pytest.raises(
        Exception, match=SimulatedStop.__name__
    ):
        yield
