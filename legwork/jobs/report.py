"""Job that builds the ``PNR_OD_OUTPUT`` report table from four input tables."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from legwork.jobs.basis import Basis, profile_inputs
from legwork.operators.journeys import group_into_journeys
from legwork.operators.masters import Masters
from legwork.operators.trips import get_current_legs
from legwork.operators.true_od import (
    STANDARD_OPTIONS,
    ReportOptions,
    format_collapsed_report,
    format_report,
    resolve_true_od_groups,
    collapse_duplicate_rows,
)
from legwork.paths import StoragePath
from legwork.scaling.groups import Groups
from legwork.scaling.scratch import COMPRESSION_OPTIONS
from legwork.sources.schemas import (
    BACKTRACK_MASTER,
    DELIVERIES,
    DISTANCE_MASTER,
    LEGS,
    LOCATION_MASTER,
    Layout,
)
from legwork.sources.tables import read_table, write_table
from legwork.sources.versioned import LONG_TEXT_OPTIONS, VersionedTable

logger = logging.getLogger(__name__)

# Output table name that downstream consumers depend on.
REPORT_TABLE = "PNR_OD_OUTPUT"

# Metadata file in a Parquet report that records how it was built, so incremental loads can continue from it.
BASIS_FILE = "_basis.json"

# Metrics collected during the write: rows with no published distance, and rows with no distance at all.
DISTANCE_METRICS = {
    "missing_segment_distance": "segment_source != 'master'",
    "missing_od_distance": "od_source != 'master'",
    "unresolved_segment_distance": "segment_distance IS NULL",
    "unresolved_od_distance": "od_distance IS NULL",
}


@dataclass(frozen=True)
class ReportInputs:
    """Paths and format of the report's four input tables."""

    segments: str
    distance_master: str
    location_master: str
    backtrack_master: str
    table_format: str = "parquet"

    def read_legs(self, spark: SparkSession, schema: Layout = LEGS) -> DataFrame:
        return read_table(spark, self.segments, schema, self.table_format)

    def read_masters(self, spark: SparkSession) -> Masters:
        return Masters(
            read_table(spark, self.distance_master, DISTANCE_MASTER, self.table_format),
            read_table(spark, self.location_master, LOCATION_MASTER, self.table_format),
            read_table(
                spark, self.backtrack_master, BACKTRACK_MASTER, self.table_format
            ),
        )


@dataclass(frozen=True)
class ReportRun:
    """Result of a report run: the output rows and the logged metrics."""

    rows: DataFrame
    metrics: dict[str, int]

    def metrics_table(self) -> DataFrame:
        single_row_df = self.rows.sparkSession.range(1, numPartitions=1)
        metrics_df = single_row_df.select(
            *(lit(n).cast("long").alias(metric) for metric, n in self.metrics.items())
        )
        return metrics_df.unpivot([], list(self.metrics), "metric", "n")


def get_parquet_options(journeys: Groups) -> dict[str, str]:
    """Return the report's Parquet write options, using the long-text options if there are oversized journeys."""
    return COMPRESSION_OPTIONS if journeys.oversized is None else LONG_TEXT_OPTIONS


def write_report(
    legs: DataFrame,
    masters: Masters,
    path: str,
    options: ReportOptions = STANDARD_OPTIONS,
    check: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write the report as Parquet, applying ``check`` first if given. ``path`` must not already exist."""
    journeys = group_into_journeys(legs)
    report_df = format_report(
        resolve_true_od_groups(journeys, masters, options, itinerary=True).rows, options
    )
    (check(report_df) if check else report_df).write.options(
        **get_parquet_options(journeys)
    ).parquet(path)


def replace_journeys(
    report_table: VersionedTable,
    label: str,
    legs: DataFrame,
    masters: Masters,
    options: ReportOptions,
    bookings: DataFrame | None = None,
) -> None:
    """Upsert report rows for complete journeys, replacing their existing rows, or all rows of ``bookings`` if given."""
    journeys = group_into_journeys(legs)
    report_df = format_report(
        resolve_true_od_groups(journeys, masters, options, itinerary=True).rows, options
    )
    report_table.upsert(
        report_df,
        ["PNR"],
        label,
        None if bookings is None else bookings.toDF("PNR"),
        get_parquet_options(journeys),
    )


def run_report(
    spark: SparkSession,
    inputs: ReportInputs,
    output_dir: str,
    options: ReportOptions = STANDARD_OPTIONS,
    *,
    output_format: str = "parquet",
    collapse: bool = False,
    current_only: bool = False,
    reject_conflicts: bool = False,
) -> ReportRun:
    """Overwrite ``<output>/PNR_OD_OUTPUT`` with the true OD report.

    An input that cannot be opened or does not fit its layout fails the run before anything is written, and
    a run that fails later leaves the previous report as it was.

    ``collapse`` merges equal rows. ``current_only`` leaves out redelivered and superseded legs, for which the
    legs need their ``rec_ts``. ``reject_conflicts`` fails the run if a master gives two values for one key,
    where otherwise the least is taken.
    """
    for name, value in {**asdict(inputs), "output": output_dir}.items():
        logger.info("%s: %s", name, value)
    legs = inputs.read_legs(spark, DELIVERIES if current_only else LEGS)
    masters = inputs.read_masters(spark)
    if reject_conflicts:
        masters.require_no_conflicts()
    input_counts, checksums = profile_inputs(masters, **{LEGS.name: legs})
    journeys = get_current_legs(legs) if current_only else group_into_journeys(legs)
    if collapse:
        journeys = journeys.in_small_tasks(input_counts[LEGS.name])
    resolved = resolve_true_od_groups(journeys, masters, options, itinerary=True)

    # Collect the metrics in the write stage, where Spark counts a retried task only once.
    observation = Observation()
    output_count = F.count("*").alias("output")
    metric_exprs = {
        name: expr(f"count_if({condition})").alias(name)
        for name, condition in DISTANCE_METRICS.items()
    }
    if collapse:
        collapsed_df = collapse_duplicate_rows(resolved, options, **metric_exprs)
        metric_sums = (F.sum(name).alias(name) for name in metric_exprs)
        report_df = format_collapsed_report(
            collapsed_df.observe(observation, *metric_sums, output_count), options
        )
    else:
        report_df = format_report(
            resolved.rows.observe(observation, *metric_exprs.values(), output_count),
            options,
        )
    path = f"{output_dir}/{REPORT_TABLE}"
    output_df = write_table(
        report_df,
        path,
        output_format,
        get_parquet_options(resolved) if output_format == "parquet" else {},
    )
    if output_format == "parquet":
        basis = Basis.of(
            checksums, options, collapse=collapse, current_only=current_only
        )
        basis.save(StoragePath(spark, path) / BASIS_FILE)

    metrics = input_counts | {
        name: count or 0 for name, count in observation.get.items()
    }
    for name, count in metrics.items():
        logger.info("%s: %d rows", name, count)
    return ReportRun(output_df, metrics)
