"""Build a report from feed files, changes and distance revisions, and publish it atomically."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from legwork.jobs.basis import profile_inputs
from legwork.jobs.editions import VersionedTableStore
from legwork.jobs.report import REPORT_TABLE, ReportInputs, write_report
from legwork.operators.changes import has_valid_change_type, merge_changes
from legwork.operators.feed import get_accepted_legs, validate_lines, get_rejected_lines
from legwork.operators.quality import QUALITY_CHECKS, check_journey_quality
from legwork.operators.revisions import apply_revisions, is_usable_revision
from legwork.operators.true_od import STANDARD_OPTIONS, ReportOptions
from legwork.paths import StoragePath
from legwork.scaling.joins import join_group_values
from legwork.scaling.scratch import COMPRESSION_OPTIONS, materialize, scratch_scope
from legwork.scaling.sieves import split_by_keys
from legwork.sources.schemas import (
    DISTANCE_MASTER,
    DISTANCE_REVISIONS,
    LEGS,
    SEGMENT_CHANGES,
    SEGMENT_FEED,
)
from legwork.sources.tables import read_table

logger = logging.getLogger(__name__)

QUARANTINE_TABLES = (
    "quarantined_lines",
    "quarantined_changes",
    "quarantined_revisions",
    "quarantined_journeys",
)


@dataclass(frozen=True)
class ReleaseInputs:
    """The report inputs plus the paths of the feed, change and revision tables, all in the same format."""

    report: ReportInputs
    feed_lines: str
    changes: str
    revisions: str


class ReportPublisher:
    """Publishes ``PNR_OD_OUTPUT`` together with its quarantined rows.

    Each run depends only on its inputs and writes a new version. A failed run raises its error and publishes
    nothing, so the last good report stays in place and a rerun never drops or duplicates rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        options: ReportOptions = STANDARD_OPTIONS,
    ):
        self.spark, self.options = spark, options
        self.editions = VersionedTableStore(spark, base_path)

    def report(self) -> DataFrame:
        return self.editions.read(REPORT_TABLE)

    def publish_as_delivered(self, inputs: ReportInputs) -> None:
        """Publish the report from the legs and master tables as is, without validation."""
        with self._run(inputs) as version_dir:
            legs = inputs.read_legs(self.spark)
            masters = inputs.read_masters(self.spark)
            logger.info(
                "rows read: %s", profile_inputs(masters, **{LEGS.name: legs})[0]
            )
            write_report(legs, masters, str(version_dir / REPORT_TABLE), self.options)

    def release(
        self,
        inputs: ReleaseInputs,
        check: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append the feed's legs, merge the changes, and publish a report on valid journeys using revised distances.

        Rejected lines, changes of unknown type, unusable revisions and the legs of invalid journeys are written to
        :data:`QUARANTINE_TABLES`. ``check`` can add assertions to the report rows, which are evaluated during the write.
        """
        with self._run(inputs) as version_dir:
            paths = (
                inputs.report.segments,
                inputs.feed_lines,
                inputs.changes,
                inputs.revisions,
            )
            tables = {
                schema.name: read_table(
                    self.spark, path, schema, inputs.report.table_format
                )
                for path, schema in zip(
                    paths, (LEGS, SEGMENT_FEED, SEGMENT_CHANGES, DISTANCE_REVISIONS)
                )
            }
            masters = inputs.report.read_masters(self.spark)
            logger.info("rows read: %s", profile_inputs(masters, **tables)[0])
            legs, feed, changes, revisions = tables.values()

            validated_lines = materialize(
                validate_lines(feed), options=COMPRESSION_OPTIONS
            )
            all_legs = legs.union(
                get_accepted_legs(validated_lines).select(*LEGS.columns)
            )
            merged_legs = materialize(
                merge_changes(all_legs, changes), options=COMPRESSION_OPTIONS
            )
            invalid_journeys = check_journey_quality(
                merged_legs, masters.location_master
            ).where("quarantined")
            invalid_journeys = materialize(
                invalid_journeys.select("pnrhash", *QUALITY_CHECKS),
                options=COMPRESSION_OPTIONS,
            )
            invalid_legs, valid_legs = split_by_keys(
                merged_legs, invalid_journeys.select("pnrhash")
            )
            quarantine_dfs = (
                get_rejected_lines(validated_lines),
                changes.where(~has_valid_change_type()),
                revisions.where(~is_usable_revision()),
                join_group_values(invalid_legs, invalid_journeys, ["pnrhash"]),
            )
            for name, df in zip(QUARANTINE_TABLES, quarantine_dfs):
                df.write.options(**COMPRESSION_OPTIONS).parquet(str(version_dir / name))

            revised_distances = materialize(
                apply_revisions(masters.distance_master, revisions).select(
                    *DISTANCE_MASTER.columns
                )
            )
            masters = replace(masters, distance_master=revised_distances)
            write_report(
                valid_legs.select(*LEGS.columns),
                masters,
                str(version_dir / REPORT_TABLE),
                self.options,
                check,
            )

    @contextmanager
    def _run(self, inputs: ReportInputs | ReleaseInputs) -> Iterator[StoragePath]:
        logger.info("inputs: %s", asdict(inputs))
        try:
            with scratch_scope(self.spark), self.editions.publishing() as version_dir:
                yield version_dir
                row_counts = {
                    name: self.spark.read.parquet(str(version_dir / name)).count()
                    for name in version_dir.names()
                }
        except Exception as error:
            logger.error("the release failed: %s", str(error).partition("\n")[0])
            raise
        logger.info("published %s with rows: %s", version_dir, row_counts)


def compute_carrier_totals(report: DataFrame) -> DataFrame:
    """Return per-carrier control totals for reconciling two releases. Null carriers are grouped under ``?``."""
    return report.groupBy(coalesce("IssueAirlineCode", lit("?")).alias("carrier")).agg(
        count("*").alias("n_rows"),
        count_distinct("PNR").alias("n_journeys"),
        count_distinct("true_od").alias("n_true_ods"),
        F.sum("true_od_distance").alias("true_od_km"),
    )
