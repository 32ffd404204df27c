"""Jobs that ingest, update and validate the legs table."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from legwork.jobs.journal import ChangeJournal
from legwork.operators.changes import get_upserted_legs, has_valid_change_type
from legwork.operators.feed import (
    ACCEPTED_STATUS,
    get_accepted_legs,
    validate_lines,
    get_rejected_lines,
)
from legwork.operators.quality import check_journey_quality
from legwork.paths import StoragePath
from legwork.scaling.joins import join_group_values, null_safe_anti_join
from legwork.scaling.scratch import materialize, scratch_scope
from legwork.sources.publishing import replacing
from legwork.sources.schemas import LEG_KEY, LEGS
from legwork.sources.tables import write_table
from legwork.sources.versioned import INITIAL_LABEL, VersionedTable

logger = logging.getLogger(__name__)


class FeedStore:
    """Stores ingested CSV files as two tables: typed ``legs`` and a ``quarantine`` of rejected lines with their raw text.

    The small ``files`` table tracks which files have been loaded into each of them.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.legs = VersionedTable(spark, f"{base_path}/legs")
        self.quarantine = VersionedTable(spark, f"{base_path}/quarantine")
        self.files = VersionedTable(spark, f"{base_path}/files")

    def ingest(self, lines: DataFrame) -> None:
        """Append lines from files that have not been loaded yet. Files are identified by ``file_name``.

        If a run fails between the two table writes, any later run with the same files completes the load.
        """
        tables = {"legs": self.legs, "quarantine": self.quarantine}
        load_id = f"ingest-{uuid.uuid4().hex}"
        for name, table in tables.items():
            latest_version = next(table.versions(), None)
            # A table only needs to be scanned for its file names after an interrupted run or a compaction.
            if latest_version and not self.files.has(f"{name} {latest_version.label}"):
                self._note(name, table.read(), latest_version.label)
        with scratch_scope(lines.sparkSession):
            validated_lines = materialize(
                validate_lines(self._new_to("quarantine", lines))
            )
            if self.quarantine.exists() and validated_lines.isEmpty():
                return
            new_rows = {
                "legs": self._new_to("legs", get_accepted_legs(validated_lines)),
                "quarantine": get_rejected_lines(validated_lines),
            }
            for name, table in tables.items():
                table.append(new_rows[name], load_id)
                self._note(name, validated_lines, load_id)
        self.files.keep_few_versions()

    def _note(self, table_name: str, df: DataFrame, load_id: str) -> None:
        self.files.append(
            df.select("file_name", lit(table_name).alias("stored_in")).distinct(),
            f"{table_name} {load_id}",
        )

    def _new_to(self, table_name: str, df: DataFrame) -> DataFrame:
        if not self.files.exists():
            return df
        return null_safe_anti_join(
            df, self.files.read().where(col("stored_in") == table_name), ["file_name"]
        )

    def lines(self) -> DataFrame:
        """Return every stored line with its status and, if it was accepted, its parsed leg."""
        accepted_lines = self.legs.read().withColumn("status", lit(ACCEPTED_STATUS))
        all_lines = accepted_lines.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_lines.select("line_id", "file_name", "status", *LEGS.columns)


class LegStore:
    """Maintains a copy of the legs table under ``legs`` by merging in change log batches."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.legs = VersionedTable(spark, f"{base_path}/legs")
        self.changes = ChangeJournal(
            spark, f"{base_path}/changes", "change_id", has_valid_change_type(), LEG_KEY
        )

    def initialize(self, legs: DataFrame) -> None:
        """Write the initial snapshot if it does not exist yet."""
        self.legs.overwrite(
            legs.select(*LEGS.columns, lit(None).cast("long").alias("change_id")),
            INITIAL_LABEL,
        )

    def merge(self, changes: DataFrame, load_id: str) -> None:
        """Merge a batch of changes idempotently. Only changed legs are written until compaction is worthwhile."""
        if self.legs.has(load_id):
            logger.info("load %s has been merged before", load_id)
            return
        affected_keys, change_history = self.changes.record(changes, load_id)
        self.legs.upsert(
            get_upserted_legs(change_history), LEG_KEY, load_id, affected_keys
        )
        self.legs.keep_reads_cheap()


def validate_journeys(
    segments: DataFrame, location_master: DataFrame, output_dir: str
) -> DataFrame:
    """Split segments into valid and invalid journeys, and return the stored quality check results per journey.

    Both outputs, ``segments/verdict=clean`` and ``segments/verdict=quarantine``, have the input
    columns. They are produced by a single write, so every row lands in exactly one of them.
    """
    quality_results = write_table(
        check_journey_quality(LEGS.conform(segments), location_master),
        f"{output_dir}/faults",
    )
    invalid_journeys = quality_results.where("quarantined").select(
        "pnrhash", lit("quarantine").alias("verdict")
    )
    labeled_segments = join_group_values(
        segments, materialize(invalid_journeys), ["pnrhash"]
    ).fillna({"verdict": "clean"})
    with replacing(
        StoragePath(segments.sparkSession, output_dir) / "segments"
    ) as staging_dir:
        labeled_segments.write.partitionBy("verdict").parquet(staging_dir)
        for partition_path in (
            f"{staging_dir}/verdict=clean",
            f"{staging_dir}/verdict=quarantine",
        ):
            segments.limit(0).write.parquet(partition_path, mode="ignore")
    return quality_results
