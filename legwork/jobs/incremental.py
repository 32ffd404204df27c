"""Incremental updates to the stored report from leg changes and distance revisions."""

import logging
from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame

from legwork.jobs.basis import Basis, BasisMismatchError, profile_inputs
from legwork.jobs.journal import ChangeJournal
from legwork.jobs.report import BASIS_FILE, REPORT_TABLE, replace_journeys
from legwork.operators.changes import has_valid_change_type, merge_changes
from legwork.operators.masters import Masters
from legwork.operators.revisions import find_bookings_on_pairs, find_changed_pairs
from legwork.operators.true_od import STANDARD_OPTIONS, ReportOptions
from legwork.paths import StoragePath
from legwork.scaling.scratch import COMPRESSION_OPTIONS, materialize, scratch_scope
from legwork.sources.publishing import PLAIN, detect_layout, replacing
from legwork.sources.schemas import DISTANCE_MASTER, LEGS
from legwork.sources.versioned import INITIAL_LABEL, LONG_TEXT_OPTIONS, VersionedTable

logger = logging.getLogger(__name__)


class IncrementalReport:
    """Incrementally maintained report over ``base_legs`` and all loads applied so far.

    The first run copies the base legs into a table clustered by booking, so a load reads little more than the
    affected journeys. Unaffected rows are never recomputed, so a load is rejected unless its master tables and
    options match those used to build the stored report.
    """

    def __init__(
        self,
        base_dir: str,
        base_legs: DataFrame,
        masters: Masters,
        options: ReportOptions = STANDARD_OPTIONS,
    ):
        self._spark = base_legs.sparkSession
        self._folder = StoragePath(self._spark, base_dir)
        self.report = VersionedTable(self._spark, f"{base_dir}/{REPORT_TABLE}")
        self.legs = VersionedTable(
            self._spark, f"{base_dir}/base_legs", cluster_by="pnrhash"
        )
        self.changes = ChangeJournal(
            self._spark,
            f"{base_dir}/changes",
            "change_id",
            has_valid_change_type(),
            ["pnrhash"],
        )
        self._base_legs = base_legs
        self._masters = masters
        self._options = options
        self._basis = self._basis_of(masters)

    def initialize(self) -> None:
        """Write the initial report if it does not exist, or migrate a plain table written by the report job."""
        report_path = self._folder / REPORT_TABLE
        if detect_layout(report_path) == PLAIN:
            self._take_over(report_path)
        elif not self.report.has(INITIAL_LABEL):
            self._basis.save(self._basis_file(INITIAL_LABEL))
            replace_journeys(
                self.report,
                INITIAL_LABEL,
                self._base_legs,
                self._masters,
                self._options,
            )
        self.legs.overwrite(self._base_legs.select(*LEGS.columns), INITIAL_LABEL)

    def apply(self, changes: DataFrame, load_id: str) -> None:
        """Recompute the journeys affected by a load and replace their rows. Completed loads are skipped."""
        if self._is_due(load_id):
            bookings, change_history = self.changes.record(changes, load_id)
            self._rewrite(bookings, change_history, self._masters, self._basis, load_id)

    def restate(self, distance_master: DataFrame, load_id: str) -> None:
        """Switch to a revised distance master, rewriting only the journeys that use a changed distance."""
        revised_masters = replace(
            self._masters, distance_master=DISTANCE_MASTER.conform(distance_master)
        )
        basis = self._basis_of(revised_masters)
        if self._is_due(load_id):
            legs = self.legs.read()
            journal = self.changes.accepted
            if journal.exists():
                legs = merge_changes(legs, journal.read())
            with scratch_scope(self._spark):
                changed_pairs = materialize(
                    find_changed_pairs(self._masters.distance_master, distance_master)
                )
                bookings = materialize(
                    find_bookings_on_pairs(legs, changed_pairs),
                    options=COMPRESSION_OPTIONS,
                )
                self._rewrite(
                    bookings,
                    journal.rows_with(bookings),
                    revised_masters,
                    basis,
                    load_id,
                )
        self._masters, self._basis = revised_masters, basis

    def _take_over(self, report_path: StoragePath) -> None:
        self._basis.require_saved_at(report_path / BASIS_FILE)
        existing_report = self._spark.read.parquet(str(report_path))
        if existing_report.count() != self._base_legs.count():
            raise BasisMismatchError(
                f"{report_path} does not have one row for each of the given legs"
            )
        self._basis.save(self._basis_file(INITIAL_LABEL))
        with replacing(report_path) as path:
            VersionedTable(self._spark, path).overwrite(
                existing_report, INITIAL_LABEL, LONG_TEXT_OPTIONS
            )

    def _is_due(self, load_id: str) -> bool:
        self.initialize()
        if self.report.has(load_id):
            logger.info("load %s has been applied before", load_id)
            return False
        # A load's basis takes effect only once the load commits. Compactions change no rows, so they have no basis.
        basis_files = (
            self._basis_file(version.label) for version in self.report.versions()
        )
        self._basis.require_saved_at(
            next(
                filter(StoragePath.exists, basis_files), self._basis_file(INITIAL_LABEL)
            )
        )
        return True

    def _rewrite(
        self,
        bookings: DataFrame,
        changes: DataFrame | None,
        masters: Masters,
        basis: Basis,
        load_id: str,
    ) -> None:
        basis.save(self._basis_file(load_id))
        with scratch_scope(self._spark):
            legs = materialize(
                self.legs.rows_with(bookings), options=COMPRESSION_OPTIONS
            )
            if changes is not None:
                merged = merge_changes(
                    legs, materialize(changes, options=COMPRESSION_OPTIONS)
                )
                legs = materialize(
                    merged.select(*LEGS.columns), options=COMPRESSION_OPTIONS
                )
            replace_journeys(
                self.report, load_id, legs, masters, self._options, bookings
            )
        self.report.keep_reads_cheap()
        logger.info("load %s is applied", load_id)

    def _basis_of(self, masters: Masters) -> Basis:
        _, checksums = profile_inputs(masters)
        return Basis.of(checksums, self._options)

    def _basis_file(self, load_id: str) -> StoragePath:
        return self._folder / "basis" / f"{quote(load_id, safe='')}.json"
