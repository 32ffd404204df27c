"""The command line: ``python -m legwork <command> ...``, or the same through ``spark-submit``."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from legwork.jobs.backfill import MonthlyReport
from legwork.jobs.distances import DistanceStore, fill_distance_gaps
from legwork.jobs.incremental import IncrementalReport
from legwork.jobs.legs import FeedStore, LegStore, validate_journeys
from legwork.jobs.release import ReleaseInputs, ReportPublisher
from legwork.jobs.report import REPORT_TABLE, ReportInputs, run_report
from legwork.jobs.retention import BookingArchive
from legwork.operators.changes import build_change_history, latest_versions
from legwork.operators.journeys import sample_journeys
from legwork.operators.masters import Distances
from legwork.operators.repair import FALLBACK_DATE_FORMATS, repair_legs
from legwork.operators.true_od import STANDARD_OPTIONS, ReportOptions
from legwork.plans import get_query_catalog
from legwork.plans.dataset import Dataset
from legwork.session import build_session
from legwork.sources import schemas
from legwork.sources.tables import (
    read_file_stream,
    read_feed_files,
    read_table,
    write_table,
)
from legwork.sources.versioned import VersionedTable
from legwork.streaming.changes import latest_change_stream, quick_cancellation_stream
from legwork.streaming.journeys import od_totals_stream, report_stream
from legwork.streaming.legs import enrichment_stream, missing_distance_stream
from legwork.streaming.runner import StreamJob
from legwork.views import register_views

PATHS = {
    "segments": "table of booking legs",
    "distance_master": "table of published distances",
    "revised_master": "table of published distances that replaces the distance master",
    "location_master": "table of airport coordinates",
    "backtrack_master": "table of exception pairs",
    "changes": "log of inserted, updated and deleted legs",
    "revisions": "dated corrections to the distance master",
    "feed": "delivered CSV files: a folder or a pattern",
    "feed_lines": "table of delivered CSV lines",
    "data_dir": "folder that holds the tables as <name>.parquet",
    "table": "versioned table, as the merge and stream commands leave it",
    "output": "folder to write to",
}
DISTANCE_PATHS = ["segments", "distance_master", "location_master", "output"]
REPORT_PATHS = [*DISTANCE_PATHS[:-1], "backtrack_master", "output"]


class Commands:
    """One method per command. The first line of its docstring is the command's help."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    def report(self) -> None:
        """Overwrite the true OD report."""
        run_report(
            self.spark,
            self._inputs(),
            self.args.output,
            self._options(),
            output_format=self.args.output_format,
            collapse=self.args.collapse,
            current_only=self.args.current_only,
            reject_conflicts=self.args.reject_conflicts,
        )

    def backfill(self) -> None:
        """Build the missing months of a report that is stored by flight month."""
        args, inputs = self.args, self._inputs()
        legs = inputs.read_legs(self.spark)
        masters = inputs.read_masters(self.spark)
        stored = MonthlyReport(self.spark, f"{args.output}/{REPORT_TABLE}")
        stored.build(
            legs,
            masters,
            args.first_month,
            args.last_month,
            args.rebuild,
            self._options(),
        )

    def update_report(self) -> None:
        """Apply a load of changes to a stored report, which the first call creates or takes over."""
        self._stored_report().apply(self._changes(), self.args.load)

    def restate_report(self) -> None:
        """Move a stored report on to a revised distance master, which later updates must then name."""
        self._stored_report().restate(
            self._read(self.args.revised_master, schemas.DISTANCE_MASTER),
            self.args.load,
        )

    def release(self) -> None:
        """Take feed, changes and revisions through validation to a published report, and print its folder."""
        args = self.args
        releases = ReportPublisher(self.spark, self.args.output, self._options())
        releases.release(
            ReleaseInputs(self._inputs(), args.feed_lines, args.changes, args.revisions)
        )
        print(releases.editions.current())

    def purge(self) -> None:
        """Erase expired bookings from stored legs, changes and report, and list the folders left to remove."""
        archive = BookingArchive(self.spark, self.args.output)
        masters = self._inputs().read_masters(self.spark)
        archive.initialize(
            self._read(self.args.segments, schemas.SEGMENTS), self._changes(), masters
        )
        write_table(archive.purge(self.args.cutoff), self._table("purge_counts"))
        print(*archive.editions.obsolete_folders(), sep="\n")

    def ingest(self) -> None:
        """Load new CSV files into a typed table and a quarantine."""
        FeedStore(self.spark, self.args.output).ingest(
            read_feed_files(self.spark, self.args.feed)
        )

    def repair(self) -> None:
        """Write the legs with their codes and dates in standard form."""
        locations = self._read(self.args.location_master, schemas.LOCATION_MASTER)
        repaired = repair_legs(
            self._read(self.args.segments, schemas.SEGMENTS),
            locations,
            self.args.date_formats,
        )
        write_table(repaired, self._table("repaired_segments"))

    def validate(self) -> None:
        """Split the legs into sound and faulty journeys."""
        locations = self._read(self.args.location_master, schemas.LOCATION_MASTER)
        validate_journeys(
            self._read(self.args.segments, schemas.SEGMENTS),
            locations,
            self.args.output,
        )

    def latest_versions(self) -> None:
        """Write the current row of every leg."""
        write_table(
            latest_versions(self._read(self.args.segments, schemas.SEGMENTS)),
            self._table("current_segments"),
        )

    def sample(self) -> None:
        """Write a repeatable sample of whole bookings."""
        segments = self._read(self.args.segments, schemas.SEGMENTS)
        write_table(
            sample_journeys(segments, self.args.rate, self.args.seed),
            self._table("sampled_segments"),
        )

    def history(self) -> None:
        """Write the versions of changed legs with their validity periods."""
        write_table(
            build_change_history(self._changes()), self._table("segment_history")
        )

    def merge(self) -> None:
        """Merge a load of changes into a stored copy of the legs, which the first call creates."""
        store = LegStore(self.spark, self.args.output)
        store.initialize(self._read(self.args.segments, schemas.LEGS))
        store.merge(self._changes(), self.args.load)

    def revise_distances(self) -> None:
        """Apply a load of revisions to a stored copy of the distance master, which the first call creates."""
        store = DistanceStore(self.spark, self.args.output)
        store.initialize(self._read(self.args.distance_master, schemas.DISTANCE_MASTER))
        store.revise(
            self._read(self.args.revisions, schemas.DISTANCE_REVISIONS), self.args.load
        )

    def fill_distances(self) -> None:
        """Write a distance master that is completed with great circles."""
        fill_distance_gaps(
            self._read(self.args.segments, schemas.LEGS),
            self._distances(),
            self.args.output,
        )

    def compact(self) -> None:
        """Fold a versioned table into one snapshot, and list the folders that it no longer needs."""
        table = VersionedTable(self.spark, self.args.table)
        table.compact()
        print(*table.obsolete_folders(), sep="\n")

    def export(self) -> None:
        """Write the current rows of a versioned table as a plain one, which any tool can read."""
        self._deliver(VersionedTable(self.spark, self.args.table).read(), "exported")

    def query(self) -> None:
        """Run a ready-made query, and write its result or show its first rows."""
        self._deliver(
            get_query_catalog()[self.args.name](self.spark, self.args.data_dir),
            self.args.name,
        )

    def sql(self) -> None:
        """Run a SQL statement over the report's inputs and stages, and write its result or show its first rows."""
        data = Dataset(self.spark, self.args.data_dir)
        register_views(data.read(schemas.LEGS), data.masters(), self._options())
        self._deliver(self.spark.sql(self.args.statement), "sql_result")

    def stream_report(self) -> None:
        """Keep the true OD report current as files of legs arrive."""
        masters = self._inputs().read_masters(self.spark)
        self._run(
            report_stream(
                self._arriving_legs(), masters, self.args.output, self._options()
            )
        )

    def stream_enrichment(self) -> None:
        """Append each arriving leg once, with its distance and exception flag."""
        masters = self._inputs().read_masters(self.spark)
        self._run(enrichment_stream(self._arriving_legs(), masters, self.args.output))

    def stream_missing_distances(self) -> None:
        """Count arriving legs without a distance, over sliding weeks."""
        self._run(
            missing_distance_stream(
                self._arriving_legs(), self._distances(), self.args.output
            )
        )

    def stream_od_totals(self) -> None:
        """Keep journey counts per OD."""
        self._run(od_totals_stream(self._arriving_legs(), self.args.output))

    def stream_latest_changes(self) -> None:
        """Keep the latest state of every changed leg."""
        self._run(latest_change_stream(self._arriving_changes(), self.args.output))

    def stream_cancellations(self) -> None:
        """Append the legs that are deleted within a day of being written."""
        self._run(
            quick_cancellation_stream(
                self._arriving_legs(), self._arriving_changes(), self.args.output
            )
        )

    def _read(self, path: str, layout: schemas.Layout) -> DataFrame:
        return read_table(self.spark, path, layout, self.args.table_format)

    def _table(self, name: str) -> str:
        return f"{self.args.output}/{name}"

    def _deliver(self, result: DataFrame, name: str) -> None:
        if self.args.output:
            write_table(result, self._table(name), self.args.output_format)
        else:
            result.show()

    def _inputs(self) -> ReportInputs:
        return ReportInputs(
            *(getattr(self.args, field.name) for field in fields(ReportInputs))
        )

    def _options(self) -> ReportOptions:
        return ReportOptions(
            *(getattr(self.args, field.name) for field in fields(ReportOptions))
        )

    def _stored_report(self) -> IncrementalReport:
        legs = self._inputs().read_legs(self.spark)
        masters = self._inputs().read_masters(self.spark)
        return IncrementalReport(self.args.output, legs, masters, self._options())

    def _changes(self) -> DataFrame:
        return self._read(self.args.changes, schemas.SEGMENT_CHANGES)

    def _distances(self) -> Distances:
        return Distances.of(
            self._read(self.args.distance_master, schemas.DISTANCE_MASTER),
            self._read(self.args.location_master, schemas.LOCATION_MASTER),
        )

    def _arriving_legs(self) -> DataFrame:
        return read_file_stream(
            self.spark,
            self.args.segments,
            schemas.DELIVERIES,
            self.args.files_per_batch,
        )

    def _arriving_changes(self) -> DataFrame:
        return read_file_stream(
            self.spark,
            self.args.changes,
            schemas.SEGMENT_CHANGES,
            self.args.files_per_batch,
        )

    def _run(self, job: StreamJob) -> None:
        job.start(self.args.every).awaitTermination()


def _build_report_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group("report options").add_argument
    add(
        "--own-carrier",
        default=STANDARD_OPTIONS.own_carrier,
        help="carrier of the online columns (default: %(default)s)",
    )
    add(
        "--unsigned-coordinates",
        dest="signed_coordinates",
        action="store_false",
        help="ignore hemispheres",
    )
    add(
        "--label-with-leg",
        action="store_true",
        help="always label a row with the leg's own airports",
    )
    add(
        "--whole-journey",
        action="store_true",
        help="compare the OD with the journey's total distance",
    )
    add(
        "--origin-separator",
        default=STANDARD_OPTIONS.origin_separator,
        help="text after an itinerary's origin",
    )
    add("--strict-dates", action="store_true", help="fail on an invalid flight date")
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="legwork", description="Origin-destination analytics for bookings."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    reads, writes, loads, streams = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    reads.add_argument(
        "--table-format",
        default="parquet",
        help="format of the inputs (default: %(default)s)",
    )
    writes.add_argument(
        "--output-format",
        default="parquet",
        help="format of the output (default: %(default)s)",
    )
    loads.add_argument(
        "--load",
        required=True,
        help="name of this load; a finished load is not applied again",
    )
    streams.add_argument(
        "--every", help='interval such as "5 minutes"; without it, stop once caught up'
    )
    streams.add_argument(
        "--files-per-batch", type=int, default=1000, help="default: %(default)s"
    )
    reports = _build_report_options_parser()

    def command(
        run: Callable, paths: Sequence[str], *parents: argparse.ArgumentParser
    ) -> Callable:
        summary = inspect.getdoc(run)
        sub = commands.add_parser(
            run.__name__.replace("_", "-"),
            parents=parents,
            help=summary,
            description=summary,
        )
        for path in paths:
            sub.add_argument(
                f"--{path.replace('_', '-')}",
                required=True,
                metavar="PATH",
                help=PATHS[path],
            )
        sub.set_defaults(run=run)
        return sub.add_argument

    add = command(Commands.report, REPORT_PATHS, reads, writes, reports)
    add("--collapse", action="store_true", help="merge equal rows")
    add(
        "--current-only",
        action="store_true",
        help="leave out redelivered and superseded legs",
    )
    add(
        "--reject-conflicts",
        action="store_true",
        help="fail if a master gives two values for one key",
    )

    add = command(Commands.backfill, REPORT_PATHS, reads, reports)
    add("--first-month", metavar="YYYY-MM")
    add("--last-month", metavar="YYYY-MM", help="without it, undated legs are included")
    add("--rebuild", action="store_true", help="write finished months again")

    command(Commands.update_report, [*REPORT_PATHS, "changes"], reads, loads, reports)
    command(
        Commands.restate_report,
        [*REPORT_PATHS, "revised_master"],
        reads,
        loads,
        reports,
    )
    command(
        Commands.release,
        [*REPORT_PATHS, "feed_lines", "changes", "revisions"],
        reads,
        reports,
    )
    command(Commands.ingest, ["feed", "output"])

    add = command(Commands.purge, [*REPORT_PATHS, "changes"], reads)
    add(
        "--cutoff",
        required=True,
        type=dt.date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="first day that is retained",
    )

    add = command(Commands.repair, ["segments", "location_master", "output"], reads)
    add(
        "--date-formats",
        nargs="*",
        default=FALLBACK_DATE_FORMATS,
        help="Spark date patterns (default: %(default)s)",
    )

    command(Commands.validate, ["segments", "location_master", "output"], reads)
    command(Commands.latest_versions, ["segments", "output"], reads)

    add = command(Commands.sample, ["segments", "output"], reads)
    add("--rate", type=float, default=0.1, help="default: %(default)s")
    add("--seed", type=int, default=0, help="default: %(default)s")

    command(Commands.history, ["changes", "output"], reads)
    command(Commands.merge, ["segments", "changes", "output"], reads, loads)
    command(
        Commands.revise_distances,
        ["distance_master", "revisions", "output"],
        reads,
        loads,
    )
    command(Commands.fill_distances, DISTANCE_PATHS, reads)
    command(Commands.compact, ["table"])
    command(Commands.export, ["table", "output"], writes)

    add = command(Commands.query, ["data_dir"], writes)
    add("name", choices=get_query_catalog(), metavar="name", help="one of: %(choices)s")
    add("--output", metavar="PATH", help=PATHS["output"])

    add = command(Commands.sql, ["data_dir"], writes, reports)
    add(
        "statement",
        help="such as: SELECT true_od, count(*) FROM true_od_report GROUP BY true_od",
    )
    add("--output", metavar="PATH", help=PATHS["output"])

    command(Commands.stream_report, REPORT_PATHS, reads, streams, reports)
    command(Commands.stream_enrichment, REPORT_PATHS, reads, streams)
    command(Commands.stream_missing_distances, DISTANCE_PATHS, reads, streams)
    command(Commands.stream_od_totals, ["segments", "output"], streams)
    command(Commands.stream_latest_changes, ["changes", "output"], streams)
    command(Commands.stream_cancellations, ["segments", "changes", "output"], streams)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("legwork").setLevel(logging.INFO)
    args.run(Commands(build_session(), args))
