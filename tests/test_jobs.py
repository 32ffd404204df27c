"""Tests for jobs that maintain tables: stored output, crash recovery, idempotency and out-of-order loads."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from legwork.jobs.backfill import MonthlyReport
from legwork.jobs.basis import BasisMismatchError
from legwork.jobs.distances import DistanceStore, fill_distance_gaps
from legwork.jobs.incremental import IncrementalReport
from legwork.jobs.legs import FeedStore, LegStore, validate_journeys
from legwork.jobs.report import REPORT_TABLE, run_report
from legwork.operators.true_od import LITERAL_OPTIONS, STANDARD_OPTIONS
from legwork.plans.dataset import Dataset
from legwork.scaling.limits import GROUP_ROWS
from legwork.sources.publishing import LayoutError
from legwork.sources.schemas import (
    DISTANCE_MASTER,
    DISTANCE_REVISIONS,
    LEG_VALUES,
    LEGS,
    LOCATION_MASTER,
    SEGMENT_CHANGES,
    SEGMENT_FEED,
    SEGMENTS,
    SchemaError,
)
from legwork.sources.tables import read_feed_files, read_table
from tests.support import (
    KM_PER_DEGREE,
    assert_same_rows,
    run_reference_query,
    make_df,
    utc_timestamp,
    make_masters,
    measured_writes,
    collect_sorted_rows,
    scanned_rows,
    make_session,
    shuffled_bytes,
    stopped_before_marker,
    write_dataset,
)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


class TestBackfill:

    def test_rebuild_clears_month_whose_legs_moved(self, spark, tmp_path):
        job = MonthlyReport(spark, str(tmp_path))
        masters = make_masters(spark)
        job.build(
            make_df(spark, LEGS, [("b", 1, "A", "B", "EY", "2024-01-31")]), masters
        )
        job.build(
            make_df(spark, LEGS, [("b", 1, "A", "B", "EY", "2024-02-01")]),
            masters,
            rebuild=True,
        )
        assert collect_sorted_rows(job.summary(), "flight_month", "n_rows") == [
            ("2024-02", 1)
        ]

    def test_rejects_malformed_month(self, spark, messy, tmp_path):
        with pytest.raises(ValueError, match="yyyy-MM"):
            MonthlyReport(spark, str(tmp_path)).build(
                messy.read(LEGS), make_masters(spark), "2024-1"
            )


class TestIncrementalReport:
    def test_rewrites_only_changed_journeys(self, spark, tmp_path):
        legs = make_df(
            spark,
            LEGS,
            [
                (booking, 1, "A", "B", "EY")
                for booking in ("kept", "extended", "cancelled")
            ],
        )
        ts = utc_timestamp("2024-01-01")
        changes = [
            (1, ts, "I", "extended", 2, "B", "C", "K1"),
            (2, ts, "D", "cancelled", 1),
            (3, ts, "x", "kept", 1),
        ]
        job = IncrementalReport(str(tmp_path), legs, make_masters(spark))
        job.apply(make_df(spark, SEGMENT_CHANGES, changes), "load")

        extended_rows = [("extended", "AEY B K1 C")] * 2
        assert (
            collect_sorted_rows(
                job.report.written_by("load"), "PNR", "journey_operating"
            )
            == extended_rows
        )
        assert collect_sorted_rows(job.report.read(), "PNR", "journey_operating") == [
            *extended_rows,
            ("kept", "AEY B"),
        ]

    def test_distance_revision_applies_only_to_affected_journeys_and_later_loads(
        self, spark, tmp_path
    ):
        def insert_leg(change_id: int, *leg) -> None:
            job.apply(
                make_df(
                    spark,
                    SEGMENT_CHANGES,
                    [(change_id, utc_timestamp("2024-01-01"), "I", *leg)],
                ),
                str(change_id),
            )

        legs = make_df(spark, LEGS, [("kept", 1, "A", "B"), ("extended", 1, "A", "B")])
        job = IncrementalReport(
            str(tmp_path), legs, make_masters(spark, [("A", "B", 1.0)])
        )
        insert_leg(1, "extended", 2, "B", "C")
        job.restate(
            make_df(spark, DISTANCE_MASTER, [("A", "B", 1.0), ("A", "C", 9.0)]),
            "revision",
        )
        insert_leg(2, "new", 1, "A", "C")

        assert (
            collect_sorted_rows(job.report.written_by("revision"), "PNR")
            == [("extended",)] * 2
        )
        distances = collect_sorted_rows(job.report.read(), "PNR", "true_od_distance")
        assert distances == [
            ("extended", 9.0),
            ("extended", 9.0),
            ("kept", 1.0),
            ("new", 9.0),
        ]

    def test_small_load_scans_small_fraction_of_stored_rows(self, spark, tmp_path):
        leg_exprs = [
            "md5(string(id div 2)) AS pnrhash",
            "int(id % 2) AS seg_seq_nbr",
            *(f"'A' AS {c}" for c in LEG_VALUES),
        ]

        def make_updates(start: int, end: int):
            change_exprs = (
                "id AS change_id",
                "timestamp_seconds(id) AS change_ts",
                "'U' AS change_type",
            )
            return spark.range(start, end).selectExpr(*change_exprs, *leg_exprs)

        job = IncrementalReport(
            str(tmp_path),
            spark.range(200_000).selectExpr(*leg_exprs),
            make_masters(spark),
        )
        job.initialize()
        for i in range(20):
            job.changes.accepted.append(
                make_updates(10_000 * i, 10_000 * (i + 1)), f"earlier {i}"
            )
        with measured_writes(scanned_rows) as scan_counts:
            job.apply(make_updates(7, 8), "one booking")
        assert job.report.written_by("one booking").count() == 2
        assert 0 < sum(scan_counts) < 0.15 * 400_000

    def test_converts_batch_report_to_versioned_table_and_applies_delete(
        self, spark, tmp_path
    ):
        tables = {"pnr_segments": [("kept", 1, "A", "B"), ("deleted", 1, "A", "B")]}
        dataset = Dataset(spark, write_dataset(tmp_path / "in", tables))
        output_dir = str(tmp_path / "out")
        deletes = make_df(
            spark,
            SEGMENT_CHANGES,
            [(1, utc_timestamp("2024-01-01"), "D", "deleted", 1)],
        )
        job = IncrementalReport(output_dir, dataset.read(LEGS), dataset.masters())
        run_report(spark, dataset.report_inputs(), output_dir, collapse=True)
        with pytest.raises(BasisMismatchError, match="collapse"):
            job.apply(deletes, "load")

        run_report(spark, dataset.report_inputs(), output_dir)
        with pytest.raises(BasisMismatchError, match="one row for each"):
            IncrementalReport(
                output_dir, dataset.read(LEGS).limit(1), dataset.masters()
            ).apply(deletes, "load")
        job.apply(deletes, "load")
        assert collect_sorted_rows(job.report.read(), "PNR") == [("kept",)]
        with pytest.raises(AnalysisException):
            spark.read.parquet(f"{output_dir}/{REPORT_TABLE}")
        with pytest.raises(LayoutError, match="holds a versioned table"):
            run_report(spark, dataset.report_inputs(), output_dir)
        with pytest.raises(LayoutError, match="holds a versioned table"):
            MonthlyReport(spark, f"{output_dir}/{REPORT_TABLE}").build(
                dataset.read(LEGS), dataset.masters()
            )

    def test_rejects_load_with_mismatched_master_or_options(self, spark, tmp_path):
        def make_job(km: float, options=STANDARD_OPTIONS) -> IncrementalReport:
            masters = make_masters(spark, [("A", "B", km)])
            return IncrementalReport(
                str(tmp_path),
                make_df(spark, LEGS, [("b", 1, "A", "B")]),
                masters,
                options,
            )

        inserts = make_df(
            spark,
            SEGMENT_CHANGES,
            [(1, utc_timestamp("2024-01-01"), "I", "new", 1, "A", "B")],
        )
        make_job(1.0).restate(
            make_df(spark, DISTANCE_MASTER, [("A", "B", 2.0)]), "revision"
        )
        make_job(2.0).report.compact()
        with pytest.raises(BasisMismatchError, match="in: distance_master$"):
            make_job(1.0).apply(inserts, "load")
        with pytest.raises(
            BasisMismatchError, match="in: label_with_leg, signed_coordinates$"
        ):
            make_job(2.0, LITERAL_OPTIONS).apply(inserts, "load")
        make_job(2.0).apply(inserts, "load")
        assert collect_sorted_rows(
            make_job(2.0).report.read(), "PNR", "true_od_distance"
        ) == [("b", 2.0), ("new", 2.0)]

    def test_overlapping_out_of_order_loads_recover_from_interruption(
        self, messy, tmp_path
    ):
        def make_job() -> IncrementalReport:
            return IncrementalReport(str(tmp_path), messy.read(LEGS), messy.masters())

        changes = messy.read(SEGMENT_CHANGES)
        make_job().apply(changes.where("change_id >= 100"), "late")
        with stopped_before_marker("PNR_OD_OUTPUT/_versions"):
            make_job().apply(changes.where("change_id < 150"), "early")
        for _ in range(2):
            make_job().apply(changes.where("change_id < 150"), "early")
        assert_same_rows(
            make_job().report.read(),
            run_reference_query("true_od_report_incremental", messy.folder),
        )


def test_merge_is_atomic_and_idempotent(spark, messy, tmp_path):
    store = LegStore(spark, str(tmp_path))
    changes = messy.read(SEGMENT_CHANGES)
    store.initialize(messy.read(LEGS))
    with stopped_before_marker("legs/_versions"):
        store.merge(changes, "all")
    assert_same_rows(read_table(spark, f"{tmp_path}/legs", LEGS), messy.read(LEGS))

    store.merge(changes, "all")
    store.merge(changes.where("change_id < 100"), "some again")
    assert_same_rows(
        store.legs.read(), run_reference_query("segments_merge_changes", messy.folder)
    )
    invalid_changes = changes.where(
        "change_type IS NULL OR change_type NOT IN ('I', 'U', 'D')"
    ).distinct()
    assert not invalid_changes.isEmpty()
    assert_same_rows(store.changes.quarantine.read(), invalid_changes)


def test_feed_files_are_ingested_exactly_once_despite_interruption(
    spark, messy, tmp_path
):
    store = FeedStore(spark, str(tmp_path))
    lines = messy.read(SEGMENT_FEED)
    with stopped_before_marker("quarantine"):
        store.ingest(lines.where("file_name = 'file0.csv'"))
    store.ingest(lines)
    store.ingest(lines)
    assert_same_rows(
        store.lines(), run_reference_query("segment_feed_ingest", messy.folder)
    )
    rejected_rows = collect_sorted_rows(
        store.quarantine.read(), "file_name", "status", "raw_line"
    )
    assert ("file2.csv", "field_count", "f3,1,AAA") in rejected_rows


@pytest.mark.parametrize(
    "runs", [[("d1", "d2")], [("d1",), ("d2",)]], ids=["one-run", "two-runs"]
)
def test_ingests_files_with_same_name_and_reloads_without_scanning_stored_legs(
    spark, tmp_path, runs
):
    store = FeedStore(spark, str(tmp_path / "store"))
    feed_dir = tmp_path / "feed"
    for days in runs:
        for day in days:
            (feed_dir / day).mkdir(parents=True)
            (feed_dir / day / "legs.csv").write_text(
                f"{day},1,AAA,BBB,EY,2024-01-05\n" * 100
            )
        store.ingest(read_feed_files(spark, str(feed_dir)))
    with measured_writes(scanned_rows) as scan_counts:
        store.ingest(read_feed_files(spark, f"{feed_dir}/*/legs.csv"))
    assert sum(scan_counts) < 10
    assert collect_sorted_rows(store.legs.read(), "pnrhash", "line_id") == [
        (day, n) for day in ("d1", "d2") for n in range(1, 101)
    ]


REPORT_WRITERS = {
    "plain": lambda dataset, output_dir: run_report(
        dataset.spark, dataset.report_inputs(), output_dir
    ),
    "collapsed": lambda dataset, output_dir: run_report(
        dataset.spark, dataset.report_inputs(), output_dir, collapse=True
    ),
    "monthly": lambda dataset, output_dir: MonthlyReport(
        dataset.spark, output_dir
    ).build(dataset.read(LEGS), dataset.masters()),
    "versioned": lambda dataset, output_dir: IncrementalReport(
        output_dir, dataset.read(LEGS), dataset.masters()
    ).initialize(),
}


@pytest.mark.parametrize("writer", REPORT_WRITERS)
def test_oversized_itinerary_is_not_shuffled_or_stored_per_row(spark, tmp_path, writer):
    # Synthetic airport codes, long enough that a 300-leg itinerary exceeds the default Parquet dictionary size.
    legs = [
        ("placeholder", seq, "A", f"{seq:04d}" * 1000, "EY", f"2024-0{seq % 2 + 1}-05")
        for seq in range(300)
    ]
    data_dir = write_dataset(
        tmp_path / "in", {"pnr_segments": [*legs, ("other", 1, "A", "B")]}
    )
    with measured_writes(shuffled_bytes) as shuffle_sizes:
        REPORT_WRITERS[writer](
            Dataset(make_session(spark, {GROUP_ROWS.key: 20}), data_dir),
            str(tmp_path / "out"),
        )
    itinerary_bytes = 300 * 4000
    assert sum(shuffle_sizes) < 30 * itinerary_bytes
    assert (
        sum(file.stat().st_size for file in list_parquet_files(tmp_path / "out"))
        < 2 * itinerary_bytes
    )


class TestValidation:
    def test_routes_whole_journeys_to_clean_or_quarantine(self, spark, messy, tmp_path):
        segments = messy.read(SEGMENTS)
        quality_df = validate_journeys(
            segments, messy.read(LOCATION_MASTER), str(tmp_path)
        )
        clean_df = read_table(spark, f"{tmp_path}/segments/verdict=clean", SEGMENTS)
        quarantine_df = read_table(
            spark, f"{tmp_path}/segments/verdict=quarantine", SEGMENTS
        )
        assert_same_rows(clean_df.union(quarantine_df), segments)
        for df, is_quarantined in [(clean_df, False), (quarantine_df, True)]:
            bookings = collect_sorted_rows(
                quality_df.where(col("quarantined") == is_quarantined), "pnrhash"
            )
            assert (
                bookings
                and collect_sorted_rows(df.select("pnrhash").distinct()) == bookings
            )

    def test_writes_empty_quarantine_table_when_all_journeys_are_valid(
        self, spark, tmp_path
    ):
        segments = make_df(
            spark, SEGMENTS, [("b", 1, "A", "A", "EY", "2024-01-05")] * 2
        )
        validate_journeys(
            segments, make_df(spark, LOCATION_MASTER, [("A",)]), str(tmp_path)
        )
        assert (
            read_table(
                spark, f"{tmp_path}/segments/verdict=quarantine", SEGMENTS
            ).count()
            == 0
        )

    def test_schema_mismatch_fails_before_writing(self, messy, tmp_path):
        segments = messy.read(SEGMENTS).withColumn("seg_seq_nbr", lit("1"))
        with pytest.raises(SchemaError):
            validate_journeys(segments, messy.read(LOCATION_MASTER), str(tmp_path))
        assert not list_parquet_files(tmp_path)


class TestDistanceMaster:
    def test_ignores_late_arriving_older_revision(self, spark, tmp_path):
        may = dt.date(2024, 5, 1)
        june = dt.date(2024, 6, 1)
        newer = [
            (1, "A", "B", 2.0, june),
            (2, "A", "C", None, june),
            (3, "A", "D", 4.0, None),
        ]
        older = [
            (4, "A", "B", 9.0, may),
            (5, "A", "C", 9.0, may),
            (6, "A", "E", 5.0, may),
            (7, None, "B", 9.0, may),
        ]
        store = DistanceStore(spark, str(tmp_path))
        store.initialize(
            make_df(
                spark,
                DISTANCE_MASTER,
                [("A", "B", 1.0), ("B", "A", 1.0), ("A", "C", 1.0)],
            )
        )
        store.revise(make_df(spark, DISTANCE_REVISIONS, newer), "newer")
        store.revise(make_df(spark, DISTANCE_REVISIONS, older), "older")
        assert collect_sorted_rows(store.master.read()) == [
            ("A", "B", 2.0, 1),
            ("A", "E", 5.0, 6),
            ("B", "A", 1.0, None),
        ]
        assert collect_sorted_rows(
            store.revisions.quarantine.read(), "revision_id"
        ) == [(3,), (7,)]

    def test_missing_distances_are_filled_and_flagged_or_listed_as_unresolved(
        self, spark, tmp_path
    ):
        locations = [("A", "0.0.0", "0.0.0"), ("B", "1.0.0", "0.0.0")]
        masters = make_masters(spark, [("A", "B", 7.0), ("B", "A", None)], locations)
        legs = make_df(
            spark, LEGS, [("x", 1, "A", "B"), ("y", 1, "B", "A"), ("z", 1, "A", "?")]
        )
        fill_distance_gaps(legs, masters.distances(), str(tmp_path))
        filled_master = collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/distance_master")
        )
        assert filled_master == [
            ("A", "B", 7.0, False),
            ("B", "A", pytest.approx(KM_PER_DEGREE), True),
        ]
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/unresolved_pairs")
        ) == [("A", "?", 1, 1)]
