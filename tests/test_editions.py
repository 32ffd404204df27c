"""Tests for jobs that publish multiple tables atomically (releases and retention purges), including recovery."""

import datetime as dt
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from legwork.jobs.release import QUARANTINE_TABLES, ReleaseInputs, ReportPublisher
from legwork.jobs.retention import REPORT_TABLE_NAME, BookingArchive
from legwork.operators.true_od import REPORT_SCHEMA, true_od_report
from legwork.plans.dataset import Dataset
from legwork.sources.schemas import (
    DISTANCE_REVISIONS,
    LEGS,
    SEGMENT_CHANGES,
    SEGMENT_FEED,
    SEGMENTS,
)
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    collect_sorted_rows,
    stopped_before_marker,
    write_dataset,
)

CUTOFF = dt.date(2023, 7, 1)
RETAINED = {"returns later", "changed later", "written later", "undated"}


def make_leg(booking: str, seq: int = 1, flight_date: str = "2023-06-30") -> tuple:
    return booking, seq, "A", "B", "EY", flight_date


def read_stored_bookings(directory: Path) -> set[str]:
    rows = (
        row
        for file in directory.rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    )
    return {row[key] for row in rows for key in ("pnrhash", "PNR") if key in row}


@pytest.fixture
def ageing(spark, tmp_path) -> Dataset:
    tables = {
        "pnr_segments": [
            *[(*make_leg("old"), utc_timestamp("2023-06-30 23:59:59"))] * 2,
            make_leg("old", 2, "OPEN"),
            make_leg("returns later"),
            make_leg("returns later", 2, "2023-07-01"),
            make_leg("changed later"),
            (*make_leg("written later"), utc_timestamp("2023-07-01")),
            make_leg("undated", 1, "2023-02-30"),
        ],
        "segment_changes": [
            (1, utc_timestamp("2023-07-01"), "X", "changed later", 1),
            (2, utc_timestamp("2023-05-01"), "I", *make_leg("only in the log")),
        ],
    }
    return Dataset(spark, write_dataset(tmp_path / "given", tables))


def open_archive(dataset: Dataset, archive_dir: Path) -> BookingArchive:
    archive = BookingArchive(dataset.spark, str(archive_dir))
    archive.initialize(
        dataset.read(SEGMENTS), dataset.read(SEGMENT_CHANGES), dataset.masters()
    )
    return archive


def test_purge_deletes_expired_bookings_and_retains_others(ageing, tmp_path):
    archive = open_archive(ageing, tmp_path / "archive")
    assert collect_sorted_rows(
        archive.purge(CUTOFF).where(col("table_name") != REPORT_TABLE_NAME)
    ) == [
        ("pnr_segments", "2023-06", 2, 3, 1, 3),
        ("pnr_segments", "2023-07", 0, 1, 0, 1),
        ("pnr_segments", "undated", 1, 1, 1, 1),
        ("segment_changes", "2023-06", 1, 0, 1, 0),
        ("segment_changes", "undated", 0, 1, 0, 1),
    ]
    assert read_stored_bookings(tmp_path / "archive") == RETAINED
    assert read_stored_bookings(tmp_path / "given") == RETAINED | {
        "old",
        "only in the log",
    }
    tables = archive.tables()
    assert_same_rows(
        tables[REPORT_TABLE_NAME],
        true_od_report(LEGS.conform(tables[LEGS.name]), ageing.masters()),
    )
    assert set(collect_sorted_rows(archive.purge(CUTOFF), "rows_erased")) == {(0,)}


def test_restarted_purge_deletes_same_rows_and_lists_obsolete_folders(ageing, tmp_path):
    archive_dir = tmp_path / "archive"
    interrupted = open_archive(ageing, archive_dir)
    with stopped_before_marker("_published"):
        interrupted.purge(CUTOFF)
    restarted = open_archive(ageing, archive_dir)
    assert [table.count() for table in restarted.tables().values()] == [8, 2, 8]
    assert tuple(
        restarted.purge(CUTOFF).groupBy().sum("rows_erased", "rows_kept").first()
    ) == (7, 11)
    current_dir = Path(str(restarted.editions.current()))
    assert read_stored_bookings(current_dir) == RETAINED
    assert set(map(Path, restarted.editions.obsolete_folders())) == set(
        archive_dir.glob("edition-*")
    ) - {current_dir}


def test_failed_release_keeps_previous_report_and_retry_adds_no_duplicates(
    spark, tmp_path, caplog
):
    tables = {
        "pnr_segments": [
            make_leg("sound"),
            make_leg("deleted"),
            make_leg("faulty"),
            make_leg("faulty", 2, "OPEN"),
        ],
        "segment_feed": [
            (1, "f.csv", "fed,1,A,B,EY,2024-01-05"),
            (2, "f.csv", "cut short"),
        ],
        "segment_changes": [
            (1, utc_timestamp("2024-01-01"), "D", "deleted", 1),
            (2, utc_timestamp("2024-01-01"), "X", "sound", 1),
        ],
        "distance_master": [("A", "B", 100.0)],
        "distance_revisions": [(1, "A", "B", 120.0, CUTOFF), (2, "A", "B", 7.0, None)],
        "location_master": [("A",), ("B",)],
    }
    dataset = Dataset(spark, write_dataset(tmp_path / "given", tables))
    inputs = ReleaseInputs(
        dataset.report_inputs(),
        *map(dataset.path, (SEGMENT_FEED, SEGMENT_CHANGES, DISTANCE_REVISIONS))
    )
    publisher = ReportPublisher(spark, str(tmp_path / "releases"))
    caplog.set_level(logging.INFO, "legwork")
    publisher.publish_as_delivered(inputs.report)
    initial_rows = collect_sorted_rows(publisher.report())

    with pytest.raises(Exception, match="too far"):
        publisher.release(
            inputs,
            lambda df: df.where(
                "assert_true(true_od_distance < 110, 'too far') IS NULL"
            ),
        )
    assert (
        len(initial_rows) == 4
        and collect_sorted_rows(publisher.report()) == initial_rows
    )
    assert (
        publisher.editions.obsolete_folders() == []
        and "the release failed" in caplog.text
    )

    publisher.release(inputs)
    assert collect_sorted_rows(publisher.report(), "PNR", "true_od_distance") == [
        ("fed", 120.0),
        ("sound", 120.0),
    ]
    assert ", ".join(map(" ".join, publisher.report().dtypes)) == REPORT_SCHEMA
    assert [publisher.editions.read(name).count() for name in QUARANTINE_TABLES] == [
        1,
        1,
        1,
        2,
    ]
    assert "'PNR_OD_OUTPUT': 2" in caplog.text and inputs.feed_lines in caplog.text
