"""Test that streaming results match batch results regardless of input file boundaries, restarts and replays."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from legwork.plans.dataset import Dataset
from legwork.scaling.limits import CHANGES_PER_SNAPSHOT
from legwork.sources.schemas import DELIVERIES, LEGS, SEGMENT_CHANGES, Layout
from legwork.sources.tables import read_file_stream
from legwork.streaming.changes import latest_change_stream, quick_cancellation_stream
from legwork.streaming.journeys import od_totals_stream, report_stream
from legwork.streaming.legs import enrichment_stream, missing_distance_stream
from legwork.streaming.runner import STATE_STORE_DEFAULTS
from tests.messy import make_messy_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_reference_query,
    utc_timestamp,
    make_masters,
    collect_sorted_rows,
    make_session,
    stopped_before_marker,
)

STREAMS = {
    "stream_true_od_report": lambda inbox, dataset, job_dir: report_stream(
        inbox.stream(LEGS), dataset.masters(), job_dir
    ),
    "stream_leg_enrichment": lambda inbox, dataset, job_dir: enrichment_stream(
        inbox.stream(DELIVERIES), dataset.masters(), job_dir
    ),
    "stream_missing_distance_monitor": lambda inbox, dataset, job_dir: missing_distance_stream(
        inbox.stream(DELIVERIES), dataset.distances(), job_dir
    ),
    "stream_od_totals": lambda inbox, dataset, job_dir: od_totals_stream(
        inbox.stream(LEGS), job_dir
    ),
    "stream_latest_changes": lambda inbox, dataset, job_dir: latest_change_stream(
        inbox.stream(SEGMENT_CHANGES), job_dir
    ),
    "stream_quick_cancellations": lambda inbox, dataset, job_dir: quick_cancellation_stream(
        inbox.stream(DELIVERIES), inbox.stream(SEGMENT_CHANGES), job_dir
    ),
}


class StreamInput:
    """File stream source for tests. Each file written is read as a separate micro-batch."""

    def __init__(self, spark, input_dir: Path):
        self.spark = spark
        self.folder = input_dir
        self.delivered = 0

    def deliver(self, layout: Layout, rows: list[tuple]) -> None:
        self.delivered += 1
        pq.write_table(
            make_arrow_table(layout, rows),
            self._folder_of(layout) / f"{self.delivered}.parquet",
        )

    def stream(self, layout: Layout):
        return read_file_stream(
            self.spark, str(self._folder_of(layout)), layout, files_per_batch=1
        )

    def _folder_of(self, layout: Layout) -> Path:
        (self.folder / layout.name).mkdir(parents=True, exist_ok=True)
        return self.folder / layout.name


@pytest.fixture
def inbox(spark, tmp_path) -> StreamInput:
    session = make_session(
        spark, {"spark.sql.shuffle.partitions": 2, CHANGES_PER_SNAPSHOT.key: 1}
    )
    return StreamInput(session, tmp_path / "inbox")


def delete_checkpoint_commit(job_dir: Path, batch: int) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    for name in (str(batch), f".{batch}.crc"):
        (job_dir / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize("query", STREAMS)
def test_stream_matches_reference_after_restart_and_replay(
    inbox, messy_dir, tmp_path, query
):
    tables = make_messy_tables()
    dataset = Dataset(inbox.spark, messy_dir)

    def write_batch(batch_index: int) -> None:
        for layout in (DELIVERIES, SEGMENT_CHANGES):
            inbox.deliver(layout, tables[layout.name][batch_index::3])

    write_batch(0)
    write_batch(1)
    STREAMS[query](inbox, dataset, str(tmp_path)).catch_up()
    delete_checkpoint_commit(tmp_path, batch=1)
    write_batch(2)
    assert_same_rows(
        STREAMS[query](inbox, dataset, str(tmp_path)).catch_up(),
        run_reference_query(query, messy_dir),
    )


def test_journey_is_retracted_from_previous_od_once_after_partial_batch_failure(
    inbox, tmp_path
):
    def collect_totals():
        return collect_sorted_rows(
            od_totals_stream(inbox.stream(LEGS), str(tmp_path)).catch_up()
        )

    assert collect_totals() == []
    inbox.deliver(LEGS, [("b", 2, "B", "C"), ("other", 1, "A", "C")])
    assert collect_totals() == [("A", "C", 1, 1), ("B", "C", 1, 1)]
    inbox.deliver(LEGS, [("b", 1, "A", "B")])
    with stopped_before_marker("od_totals/_versions"):
        collect_totals()
    assert collect_totals() == [("A", "C", 2, 3)]


def read_state_store(spark, job_dir: Path):
    return spark.read.format("statestore").load(str(job_dir / "checkpoint"))


def test_cancellation_is_appended_once_with_late_data_on_either_side(inbox, tmp_path):
    def collect_cancellations():
        legs_df = inbox.stream(DELIVERIES)
        changes_df = inbox.stream(SEGMENT_CHANGES)
        return collect_sorted_rows(
            quick_cancellation_stream(legs_df, changes_df, str(tmp_path)).catch_up(),
            "pnrhash",
            "change_id",
        )

    recent_leg, old_leg = (
        ("b", 1, "A", "B", "EY", None, utc_timestamp(day))
        for day in ("2024-06-01", "2020-01-01")
    )
    deletion_times = {
        1: "2024-06-02",
        2: "2024-06-02 00:00:00.000001",
        3: "2020-01-01",
        4: "2019-12-31 23:59:59",
    }
    inbox.deliver(DELIVERIES, [recent_leg] * 2)
    inbox.deliver(
        SEGMENT_CHANGES,
        [
            (change_id, utc_timestamp(ts), "D", "b", 1)
            for change_id, ts in deletion_times.items()
        ],
    )
    assert collect_cancellations() == [("b", 1)]
    inbox.deliver(DELIVERIES, [recent_leg, old_leg])
    assert collect_cancellations() == [("b", 1), ("b", 3)]
    assert [
        operator_dir.name
        for operator_dir in (tmp_path / "checkpoint" / "state").iterdir()
    ] == ["0"]


def test_deduplicates_deliveries_using_on_disk_state_without_python_udfs(
    inbox, tmp_path
):
    def make_leg(booking: str, written_at: str | None) -> tuple:
        return (
            booking,
            1,
            "A",
            "B",
            "EY",
            None,
            written_at and utc_timestamp(written_at),
        )

    inbox.deliver(DELIVERIES, [make_leg("repeated", "2024-06-01")] * 2)
    inbox.deliver(DELIVERIES, [make_leg("undated", None)])
    inbox.deliver(
        DELIVERIES,
        [
            make_leg("repeated", "2024-06-01"),
            make_leg("undated", None),
            make_leg("old", "2020-01-01"),
        ],
    )
    job = enrichment_stream(
        inbox.stream(DELIVERIES), make_masters(inbox.spark), str(tmp_path)
    )
    query = job.start()
    query.awaitTermination()
    assert collect_sorted_rows(job.read(), "pnrhash") == [
        ("old",),
        ("repeated",),
        ("undated",),
    ]
    assert read_state_store(inbox.spark, tmp_path).count() == 3
    assert not re.search("Arrow|Python", query._jsq.explainInternal(False))
    assert any((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert all(inbox.spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


@pytest.mark.parametrize(
    "query", ["stream_true_od_report", "stream_od_totals", "stream_quick_cancellations"]
)
def test_stream_fails_on_file_missing_booking_column(inbox, messy_dir, tmp_path, query):
    invalid_schema = {
        name.replace("pnrhash", "pnr"): data_type
        for name, data_type in DELIVERIES.types.items()
    }
    inbox.deliver(
        Layout(DELIVERIES.name, invalid_schema),
        [("b", 1, "A", "B", "EY", None, utc_timestamp("2024-01-01"))],
    )
    job = STREAMS[query](inbox, Dataset(inbox.spark, messy_dir), str(tmp_path))
    with pytest.raises(Exception, match=r"pnrhash is missing or null in \S+/1.parquet"):
        job.catch_up()
    assert job.read().isEmpty()
