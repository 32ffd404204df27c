"""Test every CLI command end to end, from arguments to output table."""

import pytest

from legwork.cli import main
from legwork.sources.versioned import VersionedTable
from tests.support import assert_same_rows, run_reference_query, collect_sorted_rows

TABLES = {
    "--segments": "pnr_segments",
    "--distance-master": "distance_master",
    "--location-master": "location_master",
    "--backtrack-master": "backtrack_master",
    "--changes": "segment_changes",
    "--revisions": "distance_revisions",
    "--feed-lines": "segment_feed",
}
DISTANCES = "--segments --distance-master --location-master"
REPORT = f"{DISTANCES} --backtrack-master"

# (command line without paths, output table, reference query for the expected rows)
COMMANDS = [
    (
        f"report {REPORT} --unsigned-coordinates --label-with-leg",
        "PNR_OD_OUTPUT",
        "true_od_report_literal",
    ),
    (f"report {REPORT} --current-only", "PNR_OD_OUTPUT", "true_od_report_current"),
    (f"backfill {REPORT} --first-month 1582-10", "PNR_OD_OUTPUT", "true_od_report"),
    (
        f"update-report {REPORT} --changes --load all",
        "PNR_OD_OUTPUT",
        "true_od_report_incremental",
    ),
    ("repair --segments --location-master", "repaired_segments", "segments_repair"),
    ("validate --segments --location-master", "faults", "journey_validation"),
    ("latest-versions --segments", "current_segments", "segments_latest_version"),
    ("history --changes", "segment_history", "segment_change_history"),
    ("merge --segments --changes --load all", "legs", "segments_merge_changes"),
    ("query airport_positions --data-dir", "airport_positions", "airport_positions"),
    (f"stream-report {REPORT}", "PNR_OD_OUTPUT", "true_od_report"),
    (f"stream-enrichment {REPORT}", "enriched_legs", "stream_leg_enrichment"),
    (
        f"stream-missing-distances {DISTANCES}",
        "missing_distances",
        "stream_missing_distance_monitor",
    ),
    ("stream-od-totals --segments", "od_totals", "stream_od_totals"),
    ("stream-latest-changes --changes", "latest_changes", "stream_latest_changes"),
    (
        "stream-cancellations --segments --changes",
        "quick_cancellations",
        "stream_quick_cancellations",
    ),
]


@pytest.fixture
def run(spark, messy_dir, tmp_path):
    """Return a command runner that uses the test session and points bare path options at the messy dataset."""
    paths = {"--data-dir": messy_dir} | {
        option: f"{messy_dir}/{name}.parquet" for option, name in TABLES.items()
    }

    def run_command(*args: str) -> None:
        main(
            [f"{arg}={paths[arg]}" if arg in paths else arg for arg in args]
            + [f"--output={tmp_path}"]
        )

    return run_command


def read_output(spark, path):
    versioned_table = VersionedTable(spark, str(path))
    return (
        versioned_table.read()
        if versioned_table.exists()
        else spark.read.parquet(str(path))
    )


def test_filled_distances_and_full_sample_leave_report_unchanged(
    spark, run, messy_dir, tmp_path
):
    run("fill-distances", *DISTANCES.split())
    run("sample", "--segments", "--rate=1")
    inputs = [
        f"--segments={tmp_path}/sampled_segments",
        f"--distance-master={tmp_path}/distance_master",
    ]
    run(
        "report",
        *inputs,
        "--location-master",
        "--backtrack-master",
        "--whole-journey",
        "--origin-separator= ",
    )
    expected = run_reference_query("true_od_report_journey_total", messy_dir)
    assert_same_rows(read_output(spark, tmp_path / "PNR_OD_OUTPUT"), expected)


def test_restates_report_from_revised_master(spark, run, messy_dir, tmp_path):
    run("revise-distances", "--distance-master", "--revisions", "--load=all")
    assert_same_rows(
        read_output(spark, tmp_path / "distance_master"),
        run_reference_query("distance_master_upsert", messy_dir),
    )
    run(
        "restate-report",
        *REPORT.split(),
        f"--revised-master={tmp_path}/distance_master",
        "--load=all",
    )
    assert_same_rows(
        read_output(spark, tmp_path / "PNR_OD_OUTPUT"),
        run_reference_query("true_od_report_restated", messy_dir),
    )


def test_feed_files_are_ingested_compacted_and_exported(spark, run, tmp_path, capsys):
    feed = tmp_path / "feed"
    feed.mkdir()
    for number in (1, 2):
        (feed / f"{number}.csv").write_text(
            f"b,{number},AAA,BBB,EY,2024-01-05\r\ncut short\n"
        )
        run("ingest", f"--feed={feed}")
    main(["compact", f"--table={tmp_path}/legs"])
    assert len(capsys.readouterr().out.splitlines()) == 2
    ingested_rows = collect_sorted_rows(
        read_output(spark, tmp_path / "legs"), "file_name", "seg_seq_nbr"
    )
    assert ingested_rows == [(f"file:{feed}/{number}.csv", number) for number in (1, 2)]
    run("export", f"--table={tmp_path}/quarantine")
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/exported"), "line_id", "raw_line"
        )
        == [(2, "cut short")] * 2
    )


def test_release_prints_report_directory(spark, run, messy_dir, capsys):
    run("release", *REPORT.split(), "--feed-lines", "--changes", "--revisions")
    report = spark.read.parquet(f"{capsys.readouterr().out.strip()}/PNR_OD_OUTPUT")
    expected_metrics = run_reference_query(
        "feed_to_report_release", messy_dir
    ).to_pylist()
    assert report.count() == sum(
        row["n_rows"] for row in expected_metrics if row["run_no"] == 3
    )


def test_purge_writes_counts(spark, run, messy_dir, tmp_path):
    run("purge", *REPORT.split(), "--changes", "--cutoff=2023-07-01")
    assert_same_rows(
        read_output(spark, tmp_path / "purge_counts"),
        run_reference_query("booking_retention_purge", messy_dir),
    )


def test_sql_can_query_intermediate_report_stages(spark, run, messy_dir, tmp_path):
    expected = run_reference_query("true_od_decision", messy_dir)
    run(
        "sql",
        f"SELECT {', '.join(expected.column_names)} FROM legs_with_decision",
        "--data-dir",
    )
    assert_same_rows(read_output(spark, tmp_path / "sql_result"), expected)
