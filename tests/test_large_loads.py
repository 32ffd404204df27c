"""Check that jobs avoid shuffling or rewriting most rows when their key sets are too large to broadcast."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from legwork.jobs.incremental import IncrementalReport
from legwork.jobs.legs import LegStore
from legwork.jobs.report import run_report
from legwork.jobs.retention import BookingArchive
from legwork.operators.changes import merge_changes
from legwork.operators.quality import check_journey_quality
from legwork.plans.dataset import Dataset
from legwork.scaling.limits import BROADCAST_BYTES, BROADCAST_ROWS
from legwork.scaling.sieves import split_by_keys
from legwork.sources.schemas import LEG_VALUES, LOCATION_MASTER, ROUTE
from legwork.sources.versioned import INITIAL_LABEL, VersionedTable
from tests.support import (
    assert_same_rows,
    make_df,
    make_masters,
    measured_writes,
    collect_sorted_rows,
    make_session,
    shuffled_bytes,
    shuffled_rows,
    write_dataset,
)

N_LEGS = 20_000

NO_KEY_BROADCASTS = {
    BROADCAST_BYTES.key: 1000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def session(spark):
    return make_session(spark, NO_KEY_BROADCASTS)


def make_legs(session, count: int = N_LEGS, *extra_exprs: str):
    """Generate synthetic legs, ten per booking. The first N_LEGS // 10 legs are dated 2022 and the rest 2024."""
    return session.range(count, numPartitions=2).selectExpr(
        "md5(string(id div 10)) AS pnrhash",
        "int(id % 10) AS seg_seq_nbr",
        *(f"'A' AS {column}" for column in [*ROUTE, "opt_aln_cd"]),
        f"if(id < {N_LEGS // 10}, '2022-01-05', '2024-01-05') AS fl_dt",
        *extra_exprs,
    )


def make_changes(session, count: int, change_type: str):
    change_exprs = (
        "id AS change_id",
        "timestamp_seconds(id) AS change_ts",
        f"'{change_type}' AS change_type",
    )
    return make_legs(session, count, *change_exprs)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {BROADCAST_BYTES.key: 20_000},
        {BROADCAST_BYTES.key: 0},
        {BROADCAST_BYTES.key: 0, BROADCAST_ROWS.key: 0},
    ],
    ids=["broadcast", "one-sieve", "two-sieves", "overfull-sieves"],
)
def test_split_by_keys_is_exact_with_nulls_duplicates_and_mixed_integer_types(
    spark, settings
):
    session = make_session(spark, settings)
    df = session.range(12_000).selectExpr(
        "id", "nullif(id % 4000, 0) AS key", "id div 4000 AS age"
    )
    keys = session.range(8000).selectExpr(
        "int(nullif(id % 800 * 5, 0)) AS key", "id div 4000 AS age"
    )
    has_matching_key = expr("id % 5 = 0")
    for split, should_match in [
        (split_by_keys(df, keys.select("key")), has_matching_key),
        (split_by_keys(df, keys, older_by="age"), has_matching_key & expr("age = 0")),
    ]:
        assert_same_rows(split.matched, df.where(should_match))
        assert_same_rows(split.others, df.where(~should_match))


def test_merge_does_not_shuffle_unchanged_legs(session):
    with measured_writes(shuffled_rows) as shuffle_counts:
        merged_df = merge_changes(make_legs(session), make_changes(session, 500, "D"))
    assert merged_df.count() == N_LEGS - 500
    assert sum(shuffle_counts) + shuffled_rows(merged_df) < N_LEGS / 4


def test_validation_shuffles_hashes_instead_of_full_rows(session):
    legs = (
        make_legs(session)
        .union(make_legs(session, 20))
        .union(make_legs(session, 3).withColumn("opt_aln_cd", lit("B")))
    )
    with measured_writes(shuffled_bytes) as shuffle_sizes:
        quality_df = check_journey_quality(
            legs, make_df(session, LOCATION_MASTER, [("A",)])
        )
    assert collect_sorted_rows(
        quality_df.where("quarantined"), "n_rows", "conflicting_numbers"
    ) == [(23, 3)]
    assert sum(shuffle_sizes) + shuffled_bytes(quality_df) < 50 * N_LEGS


def test_large_upsert_does_not_shuffle_or_rewrite_unchanged_journeys(session, tmp_path):
    table = VersionedTable(session, str(tmp_path))
    table.overwrite(make_legs(session, N_LEGS, "0 AS load"), INITIAL_LABEL)
    initial_files = set(table.read().inputFiles())
    with measured_writes(shuffled_rows) as shuffle_counts:
        for load_id, count in [(1, 600), (2, 400)]:
            table.upsert(
                make_legs(session, count, f"{load_id} AS load"),
                ["pnrhash"],
                str(load_id),
            )
            table.keep_reads_cheap()
        current_df = table.read()
    assert collect_sorted_rows(current_df.groupBy("load").count()) == [
        (0, N_LEGS - 600),
        (1, 200),
        (2, 400),
    ]
    assert sum(shuffle_counts) + shuffled_rows(current_df) < N_LEGS / 4
    assert initial_files < set(current_df.inputFiles())


def test_purge_shuffles_booking_keys_instead_of_all_rows(session, tmp_path):
    archive = BookingArchive(session, str(tmp_path))
    segments = make_legs(session, N_LEGS, "timestamp(null) AS rec_ts")
    archive.initialize(segments, make_changes(session, 10, "U"), make_masters(session))
    with measured_writes(shuffled_rows) as shuffle_counts:
        purge_counts = archive.purge(dt.date(2023, 7, 1))
    assert collect_sorted_rows(
        purge_counts.groupBy().sum("rows_erased", "rows_kept")
    ) == [(4010, 36_000)]
    assert sum(shuffle_counts) < N_LEGS


def test_incremental_report_clusters_legs_without_shuffle(session, tmp_path):
    legs = make_legs(session)
    job = IncrementalReport(str(tmp_path), legs, make_masters(session))
    with measured_writes(shuffled_rows) as shuffle_counts:
        job.initialize()
    assert sum(shuffle_counts) < 1.5 * N_LEGS
    assert_same_rows(
        job.legs.rows_with(make_legs(session, 500).select("pnrhash")),
        make_legs(session, 500),
    )


def test_first_merge_shuffles_only_changes(session, tmp_path):
    store = LegStore(session, str(tmp_path))
    store.initialize(make_legs(session))
    with measured_writes(shuffled_rows) as shuffle_counts:
        store.merge(
            make_changes(session, 500, "U").withColumns(
                dict.fromkeys(LEG_VALUES, lit("B"))
            ),
            "load",
        )
    assert sum(shuffle_counts) <= 2 * 500
    assert collect_sorted_rows(store.legs.read().groupBy("opt_aln_cd").count()) == [
        ("A", N_LEGS - 500),
        ("B", 500),
    ]


def test_report_deduplication_uses_bounded_task_sizes(spark, tmp_path):
    session = make_session(
        spark, {"spark.legwork.taskRows": 200, "spark.sql.shuffle.partitions": 2}
    )
    tables = {
        "pnr_segments": [(str(booking), 1, "A", "B", "EY") for booking in range(1000)]
        * 2
    }
    dataset = Dataset(session, write_dataset(tmp_path / "in", tables))
    report = run_report(
        session, dataset.report_inputs(), str(tmp_path / "out"), collapse=True
    ).rows
    assert (
        collect_sorted_rows(report, "journey_operating")
        == [("AEY B EY B AEY B EY B",)] * 1000
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "out").rglob("*.parquet")
        )
        < 150
    )
