"""Test streaming deduplication against a group-by-text reference across batches, restarts and hash collisions."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from legwork.llm import queries
from legwork.llm.exact_duplicates import StreamingDeduplicator, drop_exact_duplicates
from legwork.scaling.limits import BROADCAST_BYTES
from tests.llm.support import (
    DOCUMENTS,
    assert_clashing_columns_kept,
    documents,
    lower_ascii,
    query_documents,
    with_clashing_columns,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    make_session,
    stopped_before_marker,
)


def reference_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lower_ascii(text)].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids)) for ids in ids_by_text.values() for doc_id in ids
    )


def deliver(input_dir: Path, rows: list[tuple]) -> None:
    pq.write_table(
        make_arrow_table(DOCUMENTS, rows),
        input_dir / f"{rows[0][0]}.parquet",
        row_group_size=20,
    )


def collect_dedup_results(stream: StreamingDeduplicator) -> list[tuple]:
    return collect_sorted_rows(stream.catch_up(), "doc_id", "keep_id", "group_size")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def session(spark):
    return make_session(spark, {"spark.sql.shuffle.partitions": 2})


@pytest.mark.parametrize("tables", ["corpus_dir", "no_documents_dir"])
def test_query_matches_reference_sql(session, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = query_documents(queries.EXACT_DUPLICATE_GROUPS_SQL, data_dir)
    assert (
        collect_sorted_rows(queries.exact_duplicate_groups(session, data_dir))
        == expected
    )


def test_stream_handles_late_files_restart_and_hash_collisions(
    session, inbox, tmp_path
):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "ab",
        "AB",
        "Ab ",
        "ba",
        "é",
        "É",
        "e",
        "unlike any other",
        "UNLIKE any other",
    ]
    rows = [(doc_id, rng.choice(texts)) for doc_id in rng.sample(range(1000), 150)]
    stream = StreamingDeduplicator(
        session,
        str(inbox),
        f"{tmp_path}/state",
        digest=lambda text: F.hex(length(text)),
    )

    deliver(inbox, rows[:4])
    assert collect_dedup_results(stream) == reference_exact_duplicates(rows[:4])
    deliver(inbox, rows[4:90])
    with stopped_before_marker("verdicts"):
        stream.catch_up()
    deliver(inbox, rows[90:])
    assert collect_dedup_results(stream) == reference_exact_duplicates(rows)


def test_state_uses_rocksdb_and_stores_stable_row_locator_instead_of_text(
    session, inbox, tmp_path
):
    stream = StreamingDeduplicator(session, str(inbox), str(tmp_path))
    for rows in ([(7, "other"), (5, "Same")], [(1, "same"), (9, "SAME")]):
        deliver(inbox, rows)
        stream.catch_up()
    assert any((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    state_df = (
        session.read.format("statestore")
        .load(f"{tmp_path}/checkpoint")
        .select("value.*")
    )
    state_rows = sorted(
        (locator.doc_id, Path(locator.file).name, locator.row_index, *rest)
        for locator, *rest in state_df.collect()
    )
    assert state_rows == [(5, "7.parquet", 1, 9, 3), (7, "7.parquet", 0, 7, 1)]


def test_hash_match_verification_fails_when_original_file_is_missing(
    session, inbox, tmp_path
):
    stream = StreamingDeduplicator(session, str(inbox), f"{tmp_path}/state")
    deliver(inbox, [(1, "same")])
    stream.catch_up()
    (inbox / "1.parquet").unlink()
    deliver(inbox, [(2, "same")])
    with pytest.raises(Exception, match="no longer there"):
        stream.catch_up()


def test_skewed_key_is_split_across_tasks(spark, inbox, tmp_path):
    settings = {
        BROADCAST_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.shuffle.partitions": 32,
    }
    session = make_session(spark, settings)
    docs_df = session.range(60_000, numPartitions=8).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'x', string(id)) AS text"
    )
    docs_df.write.parquet(str(inbox), mode="append")
    stream = StreamingDeduplicator(session, str(inbox), f"{tmp_path}/state")
    assert (
        stream.catch_up().where("keep_id = 59997 AND group_size = 20000").count()
        == 20_000
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "state" / "verdicts").rglob("*.parquet")
    ]
    assert max(rows_per_file) < 15_000


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(session):
    long_text = "x" * 3_000_000
    rows = [(1, "twice")] * 2 + [
        (2, "two texts"),
        (2, "lost"),
        (3, "LOST"),
        (4, None),
        (5, ""),
    ]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (None, "twice"),
        (6, f"{long_text}a"),
        (7, f"{long_text}A"),
        (8, f"{long_text}b"),
    ]
    deduplicated_df = drop_exact_duplicates(
        with_clashing_columns(documents(session, rows))
    )
    expected = [
        (None, "no id"),
        (1, "twice"),
        (2, "two texts"),
        (3, "LOST"),
        (5, ""),
        *rows[-2:],
    ]
    assert_same_rows(
        deduplicated_df.select(*DOCUMENTS.columns), documents(session, expected)
    )
    assert_clashing_columns_kept(deduplicated_df)
