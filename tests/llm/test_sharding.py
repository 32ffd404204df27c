"""Test that shards are balanced by row count and stratified by source, regardless of input partitioning."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from legwork.llm import queries
from legwork.llm.corpus import seeded_fraction
from legwork.llm.offsets import with_offsets
from legwork.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    count_row_occurrences,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, rows_per_task, make_session


def skewed_documents(spark):
    source = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(int(sqrt(id) / 20)) END"
    return spark.range(6000).selectExpr("id AS doc_id", f"{source} AS source")


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_query_returns_size_checksum_and_shard_per_document(spark, corpus, corpus_dir):
    result = queries.shard_assignment(spark, corpus_dir)
    encoded = sorted((doc_id, (text or "").encode()) for doc_id, text, *_ in corpus)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded
    ]
    assert (
        collect_sorted_rows(
            result, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert_balanced_and_contiguous(collect_sorted_rows(result, "shard", "slot"), 16)


def test_shards_are_stratified_by_source(spark):
    counts = count_row_occurrences(
        assign_shards(skewed_documents(spark), 7), ["source", "shard"]
    )
    for (source,), size in count_row_occurrences(
        skewed_documents(spark), ["source"]
    ).items():
        assert all(abs(counts[source, shard] - size / 7) < 2 for shard in range(7))


def test_assignment_depends_on_seed_but_not_partitioning(spark, either_plan):
    def collect_assignments(docs, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            assign_shards(docs, 7, seed), "doc_id", "shard", "slot"
        )

    baseline = collect_assignments(skewed_documents(spark), 0)
    assert (
        baseline
        == collect_assignments(skewed_documents(either_plan).repartition(5), 0)
        != collect_assignments(skewed_documents(spark), 1)
    )


def test_prefix_sums_are_exact_and_distribute_a_skewed_key(spark):
    session = make_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    docs = skewed_documents(session).withColumn("lot", seeded_fraction(0, "doc_id"))
    offsets_df = with_offsets(docs, ["source"], ["lot"], col("doc_id"))
    window_exprs = (
        "sum(doc_id) OVER (PARTITION BY source ORDER BY lot) - doc_id",
        "sum(doc_id) OVER (PARTITION BY source)",
    )
    assert collect_sorted_rows(
        offsets_df, "doc_id", "offset", "total"
    ) == collect_sorted_rows(docs.selectExpr("doc_id", *window_exprs))
    assert max(rows_per_task(offsets_df)) < 6000 / 5


def test_duplicate_and_null_rows_each_get_a_slot(spark):
    rows = [(1, "same", "a")] * 3 + [
        (1, "other", "a"),
        (None, None, None),
        (None, "", None),
    ]
    sharded_df = assign_shards(
        with_clashing_columns(documents(spark, rows)).withColumn("SHARD", lit("old")), 8
    )
    assert_balanced_and_contiguous(collect_sorted_rows(sharded_df, "shard", "slot"), 8)
    assert count_row_occurrences(sharded_df, ["doc_id", "text", "source"]) == Counter(
        rows
    )
    assert_clashing_columns_kept(sharded_df)


def test_written_shards_contain_all_rows(spark, tmp_path):
    docs = skewed_documents(spark)
    path = tmp_path / "shards"
    write_shards(docs, str(path), 3)
    assert sorted(shard_dir.name for shard_dir in path.glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    columns = "doc_id", "source", "shard", "slot"
    assert collect_sorted_rows(
        spark.read.parquet(str(path)), *columns
    ) == collect_sorted_rows(assign_shards(docs, 3), *columns)


def test_empty_table_returns_no_rows_and_zero_shards_raises(spark, no_documents_dir):
    assert queries.shard_assignment(spark, no_documents_dir).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark), 0)
