"""End-to-end tests for every corpus CLI command, from arguments to output table."""

import random
from collections import Counter

import numpy as np
import pytest

from legwork.llm.cli import main
from tests.llm.support import random_text, write_documents, count_row_occurrences
from tests.support import collect_sorted_rows

TEXT, OTHER = (random_text(random.Random(seed), 400) for seed in (1, 2))


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, rows: list[tuple]):
        input_path = f"{write_documents(tmp_path, rows)}/documents.parquet"
        output_path = str(tmp_path / "output")
        main([*command.split(), "--documents", input_path, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_keep_languages_trains_on_separate_labelled_table(run, tmp_path_factory):
    labelled_dir = write_documents(
        tmp_path_factory.mktemp("labelled"), [(1, TEXT, None, "xx")]
    )
    filtered_df = run(
        f"keep-languages --labelled {labelled_dir}/documents.parquet",
        [(1, OTHER), (2, "12 34"), (3, None)],
    )
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(1,)]


def test_exact_dedup_removes_duplicates(run):
    assert collect_sorted_rows(
        run("exact-dedup", [(1, "ab"), (2, "AB"), (3, "ba")]).select("doc_id")
    ) == [(2,), (3,)]


def test_near_dedup_respects_similarity_threshold(run):
    rows = [
        (1, TEXT),
        (2, f"{TEXT} more"),
        (3, f"{TEXT} {random_text(random.Random(3), 60)}"),
    ]
    assert collect_sorted_rows(
        run("near-dedup --threshold 0.95", rows).select("doc_id")
    ) == [(1,), (3,)]


def test_line_dedup_removes_boilerplate_lines(run):
    rows = [
        (doc_id, f"{word}\nthis is page {doc_id} of many")
        for doc_id, word in enumerate(("ant", "bee", "cat"))
    ]
    assert collect_sorted_rows(
        run("line-dedup --min-documents 3", rows).select("text")
    ) == [("ant",), ("bee",), ("cat",)]


def test_fingerprint_clusters_documents_within_max_edits(run):
    components_df = run(
        "fingerprint --max-edits 1", [(1, TEXT), (2, f"{TEXT}!"), (3, f"{TEXT}???")]
    )
    assert collect_sorted_rows(components_df.select("doc_id", "component_id")) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_scan_secrets_reports_span_offsets(run):
    # This password is a fake test value.
    findings_df = run("scan-secrets", [(1, "secret=made-up"), (2, "nothing here")])
    assert collect_sorted_rows(
        findings_df.select("doc_id", "kind", "start", "end")
    ) == [(1, "assign", 7, 14)]


def test_count_tokens_applies_token_budget(run):
    assert collect_sorted_rows(
        run("count-tokens --budget 2", [(1, "one two three"), (2, None)])
    ) == [(1, 3, 7), (2, 0, 0)]


def test_mix_applies_per_source_weights(run):
    rows = [(doc_id, "word", "abc"[doc_id % 3]) for doc_id in range(24)]
    mixed_df = run(
        "mix --weight a=3 --weight b=1 --other-weight 0 --share 0.5 --max-epochs 2 --shards 2",
        rows,
    )
    assert count_row_occurrences(mixed_df, ["source"]) == Counter(
        {("a",): 9, ("b",): 3}
    )


def test_shard_failure_preserves_previous_output(run):
    rows = [(doc_id, "word", "ab"[doc_id % 2]) for doc_id in range(8)]
    shards_df = run("shard --shards 2", rows)
    with pytest.raises(ValueError, match="at least 1"):
        run("shard --shards 0", rows)
    assert count_row_occurrences(shards_df, ["shard", "source"]) == Counter(
        {(shard, source): 2 for shard in (0, 1) for source in "ab"}
    )


def test_pack_pads_sequences_with_end_id(run, tokenizer):
    sequences = (
        run("pack --length 3 --end-id 9", [(1, "one two three")])
        .orderBy("sequence_id")
        .collect()
    )
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert token_ids == [
        tokenizer.encode("one two three", add_special_tokens=False).ids,
        [9, 9, 9],
    ]
