"""Test mix targets against an iterative reference, and quota splitting against the hypergeometric distribution."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle, pairwise

import pytest
from pyspark.sql.functions import array, col, expr, lit, sqrt

from legwork.llm import queries
from legwork.llm.mixing import (
    Recipe,
    round_robin_weights,
    mix_documents,
    multivariate_hypergeometric,
    plan_mix,
    split_quotas,
)
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    count_row_occurrences,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_sorted_rows, table

TWO_EPOCHS = Recipe(share=1.5, max_epochs=2, shards=5, block_words=40)


def reference_source_allocation(source_sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (1.5 * sum(source_sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def make_mixed_source_rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, "w " * rng.randrange(20), rng.choice(["a", "a", "B", "é", None]))
        for doc_id in range(1500)
    ]


def test_query_meets_source_targets_within_one_word(spark, corpus, corpus_dir):
    word_counts = {row[0]: len(words_of(row[1])) for row in corpus}
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, corpus_dir).collect():
        assert (
            row.size == word_counts.pop(row.doc_id) and 0 <= row.taken <= 2 * row.size
        )
        rows_by_source[row.source].append(row)
    assert not word_counts
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_source_allocation(source_sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= 1
        assert sum(row.taken not in (0, row.size, 2 * row.size) for row in rows) <= 1


@pytest.mark.parametrize(
    "share, whole_documents, last",
    [(1.3, True, []), (1.6, True, [" a b\tc\nd e "]), (1.6, False, [" a b\tc"])],
)
def test_last_document_is_truncated_or_kept_whole_if_half_fits(
    spark, share, whole_documents, last
):
    text = " a b\tc\nd e "
    config = Recipe(share, max_epochs=2, shards=1, whole_documents=whole_documents)
    mixed_df = mix_documents(documents(spark, [(1, text)]), lit(1), config)
    assert collect_sorted_rows(mixed_df, "epoch", "text") == list(
        enumerate([text, *last])
    )


def test_mix_plan_depends_on_seed_not_row_order_or_partitioning(spark, either_plan):
    def collect_draws(docs_df, config: Recipe = TWO_EPOCHS) -> list[tuple]:
        return collect_sorted_rows(
            plan_mix(docs_df, round_robin_weights([5, 2, 1]), config).draws
        )

    baseline = collect_draws(documents(spark, make_mixed_source_rows()))
    assert baseline == collect_draws(
        documents(either_plan, make_mixed_source_rows()[::-1]).repartition(3)
    )
    assert baseline != collect_draws(
        documents(spark, make_mixed_source_rows()),
        Recipe(**vars(TWO_EPOCHS) | {"seed": 1}),
    )


def test_shards_are_balanced_and_internally_shuffled(spark):
    mixed_rows = mix_documents(
        documents(spark, make_mixed_source_rows()), sqrt("source_size"), TWO_EPOCHS
    ).collect()
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert [row.shard for row in mixed_rows] == sorted(row.shard for row in mixed_rows)
    assert sum(a.source != b.source for a, b in pairwise(mixed_rows)) > 0.6 * len(
        mixed_rows
    )
    words_per_shard = [
        sum(len(words_of(row.text)) for row in mixed_rows if row.shard == shard)
        for shard in range(5)
    ]
    assert words_per_shard == pytest.approx(
        [1.5 * sum(len(words_of(row[1])) for row in make_mixed_source_rows()) / 5] * 5,
        rel=0.05,
    )


@pytest.mark.parametrize("shards", [1, 6, 300])
def test_splits_quotas_exactly_across_shards(spark, shards):
    quotas = {"huge": 3_000_000_000, "large": 1_000_000, "small": 7, None: 40}
    ranges_df = split_quotas(
        table(spark, "source string, blocks bigint", [*quotas.items(), ("none", 0)]),
        shards,
        0,
    )
    blocks_per_source = Counter()
    blocks_per_shard = Counter()
    for shard, source, first_block, n_blocks in collect_sorted_rows(ranges_df):
        assert first_block == blocks_per_source[source]
        assert (
            abs(n_blocks - quotas[source] / shards)
            <= 6 * math.sqrt(quotas[source] / shards) + 3
        )
        blocks_per_source[source] += n_blocks
        blocks_per_shard[shard] += n_blocks
    assert blocks_per_source == quotas
    assert (
        sorted(blocks_per_shard) == list(range(shards))
        and max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1
    )


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    counts, n_samples = (5, 1, 3), 20_000
    literals = [lit(value).cast("long") for value in (*counts, 9, 4)]
    draw_col = multivariate_hypergeometric(
        array(*literals[:3]), *literals[3:], col("id")
    )
    observed = Counter(
        tuple(draw) for (draw,) in spark.range(n_samples).select(draw_col).collect()
    )
    probabilities = {
        draw: math.prod(map(math.comb, counts, draw)) / math.comb(9, 4)
        for draw in observed
    }
    assert {sum(draw) for draw in observed} == {4} and sum(
        probabilities.values()
    ) == pytest.approx(1)
    assert all(
        abs(observed[draw] - n_samples * p) < 4 * math.sqrt(n_samples * p)
        for draw, p in probabilities.items()
    )


def test_handles_edge_case_rows_and_zero_weights(spark):
    rows = [(1, "a b", "x")] * 2 + [
        (None, "c", None),
        (2, None, "x"),
        (3, "", "blank"),
        (4, "d", "unwanted"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    weight = expr("if(source <=> 'unwanted', 0, 1)")
    config = Recipe(share=10, max_epochs=2)
    allocation_df = plan_mix(docs_df, weight, config).words_taken()
    assert collect_sorted_rows(allocation_df, "doc_id", "size", "target", "taken") == [
        *[(None, 1, 2.0, 2), (1, 4, 8.0, 8), (2, 0, 8.0, 0)],
        *[(3, 0, 0.0, 0), (4, 1, 0.0, 0)],
    ]
    mixed_df = mix_documents(docs_df, weight, config)
    assert count_row_occurrences(mixed_df, ["doc_id"]) == {(None,): 2, (1,): 4, (2,): 2}
    assert_clashing_columns_kept(mixed_df)


def test_empty_table_returns_empty_mix(spark, no_documents_dir):
    assert queries.source_mix(spark, no_documents_dir).collect() == []


def test_draws_are_independent_of_blocks_per_run(spark, corpus, monkeypatch):
    def collect_draws() -> list[tuple]:
        config = Recipe(share=1.5, max_epochs=2, shards=3, block_words=20)
        return collect_sorted_rows(
            plan_mix(documents(spark, corpus), lit(1), config).draws
        )

    baseline = collect_draws()
    monkeypatch.setattr("legwork.llm.mixing.BLOCKS_PER_RUN", 7)
    assert collect_draws() == baseline
