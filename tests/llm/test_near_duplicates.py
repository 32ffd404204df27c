"""Test near-duplicate detection against brute-force comparison, and sketches against exact Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from legwork.llm import linking, queries
from legwork.llm.hyperminhash import (
    BANDS,
    BandHasher,
    estimate_jaccard,
    build_sketch,
    leading_zero_probabilities,
)
from legwork.llm.linking import TILE_KEY, BlockSize
from legwork.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    reference_components,
    lower_ascii,
    random_text,
    query_documents,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = words_of(lower_ascii(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_near_duplicates(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    sets = {row[0]: shingles(row[1]) for row in rows}
    pairs = combinations((doc_id for doc_id in sets if sets[doc_id]), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    return sorted(
        (doc_id, len(sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in reference_components(sets, edges).items()
    )


def mutate_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def capture_tile_sizes(query_fn) -> tuple[list[tuple], list[int]]:
    """Run ``query_fn`` and return its sorted rows and the document count of each tile."""
    sizes, original_links = [], linking._links

    def links_spy(tiles, *args):
        sizes.extend(
            size
            for (size,) in tiles.groupBy(*TILE_KEY).count().select("count").collect()
        )
        return original_links(tiles, *args)

    with mock.patch.object(linking, "_links", links_spy):
        return collect_sorted_rows(query_fn()), sizes


class TestSketch:
    @staticmethod
    def overlapping_sets(
        common: int, own: int, seed: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.random.default_rng(seed).integers(
            1 << 64, size=common + 2 * own, dtype=np.uint64
        )
        return np.sort(hashes[: common + own]), np.sort(hashes[own:])

    @staticmethod
    def estimate(a: np.ndarray, b: np.ndarray) -> float:
        probabilities = leading_zero_probabilities(np.array([len(a), len(b)]))
        return estimate_jaccard(
            build_sketch(a), build_sketch(b)[None], probabilities[0], probabilities[1:]
        )[0][0]

    def test_register_encodes_leading_zeros_and_mantissa(self):
        min_hash, larger_hash = (
            int(f"{3:09b}{bits}".ljust(64, "0"), 2)
            for bits in ("0001" "1000000011" "1", "01")
        )
        registers = build_sketch(np.array([min_hash, larger_hash], np.uint64))
        assert divmod(registers[3], 1 << 10) == (4, 0b1000000011)
        assert np.count_nonzero(registers) == 1

    @pytest.mark.parametrize(
        "common, own", [(16, 2), (400, 50), (100, 200), (80_000, 10_000)]
    )
    def test_jaccard_estimate_is_accurate_across_set_sizes(self, common, own):
        exact = common / (common + 2 * own)
        assert self.estimate(*self.overlapping_sets(common, own)) == pytest.approx(
            exact, abs=0.06
        )

    def test_estimate_corrects_for_random_collisions_in_disjoint_sets(self):
        pairs = [self.overlapping_sets(0, 5000, seed) for seed in range(1500)]
        uncorrected = np.mean(
            [(build_sketch(a) == build_sketch(b)).mean() for a, b in pairs]
        )
        assert abs(np.mean([self.estimate(a, b) for a, b in pairs])) < uncorrected / 4

    def test_small_sets_share_bands_only_if_they_overlap(self):
        def count_shared_bands(common: int, own: int) -> int:
            a, b = (
                BandHasher().keys(build_sketch(hashes))
                for hashes in self.overlapping_sets(common, own)
            )
            return np.count_nonzero(a == b)

        assert (count_shared_bands(0, 1), count_shared_bands(1, 0)) == (0, BANDS)
        assert 0 < count_shared_bands(12, 1) < BANDS


def test_query_matches_brute_force_reference(spark, corpus, corpus_dir):
    expected = reference_near_duplicates(corpus, Fraction(85, 100))
    assert sum(not is_kept for *_, is_kept in expected) > 10
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, corpus_dir))
        == expected
    )


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = random_text(random.Random(0), 200).split()
    spans = [(0, 21), (0, 24), (0, 27), (100, 120), (100, 123)]
    texts = [" ".join(words[start:end]) for start, end in spans] + [
        "One  two",
        "ONE\ttwo\n",
        "one two x",
        "É",
        "é",
    ]
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, enumerate(texts)), 0.85).drop("kept")
    )
    assert [size for _, size, _ in actual] == [17, 20, 23, 16, 19, 1, 1, 1, 1, 1]
    assert [component for *_, component in actual] == [0, 0, 0, 3, 4, 5, 5, 7, 8, 9]


def test_tiling_a_large_bucket_preserves_components(either_plan):
    rng = random.Random(1)
    texts = [random_text(rng, 150)]
    for _ in range(120):
        texts.append(
            mutate_words(rng, rng.choice(texts[:1] * 40 + texts), rng.randint(1, 4))
        )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = reference_near_duplicates(rows, Fraction(85, 100))
    assert (
        len({component for doc_id, _, component, _ in expected if doc_id != component})
        > 3
    )

    actual, sizes = capture_tile_sizes(
        lambda: find_near_duplicates(
            documents(either_plan, rows), 0.85, block=BlockSize(8)
        )
    )
    assert actual == expected
    assert max(sizes) < 40


@pytest.mark.parametrize(
    "own_words, classes",
    [(1, 1), (45, 1500)],
    ids=["near-copies", "one-shared-passage"],
)
def test_skewed_bucket_has_linear_cost(spark, own_words, classes):
    rng = random.Random(2)
    passage = random_text(rng, 100)
    docs = documents(
        spark,
        [
            (doc_id, f"{passage} {random_text(rng, own_words)}")
            for doc_id in range(1500)
        ],
    )
    actual, sizes = capture_tile_sizes(
        lambda: find_near_duplicates(docs, block=BlockSize(32))
    )
    assert sum(is_kept for *_, is_kept in actual) == classes
    assert max(sizes) < 80 and sum(sizes) < 3 * 1500


def test_handles_nulls_blank_text_and_duplicate_ids(spark):
    rng = random.Random(3)
    text = random_text(rng, 60_000)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} end"),
        (None, text),
        (None, "alone"),
        (3, None),
        (4, None),
        (5, " "),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert collect_sorted_rows(
        find_near_duplicates(docs), "doc_id", "component_id", "kept"
    ) == [
        *[(None, None, True), (None, 1, False)],
        *[(1, 1, True), (1, 1, True), (2, 1, False)],
        *[(3, 3, True), (4, 4, True), (5, 5, True)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    assert_clashing_columns_kept(deduplicated_df)


def test_empty_table_returns_no_classes(spark, no_documents_dir):
    assert queries.near_duplicate_classes(spark, no_documents_dir).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = query_documents(queries.NEAR_DUPLICATE_CLASSES_SQL, corpus_dir)
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, corpus_dir))
        == expected
    )
