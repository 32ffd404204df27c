"""Test prefix token counts against tokenizing each prefix independently."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence

from legwork.llm import queries
from legwork.llm.token_counts import (
    PrefixTokenCounter,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)
from legwork.llm.tokenizer import CachedUnitMapper
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *("the", "ing", "l", "ll", "re", "s", "Q", "7", "2024"),
    *("'", "'", "!", "...", "=" * 9, "<", "|", ">", "<|endoftext|>"),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        " ",
        " ",
        " ",
        "　",
    ),
    *("é", "ß", "à", "²", "—", "日本", "😀", "́", "᠎"),
]


def reference_prefix_token_counts(tokenizer, text: str) -> list[int]:
    prefixes = [text[:end] for end in range(len(text) + 1)]
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch_fast(prefixes, add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def step_mapper(tokenizer) -> CachedUnitMapper:
    return CachedUnitMapper(tokenizer, PrefixTokenCounter(tokenizer).steps)


@settings(max_examples=3000, deadline=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
    | st.text(max_size=20)
)
def test_cumulative_deltas_match_prefix_counts(tokenizer, step_mapper, text):
    deltas, _ = step_mapper.map(pa.array([text]))
    assert [0, *np.cumsum(deltas.view(np.int16))] == reference_prefix_token_counts(
        tokenizer, text
    )


def test_prefix_counts_match_reference_for_every_row(spark, tokenizer):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25))))
        for doc_id in range(300)
    ]
    rows += [(None, "no id"), (300, None), rows[7]]
    counts_df = prefix_token_counts(
        with_clashing_columns(documents(spark, rows))
    ).select("doc_id", "prefix_tokens")
    assert counts_df.collect() == [
        (doc_id, reference_prefix_token_counts(tokenizer, text or ""))
        for doc_id, text in rows
    ]


def test_query_counts_match_tokenizer(spark, tokenizer, corpus, corpus_dir):
    texts = {doc_id: text or "" for doc_id, text, *_ in corpus}
    actual = queries.document_token_counts(spark, corpus_dir).collect()
    assert len(actual) == len(corpus) and any(row.over_limit for row in actual)
    for doc_id, n_bytes, n_tokens, over_limit, chars_within_limit in actual:
        text = texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            len(tokenizer.encode(text)),
            n_tokens > 1024,
        )
        assert len(tokenizer.encode(text[:chars_within_limit])) <= 1024
        assert (
            len(tokenizer.encode(text[: chars_within_limit + 1])) > 1024
        ) == over_limit


def test_text_exceeding_slice_size_is_fully_counted(spark, tokenizer):
    sentence = f" {random_text(random.Random(1), 100)}."
    counts_df = prefix_token_counts(
        documents(spark, [(1, "a"), (2, sentence * 8000), (3, "b")]).coalesce(1)
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (1, 1),
        (2, 8000 * len(tokenizer.encode(sentence))),
        (3, 1),
    ]


def test_stored_counts_support_truncation_and_token_budget_lookups(
    spark, tokenizer, tmp_path
):
    text = "An extraordinary understanding"
    counts = reference_prefix_token_counts(tokenizer, text)
    assert counts != sorted(counts)
    prefix_token_counts(documents(spark, [(1, text)])).write.parquet(
        f"{tmp_path}/counts"
    )
    lookups_df = spark.read.parquet(f"{tmp_path}/counts").withColumn(
        "n", explode(sequence(lit(0), lit(40)))
    )
    actual = collect_sorted_rows(
        lookups_df.select(
            "n", tokens_in_prefix(col("n")), longest_prefix_within(col("n"))
        )
    )
    max_prefix_lengths = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in range(41)
    ]
    assert actual == [
        (n, counts[min(n, len(text))], max_prefix_lengths[n]) for n in range(41)
    ]


def test_invalid_utf8_counts_as_replacement_characters(spark, tokenizer):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    counts_df = prefix_token_counts(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    )
    assert counts_df.first().prefix_tokens == reference_prefix_token_counts(
        tokenizer, "a\N{REPLACEMENT CHARACTER}b"
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        prefix_token_counts(
            documents(spark),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_empty_table_returns_no_counts(spark, no_documents_dir):
    assert queries.document_token_counts(spark, no_documents_dir).collect() == []
