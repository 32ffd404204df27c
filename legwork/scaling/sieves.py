"""Filter a large stored table by key without shuffling the whole table.

A key set too large to broadcast is loaded into a Bloom filter (one byte per key), represented as a small table. Rows
that test negative cannot match any key. For rows that test positive, only the distinct keys are shuffled, to identify
false positives. If these are also too large to broadcast, a second Bloom filter built from them leaves a few percent
of the rows for a shuffle join to resolve. The result is exact in both cases.

The table is scanned up to three times, so both the table and the keys must be deterministic.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64

from legwork.scaling.joins import fits_broadcast, null_safe_join
from legwork.scaling.limits import BROADCAST_ROWS
from legwork.scaling.scratch import COMPRESSION_OPTIONS, materialize

# Each Bloom filter row is a block of WORDS 64-bit words, and a key sets one bit per word. False positive rate: 3%.
WORDS, KEYS_PER_ROW = 4, 32


class RowSplit(NamedTuple):
    """The matched and unmatched rows of a table. Each row is in exactly one of the two."""

    matched: DataFrame
    others: DataFrame


def fits_bloom_filter(keys: DataFrame) -> bool:
    """Return whether the keys fit the largest Bloom filter. Exceeding it is still correct but shuffles more rows."""
    return keys.count() <= KEYS_PER_ROW * BROADCAST_ROWS.of(keys.sparkSession)


def split_by_keys(
    df: DataFrame, keys: DataFrame, older_by: str | None = None
) -> RowSplit:
    """Split ``df`` into matched and unmatched rows, using null-safe equality on all columns of ``keys``.

    ``older_by`` names a non-null column in both inputs that is compared with ``row < key`` instead of equality.
    """
    join_cols = [column for column in keys.columns if column != older_by]
    row_version, key_version = (older_by, older_by) if older_by else ("0", "1")
    versioned_keys = keys.select(*join_cols, expr(key_version).alias("_newest"))
    max_key_version = F.max("_newest").alias("_newest")
    if fits_broadcast(keys):
        return _split_by_join(
            df,
            broadcast(versioned_keys.groupBy(*join_cols).agg(max_key_version)),
            join_cols,
            f"{row_version} < _newest",
        )

    num_blocks = max(
        1,
        min(math.ceil(keys.count() / KEYS_PER_ROW), BROADCAST_ROWS.of(df.sparkSession)),
    )
    common_types = df.select(*join_cols).union(keys.select(*join_cols)).dtypes
    key_hash = xxhash64(
        *(col(column).cast(sql_type) for column, sql_type in common_types)
    )
    candidates, negatives = _split_by_bloom_filter(df, keys, key_hash, num_blocks)

    combined = candidates.select(
        *join_cols, expr(row_version).alias("_age")
    ).unionByName(versioned_keys, allowMissingColumns=True)
    by_key = combined.groupBy(*join_cols).agg(
        max_key_version, F.max("_age").alias("_age")
    )
    false_positive_keys = materialize(
        by_key.where("_newest IS NULL OR _age >= _newest").drop("_age"),
        options=COMPRESSION_OPTIONS,
    )
    is_false_positive = f"(_newest IS NULL OR {row_version} >= _newest)"
    if fits_broadcast(false_positive_keys):
        false_positives, confirmed_matches = _split_by_join(
            candidates, broadcast(false_positive_keys), join_cols, is_false_positive
        )
        return RowSplit(confirmed_matches, negatives.union(false_positives))

    unresolved, definite_matches = _split_by_bloom_filter(
        candidates, false_positive_keys, xxhash64(key_hash), num_blocks
    )
    false_positives, confirmed_matches = _split_by_join(
        unresolved, false_positive_keys, join_cols, is_false_positive
    )
    return RowSplit(
        definite_matches.union(confirmed_matches), negatives.union(false_positives)
    )


def _split_by_join(
    df: DataFrame, keys: DataFrame, join_cols: Sequence[str], condition: str
) -> RowSplit:
    return RowSplit(
        *(
            null_safe_join(df, keys, join_cols, how, condition)
            for how in ("left_semi", "left_anti")
        )
    )


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_hash: Column, num_blocks: int
) -> RowSplit:
    """Split ``df`` into rows that may match a key and rows that definitely do not."""
    word_cols = [f"_word{i}" for i in range(WORDS)]
    bit_masks = [
        f"shiftleft(1L, int(shiftright(_hashed, {6 * i}) & 63))" for i in range(WORDS)
    ]
    block_index = expr(f"shiftrightunsigned(_hashed, {6 * WORDS}) % {num_blocks}")

    def with_block_index(table: DataFrame) -> DataFrame:
        return table.withColumn("_hashed", key_hash).withColumn("_place", block_index)

    bloom_filter = (
        with_block_index(keys)
        .groupBy("_place")
        .agg(*(bit_or(expr(mask)) for mask in bit_masks))
        .toDF("_place", *word_cols)
    )
    probed = with_block_index(df).join(broadcast(bloom_filter), "_place", "left")
    may_match = expr(
        " AND ".join(
            f"(coalesce({word}, 0L) & {mask}) != 0"
            for word, mask in zip(word_cols, bit_masks)
        )
    )
    return RowSplit(
        *(
            probed.where(predicate).drop("_hashed", "_place", *word_cols)
            for predicate in (may_match, ~may_match)
        )
    )
