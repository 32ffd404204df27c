"""Order-sensitive aggregate functions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_xor,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)


def collect_ordered_list(item: Column, order_by: Sequence[str]) -> Column:
    """Aggregate non-null items into an array, sorted ascending by the ``order_by`` columns with nulls first."""
    entry = when(item.isNotNull(), struct(*order_by, item.alias("_item")))
    return sort_array(collect_list(entry))["_item"]


def fingerprint(position_col: str, *values: Column | str, seed: int = 0) -> Column:
    """Aggregate rows into a 64-bit hash that is equal for groups with the same ``values`` at every position.

    Each row is hashed independently, so sequences can be compared without collecting them into arrays.
    ``position_col`` must be unique within a group, and the values must not be null.
    """
    return bit_xor(xxhash64(lit(seed), position_col, *values))
