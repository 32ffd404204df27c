"""Join helpers with broadcast size checks and skew handling."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from legwork.scaling.limits import BROADCAST_BYTES, BROADCAST_ROWS


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the broadcast limit, using Spark's estimate from source file sizes.

    Spark scales the estimate to the selected columns. It ignores reductions from filters and aggregations,
    multiplies the sizes of joined tables, and treats sources of unknown size as very large. No job is triggered.
    """
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_in_bytes)) <= BROADCAST_BYTES.of(df.sparkSession)


def prepare_join_side(
    df: DataFrame, no_larger_than: DataFrame | None = None
) -> DataFrame:
    """Broadcast the right side of a join if it is small enough, otherwise rebalance it for skew handling.

    Adaptive query execution splits a hot key across tasks only if both sides of the join come directly
    from a shuffle. A DataFrame that was just grouped by the join key does not, so it is rebalanced first.
    Spark cannot reliably estimate the size of a join result; pass ``no_larger_than`` to measure an upper bound instead.
    """
    can_broadcast = fits_broadcast(df if no_larger_than is None else no_larger_than)
    return broadcast(df) if can_broadcast else df.hint("rebalance")


def null_safe_join(
    rows: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *extra_conditions: str,
) -> DataFrame:
    """Join using null-safe equality on the ``on`` columns, plus any SQL predicates in ``extra_conditions``."""
    key_aliases = {column: f"_key_{column}" for column in on}
    condition = " AND ".join(
        [
            *(f"{column} <=> {alias}" for column, alias in key_aliases.items()),
            *extra_conditions,
        ]
    )
    return rows.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a null-safe semi join on all columns of ``keys``."""
    return null_safe_join(
        rows, prepare_join_side(keys.distinct()), keys.columns, "left_semi"
    )


def null_safe_anti_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], *extra_conditions: str
) -> DataFrame:
    """Return rows with no match in ``keys``, using null-safe join keys and any SQL ``extra_conditions``."""
    return null_safe_join(
        rows, prepare_join_side(keys), on, "left_anti", *extra_conditions
    )


def join_group_values(
    rows: DataFrame, group_values: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join values aggregated by ``on`` back to the rows. The join is null-safe to match GROUP BY semantics."""
    return null_safe_join(rows, prepare_join_side(group_values), on, "left")


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a lookup table as Arrow for Python tasks, or return None if it exceeds the broadcast row limit."""
    max_rows = BROADCAST_ROWS.of(df.sparkSession)
    arrow_table = df.limit(max_rows + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= max_rows else None
