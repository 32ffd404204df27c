"""Window functions and ordered aggregations over groups that are too large for one task.

Rows are split into contiguous slices of bounded size. Each slice is processed independently, and values carried
over from other slices come from a summary with one row per slice and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    flatten,
    lag,
    max_by,
    min_by,
    struct,
    when,
)

from legwork.functions.lists import collect_ordered_list
from legwork.functions.numbers import null_safe_add
from legwork.scaling.joins import join_group_values
from legwork.scaling.scratch import materialize

SLICE_COLUMN = "_slice"

# Small enough that slices hash-partition evenly, and large enough that their summary fits in one task.
SLICE_ROWS = 16_384


def with_slice_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a slice ID, non-decreasing in ``order_by`` order, as :data:`SLICE_COLUMN`."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Every query resamples the range boundaries, so materialize the slice IDs before use.
    return materialize(
        sorted_df.withColumn(
            SLICE_COLUMN, expr(f"monotonically_increasing_id() div {SLICE_ROWS}")
        )
    )


def with_running_sum(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    output_col: str,
    value: Column | str,
) -> DataFrame:
    """Add ``sum(value) OVER (PARTITION BY key ORDER BY order_col)`` as ``output_col``."""
    subtotals = with_slice_id(
        df.groupBy(*key, order_col).agg(F.sum(value).alias(output_col)),
        [*key, order_col],
    )
    preceding_slices = (
        Window.partitionBy(*key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = subtotals.groupBy(*key, SLICE_COLUMN).agg(
        F.sum(output_col).alias(output_col)
    )
    carryover = slice_totals.select(
        *key, SLICE_COLUMN, F.sum(output_col).over(preceding_slices).alias("_carried")
    )
    sum_in_slice = F.sum(output_col).over(
        Window.partitionBy(*key, SLICE_COLUMN).orderBy(order_col)
    )
    running_sums = join_group_values(
        subtotals, carryover, [*key, SLICE_COLUMN]
    ).withColumn(output_col, null_safe_add(col("_carried"), sum_in_slice))
    return join_group_values(
        df.drop(output_col),
        materialize(running_sums.select(*key, order_col, output_col)),
        [*key, order_col],
    )


def with_lag(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    value: Column | str,
    offset: int,
) -> DataFrame:
    """Add ``lag(value, offset) OVER (PARTITION BY key ORDER BY order_by)``. ``offset`` must be 1 or -1."""
    sliced = with_slice_id(df, [*key, *order_by])
    boundary_agg = max_by if offset > 0 else min_by
    boundary_values = sliced.groupBy(*key, SLICE_COLUMN).agg(
        boundary_agg(value, struct(*order_by)).alias("_carried")
    )
    across_slices = Window.partitionBy(*key).orderBy(SLICE_COLUMN)
    carryover = boundary_values.withColumn(
        "_carried", lag("_carried", offset).over(across_slices)
    )
    within_slice = Window.partitionBy(*key, SLICE_COLUMN).orderBy(*order_by)
    crosses_boundary = lag(SLICE_COLUMN, offset).over(within_slice).isNull()
    lagged = when(crosses_boundary, col("_carried")).otherwise(
        lag(value, offset).over(within_slice)
    )
    return materialize(
        join_group_values(sliced, carryover, [*key, SLICE_COLUMN])
        .withColumn(output_col, lagged)
        .drop(SLICE_COLUMN, "_carried")
    )


def collect_ordered_lists(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    item: Column,
) -> DataFrame:
    """Collect each group's non-null items into the ordered array ``output_col``, omitting groups that have none.

    Duplicates are counted before the shuffle and each slice is sorted in its own task. The final aggregation only
    concatenates the sorted partial lists, so it handles no more data than the output itself.
    """
    item_counts = (
        df.where(item.isNotNull())
        .groupBy(*key, *order_by, item.alias(output_col))
        .count()
    )
    repeated_items = array_repeat(output_col, col("count").cast("int"))
    by_slice = with_slice_id(item_counts, [*key, *order_by]).groupBy(*key, SLICE_COLUMN)
    partial_lists = by_slice.agg(
        flatten(collect_ordered_list(repeated_items, order_by)).alias(output_col)
    )
    return materialize(
        partial_lists.groupBy(*key).agg(
            flatten(collect_ordered_list(col(output_col), [SLICE_COLUMN])).alias(
                output_col
            )
        )
    )
