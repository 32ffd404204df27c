"""Two-pass distributed prefix sums that keep rows evenly spread across tasks.

Rows are bucketed into consecutive *cells*. The first pass computes a running total of the cell totals, and the
second adds each row's offset within its cell. The number of cells scales with the task count, not the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from legwork.scaling.joins import join_group_values
from legwork.scaling.limits import get_shuffle_partitions
from legwork.scaling.scratch import materialize

# Use enough cells for hash partitioning to balance the load across tasks.
CELLS_PER_TASK = 16


def with_cell_offsets(
    df: DataFrame, group_cols: Sequence[str], cell_col: str, amount: Column
) -> DataFrame:
    """Add ``cell_offset``, the sum of ``amount`` over the group's preceding cells, and the group's ``total``."""
    cell_totals = df.groupBy(*group_cols, cell_col).agg(F.sum(amount).alias("amount"))
    group_window = Window.partitionBy(*group_cols)
    offsets = cell_totals.select(
        *group_cols,
        cell_col,
        (F.sum("amount").over(group_window.orderBy(cell_col)) - col("amount")).alias(
            "cell_offset"
        ),
        F.sum("amount").over(group_window).alias("total"),
    )
    return join_group_values(df, materialize(offsets), [*group_cols, cell_col])


def with_offsets(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``offset``, the sum of ``amount`` over the group's preceding rows, and the group's ``total``.

    The first of ``order_cols`` must be uniformly distributed over [0, 1). Cells are equal-width ranges of it, so
    even a skewed group with a third of all rows is spread across all tasks.
    """
    n_cells = CELLS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucketed = with_cell_offsets(
        df.withColumn("cell", floor(col(order_cols[0]) * n_cells)),
        group_cols,
        "cell",
        amount,
    )
    running_window = (
        Window.partitionBy(*group_cols, "cell")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("cell_offset") + F.sum(amount).over(running_window) - amount
    return bucketed.withColumn("offset", offset).drop("cell", "cell_offset")
