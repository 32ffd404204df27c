"""Top-N rows per group.

Spark also applies a ``row_number`` filter before the shuffle, so even a very large group shuffles only
its top rows from each input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based row number in ``rank_col``."""
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)


def greatest_row(rows: DataFrame, key: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return one row per key: the first when sorted by the ``by`` columns in descending order, nulls last."""
    return top_n_per_key(rows, key, [desc(column) for column in by], 1, "_rank").drop(
        "_rank"
    )
