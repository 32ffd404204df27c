"""Window calculations that handle heavily skewed partition keys.

A window shuffles each group into a single task. That is the cheapest plan for journeys with a few legs, but
does not scale to a hot key, such as a placeholder booking reference covering a third of the table. :class:`Groups`
therefore keeps two DataFrames. Ordinary groups are shuffled once and every window reuses that partitioning.
Oversized groups stay distributed across the cluster and compute the same values from partial aggregates.
Most tables have no oversized groups, in which case the plan is the plain window plan.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    desc,
    first,
    lag,
    last,
    listagg,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from legwork.functions.lists import collect_ordered_list
from legwork.scaling import slices
from legwork.scaling.joins import join_group_values, with_keys, null_safe_anti_join
from legwork.scaling.limits import GROUP_ROWS, TASK_ROWS, get_shuffle_partitions
from legwork.scaling.scratch import materialize

logger = logging.getLogger(__name__)

# Expected number of rows in the skew detection sample for a group at the size limit.
SAMPLED_ROWS_AT_LIMIT = 30

# Maximum number of oversized groups to select with an IN filter. Above this, a join is used instead.
MAX_LISTED_GROUPS = 1000

# Oversized groups use all shuffle partitions, unless that would leave fewer rows than this in each.
MIN_ROWS_PER_TASK = 1000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class OrderedAggregate:
    """An order-dependent aggregate, with one form for sorted rows and one that takes an explicit sort key."""

    of_sorted: Column
    by_position: Callable[[Column], Column]


def first_value(value: Column | str) -> OrderedAggregate:
    """Return an aggregate for the value in a group's first row, even if it is null."""
    return OrderedAggregate(first(value), lambda sort_key: min_by(value, sort_key))


def last_value(value: Column | str) -> OrderedAggregate:
    """Return an aggregate for the value in a group's last row, even if it is null."""
    return OrderedAggregate(last(value), lambda sort_key: max_by(value, sort_key))


def _split_oversized_groups(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ordinary groups and evenly repartitioned oversized groups (None if there are none).

    Group sizes are estimated from a sample. A misclassified group is processed entirely by the other
    plan, which gives the same result.
    """
    max_group_rows = GROUP_ROWS.of(df.sparkSession)
    if max_group_rows < 0:
        return df, None
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / max(max_group_rows, 1))
    sampled_keys = df.select(*key_cols).sample(fraction, seed=0)
    oversized_groups = (
        sampled_keys.groupBy(*key_cols)
        .agg((count("*") / fraction).alias("_size"))
        .where(col("_size") > max_group_rows)
    )
    largest_groups = (
        oversized_groups.orderBy(desc("_size"))
        .select(xxhash64(*key_cols), "_size")
        .take(MAX_LISTED_GROUPS + 1)
    )
    if not largest_groups:
        return df, None

    key_hashes, sizes = zip(*largest_groups)
    logger.warning(
        "groups by %s hold up to about %d rows; the large ones are spread over tasks",
        key_cols,
        sizes[0],
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    if len(largest_groups) <= MAX_LISTED_GROUPS:
        is_oversized = xxhash64(*key_cols).isin(*key_hashes)
        ordinary_df = df.where(~is_oversized)
        oversized_df = df.where(is_oversized)
        n_partitions = min(n_partitions, math.ceil(sum(sizes) / MIN_ROWS_PER_TASK))
    else:
        oversized_keys = materialize(oversized_groups.select(*key_cols))
        ordinary_df = null_safe_anti_join(df, oversized_keys, key_cols)
        oversized_df = with_keys(df, oversized_keys)
    return ordinary_df, materialize(oversized_df.repartition(n_partitions))


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``key`` and ordered within each group by ``order``, ascending with nulls first.

    ``long_texts`` has one row per oversized group, holding strings that are too large to shuffle with every row.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    oversized: DataFrame | None = None
    long_texts: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ()
    ) -> "Groups":
        """Group rows by key. This runs one small job over the key columns to detect oversized groups."""
        ordinary_df, oversized_df = _split_oversized_groups(df, key_cols)
        return cls(
            tuple(key_cols),
            tuple(order_cols),
            ordinary_df.repartition(*key_cols),
            oversized_df,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        oversized_df = self.oversized
        if self.long_texts is not None:
            oversized_df = join_group_values(
                oversized_df.drop(*self.long_texts.drop(*self.key).columns),
                self.long_texts,
                self.key,
            )
        return (
            self.ordinary
            if oversized_df is None
            else self.ordinary.unionByName(oversized_df)
        )

    def in_small_tasks(self, n_rows: int) -> "Groups":
        """Repartition about ``n_rows`` rows to fit the per-task row limit, even beyond the shuffle partition count.

        Spark sizes partitions by shuffle bytes, which is a poor guide when rows become much wider downstream. When
        called directly after :meth:`of`, this replaces that method's shuffle.
        """
        spark = self.ordinary.sparkSession
        min_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        n_partitions = max(
            min_partitions, math.ceil(n_rows / max(TASK_ROWS.of(spark), 1))
        )
        return replace(
            self, ordinary=self.ordinary.repartition(n_partitions, *self.key)
        )

    def transform(self, func: Callable[..., DataFrame], *args) -> "Groups":
        """Apply a transformation that treats groups independently: a projection, filter, lookup or finer grouping."""
        return self._each(lambda df: func(df, *args), lambda df: func(df, *args))

    def with_columns(self, **columns: Column) -> "Groups":
        return self.transform(lambda df: df.withColumns(columns))

    def where(self, condition: Column | str) -> "Groups":
        return self.transform(lambda df: df.where(condition))

    def aggregate(self, *group_cols: str, **values: Column) -> "Groups":
        """Aggregate by the group key and ``group_cols``. Ordinary groups need no additional shuffle."""
        agg_exprs = [value.alias(name) for name, value in values.items()]
        return replace(
            self.transform(
                lambda df: df.groupBy(*self.key, *group_cols).agg(*agg_exprs)
            ),
            order=group_cols,
        )

    def aggregate_with_list(
        self, name: str, item: Column, **aggregates: Column | OrderedAggregate
    ) -> DataFrame:
        """Return one row per group with its ``aggregates`` and an ordered array of its non-null items as ``name``."""

        def aggregate_ordinary(df: DataFrame) -> DataFrame:
            return self._aggregate_totals(
                df, {**aggregates, name: collect_ordered_list(item, self.order)}
            )

        def aggregate_oversized(df: DataFrame) -> DataFrame:
            lists_df = slices.collect_ordered_lists(
                df, self.key, self.order, name, item
            )
            joined_df = join_group_values(
                self._aggregate_totals(df, aggregates), lists_df, self.key
            )
            return joined_df.withColumn(name, coalesce(name, array()))

        return self._each(aggregate_ordinary, aggregate_oversized).rows

    def with_totals(self, **aggregates: Column | OrderedAggregate) -> "Groups":
        """Add group-level aggregates to each row."""
        return self._each(
            lambda df: self._window_totals(df, aggregates),
            lambda df: join_group_values(
                df.drop(*aggregates),
                materialize(self._aggregate_totals(df, aggregates)),
                self.key,
            ),
        )

    def with_joined_text(self, name: str, item: Column, separator: str) -> "Groups":
        """Add the ordered concatenation of the group's non-null items to each row, or null if there are none.

        For oversized groups, the text is only joined back in :attr:`rows`, after all shuffles. Earlier steps must
        preserve the placeholder column but cannot use its value.
        """
        groups_with_text = self._each(
            lambda df: self._window_totals(df, {name: listagg(item, separator)}),
            lambda df: df.withColumn(name, lit(None).cast("string")),
        )
        if self.oversized is None:
            return groups_with_text
        lists_df = slices.collect_ordered_lists(
            self.oversized, self.key, self.order, name, item
        )
        return replace(
            groups_with_text,
            long_texts=materialize(
                lists_df.withColumn(name, array_join(name, separator))
            ),
        )

    def with_running_sum(self, name: str, value: Column | str) -> "Groups":
        """Add a running sum of non-null values over the first order column. Tied rows share the same sum."""
        order_col = self.order[0]
        running_sum = F.sum(value).over(
            Window.partitionBy(*self.key).orderBy(order_col)
        )
        # Sort by all order columns so that subsequent windows can reuse the sort.
        return self._each(
            lambda df: df.sortWithinPartitions(*self.key, *self.order).withColumn(
                name, running_sum
            ),
            lambda df: slices.with_running_sum(df, self.key, order_col, name, value),
        )

    def with_previous(self, name: str, value: Column | str) -> "Groups":
        """Add the previous row's value (lag), or null on a group's first row. The order must have no ties."""
        return self._with_lag(name, value, 1)

    def with_next(self, name: str, value: Column | str) -> "Groups":
        """Add the next row's value (lead), or null on a group's last row. The order must have no ties."""
        return self._with_lag(name, value, -1)

    def _with_lag(self, name: str, value: Column | str, offset: int) -> "Groups":
        return self._each(
            lambda df: df.withColumn(name, lag(value, offset).over(self._window())),
            lambda df: slices.with_lag(df, self.key, self.order, name, value, offset),
        )

    def _window_totals(
        self, df: DataFrame, aggregates: Mapping[str, Column | OrderedAggregate]
    ) -> DataFrame:
        group_window = self._whole_group()
        agg_exprs = {
            name: agg.of_sorted if isinstance(agg, OrderedAggregate) else agg
            for name, agg in aggregates.items()
        }
        return df.withColumns(
            {name: agg.over(group_window) for name, agg in agg_exprs.items()}
        )

    def _aggregate_totals(
        self, df: DataFrame, aggregates: Mapping[str, Column | OrderedAggregate]
    ) -> DataFrame:
        sort_key = struct(*self.order)
        agg_exprs = (
            agg.by_position(sort_key) if isinstance(agg, OrderedAggregate) else agg
            for agg in aggregates.values()
        )
        return df.groupBy(*self.key).agg(*agg_exprs).toDF(*self.key, *aggregates)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(*self.order)

    def _whole_group(self) -> WindowSpec:
        return self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def _each(
        self, transform_ordinary: Transform, transform_oversized: Transform
    ) -> "Groups":
        oversized_df = (
            None if self.oversized is None else transform_oversized(self.oversized)
        )
        return replace(
            self, ordinary=transform_ordinary(self.ordinary), oversized=oversized_df
        )
