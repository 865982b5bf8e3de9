"""Skew-tolerant window functions over ordered groups of any size.

A standard window sorts each group in a single task. Here that only applies to non-hot keys. Rows
with hot keys are range-partitioned in sort order, the window is evaluated per range, and one
summary value per range is carried across range boundaries. Results match the standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from veilframe.functions.columns import columns
from veilframe.operators.skew import SPLITS_COL, broadcast_if_small, find_hot_keys
from veilframe.session import get_shuffle_partitions
from veilframe.sources.scratch import materialize

_RANGE_COL = "_range"
_CARRIED_COL = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a non-null `key` and sorted by `order` within each group."""

    key: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    ranges: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group `df` by `key`. `like` is a cheaper DataFrame with the same keys to sample from."""
        hot_keys = find_hot_keys(df if like is None else like, key)
        if not hot_keys:
            return cls(key, order, df)
        # Materialize because the hot branch, non-hot branch and range sampling each scan the input.
        df = materialize(hot_keys.mark(df), "groups")
        is_hot = isnotnull(SPLITS_COL)
        num_ranges = max(get_shuffle_partitions(df.sparkSession), hot_keys.pieces)
        partitioned_df = (
            df.where(is_hot)
            .drop(SPLITS_COL)
            .repartitionByRange(num_ranges, *columns([*key, *order]))
        )
        # Range boundaries are sampled, so materialize the range IDs to keep them stable downstream.
        hot_df = materialize(
            partitioned_df.withColumn(_RANGE_COL, spark_partition_id()), "ranges"
        )
        return cls(key, order, df.where(~is_hot).drop(SPLITS_COL), hot_df, num_ranges)

    def rows(self) -> DataFrame:
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(_RANGE_COL))

    def where(self, condition: Column) -> "OrderedGroups":
        hot_df = None if self.hot is None else self.hot.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot_df)

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's value (lag), or null for the first row of a group."""
        return self._with_neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the next row's value (lead), or null for the last row of a group."""
        return self._with_neighbour(name, value, lead, min_by)

    def with_running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of a non-null value, including the current row."""
        return self._with(
            name,
            within=lambda window: F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            summary=F.sum(value),
            across=lambda total, window: F.sum(total).over(window) - total,
            combine=lambda local, carried: local + coalesce(carried, lit(0)),
        )

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        offset_fn: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> "OrderedGroups":
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = struct(value.alias("value"))
        return self._with(
            name,
            within=lambda window: offset_fn(wrapped).over(window),
            summary=boundary_agg(wrapped, struct(*columns(self.order))),
            across=lambda boundary_value, window: offset_fn(boundary_value).over(
                window
            ),
            combine=lambda local, carried: coalesce(local, carried)["value"],
        )

    def _with(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        key_cols = columns(self.key)
        order_cols = columns(self.order)
        group_result = within(Window.partitionBy(*key_cols).orderBy(*order_cols))
        non_hot_df = self.ordinary.withColumn(name, combine(group_result, lit(None)))
        if self.hot is None:
            return replace(self, ordinary=non_hot_df)

        cross_range_window = Window.partitionBy(*key_cols).orderBy(_RANGE_COL)
        carry_df = self.hot.groupBy(*key_cols, _RANGE_COL).agg(
            summary.alias(_CARRIED_COL)
        )
        carry_df = carry_df.withColumn(
            _CARRIED_COL, across(col(_CARRIED_COL), cross_range_window)
        )
        range_result = within(
            Window.partitionBy(*key_cols, _RANGE_COL).orderBy(*order_cols)
        )
        # At most 2 * ranges rows: one per range or key boundary, with fewer hot keys than ranges.
        hot_df = self.hot.join(
            broadcast_if_small(carry_df, 2 * self.ranges), [*self.key, _RANGE_COL]
        )
        # Pin the partition count: same-key rows compress so well that AQE would coalesce ranges.
        hot_df = hot_df.repartition(self.ranges, *key_cols, _RANGE_COL)
        hot_df = hot_df.withColumn(name, combine(range_result, col(_CARRIED_COL))).drop(
            _CARRIED_COL
        )
        return replace(self, ordinary=non_hot_df, hot=hot_df)
