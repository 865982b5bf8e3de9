"""Multidimensional ranges that are as narrow as the data allows while preserving k-anonymity.

Implements median partitioning (LeFevre, DeWitt and Ramakrishnan, "Mondrian Multidimensional
K-Anonymity", 2006) on cells: the distinct value combinations with their row counts. Distributed
Spark jobs compute the top splits one level at a time, until every group's cells fit in a single
task. The remaining subtrees are then computed in parallel, each within one task.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    least,
    lit,
    when,
)

from veilframe.errors import raise_if_invalid
from veilframe.functions.columns import column
from veilframe.operators.ordered import OrderedGroups
from veilframe.operators.skew import lookup_join, rows_per_task
from veilframe.plans.settings import min_value_errors
from veilframe.sources.scratch import materialize

_RANGE_AGGREGATES = ("min", "max")
_TOP_DEPTHS = 2


def compute_adaptive_bands(
    table: DataFrame, col_names: Sequence[str], k: int
) -> DataFrame:
    """Return each leaf group's `path` of L/R branches, `<name>_min`, `<name>_max` and `records`.

    A split assigns values up to a column's lower median to the left child, and must leave at least
    k rows on each side. The first column tried rotates by depth. Rows with a null or NaN are dropped.
    """
    raise_if_invalid("adaptive bands", min_value_errors(1, k=k))
    axes = [f"axis_{index}" for index in range(len(col_names))]
    points = table.select(
        *(column(name).alias(axis) for name, axis in zip(col_names, axes))
    ).dropna()
    cells = points.groupBy(lit("").alias("path"), *axes).agg(F.count("*").alias("rows"))

    leaf_dfs = []
    for depth in count():
        cells = materialize(cells, "cells")
        sizes = cells.groupBy("path").agg(
            F.count("*").alias("cells"), F.sum("rows").alias("total")
        )
        max_cells_per_task = (
            rows_per_task(table.sparkSession) if depth >= _TOP_DEPTHS else 0
        )
        large_groups = sizes.where(col("cells") > max_cells_per_task).drop("cells")
        if large_groups.isEmpty():
            leaf_dfs.append(_finish_in_tasks(cells, axes, k))
            break
        splits = materialize(
            _find_valid_splits(cells, materialize(large_groups, "groups"), axes, k),
            "cuts",
        )
        joined_df = lookup_join(cells, splits, ["path"], "left")
        is_left = coalesce(
            *(col(a) <= col(f"{a}_cut") for a in _rotate_axes(axes, depth))
        )

        if max_cells_per_task:
            leaf_dfs.append(_finish_in_tasks(joined_df.where("total IS NULL"), axes, k))
        leaf_dfs.append(
            _summarise_groups(
                joined_df.where(isnotnull("total") & is_left.isNull()), axes
            )
        )
        path = concat("path", when(is_left, "L").otherwise("R"))
        cells = joined_df.where(is_left.isNotNull()).select(
            path.alias("path"), *axes, "rows"
        )

    range_cols = [f"{name}_{agg}" for name in col_names for agg in _RANGE_AGGREGATES]
    return reduce(DataFrame.union, leaf_dfs).toDF("path", *range_cols, "records")


def _rotate_axes(axes: Sequence[str], depth: int) -> list[str]:
    offset = depth % len(axes)
    return [*axes[offset:], *axes[:offset]]


def _summarise_groups(cells: DataFrame, axes: Sequence[str]) -> DataFrame:
    ranges = (
        expr(f"{agg}({axis}) AS {axis}_{agg}")
        for axis in axes
        for agg in _RANGE_AGGREGATES
    )
    return cells.groupBy("path").agg(*ranges, F.sum("rows").alias("records"))


def _find_valid_splits(
    cells: DataFrame, groups: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Add each axis's exact lower median to `groups` as `<axis>_cut`, or null if not splittable."""
    group_cells = lookup_join(cells, groups, ["path"])
    splits = groups
    for axis in axes:
        counts = group_cells.groupBy("path", "total", axis).agg(
            F.sum("rows").alias("rows")
        )
        cumulative = OrderedGroups.of(counts, ["path"], [axis]).with_running_sum(
            "left", col("rows")
        )
        medians = (
            cumulative.rows()
            .where("2 * left >= total")
            .groupBy("path", "total")
            .agg(F.min(axis).alias(f"{axis}_cut"), F.min("left").alias("left"))
        )
        valid_splits = medians.where(least("left", expr("total - left")) >= k)
        splits = splits.join(valid_splits.select("path", f"{axis}_cut"), "path", "left")
    return splits


def _finish_in_tasks(cells: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    split_group = partial(_split_group_locally, axes, k)
    groups = cells.select("path", *axes, "rows").groupBy("path")
    return groups.applyInPandas(
        lambda group: split_group(group), _summarise_groups(cells, axes).schema
    )


def _split_group_locally(
    axes: Sequence[str], k: int, group: pd.DataFrame
) -> pd.DataFrame:
    values = {axis: group[axis].to_numpy() for axis in axes}
    rows = group["rows"].to_numpy()
    stack = [(group["path"].iloc[0], np.arange(len(rows)))]
    paths = []
    leaf_cells = []
    while stack:
        path, cells = stack.pop()
        masks = (
            _cut(values[axis][cells], rows[cells], k)
            for axis in _rotate_axes(axes, len(path))
        )
        left_mask = next((mask for mask in masks if mask is not None), None)
        if left_mask is None:
            paths.append(path)
            leaf_cells.append(cells)
        else:
            stack += [(path + "L", cells[left_mask]), (path + "R", cells[~left_mask])]

    order = np.concatenate(leaf_cells)
    offsets = np.cumsum([0, *map(len, leaf_cells[:-1])])
    ranges = {
        f"{axis}_{agg}": ufunc.reduceat(values[axis][order], offsets)
        for axis in axes
        for agg, ufunc in zip(_RANGE_AGGREGATES, (np.minimum, np.maximum))
    }
    return pd.DataFrame(
        {"path": paths, **ranges, "records": np.add.reduceat(rows[order], offsets)}
    )


def _cut(values: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray | None:
    """Return a mask of cells at or below the lower median, or None if a side has under k rows."""
    total = rows.sum()
    if total < 2 * k:
        return None
    sort_order = values.argsort()
    median = values[
        sort_order[rows[sort_order].cumsum().searchsorted((total + 1) // 2)]
    ]
    left_mask = values <= median
    return left_mask if total - rows[left_mask].sum() >= k else None
