"""Helpers for referencing columns and building column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, transform, when, zip_with


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier so dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def text_or_null(condition: Column, text_expr: Column) -> Column:
    """Return `text_expr` where the condition holds, else null, in a form Catalyst can simplify.

    Joins add an IS NOT NULL filter on the join key. In this form the filter reduces to
    `condition`; otherwise it would evaluate the expensive expression a second time per row.
    """
    return when(condition, coalesce(text_expr, lit("")))


def evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Pass `value` to `function`, evaluating it once per row instead of on each use in a lambda."""
    return transform(array(value), function)[0]


def transform_at_depth(
    function: Callable[..., Column], depth: int, *values: Column
) -> Column:
    """Apply a unary or binary function to elements nested `depth` array levels deep."""
    if depth == 0:
        return function(*values)
    if len(values) == 1:
        return transform(
            values[0], lambda item: transform_at_depth(function, depth - 1, item)
        )
    return zip_with(
        *values,
        lambda left, right: transform_at_depth(function, depth - 1, left, right)
    )
