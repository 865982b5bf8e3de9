"""Generalisation of numeric values into labelled buckets."""

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when
from pyspark.sql.types import DataType, DecimalType, IntegralType

from veilframe.errors import raise_if_invalid

Number = int | float

_LONG_RANGE = range(-(2**63), 2**63)


def find_band_errors(
    edges: Sequence[Number], labels: Sequence[Number] | None
) -> Iterator[str]:
    if len(edges) < 2:
        yield "at least two edges are needed"
    if not all(map(math.isfinite, [*edges, *(labels or ())])):
        yield "edges and labels must be finite"
    if any(lower >= upper for lower, upper in pairwise(edges)):
        yield "edges must ascend"
    if labels is not None and len(labels) != len(edges) - 1:
        yield f"{len(edges)} edges need {len(edges) - 1} labels, not {len(labels)}"


def bucket(
    value: Column,
    dtype: DataType,
    edges: Sequence[Number],
    labels: Sequence[Number] | None = None,
) -> Column:
    """Return the bucket label for a numeric value, cast to the input type.

    Buckets are half-open intervals [lower, upper), labelled from 1 by default. NaN and
    out-of-range values return null, never the original value.
    """
    raise_if_invalid("bands", find_band_errors(edges, labels))
    bucket_expr = when(_is_below(value, dtype, edges[0]), lit(None))
    for upper, label in zip(edges[1:], labels or range(1, len(edges))):
        # Spark sorts NaN above every number, so it falls through to null.
        bucket_expr = bucket_expr.when(
            _is_below(value, dtype, upper), lit(label).cast(dtype)
        )
    return bucket_expr


def _is_below(value: Column, dtype: DataType, edge: Number) -> Column:
    """Test `value < edge` in the column's type; doubles miscompare large integers and float edges."""
    if isinstance(dtype, IntegralType):
        int_edge = math.ceil(edge)
        return (
            value < int_edge
            if int_edge in _LONG_RANGE
            else value.isNotNull() & lit(int_edge > 0)
        )
    if isinstance(dtype, DecimalType):
        return value < Decimal(f"{Decimal(str(edge)):f}")
    return value < lit(float(edge)).cast(dtype)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity (e.g. by 10 to map a year to its decade)."""
    quotient = call_function("div", value.cast("long"), lit(divisor))
    return quotient - (value % divisor < 0).cast("long")
