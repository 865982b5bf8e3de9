"""Runs a function over Arrow batches of text, for the few rules that built-ins serve badly."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DataType, StringType

BatchFunction = Callable[[pa.Array], pa.Array]


def map_text(
    function: BatchFunction,
    value: Column,
    depth: int = 0,
    result: DataType = StringType(),
) -> Column:
    """Apply the function to a text column, or to the texts `depth` lists deep in a column."""
    for _ in range(depth):
        result = ArrayType(result)

    def rewrite_text(batch: pa.Array) -> pa.Array:
        return _apply_at_depth(function, depth, batch)

    return arrow_udf(rewrite_text, result)(value)


def _apply_at_depth(function: BatchFunction, depth: int, batch: pa.Array) -> pa.Array:
    if depth == 0:
        return function(batch)
    ends = pc.cumulative_sum(batch.value_lengths().fill_null(0))
    offsets = pa.concat_arrays([pa.array([0], ends.type), ends])
    items = _apply_at_depth(function, depth - 1, batch.flatten())
    return type(batch).from_arrays(offsets, items, mask=batch.is_null())
