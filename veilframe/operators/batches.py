"""Sends rows in bounded batches to an external de-identification service."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from veilframe.errors import TransformerError, raise_if_invalid
from veilframe.plans.settings import min_value_errors

Transformer = Callable[[pa.RecordBatch], pa.RecordBatch]
OpenTransformer = Callable[[], AbstractContextManager[Transformer]]


@dataclass(frozen=True)
class OutsideTemplate:
    """A template backed by an external service. Stages reference it by name like any other."""

    name: str
    open_transformer: OpenTransformer


def transform_batches(
    df: DataFrame, open_transformer: OpenTransformer, batch_size: int = 1
) -> DataFrame:
    """Apply a transformer to a batch or streaming DataFrame, at most `batch_size` rows per call.

    Each non-empty task opens one transformer and always closes it. A failed call, or a response
    with a different schema or row count, fails the task so that no raw rows leak. Spark retries
    tasks, so the transformer must tolerate reprocessing a row. Column metadata is preserved.
    """
    raise_if_invalid("batch transform", min_value_errors(1, batch_size=batch_size))
    transform = partial(_transform_partition, open_transformer, batch_size)
    return df.mapInArrow(lambda batches: transform(batches), df.schema.toNullable())


def _transform_partition(
    open_transformer: OpenTransformer,
    batch_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    non_empty_batches = (batch for batch in batches if batch.num_rows)
    first_batch = next(non_empty_batches, None)
    if first_batch is None:
        return
    try:
        with open_transformer() as transformer:
            for batch in chain([first_batch], non_empty_batches):
                offsets = range(0, batch.num_rows, batch_size)
                responses = [
                    _call_transformer(transformer, batch.slice(offset, batch_size))
                    for offset in offsets
                ]
                yield pa.concat_batches(responses)
            return
    except TransformerError:
        raise
    except Exception as error:
        # Client error messages may contain request data, so only the exception type is logged.
        raise TransformerError(
            f"the transformer failed with {type(error).__name__}"
        ) from None
    raise TransformerError("the transformer swallowed a failure, and with it some rows")


def _call_transformer(
    transformer: Transformer, request: pa.RecordBatch
) -> pa.RecordBatch:
    response = transformer(request)
    if not isinstance(response, pa.RecordBatch):
        raise TransformerError(
            f"the reply is a {type(response).__name__}, not a RecordBatch"
        )
    if response.num_rows != request.num_rows:
        raise TransformerError(
            f"the reply to {request.num_rows} rows has {response.num_rows} rows"
        )
    expected_schema = request.schema
    actual_schema = response.schema
    if actual_schema == expected_schema:
        return response
    if (
        actual_schema.names != expected_schema.names
        or actual_schema.types != expected_schema.types
    ):
        raise TransformerError("the reply has other columns or types than the request")
    return pa.RecordBatch.from_arrays(response.columns, schema=expected_schema)
