"""Serializes DataFrames to strings or JSON for export to untyped systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from veilframe.functions.columns import column, columns
from veilframe.functions.rows import to_lossless_string, row_to_json


def stringify(df: DataFrame) -> DataFrame:
    """Convert every column to a lossless string, preserving names, order, metadata and nulls."""
    return df.select(
        *(
            to_lossless_string(column(field.name), field.dataType).alias(
                field.name, metadata=field.metadata
            )
            for field in df.schema
        )
    )


def rows_to_json(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns plus `doc`, the full row as a single-line JSON object."""
    return df.select(*columns(keep), row_to_json(df.columns).alias("doc"))
