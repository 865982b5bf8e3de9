"""Access to the values that a rule transforms, at any nesting depth in a row."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    ifnull,
    isnotnull,
    lit,
    map_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField

from veilframe.functions.columns import column, transform_at_depth


@dataclass(frozen=True)
class Cells:
    """Values of type `dtype`, nested `depth` array levels deep in the column `values`."""

    values: Column
    dtype: DataType
    depth: int = 0

    @classmethod
    def of(cls, field: StructField) -> "Cells":
        return cls(column(field.name), field.dataType)

    def map(self, function: Callable[[Column], Column]) -> Column:
        """Apply the function to every value, preserving the array structure."""
        return transform_at_depth(function, self.depth, self.values)

    def any(self, predicate: Callable[[Column], Column]) -> Column:
        """Return whether any non-null value in the row satisfies the predicate."""
        matches = self.map(lambda value: when(isnotnull(value), predicate(value)))
        for depth in reversed(range(self.depth)):
            matches = transform_at_depth(
                lambda flags: array_contains(flags, True), depth, matches
            )
        return ifnull(matches, lit(False))

    def field(self, name: str) -> "Cells":
        """Select the named field from struct values."""
        return Cells(
            self.map(lambda value: value[name]), self.dtype[name].dataType, self.depth
        )

    def elements(self) -> "Cells":
        """Select array elements or map values."""
        arrays = (
            self.map(map_values) if isinstance(self.dtype, MapType) else self.values
        )
        return Cells(arrays, element_type(self.dtype), self.depth + 1)


def element_type(dtype: ArrayType | MapType) -> DataType:
    return dtype.valueType if isinstance(dtype, MapType) else dtype.elementType
