"""Delimited text file I/O, with strict field parsing against a declared schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim, when
from pyspark.sql.types import StringType, StructField, StructType

from veilframe.errors import SettingsError
from veilframe.functions.columns import column

# RFC 4180: quotes are doubled, backslashes are literal, and quoted fields may span lines.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Accepted formats for each type. Spark's built-in casts are far more permissive.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "string": None,
    "boolean": "true|false",
    "int": "-?[0-9]{1,9}",
    "bigint": "-?[0-9]{1,19}",
    "float": r"-?[0-9]+(?:\.[0-9]+)?",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "decimal": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(?:Z|[+-][0-9]{2}:[0-9]{2})",
}
_NULL_VALUES = ("", "null")

MALFORMED_COLUMN = "malformed_line"


@dataclass(frozen=True)
class TextField:
    """A field in the declared schema. `form` is a regex that overrides the type's format."""

    name: str
    dtype: str = "string"
    required: bool = False
    form: str | None = None

    def __post_init__(self):
        if self._family not in _TYPE_PATTERNS:
            message = f"its type must be one of {', '.join(_TYPE_PATTERNS)}"
            raise SettingsError(f"field '{self.name}'", [message])

    @property
    def text(self) -> Column:
        """The trimmed text; null if it is empty or the literal 'null'."""
        trimmed = trim(column(self.name))
        return when(~trimmed.isin(*_NULL_VALUES), trimmed)

    @property
    def value(self) -> Column:
        """The typed value; null if the field is missing or invalid."""
        pattern = self.form or _TYPE_PATTERNS[self._family]
        is_well_formed = (
            lit(True) if pattern is None else self.text.rlike(rf"\A(?:{pattern})\z")
        )
        return when(is_well_formed, self.text.try_cast(self.dtype))

    @property
    def _family(self) -> str:
        return self.dtype.partition("(")[0]


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write a DataFrame as delimited files with a header, preserving field contents exactly."""
    df.write.options(**_CSV_OPTIONS, sep=separator, lineSep="\n", quoteAll="true").csv(
        path
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    fields: Sequence[TextField],
    separator: str = ",",
    line_end: str = "\n",
) -> DataFrame:
    """Read fields as strings, flagging rows with too few or too many in `MALFORMED_COLUMN`.

    A header that does not match `fields` fails the job. Multiline parsing makes a file
    unsplittable, so large inputs should be supplied as many files.
    """
    col_names = [*(field.name for field in fields), MALFORMED_COLUMN]
    raw_df = (
        spark.read.schema(
            StructType([StructField(name, StringType()) for name in col_names])
        )
        .options(
            **_CSV_OPTIONS,
            sep=separator,
            lineSep=line_end,
            columnNameOfCorruptRecord=MALFORMED_COLUMN,
        )
        .csv(path)
    )
    return raw_df.withColumn(MALFORMED_COLUMN, col(MALFORMED_COLUMN).isNotNull())
