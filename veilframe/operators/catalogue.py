"""Attaches and lists column tags from a data catalogue, and derives templates from them.

A catalogue is a table with one row per `column_path` ("table.column") and the tags in `TAG_TYPES`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

from veilframe.functions.columns import column
from veilframe.plans.rules import Hash, Nullify
from veilframe.plans.template import Template

TAG_TYPES = {"description": "string", "is_private": "boolean", "security_level": "int"}


def attach_tags(df: DataFrame, table_name: str, catalogue: DataFrame) -> DataFrame:
    """Add each column's non-null tags to its metadata. Only one row per column is collected."""
    paths = [f"{table_name}.{name}" for name in df.columns]
    entries_df = catalogue.where(col("column_path").isin(paths)).select(
        "column_path", *TAG_TYPES
    )
    tags = {
        entry.column_path: {
            tag: entry[tag] for tag in TAG_TYPES if entry[tag] is not None
        }
        for entry in entries_df.collect()
    }
    return df.select(
        *(
            column(field.name).alias(
                field.name, metadata=field.metadata | tags.get(path, {})
            )
            for field, path in zip(df.schema, paths)
        )
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, metadata tags and non-null count (`filled`)."""

    def describe_field(ordinal: int, field: StructField) -> Column:
        return struct(
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            *(
                lit(field.metadata.get(tag)).cast(dtype).alias(tag)
                for tag, dtype in TAG_TYPES.items()
            ),
            count(column(field.name)).alias("filled"),
        )

    summaries = array(
        *(describe_field(*item) for item in enumerate(df.schema, start=1))
    )
    return df.agg(summaries.alias("columns")).select(inline("columns"))


def template_for_clearance(schema: StructType, clearance: int, key: str) -> Template:
    """Build a template that masks every column not accessible at the given clearance level.

    A column is accessible if it is tagged as not private or its security level is at most
    `clearance`, so untagged columns are masked. Masking hashes strings with the named key and
    sets all other types to null.
    """

    def is_accessible(field: StructField) -> bool:
        level = field.metadata.get("security_level")
        within_clearance = level is not None and level <= clearance
        return field.metadata.get("is_private") is False or within_clearance

    rules = {
        field.name: Hash(key) if isinstance(field.dataType, StringType) else Nullify()
        for field in schema
        if not is_accessible(field)
    }
    return Template(f"clearance_{clearance}", rules)
