"""Applies a template to a table or stream as a single projection, without a shuffle."""

from pyspark.sql import Column, DataFrame

from veilframe.functions.columns import column
from veilframe.keys import NO_KEYS, Keyring
from veilframe.plans.cells import Cells
from veilframe.plans.template import Template
from veilframe.session import redact_keys_in_plans


def deidentify(df: DataFrame, template: Template, keys: Keyring = NO_KEYS) -> DataFrame:
    """Apply the template, preserving column names, order, types and metadata.

    Predicate pushdown still works for columns without a rule, and column pruning skips the
    rules of any columns that are not selected downstream.
    """
    output_columns = build_release_columns(df, template, keys)
    return filter_releasable_rows(df, template).select(*output_columns.values())


def build_release_columns(
    df: DataFrame, template: Template, keys: Keyring = NO_KEYS
) -> dict[str, Column]:
    """Validate the template against `df` and return the output expression for each column."""
    template.check(df, keys)
    if template.keyed_rules():
        redact_keys_in_plans(df.sparkSession)

    output_columns = {name: column(name) for name in df.columns}
    for field in df.schema.toNullable():
        if rule := template.columns.get(field.name):
            # The cast leaves values unchanged; it restores collations and nested field metadata.
            result = rule.rewrite(Cells.of(field), keys).cast(field.dataType)
            output_columns[field.name] = result.alias(
                field.name, metadata=field.metadata
            )
    return output_columns


def filter_releasable_rows(df: DataFrame, template: Template) -> DataFrame:
    """Apply the template's `keep_rows` filter, if any, to the raw rows."""
    return df if template.keep_rows is None else df.where(template.keep_rows)
