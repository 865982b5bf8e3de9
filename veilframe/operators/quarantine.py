"""Strict mode: rows that fail validation are quarantined with their values removed.

`id_cols` are the columns retained on a quarantined row so its source can be traced and fixed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit, when

from veilframe.functions.columns import column, columns
from veilframe.keys import Keyring
from veilframe.operators.deidentify import deidentify, filter_releasable_rows
from veilframe.plans.cells import Cells
from veilframe.plans.template import Template
from veilframe.sources.delimited import MALFORMED_COLUMN, TextField
from veilframe.sources.tables import write_table

_OUTCOME_COL = "outcome"


@dataclass(frozen=True)
class Outputs:
    """The two outputs of a strict run, read back from storage. Each row is in exactly one."""

    released: DataFrame
    quarantined: DataFrame

    def together(self) -> DataFrame:
        return self.released.unionByName(self.quarantined, allowMissingColumns=True)


def rule_violations(df: DataFrame, template: Template) -> dict[str, Column]:
    """Map each column with a rule to a predicate that is true when the rule rejects its value."""
    rules = template.columns.items()
    return {name: rule.rejects(Cells.of(df.schema[name])) for name, rule in rules}


def deidentify_strictly(
    df: DataFrame,
    template: Template,
    keys: Keyring,
    id_cols: Sequence[str],
    faults: str = "faults",
) -> DataFrame:
    """De-identify `df`, listing the columns that violate their rule in `faults`."""
    template.check(df, keys)
    flagged_df = _flag_invalid_rows(
        filter_releasable_rows(df, template), rule_violations(df, template), faults
    )
    validated_df = _nullify_invalid_rows(flagged_df, id_cols, faults)
    return deidentify(validated_df, replace(template, keep_rows=None), keys)


def cast_strictly(
    lines: DataFrame,
    fields: Sequence[TextField],
    id_cols: Sequence[str],
    faults: str = "faults",
) -> DataFrame:
    """Cast the text fields of delimited lines, listing the invalid fields in `faults`."""
    expects_value = array(
        *(field.text.isNotNull() | lit(field.required) for field in fields)
    )
    typed_df = lines.select(
        *(field.value.alias(field.name) for field in fields),
        MALFORMED_COLUMN,
        expects_value.alias(faults)
    )
    violations = {
        field.name: col(faults)[position] & column(field.name).isNull()
        for position, field in enumerate(fields)
    }
    flagged_df = _flag_invalid_rows(
        typed_df, violations | {MALFORMED_COLUMN: col(MALFORMED_COLUMN)}, faults
    )
    return _nullify_invalid_rows(flagged_df.drop(MALFORMED_COLUMN), id_cols, faults)


def write_outputs(
    validated_df: DataFrame,
    output_dir: str,
    id_cols: Sequence[str],
    faults: str = "faults",
    resume: bool = False,
) -> Outputs:
    """Write `outcome=released` and `outcome=quarantined` inside a new folder.

    One pass and one commit make both, so they add up to the input even if the source changes.
    """
    outcome = when(column(faults) == "", "released").otherwise("quarantined")
    written_df = write_table(
        validated_df.withColumn(_OUTCOME_COL, outcome),
        output_dir,
        [_OUTCOME_COL],
        resume=resume,
    )
    return Outputs(
        written_df.where(col(_OUTCOME_COL) == "released").drop(_OUTCOME_COL),
        written_df.where(col(_OUTCOME_COL) == "quarantined").select(
            *columns([*id_cols, faults])
        ),
    )


def _flag_invalid_rows(
    df: DataFrame, violations: Mapping[str, Column], faults: str
) -> DataFrame:
    failed_names = (when(failed, lit(name)) for name, failed in violations.items())
    return df.withColumn(faults, concat_ws(",", *failed_names))


def _nullify_invalid_rows(
    flagged_df: DataFrame, id_cols: Sequence[str], faults: str
) -> DataFrame:
    value_cols = [
        when(column(faults) == "", column(field.name)).alias(
            field.name, metadata=field.metadata
        )
        for field in flagged_df.schema
        if field.name not in (*id_cols, faults)
    ]
    return flagged_df.select(*columns([*id_cols, faults]), *value_cols)
