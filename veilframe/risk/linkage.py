"""Singling-out and linkage risk: how many people an attacker with auxiliary data could identify."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from veilframe.functions.columns import column, columns
from veilframe.operators.deidentify import build_release_columns
from veilframe.plans.template import Template


def compute_singling_out_risk(
    events_df: DataFrame, person: str, quasi: Sequence[str], details: Sequence[Template]
) -> DataFrame:
    """Measure how often one known event exposes a person's history, per `detail` (template name).

    An event is `revealing` if no other person has one with the same quasi-identifiers after the
    template is applied, so anyone who observed it learns the pseudonym. `people` counts all
    distinct people and `exposed` those with a revealing event. Rows with a null `person` are
    excluded.
    """
    generalised_df = _generalise_per_template(
        events_df.where(column(person).isNotNull()), quasi, details, [person]
    )
    # Hash the person ID so that the aggregation runs on fixed-width values.
    id_hash = xxhash64(column(person))
    classes_df = generalised_df.groupBy("detail", *columns(quasi)).agg(
        when(F.min(id_hash) == F.max(id_hash), F.min(id_hash)).alias("_owner"),
        count("*").alias("_rows"),
    )
    owner_counts_df = classes_df.groupBy("detail", "_owner").agg(
        F.sum("_rows").alias("_rows")
    )
    totals_df = owner_counts_df.groupBy("detail").agg(
        F.sum("_rows").alias("events"),
        F.sum(expr("if(_owner IS NULL, 0, _rows)")).alias("revealing"),
        count("_owner").alias("exposed"),
    )
    return totals_df.withColumn(
        "people", events_df.agg(count_distinct(column(person))).scalar()
    )


def compute_linkage_risk(
    released: DataFrame,
    outside: DataFrame,
    quasi: Sequence[str],
    holder: str,
    details: Sequence[Template],
) -> DataFrame:
    """Measure record linkage risk per `holder` of auxiliary data and per `detail` (template name).

    The candidates for a row in `outside` are the released rows with the same quasi-identifiers
    after the template is applied; nulls never match. Of a holder's `contacts`, `matched` have at
    least one candidate and `singled_out` exactly one, and `mean_risk` is the mean probability of
    picking the correct one. Both sides are aggregated first to avoid a many-to-many join.
    """

    def count_by_class(
        df: DataFrame, group_cols: Sequence[str], count_col: str
    ) -> DataFrame:
        generalised_df = _generalise_per_template(df, quasi, details, group_cols)
        return generalised_df.groupBy(*columns(generalised_df.columns)).agg(
            count("*").alias(count_col)
        )

    row_count = col("_rows")
    candidate_count = coalesce("_candidates", lit(0))
    expected_matches = when(candidate_count > 0, row_count / candidate_count).otherwise(
        0
    )
    return (
        count_by_class(outside, [holder], "_rows")
        .join(count_by_class(released, [], "_candidates"), ["detail", *quasi], "left")
        .groupBy(column(holder), "detail")
        .agg(
            F.sum(row_count).alias("contacts"),
            F.sum(when(candidate_count > 0, row_count).otherwise(0)).alias("matched"),
            F.sum(when(candidate_count == 1, row_count).otherwise(0)).alias(
                "singled_out"
            ),
            (F.sum(expected_matches) / F.sum(row_count)).alias("mean_risk"),
        )
    )


def _generalise_per_template(
    df: DataFrame,
    quasi: Sequence[str],
    details: Sequence[Template],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return one row per input row and template, with the quasi-identifiers generalised."""
    structs = []
    for template in details:
        release_cols = build_release_columns(df, template)
        values = (release_cols[name] for name in quasi)
        structs.append(struct(lit(template.name).alias("detail"), *values))
    return df.select(*columns(passthrough_cols), inline(array(*structs)))
