"""Anonymity metrics over equivalence classes.

An equivalence class is a set of rows with identical quasi-identifiers; nulls compare equal. The
metrics are k-anonymity (Sweeney, 2002), l-diversity (Machanavajjhala et al., 2007) and
t-closeness (Li, Li and Venkatasubramanian, 2007). Every job aggregates by class first, so even a
very large class reduces to one row.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from veilframe.functions.columns import column, columns
from veilframe.operators.deidentify import build_release_columns
from veilframe.operators.skew import lookup_join
from veilframe.plans.rules import Rule
from veilframe.plans.template import Template
from veilframe.sources.scratch import materialize


def compute_class_sizes(df: DataFrame, quasi: Sequence[str]) -> DataFrame:
    """Compute the distribution of equivalence class sizes.

    For each `class_size`, return the number of `classes`, their `records`, and the cumulative
    share of records up to that size (`share_at_most`). The smallest size is the table's k.
    """
    classes_df = df.groupBy(_class(quasi)).agg(count("*").alias("class_size"))
    sizes_df = classes_df.groupBy("class_size").agg(
        count("*").alias("classes"), F.sum("class_size").alias("records")
    )
    # n rows yield at most sqrt(2n) distinct sizes, so a single-partition window stays small.
    window = Window.partitionBy(col("class_size") > 0)
    record_count = F.sum("records")
    cumulative_share = record_count.over(
        window.orderBy("class_size")
    ) / record_count.over(window)
    return sizes_df.withColumn("share_at_most", cumulative_share)


def compute_class_diversity(
    df: DataFrame, quasi: Sequence[str], sensitive_col: str
) -> DataFrame:
    """Compute l-diversity and t-closeness metrics for each equivalence class.

    Return the number of `records`, the number with a non-null sensitive value (`known`), the
    number of distinct `values`, the share of the most frequent value (`top_share`), and the total
    variation `distance` from the overall distribution.
    """
    counts_df = df.groupBy(_class(quasi), column(sensitive_col).alias("value")).count()
    counts_df = materialize(counts_df, "classes")
    non_null_df = counts_df.where("value IS NOT NULL")

    value_totals_df = non_null_df.groupBy("value").agg(F.sum("count").alias("overall"))
    class_totals_df = non_null_df.groupBy("_class").agg(F.sum("count").alias("known"))
    contingency_df = lookup_join(counts_df, value_totals_df, ["value"], "left")
    contingency_df = lookup_join(
        contingency_df, class_totals_df, ["_class"], "left", like=counts_df
    )

    share = when(col("value").isNotNull(), col("count") / col("known"))
    excess = share - col("overall") / non_null_df.agg(F.sum("count")).scalar()
    # Both distributions sum to 1, so half their L1 distance is the sum of the positive differences.
    # Values absent from a class add nothing, which avoids a cross join of classes and values.
    shares_df = contingency_df.withColumns({"share": share, "excess": excess})
    return (
        shares_df.groupBy("_class")
        .agg(
            F.sum("count").alias("records"),
            coalesce(F.max("known"), lit(0)).alias("known"),
            count("value").alias("values"),
            F.max("share").alias("top_share"),
            F.sum(when(col("excess") <= 0, 0.0).otherwise(col("excess"))).alias(
                "distance"
            ),
        )
        .select("_class.*", "records", "known", "values", "top_share", "distance")
    )


def suppress_small_classes(
    df: DataFrame, quasi: Sequence[str], person: str, k: int
) -> DataFrame:
    """Null out quasi-identifiers shared by fewer than k people and flag the rows `suppressed`."""
    keyed_df = df.select("*", _class(quasi))
    counts_df = keyed_df.groupBy("_class").agg(
        count_distinct(column(person)).alias("_people")
    )
    large_classes_df = materialize(counts_df.where(col("_people") >= k), "classes")

    meets_k = col("_people").isNotNull()
    masked_cols = {
        name: when(meets_k, column(name)).alias(name, metadata=df.schema[name].metadata)
        for name in quasi
    }
    return lookup_join(keyed_df, large_classes_df, ["_class"], "left").select(
        *(masked_cols.get(name, column(name)) for name in df.columns),
        (~meets_k).alias("suppressed"),
    )


def search_generalisations(
    df: DataFrame,
    levels: Mapping[str, Sequence[Rule]],
    k: int,
    max_percent_at_risk: float,
) -> DataFrame:
    """Evaluate every combination of levels and choose the acceptable one with the most classes.

    `levels` maps each quasi-identifier to its generalisation rules, from finest to coarsest. Each
    output row has a `<name>_level` per quasi-identifier, the number of `classes`, the number of
    rows in classes smaller than k (`at_risk`), and the `acceptable` and `chosen` flags. Ties go to
    the finer level of the earlier column. The table is scanned once; all combinations are rolled
    up from its distinct rows.
    """
    level_cols = [f"{name}_level" for name in levels]
    combinations = inline(
        array(
            *(
                struct(
                    *(
                        lit(level).alias(name)
                        for level, name in zip(indices, level_cols)
                    )
                )
                for indices in product(
                    *(range(len(rules)) for rules in levels.values())
                )
            )
        )
    )

    def generalise_column(name: str) -> Column:
        templates = [Template(name, {name: rule}) for rule in levels[name]]
        values = array(
            *(build_release_columns(df, template)[name] for template in templates)
        )
        return values[column(f"{name}_level")].alias(name)

    base_counts_df = df.groupBy(*columns(levels)).agg(count("*").alias("_rows"))
    classes_df = (
        base_counts_df.select("*", combinations)
        .groupBy(*columns(level_cols), *map(generalise_column, levels))
        .agg(F.sum("_rows").alias("_rows"))
        .select(*columns(level_cols), "_rows")
    )
    # Add a zero-size class per combination so that all are listed even if the input is empty.
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        combinations, lit(0)
    )

    class_size = col("_rows")
    at_risk = F.sum(when(class_size < k, class_size).otherwise(0))
    metrics_df = (
        classes_df.union(placeholders_df)
        .groupBy(*columns(level_cols))
        .agg(
            count_if(class_size > 0).alias("classes"),
            at_risk.alias("at_risk"),
            (at_risk * 100 <= F.sum(class_size) * max_percent_at_risk).alias(
                "acceptable"
            ),
        )
    )
    window = Window.partitionBy("acceptable").orderBy(
        desc("classes"), *columns(level_cols)
    )
    return metrics_df.withColumn(
        "chosen", col("acceptable") & (row_number().over(window) == 1)
    )


def _class(quasi: Sequence[str]) -> Column:
    """Pack the quasi-identifiers into a struct that serves as a null-safe grouping and join key."""
    return struct(*columns(quasi)).alias("_class")
