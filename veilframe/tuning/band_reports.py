"""Reports for evaluating band edges and deriving new ones from quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    when,
)

from veilframe.functions.bands import Number, bucket
from veilframe.functions.columns import column, columns
from veilframe.operators.deidentify import build_release_columns
from veilframe.plans.template import Template


def compute_information_loss(
    df: DataFrame, edges: Mapping[str, Sequence[Number]]
) -> DataFrame:
    """Compute the count, range, mean and standard deviation of raw values per column and band.

    Band 0 counts the rows that fall outside every band, and has no statistics.
    """
    band_structs = []
    for col_name, col_edges in edges.items():
        band = bucket(column(col_name), df.schema[col_name].dataType, col_edges).cast(
            "int"
        )
        band_structs.append(
            struct(
                lit(col_name).alias("column_name"),
                coalesce(band, lit(0)).alias("band"),
                when(band.isNotNull(), column(col_name).cast("double")).alias("value"),
            )
        )
    return (
        df.select(inline(array(*band_structs)))
        .groupBy("column_name", "band")
        .agg(
            count("*").alias("records"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("deviation"),
        )
    )


def compute_change_impact(
    df: DataFrame, old: Template, new: Template, k: int
) -> DataFrame:
    """Count the `records` for each combination of `old_<column>` and `new_<column>` values.

    A combination is `exposed` if it is k-anonymous in each release alone, but linking the two
    narrows it to fewer than k rows. The templates must use generalisation rules, such as bands.
    """
    releases = {}
    for version, template in {"old": old, "new": new}.items():
        release_cols = build_release_columns(df, template)
        releases[version] = {
            f"{version}_{name}": release_cols[name] for name in template.columns
        }

    bands = [
        expr.alias(name) for cols in releases.values() for name, expr in cols.items()
    ]
    counts = df.groupBy(*bands).agg(count("*").alias("records"))
    old_size, new_size = (
        F.sum("records").over(Window.partitionBy(*columns(cols)))
        for cols in releases.values()
    )
    return counts.withColumn(
        "exposed", (col("records") < k) & (old_size >= k) & (new_size >= k)
    )


def compute_quantile_edges(
    df: DataFrame,
    col_name: str,
    by: Sequence[str] = (),
    bands: int = 10,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute each group's `records` and the inner edges of approximately equal-frequency bands.

    Each `edge` is an observed value approximating the quantile at its 1-based `position`, with a
    rank error of at most records / accuracy. Only mergeable sketches are shuffled, so a very large
    group is no slower than a small one.
    """
    quantiles = [position / bands for position in range(1, bands)]
    groups = (
        df.where(column(col_name).isNotNull())
        .groupBy(*columns(by))
        .agg(
            count("*").alias("records"),
            percentile_approx(column(col_name), quantiles, accuracy).alias("edges"),
        )
    )
    edges_df = groups.select(
        *columns(by), "records", posexplode("edges").alias("index", "edge")
    )
    return edges_df.select(
        *columns(by), (col("index") + 1).alias("position"), "records", "edge"
    )
