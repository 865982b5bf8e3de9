"""Jobs that help choose a template's bands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from veilframe.plans.rules import Bucket
from veilframe.plans.template import Template
from veilframe.queries import duckdb_sql as sql
from veilframe.queries.membership import (
    AGE_BANDS,
    HEIGHT_BANDS,
    TRUNCATE_TO_YEAR,
    job_keys,
    report,
)
from veilframe.sources.tables import literal_rows, read_table
from veilframe.tuning import band_reports
from veilframe.tuning.adaptive_bands import compute_adaptive_bands
from veilframe.tuning.learned_bands import to_bucket_rule, learn_bands
from veilframe.tuning.utility import evaluate_utility

CURRENT_BANDS = Template("current_bands", {"age": AGE_BANDS, "height": HEIGHT_BANDS})


def band_information_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the information loss for each age and height band."""
    edges = {name: rule.edges for name, rule in CURRENT_BANDS.columns.items()}
    return band_reports.compute_information_loss(
        read_table(spark, sf_dir, "users"), edges
    )


BAND_INFORMATION_LOSS_SQL = f"""
WITH cells AS (
    SELECT 'age' AS column_name, {sql.age_band()} AS label, CAST(age AS DOUBLE) AS raw FROM users
    UNION ALL
    SELECT 'height', {sql.height_band(dtype="INTEGER")}, CAST(height AS DOUBLE) FROM users
)
SELECT column_name, coalesce(label, 0) AS band, count(*) AS records, min(hidden) AS lowest,
       max(hidden) AS highest, avg(hidden) AS mean_value, stddev_pop(hidden) AS deviation
FROM (SELECT *, if(label IS NULL, NULL, raw) AS hidden FROM cells)
GROUP BY column_name, label
"""


def template_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records by old and new band, flagging groups exposed by combining both releases.

    A group is exposed if it satisfies k-anonymity in each release but not in their intersection.
    """
    proposed = Template(
        "proposed_bands",
        {"age": Bucket([0, 16, 30, 50, 65, 130]), "height": Bucket([0, 175, 300])},
    )
    users = read_table(spark, sf_dir, "users")
    impact = band_reports.compute_change_impact(users, CURRENT_BANDS, proposed, k=5)
    return impact.withColumns(
        {n: col(n).cast("int") for n in ("old_height", "new_height")}
    )


TEMPLATE_CHANGE_IMPACT_SQL = f"""
SELECT *, records < 5 AND sum(records) OVER (PARTITION BY old_age, old_height) >= 5
                      AND sum(records) OVER (PARTITION BY new_age, new_height) >= 5 AS exposed
FROM (SELECT {sql.age_band()} AS old_age, {sql.height_band(dtype="INTEGER")} AS old_height,
             {sql.band("age", "INTEGER", [0, 16, 30, 50, 65, 130])} AS new_age,
             CAST({sql.band("height", "FLOAT", [0, 175, 300])} AS INTEGER) AS new_height,
             count(*) AS records
      FROM users GROUP BY ALL)
"""


def approx_band_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate deciles of `amount` per activity kind, for use as band edges."""
    activity = read_table(spark, sf_dir, "user_activity")
    edges = band_reports.compute_quantile_edges(
        activity, "amount", by=["kind"], bands=10
    )
    return edges.withColumnRenamed("position", "decile")


def learned_height_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit six bands to valid heights, minimizing information loss, and save them as a template."""
    users = read_table(spark, sf_dir, "users").where("height BETWEEN 50 AND 250")
    bands = learn_bands(users, "height", bands=6)
    if bands:
        template = Template(
            "learned",
            {"height": to_bucket_rule(bands, users.schema["height"].dataType)},
        )
        report(spark, "learned-template", template.to_settings())
    return literal_rows(
        spark,
        (
            (n, b.lowest, b.highest, b.centre, b.records)
            for n, b in enumerate(bands, start=1)
        ),
        "band int, lowest float, highest float, centre double, records bigint",
    )


def adaptive_age_and_height_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split valid ages and heights into the narrowest joint bands meeting k-anonymity (k=20)."""
    users = read_table(spark, sf_dir, "users")
    valid_users = users.where("age BETWEEN 0 AND 129 AND height > 0 AND height < 300")
    return compute_adaptive_bands(valid_users, ["age", "height"], k=20)


def model_utility_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure utility loss by predicting `active` from both raw and banded features."""
    users = read_table(spark, sf_dir, "users").withColumn(
        "held_out", expr("row_id % 5 = 0")
    )
    template = Template(
        "for_analysts", {**CURRENT_BANDS.columns, "created": TRUNCATE_TO_YEAR}
    )
    features = list(template.columns)
    utility = evaluate_utility(
        users, template, job_keys(spark), features, "active", "held_out"
    )
    report(spark, "held-out-auc", dict(utility.quality.collect()))
    return utility.scores.select("row_id", "held_out", "raw_score", "released_score")
