"""Jobs that measure and reduce the disclosure risk of a release."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from veilframe.operators import profile
from veilframe.operators.deidentify import deidentify
from veilframe.operators.discovery import scan_for_pii
from veilframe.plans.rules import FloorDivide, Keep, KeepPrefix, Truncate
from veilframe.plans.template import Template
from veilframe.queries import duckdb_sql as sql
from veilframe.queries.membership import (
    HASHED_MEMBERS,
    PSEUDONYMS,
    WITHHOLD,
    job_keys,
    report,
    write_if_absent,
)
from veilframe.risk import anonymity, linkage
from veilframe.risk.inference import infer_attribute
from veilframe.sources.tables import read_table

GENERALISED = Template(
    "generalised", {"birth_year": FloorDivide(10), "postcode": KeepPrefix(2)}
)
QUASI_IDENTIFIERS = ["decade", "gender", "area"]


def _read_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "user_profiles").select("*", "address.postcode")


def _generalised_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    generalised_df = deidentify(_read_profiles(spark, sf_dir), GENERALISED)
    return generalised_df.withColumnsRenamed(
        {"birth_year": "decade", "postcode": "area"}
    )


_GENERALISED_PROFILES_SQL = f"""(
    SELECT *, {sql.decade()} AS decade, left(address.postcode, 2) AS area FROM user_profiles
)"""


def k_anonymity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of equivalence class sizes over decade, gender and area."""
    sizes_df = anonymity.compute_class_sizes(
        _generalised_profiles(spark, sf_dir), QUASI_IDENTIFIERS
    )
    return sizes_df.withColumnRenamed("records", "profiles")


K_ANONYMITY_REPORT_SQL = f"""
SELECT *, sum(profiles) OVER (ORDER BY class_size) / sum(profiles) OVER () AS share_at_most
FROM (SELECT class_size, count(*) AS classes, class_size * count(*) AS profiles
      FROM (SELECT count(*) AS class_size FROM {_GENERALISED_PROFILES_SQL}
            GROUP BY decade, gender, area)
      GROUP BY class_size)
"""


def l_diversity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return l-diversity and t-closeness metrics for credit grades in each equivalence class."""
    profiles_df = _generalised_profiles(spark, sf_dir)
    diversity_df = anonymity.compute_class_diversity(
        profiles_df, QUASI_IDENTIFIERS, "credit_grade"
    )
    column_mapping = {"records": "profiles", "known": "graded", "values": "grades"}
    return diversity_df.withColumnsRenamed(column_mapping)


L_DIVERSITY_REPORT_SQL = f"""
WITH classes AS (
    SELECT decade, gender, area, count(*) AS profiles, count(credit_grade) AS graded,
           count(DISTINCT credit_grade) AS grades, histogram(credit_grade) AS mix
    FROM {_GENERALISED_PROFILES_SQL} GROUP BY decade, gender, area
), overall AS (
    SELECT credit_grade, count(*) / sum(count(*)) OVER () AS share
    FROM user_profiles WHERE credit_grade IS NOT NULL GROUP BY credit_grade
)
SELECT * EXCLUDE mix, list_max(map_values(mix)) / graded AS top_share,
       (SELECT sum(abs(coalesce(mix[credit_grade], 0) / nullif(graded, 0) - share)) / 2
        FROM overall) AS distance
FROM classes
"""


def suppress_small_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write generalised profiles, nulling quasi-identifiers in classes of fewer than five users."""
    profiles_df = _generalised_profiles(spark, sf_dir)
    suppressed_df = anonymity.suppress_small_classes(
        profiles_df, QUASI_IDENTIFIERS, person="user_id", k=5
    )
    deidentified_df = deidentify(suppressed_df, PSEUDONYMS, job_keys(spark)).select(
        "profile_id", "user_id", "suppressed", *QUASI_IDENTIFIERS, "credit_grade"
    )
    return write_if_absent(deidentified_df, "profiles")


SUPPRESS_SMALL_GROUPS_SQL = f"""
SELECT profile_id, {sql.hashed("user_id")} AS user_id, suppressed,
       if(suppressed, NULL, decade) AS decade, if(suppressed, NULL, gender) AS gender,
       if(suppressed, NULL, area) AS area, credit_grade
FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY decade, gender, area) < 5 AS suppressed
      FROM {_GENERALISED_PROFILES_SQL})
"""


def generalisation_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the finest generalisation where at most 2% of profiles violate k-anonymity (k=5)."""
    hierarchies = {
        "year": [Keep(), FloorDivide(10), WITHHOLD],
        "gender": [Keep(), WITHHOLD],
        "postcode": [Keep(), KeepPrefix(3), KeepPrefix(2), KeepPrefix(1), WITHHOLD],
    }
    profiles_df = _read_profiles(spark, sf_dir).selectExpr(
        "birth_year AS year", "gender", "postcode"
    )
    return anonymity.search_generalisations(
        profiles_df, hierarchies, k=5, max_percent_at_risk=2
    )


GENERALISATION_SEARCH_SQL = f"""
WITH classes AS (
    SELECT year_level, gender_level, postcode_level, count(*) AS size
    FROM (SELECT *, address.postcode AS code FROM user_profiles),
         unnest([0, 1, 2]) years(year_level), unnest([0, 1]) genders(gender_level),
         unnest([0, 1, 2, 3, 4]) postcodes(postcode_level)
    GROUP BY year_level, gender_level, postcode_level,
             CASE year_level WHEN 0 THEN birth_year WHEN 1 THEN {sql.decade()} END,
             CASE gender_level WHEN 0 THEN gender END,
             CASE WHEN postcode_level = 0 THEN code
                  WHEN postcode_level < 4 THEN left(code, 4 - postcode_level) END
), rated AS (
    SELECT year_level, gender_level, postcode_level, count(*) AS classes,
           CAST(sum(if(size < 5, size, 0)) AS BIGINT) AS at_risk,
           50 * at_risk <= sum(size) AS acceptable
    FROM classes GROUP BY year_level, gender_level, postcode_level
)
SELECT *, acceptable AND row_number() OVER (
    ORDER BY acceptable DESC, classes DESC, year_level, gender_level, postcode_level) = 1 AS chosen
FROM rated
"""


def linkage_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each partner's contacts that match exactly one profile, raw and generalised."""
    quasi_identifiers = ["birth_year", "gender", "postcode"]
    return linkage.compute_linkage_risk(
        released=_read_profiles(spark, sf_dir).select(quasi_identifiers),
        outside=read_table(spark, sf_dir, "partner_contacts"),
        quasi=quasi_identifiers,
        holder="partner",
        details=[Template("raw", {}), GENERALISED],
    )


def _linkage_risk_sql(level: str, year: str, postcode: str) -> str:
    return f"""
SELECT partner, '{level}' AS detail, count(*) AS contacts, count(candidates) AS matched,
       count(*) FILTER (candidates = 1) AS singled_out,
       avg(coalesce(1 / candidates, 0)) AS mean_risk
FROM (SELECT partner, {year} AS born, gender, {postcode} AS code FROM partner_contacts)
LEFT JOIN (SELECT {year} AS born, gender, {postcode} AS code, count(*) AS candidates
           FROM (SELECT *, address.postcode AS postcode FROM user_profiles) GROUP BY ALL)
    USING (born, gender, code)
GROUP BY partner
"""


LINKAGE_RISK_SQL = (
    _linkage_risk_sql("raw", "birth_year", "postcode")
    + "UNION ALL"
    + _linkage_risk_sql("generalised", sql.decade(), "left(postcode, 2)")
)


_TIME_UNITS = ("second", "minute", "hour", "day")


def singling_out_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often one observed event identifies a user at each timestamp granularity."""
    templates = [
        Template(unit, {"occurred_at": Truncate(unit)}) for unit in _TIME_UNITS
    ]
    quasi_identifiers = ["occurred_at", "kind"]
    events_df = read_table(spark, sf_dir, "user_activity").select(
        "activity_id", "user_id", *quasi_identifiers
    )
    return linkage.compute_singling_out_risk(
        events_df.distinct(), "user_id", quasi_identifiers, templates
    )


SINGLING_OUT_BY_TIME_SQL = "UNION ALL".join(f"""
SELECT '{unit}' AS detail, count(*) AS events, count(*) FILTER (alone) AS revealing,
       count(DISTINCT user_id) FILTER (alone) AS exposed, count(DISTINCT user_id) AS people
FROM (SELECT user_id, count(DISTINCT user_id) OVER (
                 PARTITION BY {sql.truncated("occurred_at", unit)}, kind) = 1 AS alone
      FROM (SELECT DISTINCT * FROM user_activity) WHERE user_id IS NOT NULL)
""" for unit in _TIME_UNITS)


def attribute_inference_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate an inference attack predicting withheld credit grades from decade, gender and area."""
    is_holdout = col("profile_id") % 5 == 0
    profiles_df = _generalised_profiles(spark, sf_dir).withColumn(
        "held_out", is_holdout
    )
    attack = infer_attribute(profiles_df, QUASI_IDENTIFIERS, "credit_grade", "held_out")
    report(spark, "held-out-accuracy", attack.accuracy.first().asDict())
    return attack.guesses.select("profile_id", "held_out", "guess", "confidence")


def release_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the member template's effect on each column: null, distinct and unchanged counts."""
    users_df = read_table(spark, sf_dir, "users").drop("row_id")
    return profile.release_profile(
        users_df, HASHED_MEMBERS, job_keys(spark), users_df.columns
    )


RELEASE_PROFILE_SQL = "UNION ALL".join(
    f"""
SELECT '{name}' AS column_name, count(*) - count(raw) AS nulls_before,
       count(*) - count(released) AS nulls_after, count(DISTINCT raw) AS distinct_before,
       count(DISTINCT released) AS distinct_after, count(*) FILTER (raw = released) AS unchanged
FROM (SELECT {name} AS raw, {expr} AS released FROM users)
"""
    for name, expr in {
        "user_id": sql.hashed("user_id"),
        "name": sql.hashed("name"),
        "dob": sql.year_start("dob"),
        "created": sql.truncated("created"),
        "active": "active",
        "age": sql.age_band(),
        "height": sql.height_band(),
    }.items()
)


def approx_identifier_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each activity column's cardinality to find identifiers that need a rule."""
    return profile.scan_for_identifiers(read_table(spark, sf_dir, "user_activity"))


def discover_sensitive_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan string fields, including nested ones, for contact or card details that need a rule."""
    findings = (
        scan_for_pii(read_table(spark, sf_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("user_profiles", "user_activity", "support_notes")
    )
    return reduce(DataFrame.union, findings)


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pseudonyms common enough to enable frequency analysis or cause partition skew."""
    activity_df = read_table(spark, sf_dir, "user_activity")
    id_cols = ["user_id", "account_no", "ip_address"]
    hot_keys_df = profile.frequent_pseudonyms(
        activity_df, id_cols, job_keys(spark)["hash"], min_share=0.01
    )
    return hot_keys_df.withColumnRenamed("share", "share_estimate")


APPROX_HOT_KEYS_SQL = f"""
SELECT column_name, {sql.hashed("cell")} AS pseudonym,
       count(*) / (SELECT count(*) FROM user_activity) AS share_estimate
FROM user_activity UNPIVOT (cell FOR column_name IN (user_id, account_no, ip_address))
GROUP BY column_name, cell HAVING share_estimate >= 0.01
"""
