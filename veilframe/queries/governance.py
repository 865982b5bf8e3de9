"""Governance jobs: external services, leak audits, surrogate keys and join key discovery."""

from datetime import datetime, timezone
from functools import reduce
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    explode,
    ifnull,
    lit,
    substring,
    unbase64,
)

from veilframe.keys import NO_KEYS
from veilframe.lifecycle.gate import publish_if_clean
from veilframe.lifecycle.registry import (
    SURROGATE_KEY_COLUMN,
    REGISTERED_IN_COLUMN,
    RUN_COLUMN,
    SurrogateKeyRegistry,
    read_runs,
)
from veilframe.operators.deidentify import deidentify
from veilframe.operators.discovery import find_linked_fields
from veilframe.plans.batch_release import WrittenTable, check_release, run_jobs
from veilframe.plans.template import Template
from veilframe.queries import duckdb_sql as sql
from veilframe.queries import stand_ins
from veilframe.queries.membership import HASH, job_keys, output_path
from veilframe.sources.tables import read_table

EXTERNAL_RELEASE_SETTINGS = Path(__file__).with_name("outside_release.json")

# Columns hashed by each template of the stub service.
_SERVICE_TEMPLATES = {
    "members": ["user_id", "name"],
    "activity": ["user_id", "account_no", "ip_address", "payload"],
    "requests": ["user_id"],
}

_AUDITED_IDENTIFIERS = {
    "user_activity": ["user_id", "account_no", "ip_address"],
    "support_notes": ["user_id"],
    "partner_contacts": ["email"],
}

_LINKED_TABLES = [
    "users",
    "user_profiles",
    "user_activity",
    "support_notes",
    "privacy_requests",
    "partner_contacts",
]


def release_through_transformer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """De-identify three configured tables via an external service and return the job reports."""
    hash_fn = stand_ins.make_hash_rewrite(job_keys(spark)["hash"])
    client_factories = {
        template: stand_ins.make_column_service(dict.fromkeys(columns, hash_fn))
        for template, columns in _SERVICE_TEMPLATES.items()
    }
    config_path = f"file:{EXTERNAL_RELEASE_SETTINGS.resolve().as_posix()}"
    jobs, _ = check_release(
        spark, config_path, sf_dir, NO_KEYS, lambda name: client_factories[name]()
    )
    written_tables = run_jobs(jobs, output_path(spark, "release"), NO_KEYS)
    return reduce(DataFrame.union, map(_summarize_table, written_tables.values()))


def _summarize_table(table: WrittenTable) -> DataFrame:
    """Return the job report with the written row count and a checksum of the hashed columns."""
    report = table.report
    digests = map(unbase64, _SERVICE_TEMPLATES[report["template"]])
    prefixes = (
        conv(F.hex(substring(digest, 1, 2)), 16, 10).cast("long") for digest in digests
    )
    return table.rows.agg(
        lit(report["name"]).alias("job_name"),
        lit(report["batch_size"]).alias("batch_size"),
        lit(report["persist"]).alias("persisted"),
        lit(report["output_columns"]).alias("output_columns"),
        lit(report["num_partitions"]).cast("int").alias("num_partitions"),
        lit(report.get("records")).cast("long").alias("records"),
        count("*").alias("written_rows"),
        sum(ifnull(F.sum(prefix), lit(0)) for prefix in prefixes).alias("checksum"),
    )


def audit_and_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash the IDs in three tables and publish only those with no raw IDs in string columns."""
    candidates, raw_id_dfs = {}, []
    for name, id_cols in _AUDITED_IDENTIFIERS.items():
        raw_df = read_table(spark, sf_dir, name)
        template = Template(name, dict.fromkeys(id_cols, HASH))
        candidates[name] = deidentify(raw_df, template, job_keys(spark))
        raw_id_dfs.append(raw_df.select(explode(array(*id_cols))))
    output_dir = output_path(spark, "release")
    return publish_if_clean(candidates, reduce(DataFrame.union, raw_id_dfs), output_dir)


def _audited_cells_sql(table: str, *passthrough_cols: str) -> str:
    exprs = {name: sql.hashed(name) for name in _AUDITED_IDENTIFIERS[table]}
    exprs |= {name: name for name in passthrough_cols}
    return " UNION ALL ".join(
        f"SELECT '{table}', '{name}', NULL "
        f"UNION ALL SELECT '{table}', '{name}', {expr} FROM {table}"
        for name, expr in exprs.items()
    )


AUDIT_AND_PUBLISH_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT *, row_number() OVER () AS cell FROM (
        {_audited_cells_sql("user_activity", "kind", "payload")}
        UNION ALL {_audited_cells_sql("support_notes", "note_text")}
        UNION ALL {_audited_cells_sql("partner_contacts", "partner", "gender", "postcode")}
    ) listed(table_name, column_name, text)
), raw(value) AS (
    SELECT unnest([user_id, account_no, ip_address]) FROM user_activity
    UNION SELECT user_id FROM support_notes UNION SELECT email FROM partner_contacts
), leaks AS (
    FROM (SELECT cell, lower(rtrim(unnest(regexp_extract_all(text, '[A-Za-z0-9._+@-]+')), '.')) word
          FROM cells)
    WHERE length(word) >= 8 AND word IN (SELECT {sql.ascii_lower("value")} FROM raw)
)
SELECT table_name, column_name, count(DISTINCT cell) FILTER (text IS NOT NULL) AS filled,
       count(DISTINCT leaks.cell) AS leaking_rows, count(DISTINCT word) AS identifiers,
       sum(count(word)) OVER (PARTITION BY table_name) = 0 AS published
FROM cells LEFT JOIN leaks USING (cell) GROUP BY table_name, column_name
"""


def pseudonym_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Release three monthly activity loads using surrogate keys from a separate registry."""
    activity_df = read_table(spark, sf_dir, "user_activity")
    ts = col("received_at")
    registry = SurrogateKeyRegistry(
        output_path(spark, "registry"), "user_id", job_keys(spark)["sample"]
    )
    output_dir = output_path(spark, "release")
    cutoffs = [
        None,
        *(datetime(2024, month, 1, tzinfo=timezone.utc) for month in (11, 12)),
        None,
    ]
    for run_id, (start, end) in enumerate(pairwise(cutoffs), start=1):
        batch_df = activity_df.where(
            (ts >= start if start else True) & (ts < end if end else True)
        )
        registry.release(
            batch_df.select("activity_id", "user_id", "kind"), output_dir, run_id
        )
    return read_runs(spark, output_dir).select(
        "activity_id", "kind", RUN_COLUMN, SURROGATE_KEY_COLUMN, REGISTERED_IN_COLUMN
    )


def discover_linked_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find candidate join keys: string fields whose values overlap across tables."""
    return find_linked_fields(
        {name: read_table(spark, sf_dir, name) for name in _LINKED_TABLES}
    )
