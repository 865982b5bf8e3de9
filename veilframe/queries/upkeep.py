"""Jobs that store and maintain a release: upserts, refreshes, erasure, retention, key rotation.

A rerun in the same output directory reuses the stored release and only reapplies the change.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from veilframe.lifecycle.refresh import SnapshotRelease
from veilframe.lifecycle.release import DEIDENTIFIED, Release
from veilframe.lifecycle.requests import (
    build_crosswalk,
    erase,
    find_requested_rows,
    reidentify_column,
)
from veilframe.lifecycle.retention import RetainedTable
from veilframe.lifecycle.rotation import rotate_key
from veilframe.lifecycle.upsert import UpsertTable
from veilframe.operators.deidentify import deidentify
from veilframe.operators.timelines import version_history
from veilframe.plans.template import Template
from veilframe.queries import duckdb_sql as sql
from veilframe.queries.membership import (
    HASHED_ACTIVITY,
    HASHED_LEDGER,
    HASHED_MEMBERS,
    PSEUDONYMS,
    WITHHOLD,
    job_keys,
    rotated_keys,
    output_path,
    requests_of_kind,
    write_if_absent,
)
from veilframe.sources.store import Layout
from veilframe.sources.tables import read_table


def _create_release(spark: SparkSession, template: Template) -> Release:
    return Release(spark, output_path(spark, template.name), template, job_keys(spark))


def deidentify_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the de-identified member table and upsert the change feed, keyed by pseudonym."""
    cols = ["user_id", "name", "dob", "active", "age"]
    members = UpsertTable(
        _create_release(spark, HASHED_MEMBERS.only(cols)), key="user_id"
    )
    if not members.release.exists():
        members.load(
            read_table(spark, sf_dir, "users").select("row_id", *cols),
            sequence="row_id",
        )
    members.merge(read_table(spark, sf_dir, "user_updates").drop("created", "height"))
    return members.read()


DEIDENTIFY_UPSERT_SQL = f"""
WITH winners AS (
    SELECT * FROM user_updates WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT {sql.hashed("user_id")} AS user_id, {sql.hashed("name")} AS name,
       {sql.year_start("dob")} AS dob, active, {sql.age_band()} AS age, changed_at
FROM (SELECT user_id, name, dob, active, age, changed_at FROM winners WHERE op <> 'delete'
      UNION ALL
      SELECT user_id, name, dob, active, age, NULL
      FROM {sql.CURRENT_MEMBERS} ANTI JOIN winners USING (user_id))
"""


def refresh_from_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored ledger from a newer snapshot; return each record's outcome and values."""
    release = _create_release(spark, HASHED_LEDGER)
    ledger = SnapshotRelease(
        release, key="record_id", fingerprint_key=release.keys["hash"]
    )
    if not release.exists():
        ledger.load(read_table(spark, sf_dir, "typed_records"))
    changes_df = ledger.refresh(read_table(spark, sf_dir, "typed_records_altered"))
    outcome = coalesce("outcome", lit("unchanged")).alias("outcome")
    records_df = ledger.read().join(changes_df, "record_id", "full")
    return records_df.select("record_id", outcome, "string_datum", "timestamp_datum")


REFRESH_FROM_SNAPSHOT_SQL = f"""
WITH versions AS (
    SELECT DISTINCT *, {sql.double_as_text("double_datum")} AS spelled FROM
        (SELECT *, 'old' AS side FROM typed_records
         UNION ALL BY NAME SELECT *, 'new' AS side FROM typed_records_altered)
), contents AS (
    SELECT *, row(*COLUMNS(* EXCLUDE side)) AS content FROM versions
)
SELECT record_id,
       CASE WHEN earlier.side IS NULL THEN 'inserted' WHEN later.side IS NULL THEN 'deleted'
            WHEN earlier.content IS DISTINCT FROM later.content THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       {sql.hashed("later.string_datum")} AS string_datum,
       {sql.truncated("later.timestamp_datum")} AS timestamp_datum
FROM (FROM contents WHERE side = 'old') earlier
FULL JOIN (FROM contents WHERE side = 'new') later USING (record_id)
"""


def build_deidentified_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write SCD Type 2 member history, adding a version only when a released value changes."""
    template = HASHED_MEMBERS.only(["user_id", "name", "age"])
    history_df = version_history(
        deidentify(
            read_table(spark, sf_dir, "user_updates"), template, job_keys(spark)
        ),
        person="user_id",
        at="changed_at",
        sequence="update_id",
        values=["name", "active", "age"],
        is_delete=col("op") == "delete",
    )
    return write_if_absent(history_df, "history")


DEIDENTIFIED_HISTORY_SQL = f"""
WITH states AS (
    SELECT DISTINCT user_id, changed_at, update_id, op = 'delete' AS deleted,
           CASE WHEN op <> 'delete'
                THEN struct_pack(name, active, age := {sql.age_band()}) END AS state
    FROM user_updates WHERE user_id IS NOT NULL
), runs AS (
    SELECT * FROM states
    WINDOW person AS (PARTITION BY user_id ORDER BY changed_at, update_id)
    QUALIFY row_number() OVER person = 1 OR state IS DISTINCT FROM lag(state) OVER person
), periods AS (
    SELECT *,
           lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, update_id) AS valid_to
    FROM runs
)
SELECT {sql.hashed("user_id")} AS user_id,
       CAST(row_number() OVER (PARTITION BY periods.user_id ORDER BY changed_at, update_id)
            AS INTEGER) AS version_no,
       {sql.hashed("state.name")} AS name, state.active AS active, state.age AS age,
       changed_at AS valid_from, valid_to
FROM periods WHERE NOT deleted
"""


def deidentify_after_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store raw activity, then de-identify it in place at two monthly retention cutoffs."""
    table = RetainedTable(
        _create_release(spark, HASHED_ACTIVITY), at="received_at", period="month"
    )
    if not table.release.exists():
        table.load(read_table(spark, sf_dir, "user_activity"))
    for month in (11, 12):
        table.expire(cutoff=datetime(2024, month, 1, tzinfo=timezone.utc))
    return table.release.read().select(
        "activity_id", *HASHED_ACTIVITY.columns, DEIDENTIFIED
    )


DEIDENTIFY_AFTER_RETENTION_SQL = f"""
SELECT activity_id,
       if(deidentified, {sql.hashed("user_id")}, user_id) AS user_id,
       if(deidentified, {sql.hashed("account_no")}, account_no) AS account_no,
       if(deidentified, {sql.hashed("ip_address")}, ip_address) AS ip_address,
       if(deidentified, NULL, payload) AS payload, deidentified
FROM (SELECT *, received_at < TIMESTAMPTZ '2024-12-01 00:00:00+00' AS deidentified
      FROM user_activity)
"""


def erase_on_request(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store hashed activity, then delete the rows of everyone who asked for erasure."""
    activity_df = read_table(spark, sf_dir, "user_activity")
    release = _create_release(spark, PSEUDONYMS)
    selected_df = activity_df.select("activity_id", "user_id", "received_at", "kind")
    if not release.exists():
        release.create(selected_df, Layout("received_at", by="month"))
    erase(release, requests_of_kind(spark, sf_dir, "erase"), person="user_id")
    return release.read()


ERASE_ON_REQUEST_SQL = f"""
SELECT activity_id, {sql.hashed("user_id")} AS user_id, received_at, kind
FROM user_activity
ANTI JOIN (SELECT user_id FROM privacy_requests WHERE kind = 'erase') USING (user_id)
"""


def reidentify_on_request(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer subject access requests from a hashed release and a separately stored crosswalk."""
    activity_df = read_table(spark, sf_dir, "user_activity")
    template = Template(
        "answerable", {**HASHED_ACTIVITY.columns, "ip_address": WITHHOLD}
    )
    release = _create_release(spark, template)
    if not release.exists():
        release.create(activity_df)
    crosswalk_df = build_crosswalk(
        activity_df, ["user_id", "account_no"], job_keys(spark)["hash"]
    )
    crosswalk_df = write_if_absent(crosswalk_df, "crosswalk")

    requested_df = find_requested_rows(
        release,
        requests_of_kind(spark, sf_dir, "access"),
        ["activity_id", "account_no", "occurred_at", "amount"],
        person="user_id",
        stored_at="received_at",
        requested_at="requested_at",
    )
    return reidentify_column(requested_df, "account_no", crosswalk_df).selectExpr(
        "request_id",
        "activity_id",
        "user_id AS pseudonym",
        "account_no",
        "occurred_at",
        "amount",
    )


REIDENTIFY_ON_REQUEST_SQL = f"""
SELECT DISTINCT request_id, activity_id, {sql.hashed("user_id")} AS pseudonym, account_no,
       occurred_at, amount
FROM privacy_requests request JOIN user_activity USING (user_id)
WHERE request.kind = 'access' AND received_at <= requested_at
"""


def rotate_hash_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store hashed activity, then move it to a new key with the help of the member list alone."""
    activity_df = read_table(spark, sf_dir, "user_activity")
    release = _create_release(spark, PSEUDONYMS)
    if not release.exists():
        release.create(activity_df.select("activity_id", "user_id", "kind"))
    rotate_key(
        release,
        rotated_keys(spark),
        read_table(spark, sf_dir, "users"),
        person="user_id",
    )
    return Release(spark, release.root, PSEUDONYMS, rotated_keys(spark)).read()


ROTATE_HASH_KEY_SQL = f"""
SELECT activity_id, {sql.hashed("member", "test-hash-key-2")} AS user_id, kind,
       CASE WHEN activity.user_id IS NULL THEN 'missing' WHEN member IS NULL THEN 'unknown'
            ELSE 'rotated' END AS status
FROM user_activity activity
LEFT JOIN (SELECT DISTINCT user_id AS member FROM users) ON member = activity.user_id
"""
