"""Streaming jobs. Each replays its table in micro-batches, stopping and restarting partway."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull
from pyspark.sql.types import StructType

from veilframe.lifecycle.release import Release
from veilframe.lifecycle.upsert import UpsertTable
from veilframe.operators.batches import OutsideTemplate
from veilframe.operators.deidentify import deidentify
from veilframe.operators.quarantine import rule_violations
from veilframe.plans.template import Template
from veilframe.queries import duckdb_sql as sql
from veilframe.queries import stand_ins
from veilframe.queries.membership import (
    AGE_BANDS,
    AMOUNT_BANDS,
    HASH,
    HASHED_ACTIVITY,
    HASHED_MEMBERS,
    PSEUDONYMS,
    TOKEN,
    TRUNCATE_TO_SECOND,
    current_members,
    job_keys,
    output_path,
    release_view,
    requests_of_kind,
)
from veilframe.sources.store import StoredTable
from veilframe.sources.tables import read_table, table_path
from veilframe.streaming.monitor import compute_hourly_counts, write_hourly_counts
from veilframe.streaming.replay import Replay
from veilframe.streaming.sinks import (
    append_batches,
    append_to_folder,
    merge_into,
    read_batches,
    read_committed_rows,
)
from veilframe.streaming.transforms import Enrichment, deidentify_and_deduplicate


def _create_replay(
    spark: SparkSession, sf_dir: str, table_name: str, *cols: str
) -> Replay:
    return Replay(
        spark, table_path(sf_dir, table_name), cols, state=output_path(spark, "replay")
    )


def _append_and_read(
    replay: Replay, released_df: DataFrame, restarts: int = 0
) -> DataFrame:
    """Append the full replay to a file sink and return the committed rows."""
    spark = released_df.sparkSession
    sink_dir = output_path(spark, "sink")
    checkpoint_dir = output_path(spark, "checkpoint")
    replay.run(
        lambda: append_to_folder(released_df, sink_dir, checkpoint_dir), restarts
    )
    return read_committed_rows(spark, sink_dir, released_df)


def deidentify_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the view-to-view job on the activity stream and append the result to a file sink."""
    template = Template(
        "live_activity",
        {
            **HASHED_ACTIVITY.columns,
            "account_no": TOKEN,
            "occurred_at": TRUNCATE_TO_SECOND,
            "received_at": TRUNCATE_TO_SECOND,
            "amount": AMOUNT_BANDS,
        },
    )
    replay = _create_replay(spark, sf_dir, "user_activity")
    return _append_and_read(replay, release_view(replay.stream, template).view)


def stream_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Release each activity event exactly once, even with duplicate or late deliveries."""
    template = Template(
        "once", {"user_id": HASH, "account_no": HASH, "occurred_at": TRUNCATE_TO_SECOND}
    )
    cols = ["activity_id", "user_id", "occurred_at", "kind", "account_no"]
    replay = _create_replay(spark, sf_dir, "user_activity", *cols)
    released_df = deidentify_and_deduplicate(
        replay.stream, template, job_keys(spark), ["activity_id"]
    )
    return _append_and_read(replay, released_df)


STREAM_DEDUPLICATE_SQL = f"""
SELECT DISTINCT activity_id, {sql.hashed("user_id")} AS user_id,
       {sql.truncated("occurred_at")} AS occurred_at, kind, {sql.hashed("account_no")} AS account_no
FROM user_activity
"""


def stream_enrich_and_suppress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich the activity stream with age bands and suppress members who requested erasure."""
    keys = job_keys(spark)
    ages_df = current_members(read_table(spark, sf_dir, "users"), "age").toDF(
        "user_id", "age_band"
    )
    bands_df = deidentify(
        ages_df, Template("bands", {"user_id": HASH, "age_band": AGE_BANDS}), keys
    )
    erasures_df = deidentify(requests_of_kind(spark, sf_dir, "erase"), PSEUDONYMS, keys)

    # All three inputs use the pseudonym as the join key, so the stored lookup holds no raw IDs.
    cols = ["activity_id", "user_id", "kind"]
    replay = _create_replay(spark, sf_dir, "user_activity", *cols)
    stream_df = deidentify(replay.stream, PSEUDONYMS, keys)
    enrich = Enrichment.of(bands_df, erasures_df, "user_id")
    sink_dir = output_path(spark, "sink")
    checkpoint_dir = output_path(spark, "checkpoint")
    replay.run(lambda: append_batches(stream_df, enrich, sink_dir, checkpoint_dir))
    return read_batches(
        spark, sink_dir, StructType([*stream_df.schema, bands_df.schema["age_band"]])
    )


STREAM_ENRICH_AND_SUPPRESS_SQL = f"""
SELECT activity_id, {sql.hashed("user_id")} AS user_id, kind, {sql.age_band()} AS age_band
FROM user_activity
ANTI JOIN (SELECT user_id FROM privacy_requests WHERE kind = 'erase') USING (user_id)
LEFT JOIN {sql.CURRENT_MEMBERS} USING (user_id)
"""


def stream_transform_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream notes through an external service in batches of ten, restarting if a call fails."""
    service = stand_ins.make_column_service(
        {
            "user_id": stand_ins.make_hash_rewrite(job_keys(spark)["hash"]),
            "written_at": stand_ins.whole_seconds,
            "note_text": stand_ins.make_digit_mask_rewrite(),
        }
    )
    replay = _create_replay(spark, sf_dir, "support_notes")
    result = release_view(
        replay.stream, OutsideTemplate("note_service", service), batch_size=10
    )
    return _append_and_read(replay, result.view, restarts=2)


STREAM_TRANSFORM_BATCHES_SQL = f"""
SELECT note_id, {sql.hashed("user_id")} AS user_id, {sql.truncated("written_at")} AS written_at,
       regexp_replace(note_text, '[0-9]', '#', 'g') AS note_text
FROM support_notes
"""


def stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the streaming change feed into a de-identified member table."""
    template = HASHED_MEMBERS.only(["user_id", "name", "age"])
    release = Release(spark, output_path(spark, "members"), template, job_keys(spark))
    members = UpsertTable(release, key="user_id")
    checkpoint_dir = output_path(spark, "checkpoint")

    cols = ["update_id", "op", "changed_at", "user_id", "name", "active", "age"]
    replay = _create_replay(spark, sf_dir, "user_updates", *cols)
    replay.run(lambda: merge_into(replay.stream, members, checkpoint_dir))
    return members.read()


STREAM_UPSERT_SQL = f"""
SELECT {sql.hashed("user_id")} AS user_id, {sql.hashed("name")} AS name, active,
       {sql.age_band()} AS age, changed_at
FROM (SELECT * FROM user_updates WHERE user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1)
WHERE op <> 'delete'
"""


def stream_rule_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing IDs and rule violations in the activity stream per hour."""
    template = Template(
        "watched", {"user_id": TOKEN, "account_no": TOKEN, "amount": AMOUNT_BANDS}
    )
    timestamp_cols = ["occurred_at", "received_at"]
    replay = _create_replay(
        spark, sf_dir, "user_activity", *timestamp_cols, *template.columns
    )

    violations = rule_violations(replay.stream, template)
    checks = {
        "missing_ids": isnull("user_id"),
        "bad_ids": violations["user_id"],
        "bad_accounts": violations["account_no"],
        "bad_amounts": violations["amount"],
    }
    counts_df = compute_hourly_counts(replay.stream, coalesce(*timestamp_cols), checks)
    table_root = output_path(spark, "counts")
    checkpoint_dir = output_path(spark, "checkpoint")
    replay.run(lambda: write_hourly_counts(counts_df, table_root, checkpoint_dir))
    return StoredTable.open(spark, table_root).read()


STREAM_RULE_MONITOR_SQL = f"""
SELECT {sql.truncated("coalesce(occurred_at, received_at)", "hour")} AS hour_start,
       count(*) AS records,
       count(*) FILTER (user_id IS NULL) AS missing_ids,
       count(*) FILTER (NOT {sql.is_digits("user_id")}) AS bad_ids,
       count(*) FILTER (NOT {sql.is_digits("account_no")}) AS bad_accounts,
       count(*) FILTER (amount < -100000 OR amount >= 100000) AS bad_amounts
FROM user_activity GROUP BY hour_start
"""
