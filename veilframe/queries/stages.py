"""Jobs that exercise each setting of the view-to-view de-identification stage."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from veilframe.errors import ViewExistsError
from veilframe.operators.batches import OutsideTemplate
from veilframe.operators.catalogue import attach_tags, describe_columns
from veilframe.operators.partitioning import output_stats, ensure_min_parallelism
from veilframe.plans.stage import run_stage
from veilframe.plans.template import Template
from veilframe.queries import duckdb_sql as sql
from veilframe.queries import stand_ins
from veilframe.queries.membership import (
    HASH,
    HASHED_ACTIVITY,
    HASHED_LEDGER,
    HASHED_MEMBERS,
    PSEUDONYMS,
    SHIFT,
    TOKEN,
    TRUNCATE_TO_SECOND,
    WITHHOLD,
    job_keys,
    register_unique_view,
    rotated_keys,
    release_view,
    report,
)
from veilframe.sources.tables import read_table
from veilframe.sources.views import passing_view, read_view

log = logging.getLogger(__name__)

MEMBERS = Template(
    "members", {**HASHED_MEMBERS.columns, "user_id": TOKEN, "dob": SHIFT}
)


def deidentify_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the member table with tokenization, hashing, date shifting and binning applied."""
    result = release_view(read_table(spark, sf_dir, "users"), MEMBERS)
    report(spark, "stage-statistics", result.statistics())
    return result.view


def deidentify_and_persist_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish activity as a cached, immutable view partitioned by pseudonym and return its stats."""
    timestamp_rules = {
        "occurred_at": TRUNCATE_TO_SECOND,
        "received_at": TRUNCATE_TO_SECOND,
    }
    result = release_view(
        read_table(spark, sf_dir, "user_activity"),
        Template("activity", {**HASHED_ACTIVITY.columns, **timestamp_rules}),
        num_partitions=16,
        partition_by=["user_id"],
        immutable_views=True,
        persist=True,
        storage_level="MEMORY_AND_DISK",
    )
    statistics = result.statistics()
    return (
        result.view.select("user_id")
        .distinct()
        .agg(
            lit(statistics["output_columns"]).alias("output_columns"),
            lit(statistics["num_partitions"]).alias("num_partitions"),
            lit(spark.catalog.isCached(result.settings.output_view)).alias("cached"),
            lit(statistics["records"]).cast("long").alias("records"),
            count("user_id").alias("pseudonyms"),
            F.min("user_id").alias("least_pseudonym"),
        )
    )


DEIDENTIFY_AND_PERSIST_VIEW_SQL = f"""
SELECT 10 AS output_columns, 16 AS num_partitions, true AS cached, count(*) AS records,
       count(DISTINCT user_id) AS pseudonyms, min({sql.hashed("user_id")}) AS least_pseudonym
FROM user_activity
"""


def view_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish de-identified privacy requests and read the view by name, like a downstream job."""
    result = release_view(read_table(spark, sf_dir, "privacy_requests"), PSEUDONYMS)
    return read_view(spark, result.settings.output_view)


VIEW_SCAN_SQL = (
    f"SELECT * REPLACE ({sql.hashed('user_id')} AS user_id) FROM privacy_requests"
)


def view_persist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persist the de-identified ledger to disk so that readers do not recompute the hashes."""
    ledger_df = read_table(spark, sf_dir, "typed_records")
    return release_view(
        ledger_df, HASHED_LEDGER, persist=True, storage_level="DISK_ONLY"
    ).view


VIEW_PERSIST_SQL = f"""
SELECT * REPLACE ({sql.hashed("string_datum")} AS string_datum,
                  {sql.truncated("timestamp_datum")} AS timestamp_datum)
FROM typed_records
"""


def view_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return column, partition and row counts measured directly on a published view."""
    updates_df = read_table(spark, sf_dir, "user_updates")
    return output_stats(release_view(updates_df, HASHED_MEMBERS, num_partitions=4).view)


VIEW_STATISTICS_SQL = """
SELECT 10 AS output_columns, 4 AS num_partitions, count(*) AS records FROM user_updates
"""


def view_publish_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """De-identify a view in place in two stages so that downstream readers see no raw values."""
    view_name = register_unique_view(read_table(spark, sf_dir, "users"), "members")
    templates = [
        Template("names", {"name": HASH}),
        Template("identifiers", {"user_id": HASH, "dob": WITHHOLD}),
    ]
    view_settings = {"input_view": view_name, "output_view": view_name}
    for name in (template.name for template in templates):
        run_stage(
            spark, templates, job_keys(spark), name=name, template=name, **view_settings
        )
    return read_view(spark, view_name)


VIEW_PUBLISH_REPLACE_SQL = f"""
SELECT * REPLACE ({sql.hashed("user_id")} AS user_id, {sql.hashed("name")} AS name,
                  CAST(NULL AS DATE) AS dob)
FROM users
"""


def view_publish_immutable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish an immutable view and flag whether an overwrite with rotated keys is `refused`."""
    template = HASHED_MEMBERS.only(["user_id", "name"])
    users_df = read_table(spark, sf_dir, "users")
    result = release_view(users_df, template, immutable_views=True)
    try:
        with passing_view(users_df, "raw") as raw_view:
            overwrite_settings = vars(result.settings) | {"input_view": raw_view}
            run_stage(spark, [template], rotated_keys(spark), **overwrite_settings)
        refused = False
    except ViewExistsError as error:
        log.info("%s", error)
        refused = True
    published_df = read_view(spark, result.settings.output_view)
    return published_df.select(
        "row_id", "user_id", "name", lit(refused).alias("refused")
    )


VIEW_PUBLISH_IMMUTABLE_SQL = f"""
SELECT row_id, {sql.hashed("user_id")} AS user_id, {sql.hashed("name")} AS name, true AS refused
FROM users
"""


def preserve_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag the ledger's columns, de-identify it and list the tags preserved in the output view."""
    tags_df = read_table(spark, sf_dir, "column_tags")
    ledger_df = attach_tags(
        read_table(spark, sf_dir, "typed_records"), "typed_records", tags_df
    )
    return describe_columns(release_view(ledger_df, HASHED_LEDGER).view)


PRESERVE_METADATA_SQL = """
WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM typed_records) ON COLUMNS(*)
    INTO NAME column_name VALUE filled
), positions AS (SELECT name AS column_name, cid FROM pragma_table_info('typed_records'))
SELECT column_name, CAST(cid + 1 AS INTEGER) AS ordinal, description, is_private, security_level,
       filled
FROM filled JOIN positions USING (column_name)
LEFT JOIN column_tags ON column_path = 'typed_records.' || column_name
"""


def _partition_id() -> Column:
    return spark_partition_id().alias("partition_id")


def repartition_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repartition hashed activity evenly into 12 partitions and return each row's partition ID."""
    result = release_view(
        read_table(spark, sf_dir, "user_activity"), PSEUDONYMS, num_partitions=12
    )
    return result.view.select("activity_id", "user_id", _partition_id())


def repartition_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repartition members by age and height band and return each row's partition ID."""
    partition_cols = ["age", "height"]
    users_df = read_table(spark, sf_dir, "users")
    result = release_view(
        users_df, HASHED_MEMBERS.only(partition_cols), partition_by=partition_cols
    )
    return result.view.select("row_id", *partition_cols, _partition_id())


def repartition_count_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repartition activity by pseudonym into 16 partitions and count rows per key and partition."""
    activity_df = read_table(spark, sf_dir, "user_activity")
    result = release_view(
        activity_df, PSEUDONYMS, num_partitions=16, partition_by=["user_id"]
    )
    partitioned_df = result.view.select("user_id", _partition_id())
    return partitioned_df.groupBy("user_id", "partition_id").agg(
        count("*").alias("records")
    )


def transform_members_in_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send members to an external service in batches of ten, recording each size in `batch_rows`."""
    service = stand_ins.make_column_service(
        {
            "user_id": stand_ins.make_hash_rewrite(job_keys(spark)["hash"]),
            "name": stand_ins.make_hash_rewrite(job_keys(spark)["hash"]),
            "created": stand_ins.whole_seconds,
            "batch_rows": stand_ins.request_size,
        }
    )
    users_df = ensure_min_parallelism(read_table(spark, sf_dir, "users"))
    input_df = users_df.withColumn("batch_rows", lit(None).cast("int"))
    return release_view(
        input_df, OutsideTemplate("member_service", service), batch_size=10
    ).view
