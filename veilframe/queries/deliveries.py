"""Jobs that de-identify raw tables and files and write the results."""

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from veilframe.functions.dates import to_utc_date
from veilframe.lifecycle.daily import DAY_COLUMN, DailyPartitionedTable
from veilframe.operators.deidentify import deidentify
from veilframe.operators.export import rows_to_json, stringify
from veilframe.operators.linking import sample_by_person
from veilframe.operators.partitioning import ensure_min_parallelism
from veilframe.operators.quarantine import (
    deidentify_strictly,
    cast_strictly,
    write_outputs,
)
from veilframe.plans.batch_release import run_release
from veilframe.plans.template import Template
from veilframe.queries import duckdb_sql as sql
from veilframe.queries.membership import (
    AMOUNT_BANDS,
    HASH,
    HASHED_ACTIVITY,
    HASHED_MEMBERS,
    SHIFT,
    TOKEN,
    WITHHOLD,
    job_keys,
    output_path,
    write_if_absent,
)
from veilframe.sources.delimited import TextField, read_delimited, write_delimited
from veilframe.sources.scratch import scratch_path
from veilframe.sources.tables import read_table

RELEASE_SETTINGS = Path(__file__).with_name("member_release.json")

IMPORT_FIELDS = [
    TextField("line_id", "bigint", required=True),
    TextField("file_name"),
    TextField("user_id"),
    TextField("name"),
    TextField("dob", "date"),
    TextField("created", "timestamp"),
    TextField("active", "boolean"),
    TextField("age", "int", required=True),
    TextField("height", "float", required=True, form=r"[0-9]+(?:\.[0-9]+)?"),
]


def deidentify_linked_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """De-identify members, updates and activity using one config file and return the manifest."""
    config_path = f"file:{RELEASE_SETTINGS.resolve().as_posix()}"
    output_dir = output_path(spark, "release")
    return run_release(spark, config_path, sf_dir, output_dir, job_keys(spark))


def _manifest_row_sql(table: str, column_count: int) -> str:
    return f"""
SELECT '{table}' AS table_name, {column_count} AS output_columns, count(*) AS records,
       count(DISTINCT user_id) AS pseudonyms, min({sql.hashed("user_id")}) AS least_pseudonym,
       count(*) FILTER (user_id IN (SELECT user_id FROM users)) AS linked_records
FROM {table}
"""


DEIDENTIFY_LINKED_TABLES_SQL = "UNION ALL".join(
    _manifest_row_sql(*spec)
    for spec in [("users", 8), ("user_updates", 10), ("user_activity", 10)]
)


def import_member_files(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Parse and de-identify delimited member files, returning valid and quarantined rows."""
    id_cols = ["file_name", "line_id"]
    raw_df = read_delimited(spark, input_path, IMPORT_FIELDS)
    typed_df = cast_strictly(raw_df, IMPORT_FIELDS, id_cols, faults="bad_fields")
    deidentified_df = deidentify(typed_df, HASHED_MEMBERS, job_keys(spark))
    return write_outputs(
        deidentified_df, output_dir, id_cols, "bad_fields", resume=True
    ).together()


def deidentify_text_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export `user_imports` to delimited files and de-identify them, quarantining invalid rows."""
    staging_dir = scratch_path(spark, "member-files")
    imports_df = ensure_min_parallelism(read_table(spark, sf_dir, "user_imports"))
    write_delimited(
        imports_df.select(*(field.name for field in IMPORT_FIELDS)), staging_dir
    )
    return import_member_files(spark, staging_dir, output_path(spark, "members")).drop(
        "file_name"
    )


DEIDENTIFY_TEXT_FILES_SQL = rf"""
WITH fields AS (
    SELECT line_id, nullif(nullif(trim(COLUMNS(* EXCLUDE line_id), ' '), ''), 'null')
    FROM user_imports
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(dob, '\d{{4}}-\d\d-\d\d') AND dob >= '0001'
             THEN TRY_CAST(dob AS DATE) END AS typed_dob,
        CASE WHEN created >= '0001' AND regexp_full_match(created,
                 '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{3}}(Z|[+-]\d\d:[0-5]\d)')
             THEN TRY_CAST(created AS TIMESTAMPTZ) END AS typed_created,
        CASE active WHEN 'true' THEN true WHEN 'false' THEN false END AS typed_active,
        CASE WHEN regexp_full_match(age, '-?\d{{1,9}}')
             THEN TRY_CAST(age AS INTEGER) END AS typed_age,
        CASE WHEN regexp_full_match(height, '\d+(\.\d+)?')
             THEN coalesce(TRY_CAST(height AS FLOAT), 'inf'::FLOAT) END AS typed_height
    FROM fields
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN dob IS NOT NULL AND typed_dob IS NULL THEN 'dob' END,
        CASE WHEN created IS NOT NULL AND typed_created IS NULL THEN 'created' END,
        CASE WHEN active IS NOT NULL AND typed_active IS NULL THEN 'active' END,
        CASE WHEN typed_age IS NULL THEN 'age' END,
        CASE WHEN typed_height IS NULL THEN 'height' END) AS bad_fields
    FROM typed
), released AS (
    SELECT line_id, {sql.hashed("user_id")} AS user_id, {sql.hashed("name")} AS name,
           {sql.year_start("typed_dob")} AS dob, {sql.truncated("typed_created")} AS created,
           typed_active AS active, {sql.age_band("typed_age")} AS age,
           {sql.height_band("typed_height")} AS height
    FROM judged WHERE bad_fields = ''
)
SELECT line_id, bad_fields, released.* EXCLUDE line_id
FROM judged LEFT JOIN released USING (line_id)
"""


def deidentify_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """De-identify activity, quarantining rows with values that the rules cannot process."""
    template = Template(
        "strict_activity",
        {
            "user_id": TOKEN,
            "occurred_at": SHIFT,
            "account_no": TOKEN,
            "amount": AMOUNT_BANDS,
        },
    )
    id_cols = ["activity_id"]
    activity_df = read_table(spark, sf_dir, "user_activity").select(
        *id_cols, *template.columns
    )
    flagged_df = deidentify_strictly(activity_df, template, job_keys(spark), id_cols)
    return write_outputs(
        flagged_df, output_path(spark, "activity"), id_cols, resume=True
    ).together()


def deidentify_daily_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load activity in three increments by arrival time and summarize each daily partition."""
    activity_df = read_table(spark, sf_dir, "user_activity")
    root = output_path(spark, "daily")
    table = DailyPartitionedTable(
        root, HASHED_ACTIVITY, job_keys(spark), row_id="activity_id"
    )
    arrival_us = unix_micros("received_at")
    for cutoff in (
        activity_df.agg(percentile_approx(arrival_us, [1 / 3, 2 / 3], 100)).first()[0]
        or ()
    ):
        table.load(
            activity_df.where(col("received_at") < timestamp_micros(lit(cutoff)))
        )
    table.load(activity_df)

    is_late = to_utc_date(col("received_at")) > to_utc_date(col("occurred_at"))
    user_counts_df = (
        table.read(spark)
        .groupBy(DAY_COLUMN, "user_id")
        .agg(count("*").alias("records"), count_if(is_late).alias("late_records"))
    )
    return user_counts_df.groupBy(DAY_COLUMN).agg(
        F.sum("records").alias("records"),
        F.sum("late_records").alias("late_records"),
        count("user_id").alias("pseudonyms"),
        F.min("user_id").alias("least_pseudonym"),
    )


DEIDENTIFY_DAILY_FOLDERS_SQL = f"""
SELECT coalesce(CAST({sql.utc_date("occurred_at")} AS VARCHAR), 'unknown') AS folder_day,
       count(*) AS records,
       count(*) FILTER ({sql.utc_date("received_at")} > {sql.utc_date("occurred_at")})
           AS late_records,
       count(DISTINCT user_id) AS pseudonyms, min({sql.hashed("user_id")}) AS least_pseudonym
FROM (SELECT DISTINCT * FROM user_activity)
GROUP BY folder_day
"""


def sample_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a de-identified test sample of about 10% of users and return row counts per user."""
    template = Template(
        "test_set", {**HASHED_ACTIVITY.columns, "name": HASH, "dob": WITHHOLD}
    )
    count_cols = {
        "users": "user_rows",
        "user_updates": "update_rows",
        "user_activity": "activity_rows",
    }
    keys = job_keys(spark)

    def write_sample(table: str) -> DataFrame:
        sample_df = sample_by_person(
            read_table(spark, sf_dir, table), "user_id", keys["sample"], 26
        )
        deidentified_df = deidentify(sample_df, template.only(sample_df.columns), keys)
        return write_if_absent(deidentified_df, table).select(
            "user_id", lit(table).alias("of")
        )

    combined_df = reduce(DataFrame.union, map(write_sample, count_cols))
    return combined_df.groupBy("user_id").agg(
        *(
            count_if(col("of") == table).alias(alias)
            for table, alias in count_cols.items()
        )
    )


SAMPLE_PEOPLE_SQL = f"""
SELECT {sql.hashed("person")} AS user_id, count(*) FILTER (source = 1) AS user_rows,
       count(*) FILTER (source = 2) AS update_rows, count(*) FILTER (source = 3) AS activity_rows
FROM (SELECT user_id AS person, 1 AS source FROM users
      UNION ALL SELECT user_id, 2 FROM user_updates
      UNION ALL SELECT user_id, 3 FROM user_activity)
WHERE CAST('0x' || left({sql.hex_digest("person", "test-sample-key")}, 2) AS INTEGER) < 26
GROUP BY person
"""


def ledger_as_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert every ledger column to a string for export to an untyped system."""
    return stringify(read_table(spark, sf_dir, "typed_records"))


def ledger_as_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each ledger row as a JSON document."""
    return rows_to_json(read_table(spark, sf_dir, "typed_records"), keep=["record_id"])
