"""Analyses that link records by pseudonym without exposing identities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from veilframe.functions.dates import to_utc_date
from veilframe.functions.text import normalise_email, normalise_phone
from veilframe.operators.linking import count_by_email_hash, assign_linked_pseudonyms
from veilframe.operators.timelines import timeline_gaps
from veilframe.plans.template import Template
from veilframe.queries import duckdb_sql as sql
from veilframe.queries.membership import (
    AGE_BANDS,
    HASH,
    SHIFT,
    TOKEN,
    current_members,
    job_keys,
    release_view,
)
from veilframe.sources.tables import read_table


def _release_table(spark: SparkSession, sf_dir: str, template: Template) -> DataFrame:
    """De-identify the table named `template.name` and return the published view."""
    return release_view(read_table(spark, sf_dir, template.name), template).view


def pseudonymous_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate activity by age band and kind, joining two releases on tokenized user IDs."""
    users = _release_table(
        spark, sf_dir, Template("users", {"user_id": TOKEN, "age": AGE_BANDS})
    )
    activity = _release_table(
        spark, sf_dir, Template("user_activity", {"user_id": TOKEN})
    )

    # Pre-aggregate to one row per user and kind so highly active users do not skew the join.
    user_totals = (
        activity.select("activity_id", "user_id", "kind", "amount")
        .distinct()
        .groupBy("user_id", "kind")
        .agg(count("*").alias("activities"), F.sum("amount").alias("amount"))
    )
    return (
        user_totals.join(current_members(users, "age"), "user_id")
        .groupBy(col("age").alias("age_band"), "kind")
        .agg(
            F.sum("activities").alias("activities"),
            count("*").alias("people"),
            F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        )
    )


PSEUDONYMOUS_JOIN_SQL = f"""
SELECT {sql.age_band()} AS age_band, kind, count(*) AS activities,
       count(DISTINCT user_id) AS people, CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount
FROM (SELECT DISTINCT * FROM user_activity) JOIN {sql.CURRENT_MEMBERS} USING (user_id)
WHERE {sql.is_digits("user_id")}
GROUP BY age_band, kind
"""


def shifted_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each user's timeline from date-shifted releases, which preserve all intervals."""
    users = _release_table(
        spark, sf_dir, Template("users", {"user_id": HASH, "created": SHIFT})
    )
    activity = _release_table(
        spark,
        sf_dir,
        Template("user_activity", {"user_id": HASH, "occurred_at": SHIFT}),
    )
    timelines = timeline_gaps(
        activity, person="user_id", event="activity_id", at="occurred_at"
    )
    days_to_first = datediff(to_utc_date(col("first_at")), to_utc_date(col("created")))
    return (
        timelines.withColumnRenamed("events", "activities")
        .join(current_members(users, "created"), "user_id", "left")
        .withColumn("days_to_first", days_to_first)
        .drop("created")
    )


SHIFTED_INTERVALS_SQL = f"""
WITH gaps AS (
    SELECT *, epoch_us(occurred_at)
              - lag(epoch_us(occurred_at)) OVER (PARTITION BY user_id ORDER BY occurred_at) AS gap
    FROM (SELECT DISTINCT activity_id, user_id, occurred_at FROM user_activity)
    WHERE user_id IS NOT NULL AND occurred_at IS NOT NULL
), timelines AS (
    SELECT user_id, count(*) AS activities, min(occurred_at) AS earliest,
           max(occurred_at) AS latest, max(gap) AS longest_gap_us
    FROM gaps GROUP BY user_id
)
SELECT {sql.hashed("user_id")} AS user_id, activities,
       {sql.shifted("earliest", sql.day_offset("timelines.user_id"))} AS first_at,
       epoch_us(latest) - epoch_us(earliest) AS span_us, longest_gap_us,
       CAST({sql.utc_date("earliest")} - {sql.utc_date("created")} AS INTEGER) AS days_to_first
FROM timelines LEFT JOIN {sql.CURRENT_MEMBERS} USING (user_id)
"""


def partner_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each partner's contacts to profiles by email hash, so no addresses are exchanged."""
    profiles = read_table(spark, sf_dir, "user_profiles")
    contacts = read_table(spark, sf_dir, "partner_contacts")
    key = job_keys(spark)["hash"]
    profile_counts = count_by_email_hash(profiles, "email", key, count="profiles")
    contact_counts = count_by_email_hash(
        contacts, "email", key, by=["partner"], count="contacts"
    )
    return contact_counts.join(profile_counts, "email_hash").select(
        "partner", "email_hash", "contacts", "profiles"
    )


PARTNER_MATCH_SQL = f"""
WITH ours AS (
    SELECT {sql.ascii_lower("trim(email, ' ')")} AS mailbox, count(*) AS profiles
    FROM user_profiles GROUP BY mailbox
), theirs AS (
    SELECT partner, {sql.ascii_lower("trim(email, ' ')")} AS mailbox, count(*) AS contacts
    FROM partner_contacts GROUP BY partner, mailbox
)
SELECT partner, {sql.hashed("mailbox")} AS email_hash, contacts, profiles
FROM theirs JOIN ours USING (mailbox) WHERE contains(mailbox, '@')
"""


def linked_person_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign one pseudonym per connected component of profiles linked by email or phone."""
    identifiers = [normalise_email(col("email")), normalise_phone(col("phone"))]
    profiles = read_table(spark, sf_dir, "user_profiles")
    return assign_linked_pseudonyms(
        profiles, "profile_id", identifiers, job_keys(spark)["hash"]
    )


LINKED_PERSON_PSEUDONYMS_SQL = f"""
WITH RECURSIVE held AS (
    SELECT profile_id, {sql.ascii_lower("trim(email, ' ')")} AS detail
    FROM user_profiles WHERE contains(email, '@')
    UNION ALL
    SELECT profile_id, regexp_replace(phone, '[^0-9]', '', 'g') AS detail
    FROM user_profiles WHERE length(detail) >= 7
), ties AS (
    SELECT profile_id AS one, min(profile_id) OVER (PARTITION BY detail) AS other FROM held
), reached(profile_id, origin) AS (
    SELECT profile_id, profile_id FROM user_profiles
    UNION
    SELECT other, origin
    FROM reached JOIN (FROM ties UNION SELECT other, one FROM ties) ON one = profile_id
    WHERE origin < other
)
SELECT profile_id, {sql.hashed("CAST(least_id AS VARCHAR)")} AS pseudonym,
       count(*) OVER (PARTITION BY least_id) AS group_size
FROM (SELECT profile_id, min(origin) AS least_id FROM reached GROUP BY profile_id)
"""
