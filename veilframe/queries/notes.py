"""Jobs that detect and redact PII in free-text support notes."""

from pyspark.sql import DataFrame, SparkSession

from veilframe.operators.deidentify import deidentify
from veilframe.operators.free_text import (
    find_residual_ids,
    redact_and_count,
    redact_own_names,
)
from veilframe.operators.name_tagger import redact_names
from veilframe.operators.partitioning import ensure_min_parallelism
from veilframe.plans.rules import Redact
from veilframe.plans.template import Template
from veilframe.queries import duckdb_sql as sql
from veilframe.queries.membership import current_members, job_keys
from veilframe.sources.tables import read_table


def redact_free_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Redact and count email addresses, phone numbers, card numbers and IP addresses in notes."""
    notes_df = read_table(spark, sf_dir, "support_notes").select("note_id", "note_text")
    return redact_and_count(ensure_min_parallelism(notes_df), "note_text")


def _redaction_sql(source: str, kind: str, pattern: str) -> str:
    return f"""(
    SELECT * REPLACE (regexp_replace(note_text, '{pattern}', '[{kind.upper()}]', 'g') AS note_text),
           CAST(coalesce(len(regexp_extract_all(note_text, '{pattern}')), 0) AS INTEGER) AS {kind}s
    FROM {source})"""


REDACT_FREE_TEXT_SQL = (
    "WITH a AS {}, b AS {}, c AS {}, d AS {}".format(
        _redaction_sql(
            "support_notes",
            "email",
            r"[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        ),
        _redaction_sql("a", "phone", r"\+[0-9]([ -]?[0-9]){7,14}"),
        _redaction_sql("b", "card", r"[0-9]{4}([ -]?[0-9]{4}){3}"),
        _redaction_sql("c", "ip", r"[0-9]{1,3}(\.[0-9]{1,3}){3}"),
    )
    + "\nSELECT note_id, note_text, emails, phones, cards, ips FROM d"
)


def redact_known_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each member's name in their own notes with the pseudonym used in the member table."""
    notes_df = read_table(spark, sf_dir, "support_notes")
    members_df = current_members(read_table(spark, sf_dir, "users"), "name")
    redacted_df = redact_own_names(
        notes_df,
        members_df,
        job_keys(spark)["hash"],
        person="user_id",
        text="note_text",
        name="name",
    )
    return redacted_df.select("note_id", "note_text", "replaced")


# Split the lowercased text on the lowercased name; segment lengths give offsets into the original.
REDACT_KNOWN_NAMES_SQL = f"""
WITH named AS (
    SELECT note_id, note_text, '[' || {sql.hashed("name")} || ']' AS pseudonym,
           nullif({sql.ascii_lower("trim(name, ' ')")}, '') AS sought
    FROM support_notes LEFT JOIN {sql.CURRENT_MEMBERS} USING (user_id)
), pieces AS (
    SELECT *, length(piece) AS size,
           sum(length(piece)) OVER (PARTITION BY note_id ORDER BY place) - length(piece)
               + (place - 1) * length(sought) AS skipped
    FROM named, unnest(string_split({sql.ascii_lower("note_text")}, sought))
         WITH ORDINALITY cut(piece, place)
    WHERE sought IS NOT NULL
), redacted AS (
    SELECT note_id, count(*) - 1 AS found, string_agg(
        if(place > 1, pseudonym, '') || substr(note_text, CAST(skipped + 1 AS BIGINT), size), ''
        ORDER BY place) AS new_text
    FROM pieces GROUP BY note_id
)
SELECT note_id, coalesce(new_text, note_text) AS note_text,
       CAST(coalesce(found, 0) AS INTEGER) AS replaced
FROM support_notes LEFT JOIN redacted USING (note_id)
"""


def redact_unknown_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Redact names and streets, including unseen ones, with a tagger trained on known values.

    Email addresses can contain names, so they are redacted first.
    """
    template = Template("addresses", {"note_text": Redact(["email"])})
    notes_df = read_table(spark, sf_dir, "support_notes").select(
        "note_id", "user_id", "note_text"
    )
    known_entities = {
        "name": read_table(spark, sf_dir, "users").select("name"),
        "street": read_table(spark, sf_dir, "user_profiles").select("address.street"),
    }
    notes_df = deidentify(ensure_min_parallelism(notes_df), template)
    return redact_names(
        notes_df, known_entities, person="user_id", text="note_text"
    ).drop("user_id")


def residual_identifier_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find notes containing raw member IDs that a template would not redact."""
    notes_df, users_df = (
        read_table(spark, sf_dir, name) for name in ("support_notes", "users")
    )
    return find_residual_ids(
        notes_df, users_df, note="note_id", person="user_id", text="note_text"
    )


RESIDUAL_IDENTIFIER_SCAN_SQL = """
SELECT note_id, CAST(count(*) AS INTEGER) AS hits, CAST(count(DISTINCT run) AS INTEGER) AS people,
       bool_or(run IS NOT DISTINCT FROM user_id) AS own_id
FROM (SELECT note_id, user_id, unnest(regexp_extract_all(note_text, '[0-9]{5,}')) AS run
      FROM support_notes)
WHERE run IN (SELECT user_id FROM users)
GROUP BY note_id
"""
