"""One job for each rule type that templates support."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, isnull, when

from veilframe.functions.dates import to_utc_date
from veilframe.functions.json_members import hash_json_members
from veilframe.functions.text import mask_digits
from veilframe.functions.tokens import detokenize, is_digit_string, tokenize_digits
from veilframe.operators.catalogue import attach_tags, template_for_clearance
from veilframe.operators.deidentify import deidentify
from veilframe.plans import rules
from veilframe.plans.template import Template
from veilframe.queries import duckdb_sql as sql
from veilframe.queries.membership import (
    HASH,
    HASHED_MEMBERS,
    SHIFT,
    TOKEN,
    TRUNCATE_TO_SECOND,
    TRUNCATE_TO_YEAR,
    WITHHOLD,
    job_keys,
    rotated_keys,
    write_if_absent,
)
from veilframe.sources.tables import read_table


def deidentify_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a full template directly to the users table, without creating views."""
    return deidentify(
        read_table(spark, sf_dir, "users"), HASHED_MEMBERS, job_keys(spark)
    )


DEIDENTIFY_TABLE_SQL = f"""
SELECT row_id, {sql.hashed("user_id")} AS user_id, {sql.hashed("name")} AS name,
       {sql.year_start("dob")} AS dob, {sql.truncated("created")} AS created, active,
       {sql.age_band()} AS age, {sql.height_band()} AS height
FROM users
"""


def hash_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash IDs, IP addresses and full payloads, keeping them joinable across tables and systems."""
    activity = read_table(spark, sf_dir, "user_activity")
    template = Template(
        "digests",
        {"user_id": HASH, "ip_address": HASH, "payload": rules.Hash("long_hash")},
    )
    return deidentify(activity, template, job_keys(spark)).selectExpr(
        "activity_id",
        "user_id AS user_hash",
        "ip_address AS ip_hash",
        "payload AS payload_hash",
    )


HASH_IDENTIFIERS_SQL = f"""
SELECT activity_id, {sql.hashed("user_id")} AS user_hash, {sql.hashed("ip_address")} AS ip_hash,
       {sql.hashed("payload", "test-hash-key" * 6)} AS payload_hash
FROM user_activity
"""


def tokenize_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account number with its row count and its tokens under two keys."""
    account = col("account_no")
    activity = read_table(spark, sf_dir, "user_activity").where(account.isNotNull())
    return (
        activity.groupBy(account)
        .agg(count("*").alias("records"))
        .withColumns(
            {
                "valid": is_digit_string(account),
                "token": tokenize_digits(account, job_keys(spark)["token"]),
                "other_token": tokenize_digits(account, rotated_keys(spark)["token"]),
            }
        )
    )


def detokenize_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write activity with tokenized account numbers, then detokenize them using only the key."""
    activity = read_table(spark, sf_dir, "user_activity").select(
        "activity_id", "account_no"
    )
    tokenized_df = deidentify(
        activity, Template("accounts", {"account_no": TOKEN}), job_keys(spark)
    )
    stored_df = write_if_absent(tokenized_df, "tokenised")
    token = col("account_no")
    detokenized = detokenize(token, job_keys(spark)["token"])
    return stored_df.select(
        "activity_id", token.alias("token"), detokenized.alias("restored")
    )


def encrypt_and_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write profiles with encrypted email addresses, then decrypt them using only the key."""

    def build_email_template(rule: rules.Rule) -> Template:
        return Template(rule.kind, {"email": rule, "other_emails": rules.Each(rule)})

    profiles = read_table(spark, sf_dir, "user_profiles")
    encrypted_df = deidentify(
        profiles, build_email_template(rules.Encrypt("cipher")), job_keys(spark)
    )
    stored_df = write_if_absent(
        encrypted_df.select("profile_id", "email", "other_emails"), "encrypted"
    )
    ciphertext_df = stored_df.selectExpr(
        "*", "email AS stored_email", "other_emails AS stored_other_emails"
    )
    return deidentify(
        ciphertext_df, build_email_template(rules.Decrypt("cipher")), job_keys(spark)
    )


def tokenize_phones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize phone numbers; `shape` shows that their formatting is preserved."""
    template = Template("phones", {"phone": rules.TokenizeFormatted("token")})
    deidentified_df = deidentify(
        read_table(spark, sf_dir, "user_profiles"), template, job_keys(spark)
    )
    phone_format = mask_digits(col("phone"), mask="9")
    return deidentified_df.select(
        "profile_id", col("phone").alias("token"), phone_format.alias("shape")
    )


def date_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shift dates by a secret per-user offset; `days_apart` shows that intervals are preserved."""
    template = Template(
        "shifted", {"dob": SHIFT, "created": SHIFT, "changed_at": SHIFT}
    )
    deidentified_df = deidentify(
        read_table(spark, sf_dir, "user_updates"), template, job_keys(spark)
    )
    days_apart = datediff(to_utc_date(col("changed_at")), "dob")
    return deidentified_df.select(
        "update_id", *template.columns, days_apart.alias("days_apart")
    )


DATE_SHIFT_SQL = f"""
SELECT update_id, dob + shift AS dob, {sql.shifted("created", "shift")} AS created,
       {sql.shifted("changed_at", "shift")} AS changed_at,
       CASE WHEN user_id IS NOT NULL
            THEN CAST({sql.utc_date("changed_at")} - dob AS INTEGER) END AS days_apart
FROM (SELECT *, {sql.day_offset("user_id")} AS shift FROM user_updates)
"""


def truncate_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Truncate timestamps to four granularities so an exact time cannot identify a record."""
    column_rules = {
        f"at_{unit}": rules.Truncate(unit)
        for unit in ("second", "hour", "day", "month")
    }
    timestamps = read_table(spark, sf_dir, "typed_records").select(
        "record_id", *(col("timestamp_datum").alias(name) for name in column_rules)
    )
    return deidentify(timestamps, Template("coarse_times", column_rules))


TRUNCATE_TIMESTAMP_SQL = f"""
SELECT record_id,
       {sql.truncated("timestamp_datum", "second")} AS at_second,
       {sql.truncated("timestamp_datum", "hour")} AS at_hour,
       {sql.truncated("timestamp_datum", "day")} AS at_day,
       {sql.truncated("timestamp_datum", "month")} AS at_month
FROM typed_records
"""

_MAGNITUDES = [0, 10**6, 10**9, 10**12, 10**18]


def bucket_integer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket integers, labelling a 32-bit column by band number and a 64-bit one by lower bound."""
    template = Template(
        "integer_bands",
        {
            "integer_datum": rules.Bucket([0, 10, 100, 1000, 100_000]),
            "long_datum": rules.Bucket(_MAGNITUDES, labels=_MAGNITUDES[:-1]),
        },
    )
    deidentified_df = deidentify(read_table(spark, sf_dir, "typed_records"), template)
    return deidentified_df.select("record_id", *template.columns)


BUCKET_INTEGER_SQL = f"""
SELECT record_id,
       {sql.band("integer_datum", "INTEGER", [0, 10, 100, 1000, 100000])} AS integer_datum,
       {sql.band("long_datum", "BIGINT", _MAGNITUDES, _MAGNITUDES)} AS long_datum
FROM typed_records
"""


def bucket_float(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket heights at 5, 5.5 and 6 feet, whose values in cm have no exact float representation."""
    template = Template(
        "height_bands", {"height": rules.Bucket([0, 152.4, 167.6, 182.9, 300])}
    )
    return deidentify(read_table(spark, sf_dir, "users"), template).select(
        "row_id", "height"
    )


BUCKET_FLOAT_SQL = f"""
SELECT row_id, {sql.band("height", "FLOAT", [0, 152.4, 167.6, 182.9, 300])} AS height FROM users
"""


def typed_passthrough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash contact details, passing through struct, array and binary columns that have no rule."""
    template = Template("contacts", {"user_id": HASH, "email": HASH, "phone": HASH})
    return deidentify(
        read_table(spark, sf_dir, "user_profiles"), template, job_keys(spark)
    )


TYPED_PASSTHROUGH_SQL = f"""
SELECT * REPLACE ({sql.hashed("user_id")} AS user_id, {sql.hashed("email")} AS email,
                  {sql.hashed("phone")} AS phone)
FROM user_profiles
"""


def mask_and_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mask and redact profiles for support screens and test systems. No key is required."""
    template = Template(
        "support_screen",
        {
            "user_id": rules.Replace("REDACTED"),
            "email": rules.MaskEmail(),
            "phone": rules.MaskDigits(keep_last=4, mask="#"),
            "birth_year": WITHHOLD,
        },
    )
    deidentified_df = deidentify(read_table(spark, sf_dir, "user_profiles"), template)
    return deidentified_df.select("profile_id", *template.columns, "gender")


MASK_AND_REPLACE_SQL = r"""
SELECT profile_id, CASE WHEN user_id IS NOT NULL THEN 'REDACTED' END AS user_id,
       repeat('*', length(email) - length(host)) || host AS email,
       regexp_replace(left(phone, length(phone) - length(ending)), '[0-9]', '#', 'g') || ending
           AS phone,
       CAST(NULL AS INTEGER) AS birth_year, gender
FROM (SELECT *, regexp_extract(email, '@[^@]*\z') AS host,
             regexp_extract(phone, '([0-9][^0-9]*){0,4}\z') AS ending
      FROM user_profiles)
"""


def deidentify_conditional(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter out users under 13 and apply stricter rules to those under 18 or over 89."""
    template = Template(
        "by_age",
        {
            "user_id": HASH,
            "name": rules.When("age < 18", WITHHOLD, otherwise=HASH),
            "dob": rules.When(
                "age < 18 OR age > 89", WITHHOLD, otherwise=TRUNCATE_TO_YEAR
            ),
            "age": rules.Clamp(highest=90),
        },
        keep_rows="age >= 13",
    )
    deidentified_df = deidentify(
        read_table(spark, sf_dir, "users"), template, job_keys(spark)
    )
    return deidentified_df.select("row_id", *template.columns)


DEIDENTIFY_CONDITIONAL_SQL = f"""
SELECT row_id, {sql.hashed("user_id")} AS user_id,
       CASE WHEN users.age >= 18 THEN {sql.hashed("name")} END AS name,
       CASE WHEN users.age BETWEEN 18 AND 89 THEN {sql.year_start("dob")} END AS dob,
       least(users.age, 90) AS age
FROM users WHERE users.age >= 13
"""


def deidentify_by_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """De-identify the ledger for clearance level 4 using the catalogue's column tags."""
    catalogue = read_table(spark, sf_dir, "column_tags")
    ledger = attach_tags(
        read_table(spark, sf_dir, "typed_records"), "typed_records", catalogue
    )
    template = template_for_clearance(ledger.schema, clearance=4, key="hash")
    return deidentify(ledger, template, job_keys(spark))


def _clearance_case_sql(column: str, is_text: bool = False) -> str:
    masked_sql = sql.hashed(column) if is_text else "NULL"
    return f"CASE WHEN 'typed_records.{column}' IN (FROM cleared) THEN {column} ELSE {masked_sql} END"


DEIDENTIFY_BY_TAGS_SQL = f"""
WITH cleared AS (SELECT column_path FROM column_tags WHERE NOT is_private OR security_level <= 4)
SELECT {_clearance_case_sql("record_id")} AS record_id,
       {_clearance_case_sql("boolean_datum")} AS boolean_datum,
       {_clearance_case_sql("date_datum")} AS date_datum,
       {_clearance_case_sql("decimal_datum")} AS decimal_datum,
       {_clearance_case_sql("double_datum")} AS double_datum,
       {_clearance_case_sql("integer_datum")} AS integer_datum,
       {_clearance_case_sql("long_datum")} AS long_datum,
       {_clearance_case_sql("string_datum", is_text=True)} AS string_datum,
       {_clearance_case_sql("time_datum", is_text=True)} AS time_datum,
       {_clearance_case_sql("timestamp_datum")} AS timestamp_datum,
       {_clearance_case_sql("null_datum", is_text=True)} AS null_datum
FROM typed_records
"""


def deidentify_nested_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply rules to address struct fields and to elements of the email and card arrays."""
    template = Template(
        "nested_contacts",
        {
            "address": rules.Fields({"street": HASH, "postcode": rules.KeepPrefix(2)}),
            "other_emails": rules.Each(HASH),
            "cards": rules.Each(
                rules.Fields({"card_no": HASH, "expires": TRUNCATE_TO_YEAR})
            ),
        },
    )
    deidentified_df = deidentify(
        read_table(spark, sf_dir, "user_profiles"), template, job_keys(spark)
    )
    return deidentified_df.select("profile_id", *template.columns)


DEIDENTIFY_NESTED_FIELDS_SQL = f"""
SELECT profile_id,
       CASE WHEN p.address IS NOT NULL THEN struct_pack(
           street := {sql.hashed("p.address.street")}, city := p.address.city,
           postcode := left(p.address.postcode, 2)) END AS address,
       [{sql.hashed("other")} FOR other IN other_emails] AS other_emails,
       [CASE WHEN card IS NOT NULL THEN struct_pack(
           card_no := {sql.hashed("card.card_no")},
           expires := {sql.year_start("card.expires")}) END FOR card IN cards] AS cards
FROM user_profiles p
"""


def deidentify_json_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash `email` and `name` inside JSON payloads and replace malformed payloads with null."""
    result = hash_json_members(
        col("payload"), ["email", "name"], job_keys(spark)["hash"]
    )
    status = (
        when(isnull("payload"), "missing")
        .when(isnull("result.document"), "invalid")
        .otherwise("ok")
    )
    return (
        read_table(spark, sf_dir, "user_activity")
        .withColumn("result", result)
        .select(
            "activity_id",
            status.alias("status"),
            col("result.document").alias("payload"),
            col("result.hashes")[0].alias("email"),
            col("result.hashes")[1].alias("name"),
        )
    )


def deidentify_wider_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """De-identify events, preserving their bigint, double and timestamp_ntz column types."""
    template = Template(
        "events",
        {
            "user_id": HASH,
            "ts": TRUNCATE_TO_SECOND,
            "value": rules.Bucket([0, 10, 50, 100, 500]),
        },
    )
    return deidentify(read_table(spark, sf_dir, "events"), template, job_keys(spark))


DEIDENTIFY_WIDER_TYPES_SQL = f"""
SELECT event_id, date_trunc('second', ts) AS ts,
       {sql.keyed_number("CAST(user_id AS VARCHAR)")} AS user_id, event_type,
       {sql.band("value", "DOUBLE", [0, 10, 50, 100, 500])} AS value, props
FROM events
"""
