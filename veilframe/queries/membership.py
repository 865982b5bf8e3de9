"""Shared keys, de-identification rules and helpers for the membership jobs."""

import json
import logging
import warnings
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from veilframe.errors import raise_if_invalid
from veilframe.keys import Keyring, keyring, read_keyring
from veilframe.operators.batches import OutsideTemplate
from veilframe.operators.skew import get_latest_records
from veilframe.plans.rules import (
    Bucket,
    Hash,
    Nullify,
    ShiftDate,
    TokenizeDigits,
    Truncate,
)
from veilframe.plans.stage import StageResult, run_stage
from veilframe.plans.template import Template
from veilframe.sources.files import FileSystem
from veilframe.sources.scratch import scratch_path
from veilframe.sources.tables import read_table, write_table
from veilframe.sources.views import passing_view, publish_view, unique_view_name

log = logging.getLogger(__name__)

KEYS_SETTING = "spark.veilframe.keysFolder"
OUTPUT_SETTING = "spark.veilframe.outputFolder"

# Sample keys for reproducible results. They are public and provide no security.
SAMPLE_KEYS = keyring(
    hash="test-hash-key",
    next_hash="test-hash-key-2",
    long_hash="test-hash-key" * 6,
    token="test-token-key",
    next_token="test-token-key-2",
    shift="test-shift-key",
    sample="test-sample-key",
    cipher="test-cipher-key",
)

HASH = Hash("hash")
TOKEN = TokenizeDigits("token")
SHIFT = ShiftDate("shift", context="user_id", min_days=-100, max_days=-1)
WITHHOLD = Nullify()
TRUNCATE_TO_SECOND = Truncate("second")
TRUNCATE_TO_YEAR = Truncate("year")
AGE_BANDS = Bucket([0, 13, 18, 30, 50, 130])
HEIGHT_BANDS = Bucket([0, 180, 300])
AMOUNT_BANDS = Bucket([-100_000, 0, 10, 100, 1000, 100_000])

PSEUDONYMS = Template("pseudonyms", {"user_id": HASH})
HASHED_ACTIVITY = Template(
    "hashed_activity",
    {"user_id": HASH, "account_no": HASH, "ip_address": HASH, "payload": WITHHOLD},
)
HASHED_MEMBERS = Template(
    "hashed_members",
    {
        "user_id": HASH,
        "name": HASH,
        "dob": TRUNCATE_TO_YEAR,
        "created": TRUNCATE_TO_SECOND,
        "age": AGE_BANDS,
        "height": HEIGHT_BANDS,
    },
)
HASHED_LEDGER = Template(
    "hashed_ledger", {"string_datum": HASH, "timestamp_datum": TRUNCATE_TO_SECOND}
)


def job_keys(spark: SparkSession) -> Keyring:
    """Load the keyring from the KEYS_SETTING directory, or use the sample keys if it is unset."""
    keys_dir = spark.conf.get(KEYS_SETTING, None)
    if not keys_dir:
        warnings.warn(f"'{KEYS_SETTING}' is not set, so published sample keys are used")
        return SAMPLE_KEYS
    keys = read_keyring(keys_dir)
    raise_if_invalid(
        "keyring",
        (f"there is no key '{name}'" for name in SAMPLE_KEYS if name not in keys),
    )
    return keys


def rotated_keys(spark: SparkSession) -> Keyring:
    """Return the keyring with the hash and token keys rotated to their next versions."""
    keys = job_keys(spark)
    return {**keys, "hash": keys["next_hash"], "token": keys["next_token"]}


def output_path(spark: SparkSession, name: str) -> str:
    """Return a path under the OUTPUT_SETTING directory that is stable across reruns.

    Falls back to a new scratch path if no directory is configured.
    """
    output_dir = spark.conf.get(OUTPUT_SETTING, None)
    return (
        f"{output_dir.rstrip('/')}/{name}" if output_dir else scratch_path(spark, name)
    )


def write_if_absent(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to its `output_path` unless already written, then read it back."""
    return write_table(df, output_path(df.sparkSession, name), resume=True)


def register_unique_view(df: DataFrame, label: str) -> str:
    """Register a DataFrame as a uniquely named view and return the view name."""
    view_name = unique_view_name(label)
    publish_view(df, view_name)
    return view_name


def release_view(
    df: DataFrame, template: Template | OutsideTemplate, **settings: Any
) -> StageResult:
    """Run the view-to-view stage on a batch or streaming DataFrame, keeping only the output view."""
    with passing_view(df, "raw") as raw_view:
        return run_stage(
            df.sparkSession,
            [template],
            job_keys(df.sparkSession),
            name=f"release {template.name}",
            input_view=raw_view,
            output_view=unique_view_name(template.name),
            template=template.name,
            **settings,
        )


def report(spark: SparkSession, name: str, metrics: Mapping[str, Any]) -> None:
    """Log a job's metrics and save them to a JSON file unless it already exists."""
    path = f"{output_path(spark, name)}/report.json"
    if not (fs := FileSystem(spark, path)).exists(path):
        fs.write_text(path, json.dumps(metrics, indent=2))
    log.info("%s: %s (saved as %s)", name, metrics, path)


def current_members(users_df: DataFrame, *columns: str) -> DataFrame:
    """Return `user_id` and the given columns from each member's most recently loaded row."""
    members_df = users_df.select("user_id", "row_id", *columns).where(
        "user_id IS NOT NULL"
    )
    return get_latest_records(members_df, ["user_id"], ["row_id"]).drop("row_id")


def requests_of_kind(spark: SparkSession, sf_dir: str, kind: str) -> DataFrame:
    requests_df = read_table(spark, sf_dir, "privacy_requests")
    return requests_df.where(col("kind") == kind).drop("kind")
