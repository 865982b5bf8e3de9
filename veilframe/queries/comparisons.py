"""Jobs that compare and reconcile two copies of a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, left, length, lit, trunc

from veilframe.functions.rows import row_fingerprint
from veilframe.operators import compare
from veilframe.plans.rules import Bucket
from veilframe.plans.template import Template
from veilframe.queries import duckdb_sql as sql
from veilframe.queries.membership import (
    HASHED_LEDGER,
    output_path,
    release_view,
    report,
    write_if_absent,
)
from veilframe.sources.tables import read_table


def _read_ledgers(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """Read the original ledger and its altered copy."""
    return [
        read_table(spark, sf_dir, name)
        for name in ("typed_records", "typed_records_altered")
    ]


# Union of both ledgers, annotating each row with the count of identical rows on each side.
_BOTH_LEDGERS_SQL = f"""(
    SELECT *, count(*) FILTER (side = 'left') OVER equals AS on_left,
              count(*) FILTER (side = 'right') OVER equals AS on_right
    FROM (SELECT 'left' AS side, * FROM typed_records
          UNION ALL BY NAME SELECT 'right' AS side, * FROM typed_records_altered)
    WINDOW equals AS (
        PARTITION BY record_id, boolean_datum, date_datum, decimal_datum,
                     {sql.double_as_text("double_datum")}, integer_datum,
                     long_datum, string_datum, time_datum, timestamp_datum, null_datum)
)"""


def fingerprint_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint each activity row so copies can be compared without transferring values."""
    activity = read_table(spark, sf_dir, "user_activity")
    return activity.select(
        "activity_id", row_fingerprint(activity.schema).alias("fingerprint")
    )


def table_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows present in only one of the two ledgers."""
    return compare.table_diff(*_read_ledgers(spark, sf_dir))


TABLE_DIFF_SQL = f"""
SELECT * EXCLUDE (on_left, on_right) FROM {_BOTH_LEDGERS_SQL} WHERE on_left = 0 OR on_right = 0
"""


def table_diff_multiset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows whose counts differ between the ledgers, to detect missing or duplicate rows."""
    return compare.table_diff_multiset(*_read_ledgers(spark, sf_dir))


TABLE_DIFF_MULTISET_SQL = f"""
SELECT DISTINCT if(on_left > on_right, 'left', 'right') AS side, abs(on_left - on_right) AS surplus,
       * EXCLUDE (side, on_left, on_right)
FROM {_BOTH_LEDGERS_SQL} WHERE on_left <> on_right
"""


def table_equality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the ledger for equality with its altered copy and with a write/read round trip."""
    original_df, altered_df = _read_ledgers(spark, sf_dir)
    exported_df = write_if_absent(original_df, "export")
    altered_comparison, exported_comparison = (
        compare.compare_tables(original_df, other_df).select(
            lit(name).alias("comparison"), "*"
        )
        for name, other_df in {"altered": altered_df, "exported": exported_df}.items()
    )
    return altered_comparison.union(exported_comparison)


TABLE_EQUALITY_SQL = f"""
SELECT 'altered' AS comparison, count(*) FILTER (on_right = 0) AS only_left,
       count(*) FILTER (on_left = 0) AS only_right, only_left + only_right = 0 AS is_equal
FROM {_BOTH_LEDGERS_SQL}
UNION ALL SELECT 'exported', 0, 0, true
"""


def deidentify_and_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """De-identify both ledgers with the same template and diff them as an acceptance check."""
    template = Template(
        "accepted",
        {**HASHED_LEDGER.columns, "integer_datum": Bucket([0, 10, 100, 1000])},
    )
    columns = [
        "record_id",
        "date_datum",
        "integer_datum",
        "string_datum",
        "timestamp_datum",
    ]
    views = [
        release_view(raw_df, template).view.select(columns)
        for raw_df in _read_ledgers(spark, sf_dir)
    ]
    side_labels = ("expected", "actual")
    diff = compare.write_diff(
        *views, output_path(spark, "diff"), side_labels, resume=True
    )
    report(
        spark, "acceptance", {"is_equal": diff.is_equal, "unmatched": diff.unmatched}
    )
    return diff.rows


DEIDENTIFY_AND_COMPARE_SQL = f"""
WITH released AS (
    SELECT side, record_id, date_datum,
           {sql.band("integer_datum", "INTEGER", [0, 10, 100, 1000])} AS integer_datum,
           {sql.hashed("string_datum")} AS string_datum,
           {sql.truncated("timestamp_datum")} AS timestamp_datum
    FROM (SELECT 'expected' AS side, * FROM typed_records
          UNION ALL BY NAME SELECT 'actual' AS side, * FROM typed_records_altered)
)
SELECT * FROM released
QUALIFY count(DISTINCT side) OVER (
    PARTITION BY record_id, date_datum, integer_datum, string_datum, timestamp_datum) = 1
"""


def diff_by_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count per-column differences between the two ledgers without exposing any values."""
    return compare.diff_by_column(*_read_ledgers(spark, sf_dir), key=["record_id"])


DIFF_BY_COLUMN_SQL = f"""
WITH spelled AS (
    SELECT DISTINCT * REPLACE ({sql.double_as_text("double_datum")} AS double_datum)
    FROM (SELECT 'old' AS side, * FROM typed_records
          UNION ALL BY NAME SELECT 'new' AS side, * FROM typed_records_altered)
), cells AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM spelled)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (side, record_id))))
)
SELECT column_name, count(*) AS compared,
       count(*) FILTER (earlier.cell IS DISTINCT FROM later.cell) AS changed,
       count(*) FILTER (earlier.cell IS NOT NULL AND later.cell IS NULL) AS became_null,
       count(*) FILTER (earlier.cell IS NULL AND later.cell IS NOT NULL) AS became_filled
FROM cells earlier JOIN cells later USING (record_id, column_name)
WHERE earlier.side = 'old' AND later.side = 'new'
GROUP BY column_name
"""


def reconcile_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the two ledgers by month using independently computed checksums."""
    month_start = trunc("date_datum", "month").cast("string")
    month = coalesce(left(month_start, length(month_start) - 3), lit("unknown"))
    return compare.reconcile(*_read_ledgers(spark, sf_dir), month, name="record_month")


def approx_table_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many rows the two ledgers share, as a cheap check before a full comparison."""
    return compare.estimate_overlap(*_read_ledgers(spark, sf_dir))
