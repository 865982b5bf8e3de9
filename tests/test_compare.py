import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, get_query_plan, collect_rows, settings
from veilframe import SettingsError
from veilframe.functions.rows import row_fingerprint
from veilframe.operators import compare
from veilframe.operators.export import stringify


def get_comparison_summary(left_df, right_df) -> tuple:
    return tuple(compare.compare_tables(left_df, right_df).first())


@pytest.mark.parametrize(
    ("one", "other", "is_equal"),
    [
        ("double('NaN')", "-double('NaN')", True),
        ("0.0D", "-0.0D", False),
        ("array(float(0))", "array(-float(0))", False),
        ("string(NULL)", "''", False),
        ("'a'", "'a '", False),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE", False),
        ("timestamp_micros(1)", "timestamp_micros(2)", False),
        ("array(timestamp_micros(1))", "array(timestamp_micros(2))", False),
        ("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)", True),
        (
            "array(struct(map(1, 'a', 2, NULL)))",
            "array(struct(map(2, NULL, 1, 'a')))",
            True,
        ),
        ("map('a', 1, 'b', NULL)", "map('a', 1)", False),
        ("named_struct('a', int(NULL))", "CAST(NULL AS struct<a:int>)", False),
        ("X'00'", "X''", False),
        ("NULL", "NULL", True),
    ],
)
def test_comparison_methods_share_equality_semantics(spark, one, other, is_equal):
    left_df = spark.sql(f"SELECT 1 AS id, {one} AS `a.b`")
    right_df = spark.sql(f"SELECT {other} AS `a.b`, 1 AS id")
    fingerprints = {
        df.select(row_fingerprint(df.schema)).first()[0] for df in (left_df, right_df)
    }
    assert (len(fingerprints) == 1) == is_equal
    assert get_comparison_summary(left_df, right_df)[2] == is_equal
    assert compare.reconcile(left_df, right_df, col("id")).first().is_equal == is_equal
    assert compare.diff_by_column(left_df, right_df, ["id"]).first().changed == (
        not is_equal
    )


def test_only_multiset_diff_compares_duplicate_counts(spark):
    left_df = spark.createDataFrame([("both",)] * 3 + [("mine",)] * 2, "name string")
    right_df = spark.createDataFrame([("both",)], "name string")
    assert get_comparison_summary(left_df, right_df) == (2, 0, False)
    assert compare.table_diff(right_df, left_df).collect() == [("right", "mine")] * 2
    assert sorted(compare.table_diff_multiset(left_df, right_df).collect()) == [
        ("left", 2, "both"),
        ("left", 2, "mine"),
    ]


def test_unmatched_rows_preserve_exact_values(spark):
    left_df = spark.sql(
        "SELECT -0.0D AS zero, array(-0.0D) AS zeros, map('k', 1) AS pairs"
    )
    (row,) = collect_rows(compare.table_diff(left_df, left_df.limit(0)))
    assert repr(list(row.values())) == "['left', -0.0, [-0.0], [('k', 1)]]"


def test_two_empty_tables_are_equal(spark, tmp_path):
    empty_df = spark.range(0)
    assert get_comparison_summary(empty_df, empty_df) == (0, 0, True)
    assert tuple(compare.estimate_overlap(empty_df, empty_df).first()) == (0,) * 6
    assert compare.write_diff(empty_df, empty_df, str(tmp_path / "diff")).is_equal


def test_write_diff_reports_unmatched_counts(spark, tmp_path):
    report = compare.write_diff(
        spark.range(0, 10), spark.range(3, 11), str(tmp_path / "some")
    )
    assert (report.unmatched, report.is_equal) == ({"left": 3, "right": 1}, False)
    assert report.rows.count() == 4
    assert compare.write_diff(
        spark.range(9), spark.range(9), str(tmp_path / "none")
    ).is_equal


def test_reports_all_schema_mismatches_in_one_error(spark):
    with pytest.raises(SettingsError) as exc_info:
        get_comparison_summary(
            spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 1L AS a, 2 AS c")
        )
    assert len(exc_info.value.problems) == 3


def test_multiset_diff_uses_one_shuffle_and_no_join(spark):
    plan = get_query_plan(
        compare.table_diff_multiset(spark.range(9), spark.range(1, 9))
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_estimates_overlap_beyond_sketch_capacity(spark):
    overlap = compare.estimate_overlap(
        spark.range(600_000), spark.range(400_000, 900_000)
    ).first()
    assert overlap[:2] == (600_000, 500_000)
    assert overlap[2:5] == pytest.approx((600_000, 500_000, 900_000), rel=0.015)
    assert overlap.shared_distinct == pytest.approx(200_000, abs=0.02 * 900_000)


def test_stringify_is_independent_of_session_config(spark):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    with settings(spark, conf_overrides):
        df = spark.sql(
            "SELECT CAST(0 AS decimal(38,18)) AS zero, timestamp_micros(-1500000) AS at, "
            "binary(repeat('abc', 30)) AS bytes, array('a', NULL) AS list, NULL AS nothing"
        )
        actual = collect_rows(stringify(df))
    expected = [
        "0." + "0" * 18,
        "1969-12-31 23:59:58.5",
        "YWJj" * 30,
        '["a",null]',
        None,
    ]
    assert_same_rows(actual, [dict(zip(df.columns, expected))])
