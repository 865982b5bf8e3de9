"""Tests for de-identification rules and templates. All names, numbers and keys are synthetic."""

import json
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from tests.support import (
    get_data_dir,
    expected_day_offset,
    hashed,
    get_query_plan,
    collect_rows,
    settings,
    token,
    utc,
    collect_column,
)
from veilframe import SettingsError, Template, deidentify, keyring, rules
from veilframe.functions.hashing import derive_padded_keys
from veilframe.operators.discovery import draft_template
from veilframe.operators.free_text import redact_and_count
from veilframe.operators.quarantine import rule_violations
from veilframe.sources.tables import read_table

KEYS = keyring(hash="test-hash-key", token="test-token-key", shift="test-shift-key")
HASH = rules.Hash("hash")
TOKEN = rules.TokenizeDigits("token")
SHIFT = rules.ShiftDate("shift", "user_id", -100, -1)
NAN, INFINITY = float("nan"), float("inf")

MEMBERS_TEMPLATE = Template(
    "members",
    {
        "user_id": TOKEN,
        "name": HASH,
        "dob": SHIFT,
        "age": rules.Bucket([0, 13, 18, 30, 50, 130]),
        "height": rules.Bucket([0, 180, 300]),
    },
)


def create_values_df(spark, dtype, values):
    return spark.createDataFrame(
        [("11111", v) for v in values], f"user_id string, value {dtype}"
    )


def apply_rule_to_values(spark, rule, dtype, values):
    df = create_values_df(spark, dtype, values)
    result_df = deidentify(df, Template("test", {"value": rule}), KEYS)
    assert result_df.dtypes == df.dtypes
    return collect_column(result_df, "value")


def get_validation_errors(func) -> list[str]:
    with pytest.raises(SettingsError) as exc_info:
        func()
    return exc_info.value.problems


def test_deidentifies_members_end_to_end(spark):
    created_at = [utc(2021, 1, 15, 11, 32, 0), utc(2020, 3, 5, 22, 54, 12)]
    members_df = spark.createDataFrame(
        [
            ("11111", "John Doe", date(1994, 7, 12), created_at[0], True, 32, 183.5),
            ("22222", "Alice Smith", date(1982, 3, 7), created_at[1], False, 12, 174.7),
        ],
        "user_id string, name string, dob date, created timestamp, active boolean, age int, "
        "height float",
    )
    first, second = (
        list(row.values())
        for row in collect_rows(deidentify(members_df, MEMBERS_TEMPLATE, KEYS))
    )
    assert first[:2] == [token("11111"), "pe8ViRgEiZyD6UG0Bw8HP08KeH36SvN3FMa0+bX7CW8="]
    assert first[2:] == [date(1994, 5, 25), created_at[0], True, 4, 2.0]
    assert second[:2] == [
        token("22222"),
        "Rm0Z1l79jzW4rQ9SEAJE9XMslL0idHcDT6L8l4CqRnc=",
    ]
    assert second[2:] == [date(1982, 1, 15), created_at[1], False, 1, 1.0]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("rule", "dtype", "cases"),
    [
        (
            rules.Bucket([0, 10, 20]),
            "tinyint",
            [(-1, None), (0, 1), (10, 2), (20, None)],
        ),
        (rules.Bucket([0.5, 1e19], [7]), "long", [(0, None), (1, 7), (2**63 - 1, 7)]),
        (rules.Bucket([0, 10**18]), "long", [(10**18 - 1, 1), (10**18, None)]),
        (
            rules.Bucket([0, 152.4, 300]),
            "float",
            [(-0.0, 1), (152.4, 2), (NAN, None), (INFINITY, None), (-INFINITY, None)],
        ),
        (
            rules.Bucket([0, 0.1, 1e19], [0.05, 3]),
            "decimal(38,18)",
            [(Decimal("0.099999999999999999"), Decimal("0.05")), (Decimal("0.1"), 3)],
        ),
        (rules.Clamp(18, 90), "int", [(3, 18), (89, 89), (2**31 - 1, 90)]),
        (rules.Clamp(highest=2.5), "double", [(-INFINITY, -INFINITY), (3.0, 2.5)]),
        (
            rules.FloorDivide(10),
            "int",
            [(1989, 198), (-1, -1), (-10, -1), (-(2**31), -214748365)],
        ),
        (rules.FloorDivide(10), "long", [(n, n // 10) for n in (2**63 - 1, -(2**63))]),
        (rules.Replace("x"), "string", [("", "x")]),
        (rules.Replace(0), "decimal(4,2)", [(Decimal("1.5"), 0)]),
        (rules.Nullify(), "map<string,int>", [({"a": 1}, None)]),
        (
            rules.Each(TOKEN),
            "map<int,string>",
            [({1: "12"}, [(1, token("12"))]), ({}, [])],
        ),
        (HASH, "string collate UTF8_LCASE", [("Ann", hashed("Ann"))]),
        (rules.KeepPrefix(2), "string", [("🙂é1", "🙂é"), ("9", "9"), ("", "")]),
        (
            rules.MaskEmail(),
            "string",
            [("a@b@c", "***@c"), ("🙂é", "**"), ("@", "@"), ("", "")],
        ),
        (
            rules.MaskCharacters(2, mask="x"),
            "string",
            [("a🙂\ncd", "xxxcd"), ("a", "a")],
        ),
        (
            rules.MaskDigits(2, mask="$"),
            "string",
            [("1-2５\n34.", "$-$５\n34."), ("12", "12")],
        ),
        (rules.MaskDigits(mask="\\"), "string", [("a1", "a\\")]),
        (
            rules.Redact(),
            "string",
            [
                ("a@b.c_d@e.f +12345678, 1.2.3.4", "[EMAIL][EMAIL] [PHONE], [IP]"),
                ("+12345678 1.2.3.4", "[PHONE].2.3.4"),
            ],
        ),
        (
            rules.Redact(["card"]),
            "string",
            [("a@b.c 0099 1111 2222 3333", "a@b.c [CARD]")],
        ),
        (rules.Truncate("quarter"), "date", [(date(1969, 12, 31), date(1969, 10, 1))]),
        (rules.Truncate("hour"), "date", [(date(2024, 2, 29), date(2024, 2, 29))]),
        (
            rules.HashJsonMembers("hash", ["a"]),
            "string",
            [
                ('{"a":"x", "b": 1.10}', f'{{"b": 1.10,"a": "{hashed("x")}"}}'),
                ("[" * 10**5, None),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "kind", ""),
)
def test_rule_handles_edge_cases(spark, ansi, rule, dtype, cases):
    values, expected = zip(*cases, (None, None))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_rule_to_values(spark, rule, dtype, values) == list(expected)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize(
    ("dtype", "at"), [("timestamp", utc), ("timestamp_ntz", datetime)]
)
def test_timestamp_rules_ignore_session_time_zone(spark, zone, dtype, at):
    before_epoch = at(1969, 12, 31, 23, 59, 58, 500000)
    in_dst_gap = at(2024, 3, 10, 2, 30, 7, 1)
    expected = {
        "second": [at(1969, 12, 31, 23, 59, 58), at(2024, 3, 10, 2, 30, 7)],
        "minute": [at(1969, 12, 31, 23, 59), at(2024, 3, 10, 2, 30)],
        "hour": [at(1969, 12, 31, 23), at(2024, 3, 10, 2)],
        "day": [at(1969, 12, 31), at(2024, 3, 10)],
        "week": [at(1969, 12, 29), at(2024, 3, 4)],
        "month": [at(1969, 12, 1), at(2024, 3, 1)],
        "year": [at(1969, 1, 1), at(2024, 1, 1)],
    }
    timestamps = [before_epoch, in_dst_gap, at(2024, 3, 11, 12)]
    df = create_values_df(spark, dtype, timestamps).withColumns(
        dict.fromkeys(expected, col("value"))
    )
    template = Template(
        "times", {"value": SHIFT} | {unit: rules.Truncate(unit) for unit in expected}
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = deidentify(df, template, KEYS)
        actual = result_df.toArrow().to_pydict()
    assert result_df.dtypes == df.dtypes
    assert {unit: actual[unit][:2] for unit in expected} == expected
    assert actual["value"] == [
        ts + timedelta(days=expected_day_offset("11111")) for ts in timestamps
    ]


def test_date_shift_covers_offset_range_and_returns_null_without_context(spark):
    users_df = spark.range(5000).select(
        when(col("id") > 0, col("id")).alias("user_id"),
        lit(date(2000, 1, 1)).alias("dob"),
    )
    null_context_dob, *shifted_dobs = collect_column(
        deidentify(users_df, Template("t", {"dob": SHIFT}), KEYS), "dob"
    )
    assert null_context_dob is None
    assert {(dob - date(2000, 1, 1)).days for dob in shifted_dobs} == set(
        range(-100, 0)
    )


def test_tokenization_and_conditional_rules_apply_to_nested_fields(spark):
    dtype = "array<struct<`a.b`:array<string>,kept:int>>"
    field_rule = rules.When(
        "user_id = '11111'", rules.Each(TOKEN), otherwise=rules.Nullify()
    )
    rule = rules.Each(rules.Fields({"a.b": field_rule}))
    values = [
        None,
        [],
        [None, (None, 1), ([], 2)],
        [(["12", None, "12"], 3), (["x", "345"], 4)],
    ]
    assert apply_rule_to_values(spark, rule, dtype, values) == [
        None,
        [],
        [None, {"a.b": None, "kept": 1}, {"a.b": [], "kept": 2}],
        [
            {"a.b": [token("12"), None, token("12")], "kept": 3},
            {"a.b": [None, token("345")], "kept": 4},
        ],
    ]
    df = create_values_df(spark, dtype, values)
    has_violation = rule_violations(df, Template("t", {"value": rule}))["value"]
    assert collect_column(df.select(has_violation.alias("fault")), "fault") == [
        False,
        False,
        False,
        True,
    ]


def test_malformed_json_in_array_is_flagged_as_violation(spark):
    values = [None, [None, "{}"], ["{}", "{"]]
    rule = rules.Each(rules.HashJsonMembers("hash", ["a"]))
    assert apply_rule_to_values(spark, rule, "array<string>", values) == [
        None,
        [None, "{}"],
        ["{}", None],
    ]
    df = create_values_df(spark, "array<string>", values)
    has_violation = rule_violations(df, Template("t", {"value": rule}))["value"]
    assert collect_column(df.select(has_violation.alias("fault")), "fault") == [
        False,
        False,
        True,
    ]


def test_preserves_column_names_types_and_metadata(spark):
    metadata = {
        "private": True,
        "level": 3,
        "weights": [0.5, 1.5],
        "owners": ["a", "b"],
    }
    nested_schema = StructType(
        [StructField("street", StringType(), metadata={"level": 9})]
    )
    schema = (
        StructType()
        .add("a.b", "string", metadata=metadata)
        .add("tick`ed", nested_schema, metadata={"note": "nested"})
        .add("kept", "binary", metadata=metadata)
    )
    df = spark.createDataFrame([("x", ("y",), b"")], schema).selectExpr(
        "*", "NULL AS nothing", "INTERVAL 1 DAY AS span", "map('k', array(1)) AS pairs"
    )
    template = Template("odd", {"a.b": HASH, "tick`ed": rules.Fields({"street": HASH})})
    result_df = deidentify(df, template, KEYS)
    assert result_df.schema == df.schema
    assert result_df.first() == (hashed("x"), (hashed("y"),), *df.first()[2:])


def test_template_avoids_shuffle_and_allows_predicate_pushdown_and_column_pruning(
    spark,
):
    result_df = deidentify(
        read_table(spark, get_data_dir("sf0.001"), "users"), MEMBERS_TEMPLATE, KEYS
    )
    assert "Exchange" not in get_query_plan(result_df)
    pruned_plan = get_query_plan(
        result_df.where("row_id > 5").select("name", "dob", "age"), "formatted"
    )
    assert "GreaterThan(row_id,5)" in pruned_plan
    assert "height" not in pruned_plan and "Python" not in pruned_plan


def test_query_plans_do_not_leak_keys(spark):
    result_df = deidentify(
        read_table(spark, get_data_dir("sf0.001"), "users"), MEMBERS_TEMPLATE, KEYS
    )
    for mode in ("extended", "formatted"):
        plan = get_query_plan(result_df.where("name = 'x'"), mode).lower()
        assert "sha2" in plan
        assert not any(
            padded_key.hex()[:16] in plan
            for key in KEYS.values()
            for padded_key in derive_padded_keys(key)
        )


def test_physical_plans_do_not_leak_keys_with_redaction_disabled(spark):
    keys = KEYS | keyring(cipher="test-cipher-key")
    column_rules = {
        "id": HASH,
        "text": rules.Encrypt("cipher"),
        "list": rules.Each(HASH),
    }
    df = spark.range(3).selectExpr(
        "id", "string(id) AS text", "array(string(id)) AS list"
    )
    result_df = deidentify(df, Template("t", column_rules), keys)
    with settings(spark, {"spark.sql.redaction.string.regex": "nothing to redact"}):
        plan = get_query_plan(result_df)
    assert "sha2" in plan and not re.search("[0-9A-F]{20}", plan)


def test_reports_all_schema_and_key_errors_together(spark):
    df = spark.createDataFrame(
        [], "a int, b tinyint, c date, d struct<x:int>, e string"
    )
    template = Template(
        "broken",
        {
            "a": HASH,
            "b": rules.Bucket([0, 1], [300]),
            "c": rules.ShiftDate("hash", "nobody", 0, 1),
            "d": rules.Fields({"x": rules.Each(HASH), "y": HASH}),
            "e": rules.When("a +", rules.Hash("lost"), otherwise=rules.Replace(1)),
            "f": HASH,
        },
        keep_rows="missing > 1",
    )
    expected_prefixes = [
        "column 'a': rule 'hash' cannot take int",
        "column 'b': tinyint cannot hold 300",
        "column 'c': there is no context column 'nobody'",
        "column 'd': field 'x': rule 'each' cannot take int",
        "column 'd': there is no field 'y'",
        "column 'e': condition 'a +' does not fit",
        "column 'e': string cannot hold 1",
        "there is no column 'f'",
        "condition 'missing > 1' does not fit",
        "there is no key 'lost'",
        "one secret serves several purposes",
    ]
    errors = get_validation_errors(lambda: deidentify(df, template, KEYS))
    assert len(errors) == len(expected_prefixes)
    assert all(
        error.startswith(prefix) for error, prefix in zip(errors, expected_prefixes)
    )


@pytest.mark.parametrize(
    ("make", "problem"),
    [
        (lambda: rules.Bucket([0, 10, 10]), "edges must ascend"),
        (lambda: rules.Bucket([0, 1, 2], [1]), "3 edges need 2 labels, not 1"),
        (lambda: rules.Bucket([0]), "at least two edges are needed"),
        (lambda: rules.Bucket([0, NAN]), "edges and labels must be finite"),
        (lambda: rules.ShiftDate("k", "c", 5, 1), "'max_days' must be at least 5"),
        (lambda: rules.KeepPrefix(True), "'length' must be a whole number"),
        (lambda: rules.MaskDigits(mask="##"), "'mask' must be one character"),
        (lambda: rules.Clamp(2, 1), "'lowest' must not exceed 'highest'"),
    ],
)
def test_rejects_invalid_rule_parameters(make, problem):
    assert get_validation_errors(make) == [problem]


def test_template_round_trips_through_json():
    nested_rule = rules.Each(
        rules.Fields({"a": rules.When("x > 1", HASH, otherwise=rules.Keep())})
    )
    template = Template(
        "members",
        {**MEMBERS_TEMPLATE.columns, "list": nested_rule},
        keep_rows="age > 1",
    )
    serialized = json.dumps(template.to_settings())
    assert Template.from_settings("members", json.loads(serialized)) == template


def test_reports_all_template_settings_errors_together():
    invalid_config = {
        "columns": {
            "a": {"rule": "scramble"},
            "b": {"rule": "bucket", "labels": "low", "colour": 1},
            "c": {"rule": "each", "element": {"rule": "truncate", "unit": "ages"}},
        },
        "rows": "all",
    }
    error_text = "\n".join(
        get_validation_errors(lambda: Template.from_settings("t", invalid_config))
    )
    expected_errors = [
        "'rule' must be",
        "'edges' is missing",
        "'labels' must be",
        "'unit' must be",
    ]
    for error in [*expected_errors, "'colour' is not a known", "'rows' is not a known"]:
        assert error in error_text


def test_redacts_and_counts_minimum_length_pii(spark):
    min_length_values = ["a@b.c", "+12345678", "0099111122223333", "1.2.3.4"]
    result_df = redact_and_count(
        create_values_df(spark, "string", min_length_values), "value"
    ).drop("user_id")
    assert result_df.collect() == [
        ("[EMAIL]", 1, 0, 0, 0),
        ("[PHONE]", 0, 1, 0, 0),
        ("[CARD]", 0, 0, 1, 0),
        ("[IP]", 0, 0, 0, 1),
    ]


def test_draft_template_detects_pii_in_nested_fields(spark):
    df = spark.sql(
        "SELECT 1 AS id, 'plain' AS kind, 'write to a@b.example' AS note, "
        "array(named_struct('number', '0099 1111 2222 3333', 'brand', 'x')) AS cards"
    )
    card_rule = rules.Each(rules.Fields({"number": HASH}))
    assert draft_template(df, "hash").columns == {
        "note": rules.Redact(),
        "cards": card_rule,
    }
    assert draft_template(df.select("id"), "hash").columns == {}


def test_signature_depends_on_rules_and_referenced_keys():
    template = Template("t", {"name": HASH})
    assert template.signature(KEYS) == template.signature(
        KEYS | keyring(token="unused")
    )
    assert template.signature(KEYS) != template.signature(
        KEYS | keyring(hash="another")
    )
    assert template.signature(KEYS) != Template("t", {"email": HASH}).signature(KEYS)
