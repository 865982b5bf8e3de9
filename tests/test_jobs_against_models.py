"""Check built-in jobs with no SQL equivalent against Python references and expected invariants."""

import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.brute_force import roc_auc, min_squared_error, median_split_partitions
from tests.support import (
    assert_same_rows,
    band,
    get_data_dir,
    expected_day_offset,
    hashed,
    is_tokenizable,
    collect_rows,
    read_source_rows,
    token,
    collect_column,
    truncate_to_seconds,
)
from veilframe.functions.json_members import hash_json_members
from veilframe.queries import (
    band_design,
    column_rules,
    comparisons,
    deliveries,
    notes,
    risks,
    stages,
    streams,
)
from veilframe.queries.membership import SAMPLE_KEYS

AGES = [0, 13, 18, 30, 50, 130]
HEIGHTS = [0, 180, 300]
AMOUNT_EDGES = [-100_000, 0, 10, 100, 1000, 100_000]


def shifted(value, user_id):
    return (
        None
        if None in (value, user_id)
        else value + timedelta(days=expected_day_offset(user_id))
    )


def exact(row: dict) -> str:
    return repr(sorted(row.items()))


def test_deidentify_stage(spark, folder):
    expected = [
        row
        | {
            "user_id": token(row["user_id"]),
            "name": hashed(row["name"]),
            "dob": shifted(row["dob"], row["user_id"]),
            "created": truncate_to_seconds(row["created"]),
            "age": band(row["age"], AGES),
            "height": band(row["height"], HEIGHTS),
        }
        for row in read_source_rows(folder, "users")
    ]
    assert_same_rows(collect_rows(stages.deidentify_stage(spark, folder)), expected)


def test_deidentify_stream(spark, folder):
    def build_expected_row(row):
        label = band(row["amount"], AMOUNT_EDGES)
        return row | {
            "user_id": hashed(row["user_id"]),
            "ip_address": hashed(row["ip_address"]),
            "account_no": token(row["account_no"]),
            "occurred_at": truncate_to_seconds(row["occurred_at"]),
            "received_at": truncate_to_seconds(row["received_at"]),
            "amount": label and Decimal(f"{label}.00"),
            "payload": None,
        }

    expected = [
        build_expected_row(row) for row in read_source_rows(folder, "user_activity")
    ]
    assert_same_rows(collect_rows(streams.deidentify_stream(spark, folder)), expected)


def test_deidentify_with_quarantine(spark, folder):
    def build_expected_row(row):
        user_id = row["user_id"]
        account = row["account_no"]
        amount = row["amount"]
        label = band(amount, AMOUNT_EDGES)
        values = {
            "user_id": token(user_id),
            "occurred_at": shifted(row["occurred_at"], user_id),
            "account_no": token(account),
            "amount": label and Decimal(f"{label}.00"),
        }
        invalid_cols = [
            name for name in values if values[name] is None and row[name] is not None
        ]
        metadata = {"activity_id": row["activity_id"], "faults": ",".join(invalid_cols)}
        return metadata | (dict.fromkeys(values) if invalid_cols else values)

    expected = [
        build_expected_row(row) for row in read_source_rows(folder, "user_activity")
    ]
    assert_same_rows(
        collect_rows(deliveries.deidentify_with_quarantine(spark, folder)), expected
    )


def test_transform_members_in_batches(spark, folder):
    actual = collect_rows(stages.transform_members_in_batches(spark, folder))
    batch_sizes = Counter(row.pop("batch_rows") for row in actual)
    assert all(
        1 <= size <= 10 and count % size == 0 for size, count in batch_sizes.items()
    )
    expected = [
        row
        | {name: hashed(row[name]) for name in ("user_id", "name")}
        | {"created": truncate_to_seconds(row["created"])}
        for row in read_source_rows(folder, "users")
    ]
    assert_same_rows(actual, expected)


def test_tokenize_accounts(spark, folder):
    counts = Counter(
        row["account_no"] for row in read_source_rows(folder, "user_activity")
    )
    expected = [
        {
            "account_no": account,
            "records": count,
            "valid": is_tokenizable(account),
            "token": token(account),
            "other_token": token(account, "test-token-key-2"),
        }
        for account, count in counts.items()
        if account is not None
    ]
    assert_same_rows(
        collect_rows(column_rules.tokenize_accounts(spark, folder)), expected
    )


def test_detokenize_accounts(spark, folder):
    expected = [
        {
            "activity_id": row["activity_id"],
            "token": token(row["account_no"]),
            "restored": (
                row["account_no"] if is_tokenizable(row["account_no"]) else None
            ),
        }
        for row in read_source_rows(folder, "user_activity")
    ]
    assert_same_rows(
        collect_rows(column_rules.detokenize_accounts(spark, folder)), expected
    )


def test_tokenize_phones(spark, folder):
    def tokenize_phone(phone):
        digits = token(re.sub("[^0-9]", "", phone or ""))
        if digits is None:
            return {"token": None, "shape": None}
        digit_iter = iter(digits)
        tokenized = re.sub("[0-9]", lambda _: next(digit_iter), phone)
        return {"token": tokenized, "shape": re.sub("[0-9]", "9", phone)}

    profiles = read_source_rows(folder, "user_profiles")
    expected = [
        {"profile_id": row["profile_id"], **tokenize_phone(row["phone"])}
        for row in profiles
    ]
    assert_same_rows(
        collect_rows(column_rules.tokenize_phones(spark, folder)), expected
    )


def test_deidentify_json_payload(spark, folder):
    def parse_json_object(text):
        try:
            parsed = json.loads(text, parse_float=Decimal, parse_constant=int)
        except (TypeError, ValueError):
            return None
        return parsed if isinstance(parsed, dict) else None

    source_rows = read_source_rows(folder, "user_activity")
    payloads = {row["activity_id"]: row["payload"] for row in source_rows}
    actual = collect_rows(column_rules.deidentify_json_payload(spark, folder))
    assert len(actual) == len(source_rows)
    for row in actual:
        raw = payloads[row["activity_id"]]
        expected = parse_json_object(raw)
        for name in {"email", "name"} & set(expected or ()):
            expected[name] = (
                hashed(expected[name]) if isinstance(expected[name], str) else None
            )
        status = "missing" if raw is None else "invalid" if expected is None else "ok"
        assert (row["status"], row["payload"] is None) == (status, expected is None)
        assert parse_json_object(row["payload"]) == expected
        assert all(
            row[name] == (expected or {}).get(name) for name in ("email", "name")
        )


def test_hash_json_members_handles_deep_nesting(spark):
    nested = '[{"k" : [1, {}, ' * 17_000 + '"x"' + "]}]" * 17_000
    # All but the first value are intentionally malformed.
    values = [
        nested,
        nested[:-1],
        nested[:-1] + "}",
        nested.replace('"x"', ""),
        nested.replace('"x"', "1 2"),
    ]
    rows = [(n, f'{{"deep":{value},"name":"Ann"}}') for n, value in enumerate(values)]
    hashed_col = hash_json_members(col("text"), ["name"], SAMPLE_KEYS["hash"])[
        "document"
    ]
    df = spark.createDataFrame(rows, "id long, text string").withColumn(
        "text", hashed_col
    )
    expected = [f'{{"deep":{nested},"name":"{hashed("Ann")}"}}', None, None, None, None]
    assert collect_column(df.orderBy("id"), "text") == expected


def test_email_encryption_round_trips(spark, folder):
    restored = collect_rows(column_rules.encrypt_and_restore(spark, folder))
    for row in restored:
        stored = [row.pop("stored_email"), *(row.pop("stored_other_emails") or ())]
        for encrypted, raw in zip(
            stored, [row["email"], *(row["other_emails"] or ())], strict=True
        ):
            assert encrypted is raw is None or encrypted != raw and "@" not in encrypted
    profiles = read_source_rows(folder, "user_profiles")
    assert_same_rows(
        restored, [{name: row[name] for name in restored[0]} for row in profiles]
    )


def test_row_fingerprints(spark, folder):
    def serialize(value):
        if isinstance(value, datetime):
            return value.strftime('"%Y-%m-%dT%H:%M:%S.%fZ"')
        if isinstance(value, str):
            text = json.dumps(value, ensure_ascii=False)
            return re.sub(
                r"\\\\|\\u00..", lambda match: match[0][:2] + match[0][2:].upper(), text
            )
        return str(value)

    def compute_fingerprint(row):
        fields = (
            f'"{k}":{serialize(v)}' for k, v in sorted(row.items()) if v is not None
        )
        return hashlib.sha512(("{" + ",".join(fields) + "}").encode()).hexdigest()

    expected = [
        {"activity_id": row["activity_id"], "fingerprint": compute_fingerprint(row)}
        for row in read_source_rows(folder, "user_activity")
    ]
    assert_same_rows(
        collect_rows(comparisons.fingerprint_activity(spark, folder)), expected
    )


def test_ledger_as_text(spark, folder):
    def serialize(value):
        if isinstance(value, datetime):
            return value.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".")
        if isinstance(value, Decimal):
            return f"{value:.18f}"
        return json.dumps(value) if isinstance(value, bool | float) else str(value)

    actual = collect_rows(deliveries.ledger_as_text(spark, folder))
    for row in actual:
        if row["double_datum"] not in ("NaN", "Infinity", "-Infinity"):
            row["double_datum"] = repr(float(row["double_datum"]))
    expected = [
        {
            name: None if value is None else serialize(value)
            for name, value in row.items()
        }
        for row in read_source_rows(folder, "typed_records")
    ]
    assert_same_rows(actual, expected)


def test_ledger_as_json_round_trips(spark, folder):
    source_rows = read_source_rows(folder, "typed_records")
    records = {row["record_id"]: row for row in source_rows}
    documents = collect_rows(deliveries.ledger_as_json(spark, folder))
    assert len(documents) == len(source_rows)
    for row in documents:
        parsed, record = (
            json.loads(row["doc"], parse_float=Decimal),
            records[row["record_id"]],
        )
        assert "\n" not in row["doc"]
        assert list(parsed) == [
            name for name, value in record.items() if value is not None
        ]
        for name, json_value in parsed.items():
            value = record[name]
            if isinstance(value, datetime):
                assert json_value == value.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
            elif isinstance(value, float):
                assert repr(float(json_value)) == repr(value)
                assert isinstance(json_value, str) != math.isfinite(value)
            else:
                assert json_value == (str(value) if isinstance(value, date) else value)


def test_monthly_reconciliation(spark, folder):
    table_counts = [defaultdict(Counter), defaultdict(Counter)]
    for counts_by_month, name in zip(
        table_counts, ("typed_records", "typed_records_altered")
    ):
        for row in read_source_rows(folder, name):
            month = f"{row['date_datum']:%Y-%m}" if row["date_datum"] else "unknown"
            counts_by_month[month][exact(row)] += 1

    actual = collect_rows(comparisons.reconcile_by_month(spark, folder))
    assert sorted(row["record_month"] for row in actual) == sorted(
        table_counts[0] | table_counts[1]
    )
    assert {row["is_equal"] for row in actual} == {True, False}
    for row in actual:
        left, right = (
            counts_by_month[row["record_month"]] for counts_by_month in table_counts
        )
        assert (row["left_rows"], row["right_rows"]) == (left.total(), right.total())
        assert (
            row["is_equal"]
            == (left == right)
            == (row["left_checksum"] == row["right_checksum"])
        )


def test_approx_table_overlap(spark, folder):
    tables = [
        read_source_rows(folder, name)
        for name in ("typed_records", "typed_records_altered")
    ]
    left, right = (set(map(exact, rows)) for rows in tables)
    (row,) = collect_rows(comparisons.approx_table_overlap(spark, folder))
    assert [row["left_rows"], row["right_rows"]] == list(map(len, tables))
    for name, rows in {"left": left, "right": right, "either": left | right}.items():
        assert row[f"{name}_distinct"] == pytest.approx(len(rows), rel=0.02)
    assert row["shared_distinct"] == pytest.approx(
        len(left & right), abs=0.02 * len(left | right)
    )


def test_approx_identifier_scan(spark, folder):
    source_rows = read_source_rows(folder, "user_activity")
    actual = collect_rows(risks.approx_identifier_scan(spark, folder))
    assert [row["column_name"] for row in actual] == list(source_rows[0])
    for row in actual:
        values = [
            r[row["column_name"]]
            for r in source_rows
            if r[row["column_name"]] is not None
        ]
        assert row["filled"] == len(values)
        assert row["distinct_estimate"] == pytest.approx(len(set(values)), rel=0.03)
        assert row["near_unique"] == (2 * row["distinct_estimate"] > len(values))


def test_sensitive_column_discovery_counts_rows_with_pii(spark):
    folder = get_data_dir("sf0.001")
    patterns = {
        "emails": r"[A-Za-z0-9._+-]@[A-Za-z0-9-]+\.[A-Za-z0-9-]",
        "phones": r"\+[0-9]([ -]?[0-9]){7}",
        "cards": r"[0-9]{4}([ -]?[0-9]{4}){3}",
        "ips": r"[0-9](\.[0-9]{1,3}){3}",
        "filled": "",
    }

    def flatten_strings(path, value):
        if isinstance(value, dict):
            return [
                leaf
                for key in value
                for leaf in flatten_strings(f"{path}.{key}", value[key])
            ]
        if isinstance(value, list):
            return [
                leaf for item in value for leaf in flatten_strings(f"{path}[]", item)
            ]
        return [(path, value)] if isinstance(value, str) else []

    expected = Counter()
    for table_name in ("user_profiles", "user_activity", "support_notes"):
        for row in read_source_rows(folder, table_name):
            candidates = product(flatten_strings(table_name, row), patterns)
            matches = {
                (path, n)
                for (path, text), n in candidates
                if re.search(patterns[n], text)
            }
            expected.update(matches)

    rows = collect_rows(risks.discover_sensitive_columns(spark, folder))
    actual = {f"{row['table_name']}.{row['path']}": row for row in rows}
    assert (
        Counter({(path, n): actual[path][n] for path in actual for n in patterns})
        == expected
    )
    assert actual["user_profiles.cards[].card_no"]["suggestion"] == "hash"
    assert actual["support_notes.note_text"]["suggestion"] == "redact"
    assert actual["user_activity.kind"]["suggestion"] is None


def test_approx_decile_edges(spark, folder):
    amounts = defaultdict(list)
    for row in read_source_rows(folder, "user_activity"):
        if row["amount"] is not None:
            amounts[row["kind"]].append(row["amount"])
    actual = collect_rows(band_design.approx_band_edges(spark, folder))
    assert (
        len({(row["kind"], row["decile"]) for row in actual})
        == len(actual)
        == 9 * len(amounts)
    )
    for row in actual:
        values = sorted(amounts[row["kind"]])
        ranks = [
            rank for rank, value in enumerate(values, start=1) if value == row["edge"]
        ]
        assert row["records"] == len(values)
        assert min(abs(rank - row["decile"] * len(values) / 10) for rank in ranks) <= 1


def test_repartition_by_count_balances_rows(spark):
    folder = get_data_dir("sf0.01")
    actual = collect_rows(stages.repartition_count(spark, folder))
    partition_sizes = Counter(row.pop("partition_id") for row in actual)
    assert partition_sizes == pytest.approx(
        dict.fromkeys(range(12), len(actual) / 12), rel=0.05
    )
    expected = [
        {"activity_id": row["activity_id"], "user_id": hashed(row["user_id"])}
        for row in read_source_rows(folder, "user_activity")
    ]
    assert_same_rows(actual, expected)


def test_repartition_by_columns_colocates_equal_bands(spark, folder):
    actual = collect_rows(stages.repartition_columns(spark, folder))
    assignments = {
        (row["age"], row["height"], row.pop("partition_id")) for row in actual
    }
    assert len(assignments) == len({assignment[:2] for assignment in assignments})
    expected = [
        {
            "row_id": r["row_id"],
            "age": band(r["age"], AGES),
            "height": band(r["height"], HEIGHTS),
        }
        for r in read_source_rows(folder, "users")
    ]
    assert_same_rows(actual, expected)


def test_repartition_by_count_and_columns_colocates_equal_pseudonyms(spark):
    folder = get_data_dir("sf0.01")
    actual = collect_rows(stages.repartition_count_columns(spark, folder))
    assert {row.pop("partition_id") for row in actual} == set(range(16))
    counts = Counter(
        hashed(row["user_id"]) for row in read_source_rows(folder, "user_activity")
    )
    assert_same_rows(
        actual, [{"user_id": key, "records": n} for key, n in counts.items()]
    )


def test_adaptive_bands(spark, folder):
    points = [
        (row["age"], row["height"])
        for row in read_source_rows(folder, "users")
        if 0 <= row["age"] <= 129 and 0 < row["height"] < 300
    ]
    actual = band_design.adaptive_age_and_height_bands(spark, folder).collect()
    assert sorted(map(tuple, actual)) == median_split_partitions(points, k=20)


def test_learned_bands(spark, folder):
    heights = np.array([row["height"] for row in read_source_rows(folder, "users")])
    heights = heights[(heights >= 50) & (heights <= 250)]
    bands = collect_rows(band_design.learned_height_bands(spark, folder))
    band_values = [
        heights[(heights >= b["lowest"]) & (heights <= b["highest"])] for b in bands
    ]

    assert [b["band"] for b in sorted(bands, key=lambda b: b["lowest"])] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert sum(b["records"] for b in bands) == len(heights)
    for band_row, values in zip(bands, band_values):
        expected_stats = [values.min(), values.max(), values.mean(), len(values)]
        assert list(band_row.values())[1:] == pytest.approx(expected_stats, rel=1e-12)
    squared_error = sum(values.var() * len(values) for values in band_values)
    assert squared_error <= 1.07 * min_squared_error(heights, 6)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_utility_models_meet_age_band_baseline_auc(spark, scale):
    folder = get_data_dir(scale)
    users = {row["row_id"]: row for row in read_source_rows(folder, "users")}
    scores = collect_rows(band_design.model_utility_check(spark, folder))
    scored_rows = [row | users[row["row_id"]] for row in scores]
    assert len(scored_rows) == len(users)
    assert all(row["held_out"] == (row["row_id"] % 5 == 0) for row in scored_rows)

    labelled_rows = [row for row in scored_rows if row["active"] is not None]
    band_labels = defaultdict(list)
    for row in labelled_rows:
        if not row["held_out"]:
            band_labels[band(row["age"], AGES)].append(row["active"])
    test_rows = [row for row in labelled_rows if row["held_out"]]
    labels = [row["active"] for row in test_rows]
    baseline_auc = roc_auc(
        [np.mean(band_labels[band(r["age"], AGES)]) for r in test_rows], labels
    )
    for score_col in ("raw_score", "released_score"):
        assert all(0 <= row[score_col] <= 1 for row in scored_rows)
        assert roc_auc([row[score_col] for row in test_rows], labels) >= baseline_auc


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_attribute_inference_meets_birth_decade_baseline_accuracy(spark, scale):
    folder = get_data_dir(scale)
    profiles = {
        row["profile_id"]: row for row in read_source_rows(folder, "user_profiles")
    }
    predictions = collect_rows(risks.attribute_inference_risk(spark, folder))
    assert len(predictions) == len(profiles)
    assert all(0 < row["confidence"] <= 1 for row in predictions)

    grade_counts, test_rows = defaultdict(Counter), []
    for row in predictions:
        year, grade = (
            profiles[row["profile_id"]][name] for name in ("birth_year", "credit_grade")
        )
        if grade is not None and row["held_out"]:
            test_rows.append((year and year // 10, grade, row["guess"]))
        elif grade is not None:
            grade_counts[year and year // 10][grade] += 1
    modes = {
        decade: max(sorted(counts), key=counts.get)
        for decade, counts in grade_counts.items()
    }
    baseline_correct = sum(grade == modes.get(decade) for decade, grade, _ in test_rows)
    assert (
        sum(grade == predicted for _, grade, predicted in test_rows) >= baseline_correct
    )


def test_redacts_names_and_streets_and_preserves_other_text(spark):
    folder = get_data_dir("sf0.01")
    # Patterns for the contexts in which the sample notes mention a person or a street.
    replacements = {
        r"(?<=A relative, ).*?(?=, rang)|(?<=Spoke with ).*?(?= about)": "[NAME]",
        r"(?<=is signed ).*?(?=\.)|(?<!\S)\S+ \S+(?= says the reset)": "[NAME]",
        r"(?<=moved to ).*?(?=,)": "[STREET]",
        r"\b[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": "[EMAIL]",
    }
    expected = {
        row["note_id"]: row["note_text"]
        for row in read_source_rows(folder, "support_notes")
    }
    for pattern, tag in replacements.items():
        expected = {
            note_id: text and re.sub(pattern, tag, text)
            for note_id, text in expected.items()
        }

    actual = collect_rows(notes.redact_unknown_names(spark, folder))
    assert len(actual) == len(expected)
    assert (
        np.mean([row["note_text"] == expected[row["note_id"]] for row in actual])
        >= 0.99
    )
    for row in actual:
        text = row["note_text"] or ""
        assert (row["names"], row["streets"]) == (
            text.count("[NAME]"),
            text.count("[STREET]"),
        )
