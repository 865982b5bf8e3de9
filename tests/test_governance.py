"""Tests for the release gate, key registry, link discovery and external releases. IDs are synthetic."""

import base64
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    hashed,
    collect_rows,
    read_source_rows,
    stopped_at,
    utc,
)
from veilframe import Key
from veilframe.lifecycle.gate import publish_if_clean
from veilframe.lifecycle.registry import SurrogateKeyRegistry, read_runs
from veilframe.queries import governance


def test_publishes_only_clean_tables_even_after_failure(spark, tmp_path):
    def create_text_df(*values):
        return spark.createDataFrame([(value,) for value in values], "text string")

    identifiers_df = create_text_df(
        "ann@mail.example", "12345678", "1234567", " 87654321", None
    )
    candidates = {
        "clean": create_text_df("1234567 and 123456789 and 87654321", None),
        "leaky": create_text_df(
            "To ANN@mail.example... (12345678)", "12345678", "12345678", ""
        ),
    }
    release_dir = tmp_path / "release"
    with stopped_at("move", call=4):
        publish_if_clean(candidates, identifiers_df, str(release_dir))
    assert [path.name for path in tmp_path.glob("*/*")] == ["clean"]
    for _ in range(2):
        report = publish_if_clean(
            candidates, identifiers_df, str(release_dir)
        ).collect()
        clean_row, leaky_row = sorted(report)
        assert clean_row == ("clean", "text", 1, 0, 0, True)
        assert leaky_row == ("leaky", "text", 4, 3, 2, False)
    assert sorted(path.name for path in tmp_path.glob("*/*")) == ["audit", "clean"]


def test_surrogate_keys_are_stable_across_failures_and_reruns(spark, tmp_path):
    registry = SurrogateKeyRegistry(f"{tmp_path}/registry", "person", Key(b"k"))
    release_dir = f"{tmp_path}/release"
    first_df, second_df = (
        spark.range(n).selectExpr("id", "string(id) AS person") for n in (300, 400)
    )
    registry.release(first_df, release_dir, 1)
    with stopped_at("move", call=2):
        registry.release(second_df, release_dir, 2)
    for df, run_no in [(second_df, 2), (first_df, 1), (second_df, 2)]:
        registry.release(df, release_dir, run_no)

    released_df = read_runs(spark, release_dir)
    key_mappings = sorted(
        released_df.select("id", "person_no", "registered_in").distinct().collect()
    )
    assert released_df.count() == 700 and sorted(
        row.person_no for row in key_mappings
    ) == [*range(1, 401)]
    assert all(
        (person_id < 300) == (person_no <= 300) == (run_no == 1)
        for person_id, person_no, run_no in key_mappings
    )
    assert abs(np.corrcoef(np.array(key_mappings[:300]).T[:2])[0, 1]) < 0.2


def test_monthly_loads_reuse_surrogate_keys(spark, folder):
    activity_rows = read_source_rows(folder, "user_activity")
    first_run_by_user = {}
    for row in sorted(activity_rows, key=lambda row: row["received_at"]):
        row["run_no"] = 1 + sum(
            row["received_at"] >= utc(2024, month, 1) for month in (11, 12)
        )
        first_run_by_user.setdefault(row["user_id"], row["run_no"])
    first_run_by_user[None] = None

    actual = collect_rows(governance.pseudonym_registry(spark, folder))
    user_by_activity = {row["activity_id"]: row["user_id"] for row in activity_rows}
    key_mappings = {
        (user_by_activity[row["activity_id"]], row.pop("person_no")) for row in actual
    }
    key_mappings.discard((None, None))
    assert sorted(person_no for _, person_no in key_mappings) == list(
        range(1, len(first_run_by_user))
    )
    expected = [
        {name: row[name] for name in ("activity_id", "kind", "run_no")}
        | {"registered_in": first_run_by_user[row["user_id"]]}
        for row in activity_rows
    ]
    assert_same_rows(actual, expected)


def test_linked_columns_match_brute_force(spark, folder):
    values_by_path = defaultdict(set)

    def collect_strings(path, value):
        if isinstance(value, dict):
            for name, child in value.items():
                collect_strings(f"{path}.{name}", child)
        elif isinstance(value, list):
            for child in value:
                collect_strings(f"{path}[]", child)
        elif isinstance(value, str) and value:
            values_by_path[path].add(value)

    table_names = "users user_profiles user_activity support_notes privacy_requests partner_contacts"
    for table_name in table_names.split():
        for row in read_source_rows(folder, table_name):
            collect_strings(table_name, row)
    expected = [
        {
            "left_field": left,
            "right_field": right,
            "left_values": len(values_by_path[left]),
            "right_values": len(values_by_path[right]),
            "shared_values": shared_count,
            "containment": shared_count
            / min(len(values_by_path[left]), len(values_by_path[right])),
        }
        for left, right in combinations(sorted(values_by_path), 2)
        if left.split(".")[0] != right.split(".")[0]
        if (shared_count := len(values_by_path[left] & values_by_path[right]))
    ]
    assert_same_rows(
        collect_rows(governance.discover_linked_columns(spark, folder)), expected
    )


@pytest.fixture
def uncached_afterwards(spark):
    yield
    spark.catalog.clearCache()


def test_external_release_reports_job_metrics(spark, folder, uncached_afterwards):
    jobs = {
        "users": (["user_id", "name"], 10, 8),
        "user_activity": (["user_id", "account_no", "ip_address", "payload"], 500, 16),
        "privacy_requests": (["user_id"], 1, None),
    }
    reports = collect_rows(governance.release_through_transformer(spark, folder))
    assert Counter(report["job_name"] for report in reports) == Counter(list(jobs))
    for report in reports:
        job_name, rows = report["job_name"], read_source_rows(
            folder, report["job_name"]
        )
        columns, batch_size, num_partitions = jobs[job_name]
        digests = filter(
            None, (hashed(row[column]) for row in rows for column in columns)
        )
        assert spark.catalog.isCached(f"released_{job_name}") == bool(num_partitions)
        assert report == {
            "job_name": job_name,
            "batch_size": batch_size,
            "persisted": bool(num_partitions),
            "output_columns": len(rows[0]),
            "num_partitions": num_partitions or report["num_partitions"],
            "records": num_partitions and len(rows),
            "written_rows": len(rows),
            "checksum": sum(
                int.from_bytes(base64.b64decode(digest)[:2]) for digest in digests
            ),
        }
