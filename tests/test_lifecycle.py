"""Test idempotency and crash recovery of stored releases. Keys, IDs and names are synthetic."""

import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit

from tests.support import hashed, settings, stopped_at, utc, collect_column
from veilframe import (
    LeftoversError,
    SettingsError,
    StorageError,
    Template,
    keyring,
    rules,
)
from veilframe.lifecycle.daily import DailyPartitionedTable
from veilframe.lifecycle.refresh import SnapshotRelease
from veilframe.lifecycle.release import Release
from veilframe.lifecycle.requests import erase, find_requested_rows
from veilframe.lifecycle.retention import RetainedTable
from veilframe.lifecycle.rotation import rotate_key
from veilframe.lifecycle.upsert import UpsertTable
from veilframe.sources import files
from veilframe.sources.store import BYTES_PER_PARTITION_SETTING, Layout

KEYS = keyring(hash="test-hash-key")
OTHER_KEYS = keyring(hash="other-key")
HASH = rules.Hash("hash")
PEOPLE_TEMPLATE = Template("people", {"person": HASH})
CHANGES_SCHEMA = (
    "update_id long, op string, changed_at timestamp, person string, age int"
)


def read_values_from_all_files(root, column: str) -> set:
    tables = (
        pq.ParquetFile(path).read([column]) for path in Path(root).rglob("*.parquet")
    )
    return {value for table in tables for value in table[column].to_pylist()}


@pytest.fixture
def release(spark, tmp_path):
    return Release(spark, str(tmp_path / "release"), PEOPLE_TEMPLATE, KEYS)


@pytest.fixture
def visits(spark):
    """Return one visit per day from 2024-10-01, cycling through six person IDs (one is null)."""
    return spark.range(90, numPartitions=2).selectExpr(
        "id",
        "nullif(concat('p', id % 6), 'p5') AS person",
        "timestamp_seconds(1727740800 + id * 86400) AS at",
    )


def people(spark, *person_ids):
    return spark.createDataFrame(
        [(person_id,) for person_id in person_ids], "person string"
    )


@pytest.mark.parametrize("layout", [None, Layout("person"), Layout("at", "month")])
def test_erase_removes_rows_from_all_files_after_interrupted_run(
    spark, release, visits, layout
):
    release.create(visits, layout)
    requests_df = people(spark, "p1", "p1", "stranger", None)
    with stopped_at("write_text"):
        erase(release, requests_df, "person")
    assert release.read().count() == 90

    assert erase(release, requests_df, "person").leftovers == []
    assert erase(release, requests_df, "person").parts == 0
    assert release.read().count() == 75
    assert read_values_from_all_files(release.root, "person") == {
        None,
        *map(hashed, ["p0", "p2", "p3", "p4"]),
    }


PREVIOUS_RUN_SCRIPT = """
import sys
from veilframe import Template, build_session, keyring, rules
from veilframe.lifecycle.release import Release
from veilframe.lifecycle.retention import RetainedTable

folder, spark = sys.argv[1], build_session(settings={"spark.master": "local[1]"})
template, keys = Template("people", {"person": rules.Hash("hash")}), keyring(hash="test-hash-key")
visits = spark.read.parquet(f"{folder}/visits")
for name in ("erased", "rotated"):
    Release(spark, f"{folder}/{name}", template, keys).create(visits)
RetainedTable(Release(spark, f"{folder}/expired", template, keys), "at", "month").load(visits)
"""


def test_jobs_fail_until_stale_files_from_another_process_are_deleted(
    spark, visits, tmp_path
):
    visits.write.parquet(f"{tmp_path}/visits")
    command = [sys.executable, "-c", PREVIOUS_RUN_SCRIPT, tmp_path]
    root = Path(__file__).parents[1]
    subprocess.run(command, cwd=root, check=True, timeout=300, capture_output=True)

    ids_df = people(spark, "p1")
    jobs = {
        "erased": (lambda release: erase(release, ids_df, "person"), hashed("p1")),
        "rotated": (
            lambda release: rotate_key(release, OTHER_KEYS, ids_df, "person"),
            hashed("p1"),
        ),
        "expired": (
            lambda release: RetainedTable(release, "at").expire(utc(2025, 1, 1)),
            "p1",
        ),
    }
    for name, (job, old_value) in jobs.items():
        release = Release(spark, f"{tmp_path}/{name}", PEOPLE_TEMPLATE, KEYS)
        for _ in range(2):
            with pytest.raises(LeftoversError, match=f"{name}/data") as exc_info:
                job(release)
            assert old_value in read_values_from_all_files(release.root, "person")
        for stale_dir in exc_info.value.folders:
            shutil.rmtree(stale_dir)
        assert job(release).parts == 0
        assert old_value not in read_values_from_all_files(release.root, "person")


def test_erase_rejects_wrong_key(spark, release, visits):
    release.create(visits)
    with pytest.raises(StorageError, match="another template or key"):
        erase(replace(release, keys=OTHER_KEYS), people(spark, "p1"), "person")


def test_erase_rejects_mismatched_id_type(spark, release, visits):
    release.create(visits)
    with pytest.raises(SettingsError, match="typed as in the release"):
        erase(release, spark.range(3).toDF("person"), "person")


def test_subject_requests_include_raw_rows(spark, release, visits):
    table = RetainedTable(release, at="at", period="month")
    table.load(visits)
    table.expire(utc(2024, 11, 1))
    requests_df = people(spark, "p1").withColumn("asked_at", lit(utc(2024, 11, 10)))
    time_cols = {"stored_at": "at", "requested_at": "asked_at"}
    matched_df = find_requested_rows(
        release, requests_df, ["id"], person="person", **time_cols
    )
    assert sorted(collect_column(matched_df, "id")) == list(range(1, 41, 6))

    erase(release, requests_df, "person")
    assert release.read().count() == 75
    assert not read_values_from_all_files(release.root, "person") & {"p1", hashed("p1")}
    with pytest.raises(SettingsError, match="raw rows"):
        rotate_key(release, OTHER_KEYS, requests_df, "person")


def test_key_rotation_is_atomic_and_idempotent(spark, release, visits):
    release.create(visits, Layout("person"))
    members_df = people(spark, "p0", "p0", "p1")
    old_hashes = set(collect_column(release.read(), "person"))
    with stopped_at("write_text"):
        rotate_key(release, OTHER_KEYS, members_df, "person")
    assert set(collect_column(release.read(), "person")) == old_hashes

    rotate_key(release, OTHER_KEYS, members_df, "person")
    assert rotate_key(release, OTHER_KEYS, members_df, "person").parts == 0
    counts_df = replace(release, keys=OTHER_KEYS).read().groupBy("status").count()
    assert dict(counts_df.collect()) == {"rotated": 30, "unknown": 45, "missing": 15}
    new_hashes = {hashed(person, "other-key") for person in ("p0", "p1", None)}
    assert read_values_from_all_files(release.root, "person") == new_hashes


def test_key_rotation_fails_if_another_column_uses_old_key(spark, release):
    shared_key_release = replace(
        release, template=Template("both", {"person": HASH, "account": HASH})
    )
    with pytest.raises(SettingsError, match="column 'account'"):
        rotate_key(shared_key_release, OTHER_KEYS, people(spark), "person")


def test_expiry_hashes_once_and_rewrites_only_affected_partitions(release, visits):
    table = RetainedTable(release, at="at", period="month")
    table.load(visits.withColumn("person", concat(lit("p"), "id")))
    assert table.expire(utc(2024, 10, 11)).parts == 1
    with stopped_at("discard"):
        table.expire(utc(2024, 11, 10))
    assert table.expire(utc(2024, 11, 10)).parts == 0
    assert table.expire(utc(2024, 10, 20)).parts == 0

    expected = [hashed(f"p{n}") if n < 40 else f"p{n}" for n in range(90)]
    assert collect_column(release.read().orderBy("id"), "person") == expected
    assert read_values_from_all_files(release.root, "person") == set(expected)


def test_merge_handles_out_of_order_replayed_and_interrupted_batches(spark, release):
    table = UpsertTable(release, key="person", parts=2)
    snapshot = [(2, "a", 2), (1, "a", 1), (3, "b", 3), (4, "c", 4), (5, None, 5)]
    table.load(
        spark.createDataFrame(snapshot, "row_id long, person string, age int"), "row_id"
    )
    newer = [
        (1, "delete", utc(2024, 1, 2), "b", None),
        (2, "upsert", utc(2024, 1, 2), "c", None),
    ]
    older = [(8, "upsert", utc(2024, 1, 1), p, 9) for p in "bcd"]

    with stopped_at("write_text"):
        table.merge(spark.createDataFrame(newer, CHANGES_SCHEMA))
    assert table.read().count() == 3
    for changes in (newer, older, newer):
        table.merge(spark.createDataFrame(changes, CHANGES_SCHEMA))

    ages = dict(table.read().select("person", "age").collect())
    assert ages == {hashed("a"): 2, hashed("c"): None, hashed("d"): 9}
    assert read_values_from_all_files(release.root, "person") == set(
        map(hashed, "abcd")
    )
    assert read_values_from_all_files(release.root, "age") == {2, 9, None}


def test_merge_can_defer_compaction(spark, release):
    table = UpsertTable(release, key="person", parts=1, rewrite_every=3)
    steps = [
        ("upsert", 5, [5]),
        ("upsert", 4, [5]),
        ("delete", 6, []),
        ("upsert", 7, [7]),
    ]
    ages_in_files = []
    for op, day, expected_ages in steps:
        table.merge(
            spark.createDataFrame(
                [(day, op, utc(2024, 1, day), "a", day)], CHANGES_SCHEMA
            )
        )
        assert collect_column(table.read(), "age") == expected_ages
        ages_in_files.append(read_values_from_all_files(release.root, "age"))
    assert ages_in_files == [{5}, {5, 4}, {5, 4, None}, {7}]


def test_partition_count_scales_with_data_and_small_merge_rewrites_one_partition(
    spark, release
):
    def make_changes(start, end):
        return spark.range(start, end).selectExpr(
            "id AS update_id",
            "'upsert' AS op",
            "now() AS changed_at",
            "string(id) AS person",
        )

    table = UpsertTable(release, key="person")
    with settings(spark, {BYTES_PER_PARTITION_SETTING: "40000"}):
        table.merge(make_changes(0, 10))
        assert release.open().layout.parts == 1
        for start, end in [(10, 4000), (0, 1)]:
            table.merge(make_changes(start, end))
        old_files = set(Path(release.root).rglob("*.parquet"))
        assert len(old_files) > 8 and all(
            path.stat().st_size < 40_000 for path in old_files
        )
        assert table.merge(make_changes(1, 2)).parts == 1
    assert len(old_files - set(Path(release.root).rglob("*.parquet"))) == 1
    assert table.read().count() == 4000


def test_merge_preserves_column_metadata(spark, release):
    changes_df = spark.createDataFrame(
        [(1, "upsert", utc(2024, 1, 1), "a", 20)], CHANGES_SCHEMA
    )
    tagged_df = changes_df.withMetadata("person", {"level": 9}).withMetadata(
        "age", {"level": 4}
    )
    table = UpsertTable(release, key="person", parts=1)
    table.merge(tagged_df)
    table.merge(changes_df)
    assert [field.metadata for field in table.read().schema] == [
        {"level": 9},
        {"level": 4},
        {},
    ]


def test_filtered_out_upsert_removes_existing_record(spark, release):
    adults_release = replace(
        release, template=replace(PEOPLE_TEMPLATE, keep_rows="age >= 18")
    )
    table = UpsertTable(adults_release, key="person", parts=1)
    for day, age in [(1, 20), (2, 12)]:
        change = (day, "upsert", utc(2024, 1, day), "a", age)
        table.merge(spark.createDataFrame([change], CHANGES_SCHEMA))
    assert table.read().isEmpty()


def test_incremental_refresh_matches_full_load(spark, release, tmp_path):
    schema = "id long, person string, score double"
    old_df = spark.createDataFrame(
        [(1, "a", 0.0), (2, "b", 0.0), (3, "c", 1.0)] * 2, schema
    )
    new_df = spark.createDataFrame(
        [(1, "a", 0.0), (2, "b", -0.0), (4, None, 1.0)] * 3, schema
    )
    snapshot = SnapshotRelease(release, "id", KEYS["hash"], parts=2)
    snapshot.load(old_df)
    changes_df = snapshot.refresh(new_df.select("score", "person", "id"))
    assert dict(changes_df.collect()) == {2: "updated", 3: "deleted", 4: "inserted"}

    version = release.open().version
    assert snapshot.refresh(new_df).isEmpty()
    assert release.open().version == version

    full_load = replace(
        snapshot, release=replace(release, root=str(tmp_path / "fresh"))
    )
    full_load.load(new_df)
    assert sorted(release.read().collect()) == sorted(
        full_load.release.read().collect()
    )


def test_daily_load_ingests_late_arriving_rows_without_duplicates(spark, tmp_path):
    def make_events(*rows):
        return spark.createDataFrame(
            [
                (n, f"p{n}", day and utc(2024, 1, day), utc(2024, 1, received_day))
                for n, day, received_day in rows
            ],
            "id long, person string, occurred_at timestamp, received_at timestamp",
        )

    initial_rows = [(1, 1, 1), (1, 1, 1), (2, 2, 2)]
    new_rows = [(3, 2, 2), (4, 1, 3), (5, None, 3), (6, 3, 3)]
    table = DailyPartitionedTable(str(tmp_path), PEOPLE_TEMPLATE, KEYS, "id")
    assert table.load(make_events(*initial_rows)) == ["2024-01-01", "2024-01-02"]
    old_files = set(tmp_path.rglob("*.parquet"))

    with stopped_at("move", call=3):
        table.load(make_events(*initial_rows, *new_rows))
    assert table.load(make_events(*initial_rows, *new_rows)) == [
        "2024-01-03",
        "unknown",
    ]
    assert table.load(make_events(*initial_rows, *new_rows, *initial_rows)) == []

    stored_df = table.read(spark).orderBy("id")
    assert collect_column(stored_df, "person") == [hashed(f"p{n}") for n in range(1, 7)]
    assert [
        day[-2:] for day in collect_column(stored_df, "folder_day")
    ] == "01 02 02 01 wn 03".split()
    assert old_files <= set(tmp_path.rglob("*.parquet"))
    with pytest.raises(StorageError):
        replace(table, keys=OTHER_KEYS).load(make_events(*new_rows))


def test_backfill_commits_all_files_of_a_day_in_one_move(spark, tmp_path, monkeypatch):
    ts_expr = "timestamp_seconds(id % 3 * 86400)"
    events_df = spark.range(30).selectExpr(
        "id",
        "string(id) AS person",
        f"{ts_expr} AS occurred_at",
        f"{ts_expr} AS received_at",
    )
    table = DailyPartitionedTable(str(tmp_path), PEOPLE_TEMPLATE, KEYS, "id")
    table.load(events_df.where("id % 3 != 1"))

    targets, original_move = [], files.FileSystem.move
    monkeypatch.setattr(
        files.FileSystem,
        "move",
        lambda *args: (targets.append(args[2]), original_move(*args)),
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        assert table.load(events_df) == ["1970-01-02"]
    assert len(list(tmp_path.glob("folder_day=1970-01-02/*/*.parquet"))) == 10
    assert sum("folder_day" in target for target in targets) == 1
    assert sorted(collect_column(spark.read.parquet(str(tmp_path)), "id")) == list(
        range(30)
    )
