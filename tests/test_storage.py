"""Tests for file system operations, stored tables, delimited files and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support import collect_rows, collect_column
from veilframe import SettingsError, StorageError
from veilframe.operators.quarantine import cast_strictly, write_outputs
from veilframe.sources.delimited import TextField, read_delimited, write_delimited
from veilframe.sources.files import FileSystem, unique_path
from veilframe.sources.scratch import intermediates, materialize, scratch_path
from veilframe.sources.store import Layout, StoredTable
from veilframe.sources.tables import write_table


def ids(df) -> list[int]:
    return sorted(collect_column(df, "id"))


def inject_failure(df):
    return df.where(assert_true(col("id") != 7).isNull())


def make_fake_session(master: str, checkpoint_dir: str | None):
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster():
    assert scratch_path(make_fake_session("yarn", "hdfs:///work"), "x").startswith(
        "hdfs:///work/x-"
    )
    assert scratch_path(make_fake_session("local[2]", None), "x").startswith("file:")
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_session("yarn", None), "x")


def test_intermediate_tables_are_deleted_on_scope_exit(spark):
    def exists(path: str) -> bool:
        return FileSystem(spark, path).exists(path)

    with intermediates(spark):
        with intermediates(spark):
            materialized_dfs = (
                materialize(spark.range(1), keep=keep) for keep in (False, True)
            )
            temp_path, retained_path = (df.inputFiles()[0] for df in materialized_dfs)
        assert exists(retained_path) and not exists(temp_path)
    assert not exists(retained_path)


def test_discard_deletes_only_directories_owned_by_current_run(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    unowned_dir = tmp_path / "theirs"
    owned_dir = Path(unique_path(str(tmp_path), "ours"))
    unowned_dir.mkdir()
    owned_dir.mkdir()
    for path in (unowned_dir, tmp_path, f"{owned_dir}/..", f"{owned_dir}/../theirs"):
        assert not fs.discard(str(path))
    assert fs.discard(str(owned_dir))
    assert list(tmp_path.iterdir()) == [unowned_dir]


def test_write_table_is_atomic_and_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(PySparkException):
        write_table(inject_failure(spark.range(20, numPartitions=1)), path)
    assert list(tmp_path.iterdir()) == []
    assert ids(write_table(spark.range(3), path)) == [0, 1, 2]
    with pytest.raises(StorageError):
        write_table(spark.range(5), path)


def test_partial_rewrite_leaves_other_partitions_unchanged(spark, tmp_path):
    original = StoredTable.create(spark.range(40), str(tmp_path), Layout("id", parts=4))
    affected_partitions = original.parts_of(spark.range(7, 8))
    rewritten = original.rewrite(
        original.read(affected_partitions).where("id != 7"), affected_partitions
    )

    assert ids(StoredTable.open(spark, str(tmp_path)).read()) == [
        n for n in range(40) if n != 7
    ]
    assert {
        partition
        for partition, old_dir in original.folders.items()
        if rewritten.folders[partition] != old_dir
    } == affected_partitions
    assert ids(original.read()) == list(range(40))
    assert rewritten.purge() == []
    assert len(list(tmp_path.glob("data/*/_part=*"))) == 4


def test_rewrite_can_empty_a_partition(spark, tmp_path):
    table = StoredTable.create(spark.range(1), str(tmp_path), Layout("id"))
    empty_table = table.rewrite(spark.range(0), set(table.folders))
    assert empty_table.read().columns == ["id"] and empty_table.read().isEmpty()


def test_failed_stale_and_wrong_partition_rewrites_leave_table_unchanged(
    spark, tmp_path
):
    original = StoredTable.create(spark.range(5), str(tmp_path), Layout("id", parts=4))
    rewritten = original.rewrite(spark.range(10))
    with pytest.raises(PySparkException):
        rewritten.rewrite(inject_failure(spark.range(20)))
    with pytest.raises(StorageError):
        original.rewrite(spark.range(30))
    with pytest.raises(StorageError):
        rewritten.rewrite(spark.range(40), {"0"})
    assert rewritten.purge() == []
    assert ids(StoredTable.open(spark, str(tmp_path)).read()) == list(range(10))


def test_open_returns_latest_version(spark, tmp_path):
    with pytest.raises(StorageError):
        StoredTable.open(spark, str(tmp_path))
    table = StoredTable.create(spark.range(0), str(tmp_path))
    for version in range(1, 10):
        assert StoredTable.open(spark, str(tmp_path)).version == version
        table = table.rewrite(spark.range(0))


@pytest.mark.parametrize("separator", [",", "|"])
def test_arbitrary_text_round_trips_through_delimited_files(spark, tmp_path, separator):
    rng = random.Random(3)
    characters = ',|"\\\n\r\t #a🙂\x00\ufeff\u2028'

    def generate_text() -> str:
        return "".join(rng.choices(characters, k=rng.randint(1, 6)))

    rows = [(generate_text(), str(i), generate_text()) for i in range(3000)] + [
        ("x" * 100_000, "-1", "y")
    ]
    output_dir = str(tmp_path / "files")
    write_delimited(
        spark.createDataFrame(rows, "a string, b string, c string"),
        output_dir,
        separator,
    )
    parsed_df = read_delimited(
        spark, output_dir, [TextField(name) for name in "abc"], separator
    )
    assert sorted(parsed_df.collect()) == sorted((*row, False) for row in rows)


def test_reads_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'a,b\r\n"two\r\nlines",1\r\nplain,2\r\n')
    parsed_df = read_delimited(
        spark, str(tmp_path), [TextField("a"), TextField("b")], line_end="\r\n"
    )
    assert parsed_df.collect() == [("two\r\nlines", "1", False), ("plain", "2", False)]


def test_every_record_is_released_or_quarantined(spark, tmp_path):
    # Synthetic records; most are intentionally invalid.
    (tmp_path / "in.csv").write_text(
        "line,age,fee\n1, 30 ,1.5\n2,old,x\n3,,null\n4,5\n5,6,7,8\n"
    )
    fields = [
        TextField("line", "bigint"),
        TextField("age", "int", required=True),
        TextField("fee", "decimal(4,2)"),
    ]
    typed_df = cast_strictly(
        read_delimited(spark, str(tmp_path / "in.csv"), fields), fields, ["line"]
    )
    outputs = write_outputs(typed_df, str(tmp_path / "out"), ["line"])

    assert collect_rows(outputs.released) == [
        {"line": 1, "faults": "", "age": 30, "fee": 1.5}
    ]
    assert sorted(outputs.quarantined.collect()) == [
        (2, "age,fee"),
        (3, "age"),
        (4, "malformed_line"),
        (5, "malformed_line"),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "outcome=quarantined"))
    assert quarantined_df.where("age IS NOT NULL OR fee IS NOT NULL").isEmpty()
