"""Tests for the view-to-view stage and external transformers. All keys and names are synthetic."""

import traceback
import uuid
from contextlib import contextmanager, suppress
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import StorageLevel
from pyspark.errors import PythonException
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from tests.support import hashed, get_query_plan, collect_column
from veilframe import (
    JobError,
    OutsideTemplate,
    SettingsError,
    Template,
    ViewExistsError,
    keyring,
    rules,
    run_stage,
    transform_batches,
)
from veilframe.sources.views import unique_view_name

KEYS = keyring(hash="test-hash-key")
NAMES_TEMPLATE = Template(
    "names", {"name": rules.Hash("hash"), "age": rules.Bucket([0, 20, 100])}
)


@pytest.fixture
def people(spark):
    name_col = concat(lit("person "), "id").alias("name", metadata={"private": True})
    return spark.range(40, numPartitions=2).select(name_col, col("id").alias("age"))


@pytest.fixture
def job(people):
    views = {
        "input_view": unique_view_name("raw"),
        "output_view": unique_view_name("released"),
    }
    people.createTempView(views["input_view"])
    return {"name": "nightly", "template": "names", **views}


def make_recording_transformer(events_dir: Path, transform):
    """Return a transformer factory that writes a marker file on each open, call and close."""

    def record_event(event):
        (events_dir / f"{event}.{uuid.uuid4().hex}").touch()

    def record_and_transform(request):
        record_event(request.num_rows)
        return transform(request)

    @contextmanager
    def open_transformer():
        record_event("opened")
        try:
            yield record_and_transform
        finally:
            record_event("closed")

    return open_transformer


def events(events_dir: Path) -> list[str]:
    return sorted(path.stem for path in events_dir.iterdir())


def test_stage_does_not_cache_or_shuffle_by_default(spark, job):
    result = run_stage(spark, [NAMES_TEMPLATE], KEYS, **job)
    assert result.statistics() == {"output_columns": 2, "num_partitions": 2}
    assert not spark.catalog.isCached(job["output_view"])
    assert "Exchange" not in get_query_plan(result.view)
    assert spark.table(job["output_view"]).first() == (hashed("person 0"), 1)
    assert result.view.schema["name"].metadata == {"private": True}


@pytest.mark.parametrize(
    ("chosen", "partitioning"),
    [
        ({"num_partitions": 5}, "RoundRobinPartitioning(5)"),
        ({"partition_by": ["age"]}, "REPARTITION_BY_COL"),
        ({"num_partitions": 5, "partition_by": ["age"]}, ", 5), REPARTITION_BY_NUM"),
    ],
)
def test_repartitions_on_deidentified_values(spark, job, chosen, partitioning):
    result = run_stage(spark, [NAMES_TEMPLATE], KEYS, **job, **chosen)
    assert partitioning in get_query_plan(result.view)
    assert result.statistics()["num_partitions"] == result.view.rdd.getNumPartitions()
    if "partition_by" in chosen:
        assert result.view.select("age", spark_partition_id()).distinct().count() == 2


def test_persist_uses_configured_storage_level_and_counts_records(spark, job):
    result = run_stage(
        spark, [NAMES_TEMPLATE], KEYS, **job, persist=True, storage_level="DISK_ONLY"
    )
    assert result.statistics()["records"] == 40
    assert result.view.storageLevel == StorageLevel.DISK_ONLY
    spark.catalog.uncacheTable(job["output_view"])


def test_views_are_replaced_unless_immutable(spark, job):
    run_stage(
        spark, [NAMES_TEMPLATE], keyring(hash="first"), **job, immutable_views=True
    )
    with pytest.raises(ViewExistsError, match=job["output_view"]):
        run_stage(spark, [NAMES_TEMPLATE], KEYS, **job, immutable_views=True)
    assert spark.table(job["output_view"]).first().name == hashed("person 0", "first")
    run_stage(spark, [NAMES_TEMPLATE], KEYS, **job)
    assert spark.table(job["output_view"]).first().name == hashed("person 0")


def test_reports_all_invalid_settings_together(spark, job):
    del job["output_view"]
    invalid_config = {
        "persist": "yes",
        "num_partitions": 0,
        "partition_by": ["city"],
        "secret": "hunter2",
    }
    with pytest.raises(SettingsError, match="job 'nightly'") as exc_info:
        run_stage(spark, [NAMES_TEMPLATE], {}, **job, **invalid_config, batch_size=0)
    assert exc_info.value.problems == [
        "'output_view' is missing",
        "'persist' must be true or false",
        "'secret' is not a known setting",
        "template 'names': there is no key 'hash'",
        "'batch_size' must be at least 1",
        "'num_partitions' must be at least 1",
        "there is no column 'city' to partition by",
    ]
    assert "hunter2" not in str(exc_info.value)


def test_unknown_input_view_and_template_create_no_output_view(spark, job):
    with pytest.raises(
        SettingsError, match="(?s)'nowhere' cannot be read.*no template 'names'"
    ):
        run_stage(spark, [], KEYS, **job | {"input_view": "nowhere"})
    assert not spark.catalog.tableExists(job["output_view"])


def test_job_error_includes_settings_without_leaking_row_values(spark, people, job):
    people.withColumn("age", col("name").cast("int")).createOrReplaceTempView(
        job["input_view"]
    )
    with pytest.raises(
        JobError, match=f"{job['input_view']}.*CAST_INVALID_INPUT"
    ) as exc_info:
        run_stage(spark, [NAMES_TEMPLATE], KEYS, **job, persist=True)
    assert "person" not in "".join(traceback.format_exception(exc_info.value))
    spark.catalog.uncacheTable(job["output_view"])


def test_transform_batches_limits_batch_size_and_skips_empty_partitions(
    people, tmp_path
):
    def uppercase_names(request):
        return request.set_column(0, "name", pa.compute.utf8_upper(request["name"]))

    result_df = transform_batches(
        people.where("age < 17"),
        make_recording_transformer(tmp_path, uppercase_names),
        batch_size=7,
    )
    assert collect_column(result_df, "name") == [f"PERSON {i}" for i in range(17)]
    assert events(tmp_path) == ["3", "7", "7", "closed", "opened"]
    assert result_df.schema["name"].metadata == {"private": True}


def test_stage_batch_size_defaults_to_one(spark, job, tmp_path):
    external_template = OutsideTemplate(
        "names", make_recording_transformer(tmp_path, lambda request: request)
    )
    assert len(run_stage(spark, [external_template], **job).view.collect()) == 40
    assert events(tmp_path) == ["1"] * 40 + ["closed"] * 2 + ["opened"] * 2


def test_job_fails_when_transformer_suppresses_exception(people):
    @contextmanager
    def open_suppressing_transformer():
        with suppress(ConnectionError):
            yield refuse

    with pytest.raises(PythonException, match="swallowed a failure"):
        transform_batches(people, open_suppressing_transformer).collect()


def refuse(request):
    raise ConnectionError(f"could not send {request.to_pylist()}")


@pytest.mark.parametrize(
    ("transform", "message"),
    [
        (lambda request: request.slice(1), "the reply to 5 rows has 4 rows"),
        (lambda request: request.select([1, 0]), "other columns or types"),
        (
            lambda request: request.set_column(1, "age", request["name"]),
            "other columns or types",
        ),
        (lambda request: None, "not a RecordBatch"),
        (refuse, "failed with ConnectionError"),
    ],
)
def test_invalid_response_or_exception_fails_job_and_closes_transformer(
    people, tmp_path, transform, message
):
    with pytest.raises(PythonException, match=message) as exc_info:
        transform_batches(
            people.coalesce(1), make_recording_transformer(tmp_path, transform), 5
        ).collect()
    assert events(tmp_path) == ["5", "closed", "opened"]
    assert "person 0" not in str(exc_info.value)
