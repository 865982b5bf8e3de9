"""Streaming tests for restarts, failures and micro-batch replay. Keys and IDs are synthetic."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, concat, lit, timestamp_seconds

from tests.support import hashed, get_query_plan, collect_column
from veilframe import JobError, Template, keyring, rules, run_stage, transform_batches
from veilframe.lifecycle.release import Release
from veilframe.lifecycle.upsert import UpsertTable
from veilframe.sources.scratch import scratch_path
from veilframe.sources.store import StoredTable
from veilframe.streaming.monitor import compute_hourly_counts, write_hourly_counts
from veilframe.streaming.replay import Replay
from veilframe.streaming.sinks import (
    append_batches,
    append_to_folder,
    merge_into,
    read_committed_rows,
    run_with_restarts,
)
from veilframe.streaming.transforms import Enrichment, deidentify_and_deduplicate

KEYS = keyring(hash="test-hash-key")
PEOPLE_TEMPLATE = Template("people", {"person": rules.Hash("hash")})


@pytest.fixture
def messages(spark):
    person = concat(lit("p"), col("id") % 10).alias(
        "person", metadata={"private": True}
    )
    event_time = timestamp_seconds(col("id") * 600 + 86400).alias("at")
    return spark.range(30, numPartitions=1).select("id", person, event_time)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def create_replay(df, batches: int = 3) -> Replay:
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return Replay(df.sparkSession, path, batches=batches)


def list_committed_batches(checkpoint: str) -> list[Path]:
    return sorted(Path(checkpoint, "commits").glob("[0-9]*"))


def run_with_last_batch_replayed(replay: Replay, start_query, checkpoint: str) -> None:
    """Simulate a crash between the last batch's write and its checkpoint commit, then restart."""
    replay.deliver()
    run_with_restarts(start_query)
    last_commit = list_committed_batches(checkpoint)[-1]
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()
    run_with_restarts(start_query)
    assert last_commit.exists()


def test_stage_publishes_stream_without_caching(spark, messages, output, checkpoint):
    replay = create_replay(messages)
    replay.stream.createOrReplaceTempView("live")
    views = {"input_view": "live", "output_view": "live_released"}
    result = run_stage(
        spark,
        [PEOPLE_TEMPLATE],
        KEYS,
        name="live",
        template="people",
        persist=True,
        **views,
    )
    assert result.view.isStreaming and result.statistics() == {}
    assert result.view.schema["person"].metadata == {"private": True}

    run_with_last_batch_replayed(
        replay, lambda: append_to_folder(result.view, output, checkpoint), checkpoint
    )
    assert len(list_committed_batches(checkpoint)) == 3
    released_df = read_committed_rows(spark, output, result.view).orderBy("id")
    assert collect_column(released_df, "person") == [
        hashed(f"p{n % 10}") for n in range(30)
    ]


def test_multi_file_replay_resumes_after_interruption(
    spark, messages, tmp_path, output, checkpoint
):
    messages.write.partitionBy("person").parquet(f"{tmp_path}/table")

    def run_replay(max_starts: int) -> Replay:
        replay = Replay(
            spark, f"{tmp_path}/table", ["person", "id"], state=f"{tmp_path}/state"
        )
        start_callbacks = [
            lambda: append_to_folder(replay.stream, output, checkpoint)
        ] * max_starts
        replay.run(lambda: start_callbacks.pop()())
        return replay

    with pytest.raises(IndexError):
        run_replay(max_starts=1)
    assert spark.read.parquet(output).count() == 10
    for max_starts in (2, 0):
        replay = run_replay(max_starts)
        output_df = read_committed_rows(spark, output, replay.stream)
        assert sorted(output_df.collect()) == sorted(replay.table.collect())


def test_enriches_batches_exactly_once_without_shuffling_lookup(
    spark, as_if_huge, messages, output, checkpoint
):
    ages_df = spark.range(1, 500).selectExpr("concat('p', id) AS person", "id AS age")
    enrich = Enrichment.of(ages_df, ages_df.where("age > 2"), "person")
    replay = create_replay(messages, 2)
    assert "Exchange hashpartitioning" not in get_query_plan(
        enrich.entries_for(messages)
    )
    run_with_last_batch_replayed(
        replay,
        lambda: append_batches(replay.stream, enrich, output, checkpoint),
        checkpoint,
    )
    output_rows = spark.read.parquet(output).select("id", "age").collect()
    assert sorted(output_rows) == [(n, n % 10 or None) for n in range(30) if n % 10 < 3]


@pytest.mark.parametrize(
    "options", [{}, {"forget_after": ("at", "2 days"), "thin_floods": True}]
)
def test_deduplicates_across_restarts(spark, messages, output, checkpoint, options):
    replay = create_replay(messages.union(messages).union(messages.where("id > 0")))
    deduped_df = deidentify_and_deduplicate(
        replay.stream, PEOPLE_TEMPLATE, KEYS, ["id", "person"], **options
    )
    replay.run(lambda: append_to_folder(deduped_df, output, checkpoint))
    assert sorted(
        collect_column(read_committed_rows(spark, output, deduped_df), "id")
    ) == list(range(30))

    assert list(Path(checkpoint).rglob("*.changelog")), "state must be kept on disk"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    state_df = spark.read.format("statestore").load(checkpoint).select("key.person")
    assert set(collect_column(state_df, "person")) == {
        hashed(f"p{n}") for n in range(10)
    }


def test_failed_service_call_leaks_no_raw_rows_and_recovers_on_retry(
    spark, messages, tmp_path, output, checkpoint
):
    @contextmanager
    def open_flaky_service():
        def call(request):
            failure_count = len(list(tmp_path.glob("failure-*")))
            if 28 in request["id"].to_pylist() and failure_count < 2:
                (tmp_path / f"failure-{failure_count}").touch()
                raise ConnectionError
            return request.set_column(1, "person", pc.utf8_upper(request["person"]))

        yield call

    replay = create_replay(messages)
    replay.deliver()
    released_df = transform_batches(replay.stream, open_flaky_service, batch_size=4)
    with pytest.raises(JobError):
        run_with_restarts(lambda: append_to_folder(released_df, output, checkpoint))
    assert read_committed_rows(spark, output, released_df).count() < 30

    run_with_restarts(
        lambda: append_to_folder(released_df, output, checkpoint), restarts=1
    )
    output_df = read_committed_rows(spark, output, released_df).orderBy("id")
    assert collect_column(output_df, "person") == [f"P{n % 10}" for n in range(30)]


def test_replayed_batch_is_not_counted_twice(spark, messages, output, checkpoint):
    replay = create_replay(messages, batches=2)
    counts_df = compute_hourly_counts(
        replay.stream, col("at"), {"odd": col("id") % 2 == 1}
    )
    run_with_last_batch_replayed(
        replay, lambda: write_hourly_counts(counts_df, output, checkpoint), checkpoint
    )
    assert (
        StoredTable.open(spark, output).read().drop("hour_start").collect()
        == [(6, 3)] * 5
    )


def test_merge_is_idempotent_on_batch_replay(spark, messages, output, checkpoint):
    changes_df = messages.selectExpr(
        "*",
        "id AS update_id",
        "if(id < 25, 'upsert', 'delete') AS op",
        "at AS changed_at",
    )
    replay = create_replay(changes_df, batches=2)
    target_table = UpsertTable(
        Release(spark, output, PEOPLE_TEMPLATE, KEYS), key="person", parts=2
    )
    run_with_last_batch_replayed(
        replay, lambda: merge_into(replay.stream, target_table, checkpoint), checkpoint
    )
    id_by_person = dict(target_table.read().select("person", "id").collect())
    assert id_by_person == {hashed(f"p{n}"): 20 + n for n in range(5)}
    assert len(list(Path(output, "data").iterdir())) == 3, "each batch only adds files"
