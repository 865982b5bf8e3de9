"""Per-person timelines that tolerate skew, so one high-volume person does not stall the job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from veilframe.functions.columns import column, columns
from veilframe.operators.ordered import OrderedGroups


def timeline_gaps(events: DataFrame, *, person: str, event: str, at: str) -> DataFrame:
    """Return `events`, `first_at`, `span_us` and `longest_gap_us` for each person.

    Durations are in microseconds. Events are deduplicated, and those with a null person or
    timestamp are dropped.
    """
    event_times = events.select(
        column(person), column(event), unix_micros(column(at)).alias("_at")
    )
    event_times = event_times.where(column(person).isNotNull())
    # Filter after aggregating so Catalyst does not re-evaluate a costly timestamp in the filter.
    deduped_df = event_times.groupBy(*columns([person, event])).agg(
        F.max("_at").alias("_at")
    )
    deduped_df = deduped_df.where("_at IS NOT NULL").drop(event)

    timelines = OrderedGroups.of(deduped_df, [person], ["_at"], like=event_times)
    return (
        timelines.with_previous("_before", col("_at"))
        .rows()
        .groupBy(column(person))
        .agg(
            count("*").alias("events"),
            timestamp_micros(F.min("_at")).alias("first_at"),
            (F.max("_at") - F.min("_at")).alias("span_us"),
            F.max(col("_at") - col("_before")).alias("longest_gap_us"),
        )
    )


def version_history(
    changes: DataFrame,
    *,
    person: str,
    at: str,
    sequence: str,
    values: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """Build an SCD Type 2 history of each person's `values` from a change feed.

    Changes are ordered by `at`, then `sequence`. `version_no` starts at 1 for each person, and
    `valid_to` is null for the current version. A delete closes a version without opening another.
    On a de-identified feed, changes masked by the template do not create a new version.
    """
    state = when(~is_delete.eqNullSafe(True), struct(*columns(values)))
    feed = changes.where(column(person).isNotNull())
    feed = feed.select(*columns([person, at, sequence]), state.alias("_state"))

    versions = (
        OrderedGroups.of(feed.distinct(), [person], [at, sequence], like=feed)
        .with_previous("_before", col("_state"))
        .where(~col("_state").eqNullSafe(col("_before")))
        .with_next("valid_to", column(at))
        .with_running_sum("version_no", col("_state").isNotNull().cast("int"))
        .rows()
    )
    return versions.where("_state IS NOT NULL").select(
        column(person),
        col("version_no").cast("int"),
        "_state.*",
        column(at).alias("valid_from"),
        "valid_to",
    )
