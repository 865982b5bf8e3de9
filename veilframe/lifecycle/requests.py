"""Data subject requests against a pseudonymised release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from veilframe.functions.columns import column, columns
from veilframe.functions.hashing import keyed_hash
from veilframe.keys import Key
from veilframe.lifecycle.release import Release, Rewrite, rewrite_partitions
from veilframe.operators.skew import fits_broadcast, lookup_join
from veilframe.sources.scratch import materialize


def erase(release: Release, people_df: DataFrame, person: str) -> Rewrite:
    """Delete all stored rows for the people whose raw IDs are in `people_df`.

    Superseded files from earlier runs are dropped from the table immediately, but only an operator
    may delete them from storage. Until then, this raises a LeftoversError listing their directories.
    """
    table = release.open()
    lookup_df, join_keys = release.as_stored(people_df.select(column(person)), person)
    ids_df = lookup_df.distinct().persist()
    try:
        # Materialise the cache so Spark knows whether the IDs are small enough to broadcast.
        ids_df.count()
        is_partitioned_by_person = (
            table.layout is not None and table.layout.column == person
        )
        candidates_df = table.read(
            table.parts_of(ids_df) if is_partitioned_by_person else None
        )
        affected_partitions = table.parts_of(
            lookup_join(candidates_df, ids_df, join_keys, "semi")
        )
        remaining_df = lookup_join(
            table.read(affected_partitions), ids_df, join_keys, "anti"
        )
        result = rewrite_partitions(
            table, remaining_df, affected_partitions, gathered=fits_broadcast(ids_df)
        )
        return result.without_leftovers()
    finally:
        ids_df.unpersist()


def build_crosswalk(
    raw_df: DataFrame, column_names: Sequence[str], key: Key
) -> DataFrame:
    """Build a lookup table from `pseudonym` to `raw` value for the given string columns.

    A crosswalk is as sensitive as the raw table; store it separately from the release.
    """
    values_df = (
        raw_df.select(explode(array(*columns(column_names))).alias("raw"))
        .dropna()
        .distinct()
    )
    return values_df.select(keyed_hash(col("raw"), key).alias("pseudonym"), "raw")


def reidentify_column(
    df: DataFrame, column_name: str, crosswalk_df: DataFrame
) -> DataFrame:
    """Restore a hashed column's raw values. Pseudonyms missing from the crosswalk become null."""
    lookup_df = crosswalk_df.select(
        col("pseudonym").alias(column_name), col("raw").alias("_raw")
    )
    joined_df = lookup_join(df, lookup_df, [column_name], "left")
    return joined_df.withColumn(column_name, col("_raw")).select(*columns(df.columns))


def find_requested_rows(
    release: Release,
    requests: DataFrame,
    output_cols: Sequence[str],
    *,
    person: str,
    stored_at: str,
    requested_at: str,
) -> DataFrame:
    """Join each request to the `output_cols` of its subject's rows stored as of the request time.

    Stored rows are deduplicated before the join to avoid a row explosion when a person has both
    many duplicates and many requests.
    """
    lookup_df, join_keys = release.as_stored(requests, person)
    stored_df = release.read().select(
        *columns(dict.fromkeys([*join_keys, stored_at, *output_cols]))
    )
    matched_df = lookup_join(
        stored_df, lookup_df.select(*columns(join_keys)).distinct(), join_keys, "semi"
    )
    joined_df = lookup_join(
        materialize(matched_df.distinct(), "requested"), lookup_df, join_keys
    )
    as_of_df = joined_df.where(column(stored_at) <= column(requested_at))
    return as_of_df.select(*columns([*requests.columns, *output_cols]))
