"""Key rotation for a stored release whose raw source is no longer available."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from veilframe.errors import SettingsError, raise_if_invalid
from veilframe.functions.columns import column
from veilframe.keys import Keyring
from veilframe.lifecycle.release import (
    DEIDENTIFIED,
    Release,
    Rewrite,
    rewrite_partitions,
)
from veilframe.operators.deidentify import build_release_columns
from veilframe.operators.skew import lookup_join
from veilframe.sources.store import StoredTable


def rotate_key(
    release: Release,
    new_keys: Keyring,
    people_df: DataFrame,
    person: str,
    status_col: str = "status",
) -> Rewrite:
    """Re-pseudonymise the `person` column with new keys, using only the raw IDs in `people_df`.

    `status_col` records each row's outcome: "rotated"; "unknown" if no ID in `people_df` matches
    its pseudonym, which is set to null; or "missing" if it was already null. The table is replaced
    atomically, so readers never see a mix of keys, and rerunning a completed rotation is a no-op.
    Raises a LeftoversError while files from earlier runs still contain the old pseudonyms.
    """
    rotated_release = replace(release, keys=new_keys)
    raise_if_invalid(
        "key rotation", _find_unrotatable_columns(release, new_keys, person)
    )
    table = StoredTable.open(release.spark, release.root)
    if DEIDENTIFIED in table.schema.names:
        raise SettingsError(
            "key rotation", ["a release that holds raw rows cannot be rotated"]
        )
    if table.made_by == rotated_release.signature:
        return Rewrite(0, table.purge()).without_leftovers()

    ids_df = people_df.select(column(person)).distinct()
    id_template = replace(release.template.only([person]), keep_rows=None)
    old_id, new_id = (
        build_release_columns(ids_df, id_template, keys)[person]
        for keys in (release.keys, new_keys)
    )
    joined_df = lookup_join(
        release.read(), ids_df.select(old_id, new_id.alias("_new")), [person], "left"
    )

    rotation_status = (
        when(column(person).isNull(), "missing")
        .when(isnull("_new"), "unknown")
        .otherwise("rotated")
    )
    rotated_df = joined_df.withColumns(
        {person: col("_new"), status_col: rotation_status}
    )
    schema = table.read().withColumn(status_col, lit(None).cast("string")).schema
    rotated_table = replace(table, schema=schema, made_by=rotated_release.signature)
    return rewrite_partitions(rotated_table, rotated_df, None).without_leftovers()


def _find_unrotatable_columns(
    release: Release, new_keys: Keyring, person: str
) -> Iterator[str]:
    for name in release.template.columns.keys() - {person}:
        column_template = release.template.only([name])
        if column_template.signature(release.keys) != column_template.signature(
            new_keys
        ):
            yield f"column '{name}' uses a key that changes, and its raw values are unknown"
