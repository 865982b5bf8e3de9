"""Incremental refresh from full snapshots, de-identifying only new or changed records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from veilframe.errors import SettingsError
from veilframe.functions.columns import column
from veilframe.functions.hashing import keyed_digest
from veilframe.functions.rows import canonical_json
from veilframe.keys import Key
from veilframe.lifecycle.release import Release, rewrite_partitions
from veilframe.operators.deidentify import filter_releasable_rows
from veilframe.operators.skew import lookup_join
from veilframe.sources.scratch import materialize
from veilframe.sources.store import Layout

_FINGERPRINT_COLUMN = "_fingerprint"


@dataclass(frozen=True)
class SnapshotRelease:
    """A release with one record per non-null `key`. Snapshot rows sharing a key must be duplicates.

    Each record stores a fingerprint of its raw row, so change detection does not need the previous
    snapshot. The fingerprint is a keyed hash to prevent dictionary attacks on the raw values.
    """

    release: Release
    key: str
    fingerprint_key: Key
    parts: int | None = None

    def __post_init__(self):
        if self.key in self.release.template.columns:
            raise SettingsError(
                "snapshot release", [f"column '{self.key}' must not have a rule"]
            )

    def load(self, snapshot_df: DataFrame) -> None:
        fingerprinted_df = self._fingerprinted(snapshot_df.dropDuplicates([self.key]))
        self.release.create(fingerprinted_df, Layout(self.key, "key", self.parts))

    def refresh(self, snapshot_df: DataFrame) -> DataFrame:
        """Sync the release with a snapshot, rewriting only the partitions that changed.

        Returns each changed key with its `outcome`: "inserted", "updated" or "deleted".
        """
        table = self.release.open().split_if_outgrown()
        changes_df = materialize(self._changes(table.read(), snapshot_df), "changes")
        affected_partitions = table.parts_of(changes_df)

        raw_upserts_df = lookup_join(
            snapshot_df, changes_df, [self.key], "semi"
        ).dropDuplicates([self.key])
        upserts_df = self.release.deidentify(self._fingerprinted(raw_upserts_df))
        unchanged_df = table.read(affected_partitions).join(
            changes_df, self.key, "anti"
        )
        rewrite_partitions(
            table, unchanged_df.unionByName(upserts_df), affected_partitions
        )
        return changes_df

    def read(self) -> DataFrame:
        return self.release.read().drop(_FINGERPRINT_COLUMN)

    def _fingerprinted(self, raw_df: DataFrame) -> DataFrame:
        key = self.fingerprint_key.derive("row fingerprints")
        json_df = raw_df.withColumn(_FINGERPRINT_COLUMN, canonical_json(raw_df.schema))
        return json_df.withColumn(
            _FINGERPRINT_COLUMN, keyed_digest(col(_FINGERPRINT_COLUMN), key)
        )

    def _changes(self, stored_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
        """Diff the snapshot against the stored records, shuffling only keys and fingerprints."""
        releasable_df = self._fingerprinted(
            filter_releasable_rows(snapshot_df, self.release.template)
        )
        old_df = stored_df.select(
            column(self.key), col(_FINGERPRINT_COLUMN).alias("_old")
        )
        new_df = releasable_df.select(
            column(self.key), col(_FINGERPRINT_COLUMN).alias("_new")
        ).distinct()
        change_type = (
            when(isnull("_old"), "inserted")
            .when(isnull("_new"), "deleted")
            .otherwise("updated")
        )
        diff_df = old_df.join(new_df, self.key, "full").where("NOT _old <=> _new")
        return diff_df.select(column(self.key), change_type.alias("outcome"))
