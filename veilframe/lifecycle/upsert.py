"""Upserts from a change data capture (CDC) feed into a de-identified table of current records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from veilframe.errors import raise_if_invalid
from veilframe.functions.columns import column, columns
from veilframe.lifecycle.release import Release, Rewrite, rewrite_partitions
from veilframe.operators.deidentify import build_release_columns
from veilframe.operators.skew import get_latest_records
from veilframe.sources.store import Layout

_DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class UpsertTable:
    """A table holding the latest record per `key`, ordered by `at` and then `sequence`.

    Each change contains the full new record, or is a delete if its `op` is exactly "delete".
    Deletes leave a tombstone without values, so a late-arriving older change cannot restore the
    record. This makes merges idempotent and independent of arrival order.

    Small, frequent batches affect most partitions of a large table. With `rewrite_every=n`, merges
    append their changes and every nth one compacts the partition, at 1/n of the cost. Between
    compactions, `read` resolves the latest records (merge-on-read) and superseded values remain in
    the files. If unset, a direct `merge` rewrites immediately and a stream defers compaction.
    Partitions are split as the table grows.
    """

    release: Release
    key: str
    at: str = "changed_at"
    sequence: str = "update_id"
    op: str = "op"
    parts: int | None = None
    rewrite_every: int | None = None

    def __post_init__(self):
        conflicts = {
            self.at,
            self.sequence,
            self.op,
        } & self.release.template.columns.keys()
        raise_if_invalid(
            "change feed",
            (f"column '{name}' must not have a rule" for name in sorted(conflicts)),
        )

    def load(self, snapshot_df: DataFrame, sequence: str) -> None:
        """Load an initial snapshot, keeping the highest `sequence` per key. Any change supersedes it."""
        changes_df = snapshot_df.withColumnRenamed(sequence, self.sequence).withColumns(
            {self.at: lit(None).cast("timestamp"), self.op: lit("upsert")}
        )
        self.release.store(
            self._winners(changes_df), Layout(self.key, "key", self.parts)
        )

    def merge(self, changes_df: DataFrame) -> Rewrite:
        """Merge raw changes, rewriting only the partitions that contain a changed key."""
        latest_df = self._winners(changes_df)
        if not self.release.exists():
            table = self.release.store(latest_df, Layout(self.key, "key", self.parts))
            return Rewrite(len(table.folders), table.purge())

        table = self.release.open().split_if_outgrown(self._latest)
        if (self.rewrite_every or 1) > 1:
            table = table.append(latest_df)
            to_compact = {
                partition
                for partition, dirs in table.folders.items()
                if len(dirs) > self.rewrite_every
            }
            return rewrite_partitions(
                table, self._latest(table.read(to_compact)), to_compact
            )

        latest_df = latest_df.persist()
        try:
            affected_partitions = table.parts_of(latest_df)
            merged_df = self._latest(
                latest_df.unionByName(table.read(affected_partitions))
            )
            return rewrite_partitions(table, merged_df, affected_partitions)
        finally:
            latest_df.unpersist()

    def read(self) -> DataFrame:
        """Return the current records, excluding tombstones."""
        table = self.release.open()
        is_compacted = all(len(dirs) == 1 for dirs in table.folders.values())
        latest_df = table.read() if is_compacted else self._latest(table.read())
        return latest_df.where(~col(_DELETED_COLUMN)).drop(
            _DELETED_COLUMN, self.sequence
        )

    def _winners(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change per pseudonym, de-identifying values before any shuffle."""
        template = self.release.template
        release_cols = build_release_columns(changes_df, template, self.release.keys)
        # A record filtered out by the template must still supersede its previous version.
        is_excluded = ~expr(template.keep_rows or "true").eqNullSafe(True)
        is_deleted = column(self.op).eqNullSafe("delete") | is_excluded
        value_cols = [
            when(~is_deleted, release_cols[field.name]).alias(
                field.name, metadata=field.metadata
            )
            for field in changes_df.schema
            if field.name not in (self.key, self.at, self.sequence, self.op)
        ]
        order_cols = columns([self.at, self.sequence])
        df = changes_df.select(
            release_cols[self.key],
            *value_cols,
            *order_cols,
            is_deleted.alias(_DELETED_COLUMN),
        )
        return self._latest(df.where(column(self.key).isNotNull()))

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, [self.key], [self.at, self.sequence])
