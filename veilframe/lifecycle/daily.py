"""Incremental loading of a feed into plain, de-identified Parquet, partitioned by day."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, concat_ws, count, lit, xxhash64
from pyspark.sql.types import StructType

from veilframe.errors import StorageError, raise_if_invalid
from veilframe.functions.columns import column
from veilframe.functions.dates import to_utc_date
from veilframe.keys import Keyring
from veilframe.operators.deidentify import filter_releasable_rows, build_release_columns
from veilframe.plans.template import Template
from veilframe.sources.files import FileSystem, unique_path
from veilframe.sources.tables import empty_table

DAY_COLUMN = "folder_day"

_OWNER_FILE = "_made_by.json"
_LOADED_MARKER = "_loaded"
_RUN_COLUMN = "load_run"


@dataclass(frozen=True)
class DailyPartitionedTable:
    """A table deduplicated on `row_id` and partitioned by the UTC date of `occurred_at`.

    Rows sharing a `row_id` must be duplicates. Each run processes the arrival days (`received_at`)
    whose row count or ID checksum differs from the last checkpoint, so out-of-order days are loaded
    too. A run adds one subdirectory per partition, so late-arriving rows require no rewrite.
    """

    root: str
    template: Template
    keys: Keyring
    row_id: str
    occurred_at: str = "occurred_at"
    received_at: str = "received_at"

    def __post_init__(self):
        conflicts = {self.row_id, self.received_at} & self.template.columns.keys()
        raise_if_invalid(
            "daily load",
            (f"column '{name}' must not have a rule" for name in sorted(conflicts)),
        )

    def load(self, feed_df: DataFrame) -> list[str]:
        """Append rows that are not yet stored and return the partition days written to."""
        fs = FileSystem(feed_df.sparkSession, self.root)
        self._claim(fs, feed_df.schema.toNullable())
        release_cols = build_release_columns(feed_df, self.template, self.keys)
        day = _to_partition_day(release_cols[self.occurred_at])
        df = filter_releasable_rows(feed_df, self.template).withColumn(DAY_COLUMN, day)
        row_id = column(self.row_id)

        arrival_day = _to_partition_day(column(self.received_at))
        checksum = F.sum(xxhash64(row_id).cast("decimal(20)"))
        summary_df = df.groupBy(arrival_day.alias("day")).agg(
            concat_ws(" ", count("*"), checksum).alias("content"),
            collect_set(DAY_COLUMN).alias("folders"),
            F.min(row_id).alias("least_id"),
            F.max(row_id).alias("greatest_id"),
        )
        run_count, checkpoint = self._loaded(fs)
        pending = [
            summary
            for summary in summary_df.collect()
            if checkpoint.get(summary.day) != summary.content
        ]
        if not pending:
            return []

        # Filtering on the ID range lets both the feed scan and the table scan skip most files.
        id_bounds = [
            bound
            for summary in pending
            for bound in (summary.least_id, summary.greatest_id)
        ]
        in_range = row_id.between(min(id_bounds), max(id_bounds))
        incoming_df = df.where(
            in_range & arrival_day.isin(*(summary.day for summary in pending))
        )
        stored_ids_df = self._stored_ids(fs, feed_df, pending).where(in_range)
        new_df = incoming_df.dropDuplicates([self.row_id]).join(
            stored_ids_df, self.row_id, "anti"
        )
        # Apply the rules last: raw IDs are much smaller than their hashes and cheaper to shuffle.
        days = self._append(
            fs,
            new_df.hint("rebalance", DAY_COLUMN).select(
                *release_cols.values(), DAY_COLUMN
            ),
        )
        checkpoint |= {summary.day: summary.content for summary in pending}
        fs.write_text(
            f"{self.root}/{_LOADED_MARKER}/{run_count + 1:010d}.json",
            json.dumps(checkpoint),
        )
        return days

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all stored rows with the feed's columns and DAY_COLUMN."""
        metadata = json.loads(
            FileSystem(spark, self.root).read_text(f"{self.root}/{_OWNER_FILE}")
        )
        schema = StructType.fromJson(metadata["schema"]).add(DAY_COLUMN, "string")
        return (
            spark.read.schema(schema.add(_RUN_COLUMN, "string"))
            .parquet(self.root)
            .drop(_RUN_COLUMN)
        )

    def _claim(self, fs: FileSystem, schema: StructType) -> None:
        """Record the schema and template/key signature on first load, and reject later changes."""
        path = f"{self.root}/{_OWNER_FILE}"
        metadata = {
            "schema": schema.jsonValue(),
            "made_by": self.template.signature(self.keys),
        }
        if not fs.exists(path):
            fs.write_text(path, json.dumps(metadata))
        elif json.loads(fs.read_text(path)) != metadata:
            raise StorageError(
                f"another schema, template or key made the folders at '{self.root}'"
            )

    def _loaded(self, fs: FileSystem) -> tuple[int, dict[str, str]]:
        """Return the completed run count and each arrival day's last row count and checksum."""
        checkpoint_dir = f"{self.root}/{_LOADED_MARKER}"
        checkpoint_files = [
            name for name in fs.names(checkpoint_dir) if name[0].isdigit()
        ]
        if not checkpoint_files:
            return 0, {}
        return len(checkpoint_files), json.loads(
            fs.read_text(f"{checkpoint_dir}/{checkpoint_files[-1]}")
        )

    def _stored_ids(
        self, fs: FileSystem, feed_df: DataFrame, pending: Sequence[Row]
    ) -> DataFrame:
        """Read the IDs already in the target partitions, including those from interrupted runs."""
        spark = feed_df.sparkSession
        schema = StructType([feed_df.schema[self.row_id]])
        partitions = {
            f"{DAY_COLUMN}={day}" for summary in pending for day in summary.folders
        }
        paths = [
            f"{self.root}/{name}" for name in fs.names(self.root) if name in partitions
        ]
        if not paths:
            return empty_table(spark, schema)
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _append(self, fs: FileSystem, df: DataFrame) -> list[str]:
        """Write to a staging directory, then commit each partition with a single move.

        Appending in place would also commit the completed tasks of a killed run, exposing
        duplicate rows to readers.
        """
        staging_dir = unique_path(self.root, "_staging")
        try:
            df.write.partitionBy(DAY_COLUMN).parquet(staging_dir)
            partitions = [
                name
                for name in fs.names(staging_dir)
                if name.startswith(f"{DAY_COLUMN}=")
            ]
            run_dir = f"{_RUN_COLUMN}={staging_dir.rpartition('-')[2]}"
            for partition in partitions:
                fs.move(
                    f"{staging_dir}/{partition}", f"{self.root}/{partition}/{run_dir}"
                )
        finally:
            fs.discard(staging_dir)
        return [partition.removeprefix(f"{DAY_COLUMN}=") for partition in partitions]


def _to_partition_day(timestamp: Column) -> Column:
    return coalesce(to_utc_date(timestamp).cast("string"), lit("unknown"))
