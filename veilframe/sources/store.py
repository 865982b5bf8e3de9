"""Versioned Parquet tables whose partitions can be overwritten atomically.

New rows are always written to a new directory under `data/`. A numbered manifest under `versions/`
then lists the directories of every partition, and the highest number is the current version. Only
one writer at a time is supported.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, trunc
from pyspark.sql.types import StructType

from veilframe.errors import SettingsError, StorageError
from veilframe.functions.columns import column
from veilframe.functions.dates import to_utc_date
from veilframe.operators.skew import estimated_bytes
from veilframe.session import get_shuffle_partitions
from veilframe.sources.files import FileSystem, unique_path
from veilframe.sources.tables import empty_table

BYTES_PER_PARTITION_SETTING = "spark.veilframe.bytesPerPart"

_DEFAULT_BYTES_PER_PARTITION = 256 << 20
_MIN_BYTES_PER_CORE = 256 << 10
_UNKNOWN_SIZE_BYTES = 1 << 48
_PARTITION_COLUMN = "_part"
_UNPARTITIONED = "all"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning scheme. An update rewrites only the affected partitions.

    "key" (for a unique column) and "hash" (for any other) hash `column` into `parts` partitions.
    By default, the count is derived from the size of the initial data. "day" and "month" partition
    by a timestamp's UTC date, and suit data that arrives roughly in timestamp order.
    """

    column: str
    by: Literal["hash", "key", "day", "month"] = "hash"
    parts: int | None = None

    def __post_init__(self):
        if self.by not in ("hash", "key", "day", "month"):
            raise SettingsError("layout", ["'by' must be one of hash, key, day, month"])

    @property
    def is_by_time(self) -> bool:
        return self.by in ("day", "month")

    def part(self) -> Column:
        value = column(self.column)
        if not self.is_by_time:
            return pmod(F.hash(value), lit(self.parts)).cast("string")
        start = (
            to_utc_date(value)
            if self.by == "day"
            else trunc(to_utc_date(value), "month")
        )
        return coalesce(start.cast("string"), lit("unknown"))

    def gather(self, df: DataFrame) -> DataFrame:
        """Co-locate the rows of each partition to avoid writing many small files."""
        if self.by == "key":
            # Partitions use Spark's shuffle hash, so this adds no shuffle after a groupBy on the key.
            return df.repartition(self.parts, column(self.column))
        # Unlike repartitioning, rebalancing splits a skewed partition across multiple tasks.
        return df if self.is_by_time else df.hint("rebalance", _PARTITION_COLUMN)


@dataclass(frozen=True)
class StoredTable:
    """A snapshot of a stored table. `made_by` identifies the template and keys that produced it."""

    spark: SparkSession
    root: str
    version: int
    schema: StructType
    layout: Layout | None
    made_by: str | None
    folders: Mapping[str, Sequence[str]]

    @classmethod
    def exists(cls, spark: SparkSession, root: str) -> bool:
        return FileSystem(spark, root).exists(_version_file_path(root, 1))

    @classmethod
    def create(
        cls,
        df: DataFrame,
        root: str,
        layout: Layout | None = None,
        made_by: str | None = None,
    ) -> "StoredTable":
        """Create a table. Without a layout it is unpartitioned, and writes need no shuffle."""
        spark = df.sparkSession
        if cls.exists(spark, root):
            raise StorageError(f"there is a table at '{root}' already")
        if layout and not layout.is_by_time and not layout.parts:
            layout = replace(layout, parts=_initial_partition_count(df))
        return cls(spark, root, 0, df.schema.toNullable(), layout, made_by, {}).rewrite(
            df
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "StoredTable":
        """Load the latest version of the table."""
        fs = FileSystem(spark, root)
        version = _find_latest_version(fs, root)
        if not version:
            raise StorageError(f"there is no table at '{root}'")
        manifest = json.loads(fs.read_text(_version_file_path(root, version)))
        layout = manifest["layout"] and Layout(**manifest["layout"])
        schema = StructType.fromJson(manifest["schema"])
        return cls(
            spark,
            root,
            version,
            schema,
            layout,
            manifest["made_by"],
            manifest["folders"],
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        selected = (
            self.folders.keys()
            if partitions is None
            else self.folders.keys() & partitions
        )
        paths = [
            f"{self.root}/{name}" for p in sorted(selected) for name in self.folders[p]
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of `df` map to, whether or not they exist yet."""
        if self.layout is None:
            return set() if df.isEmpty() else {_UNPARTITIONED}
        typed_df = df.to(StructType([self.schema[self.layout.column]]))
        return {p for (p,) in typed_df.select(self.layout.part()).distinct().collect()}

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        gathered: bool = False,
    ) -> "StoredTable":
        """Atomically overwrite the given partitions, or the whole table, with `df`.

        Set `gathered` to skip the shuffle when `df` is still partitioned as it was read.
        """
        written = {
            partition: [folder]
            for partition, folder in self._write(df, gathered).items()
        }
        if partitions is None:
            return self._commit(written)
        if not written.keys() <= set(partitions):
            raise StorageError(
                "some rows lie outside the parts that are being rewritten"
            )
        return self._commit(
            {p: f for p, f in self.folders.items() if p not in partitions} | written
        )

    def append(self, df: DataFrame) -> "StoredTable":
        """Atomically append rows, adding one directory to each affected partition."""
        written = self._write(df, gathered=False).items()
        updated_dirs = {p: [*self.folders.get(p, ()), folder] for p, folder in written}
        return self._commit({**self.folders, **updated_dirs})

    def split_if_outgrown(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> "StoredTable":
        """Split oversized partitions of a "key" layout to at most half the size limit.

        Unique keys are evenly distributed, so only one partition is measured. The partition count
        at least doubles, so splitting costs about two full rewrites over a table's lifetime.
        `transform` is applied to the rows before they are rewritten.
        """
        if not self.folders or self.layout is None or self.layout.by != "key":
            return self
        fs = FileSystem(self.spark, self.root)
        max_bytes = _get_bytes_per_partition(self.spark)
        size = sum(
            fs.size(f"{self.root}/{name}") for name in self.folders[min(self.folders)]
        )
        if size <= max_bytes:
            return self
        new_layout = replace(
            self.layout, parts=self.layout.parts * math.ceil(2 * size / max_bytes)
        )
        return replace(self, layout=new_layout).rewrite(transform(self.read()))

    def purge(self) -> list[str]:
        """Delete unreferenced data written by this run and return the remaining stale directories.

        The library never deletes data from an earlier run, so the returned directories must be
        deleted manually. Readers of older versions must have finished.
        """
        fs = FileSystem(self.spark, self.root)
        current = StoredTable.open(self.spark, self.root)
        active_dirs = {
            folder for folders in current.folders.values() for folder in folders
        }
        active_write_ids = {folder.split("/")[1] for folder in active_dirs}
        stale = []
        for write_id in fs.names(f"{self.root}/data"):
            if write_id not in active_write_ids:
                stale.append(f"data/{write_id}")
            elif self.layout:
                stale += (
                    set(_list_partition_dirs(fs, self.root, write_id).values())
                    - active_dirs
                )
        paths = [f"{self.root}/{folder}" for folder in sorted(stale)]
        return [path for path in paths if not fs.discard(path)]

    def _write(self, df: DataFrame, gathered: bool) -> dict[str, str]:
        """Write uncommitted data files and return the directory of each partition."""
        fs = FileSystem(self.spark, self.root)
        path = unique_path(f"{self.root}/data", "rows")
        df = df.to(self.schema)
        write_id = path.rsplit("/", 1)[1]
        try:
            if self.layout is None:
                df.write.parquet(path)
                return {_UNPARTITIONED: f"data/{write_id}"}
            partitioned_df = df.withColumn(_PARTITION_COLUMN, self.layout.part())
            partitioned_df = (
                partitioned_df if gathered else self.layout.gather(partitioned_df)
            )
            partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
            return _list_partition_dirs(fs, self.root, write_id)
        except BaseException:
            fs.discard(path)
            raise

    def _commit(self, folders: Mapping[str, Sequence[str]]) -> "StoredTable":
        """Commit the next version. Fails if another writer has already committed it."""
        manifest = {
            "schema": self.schema.jsonValue(),
            "layout": self.layout and vars(self.layout),
            "made_by": self.made_by,
            "folders": folders,
        }
        path = _version_file_path(self.root, self.version + 1)
        FileSystem(self.spark, self.root).write_text(
            path, json.dumps(manifest, indent=1)
        )
        return replace(self, version=self.version + 1, folders=folders)


def _get_bytes_per_partition(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BYTES_PER_PARTITION_SETTING, str(_DEFAULT_BYTES_PER_PARTITION))
    )


def _initial_partition_count(df: DataFrame) -> int:
    """Choose a partition count that allows for growth and keeps cores busy on smaller tables."""
    spark, size = df.sparkSession, estimated_bytes(df)
    if size >= _UNKNOWN_SIZE_BYTES:
        return get_shuffle_partitions(spark)
    cores = min(spark.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_CORE + 1)
    return max(cores, math.ceil(2 * size / _get_bytes_per_partition(spark)))


def _version_file_path(root: str, version: int) -> str:
    return f"{root}/versions/{version:010d}.json"


def _find_latest_version(fs: FileSystem, root: str) -> int:
    """Find the latest version by exponential search. Versions have no gaps, so need no listing."""

    def is_missing(version: int) -> bool:
        return not fs.exists(_version_file_path(root, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)


def _list_partition_dirs(fs: FileSystem, root: str, write_id: str) -> dict[str, str]:
    names = (
        name
        for name in fs.names(f"{root}/data/{write_id}")
        if name.startswith(f"{_PARTITION_COLUMN}=")
    )
    return {
        name.removeprefix(f"{_PARTITION_COLUMN}="): f"data/{write_id}/{name}"
        for name in names
    }
