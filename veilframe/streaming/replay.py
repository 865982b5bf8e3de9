"""Replay a stored table as a file stream to test a streaming job across a stop and restart."""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from veilframe.errors import StorageError
from veilframe.functions.columns import columns
from veilframe.sources.files import FileSystem, unique_path
from veilframe.sources.scratch import scratch_path, get_shared_dir
from veilframe.streaming.sinks import run_with_restarts

log = logging.getLogger(__name__)

_MAX_FILES_PER_CORE = 16
_MIN_ROWS_PER_FILE = 10_000
_DELIVERY_COLUMN = "replay_delivery"


class Replay:
    """Replays the Parquet `table` at `path` as a `stream` split into `batches` deliveries.

    A file cannot span micro-batches, so the rows are first copied into one scratch directory per
    delivery, regardless of the source file layout. A large delivery takes several micro-batches.
    The `state` directory records the copy's path, so a later process resumes with the same files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        col_names: Sequence[str] = (),
        batches: int = 3,
        state: str | None = None,
    ):
        source_df = spark.read.parquet(path)
        num_cores = spark.sparkContext.defaultParallelism
        self.table = source_df.select(*columns(col_names or source_df.columns))
        state = state or scratch_path(spark, "replay-state")
        self._notes = FileSystem(spark, state)
        self._done = f"{state}/done"
        if not self._notes.exists(f"{state}/copy"):
            self._notes.write_text(f"{state}/copy", self._deal(batches, num_cores))
        self._copy = self._notes.read_text(f"{state}/copy")
        self._files = FileSystem(spark, self._copy)

        pending_files = self._files.names(f"{self._copy}/{_DELIVERY_COLUMN}=0")
        num_files = (
            sum(name.endswith(".parquet") for name in pending_files) or num_cores
        )
        reader = spark.readStream.schema(self.table.schema)
        reader = reader.option(
            "maxFilesPerTrigger", min(num_files, _MAX_FILES_PER_CORE * num_cores)
        )
        self.stream = reader.parquet(f"{self._copy}/inbox/*")

    def deliver(self, num_deliveries: int | None = None) -> None:
        """Move the next pending deliveries (all by default) into the stream's input directory."""
        pending = [
            name
            for name in self._files.names(self._copy)
            if name.startswith(_DELIVERY_COLUMN)
        ]
        for name in pending[:num_deliveries]:
            delivery_id = name.removeprefix(f"{_DELIVERY_COLUMN}=")
            self._files.move(
                f"{self._copy}/{name}", f"{self._copy}/inbox/{delivery_id}"
            )

    def run(self, start_query: Callable[[], StreamingQuery], restarts: int = 0) -> None:
        """Run a job on one delivery, stop it, then resume it for the remaining deliveries.

        The scratch copy contains raw data, so it is deleted afterwards. If an earlier run created
        it, a warning is logged instead.
        """
        if not self._notes.exists(self._done):
            if not self._files.exists(self._copy):
                raise StorageError(
                    f"the replay cannot go on without its copy '{self._copy}'"
                )
            for num_deliveries in (1, None):
                self.deliver(num_deliveries)
                run_with_restarts(start_query, restarts)
            self._notes.write_text(self._done, "")
        if self._files.exists(self._copy) and not self._files.discard(self._copy):
            log.warning(
                "raw rows of an earlier run are left for you to delete: %s", self._copy
            )

    def _deal(self, batches: int, num_cores: int) -> str:
        """Copy the table without a shuffle, in files small enough to keep every core busy."""
        copy_dir = unique_path(get_shared_dir(self.table.sparkSession), "replay")
        rows_per_file = max(
            _MIN_ROWS_PER_FILE, math.ceil(self.table.count() / (batches * num_cores))
        )
        df = self.table.withColumn(
            _DELIVERY_COLUMN, monotonically_increasing_id() % batches
        )
        df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            _DELIVERY_COLUMN
        ).parquet(copy_dir)
        return copy_dir
