"""Surrogate keys for releases whose pseudonyms must not be derivable from raw person IDs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright

from veilframe.functions.columns import column
from veilframe.functions.hashing import NUMBER_BITS, keyed_number
from veilframe.keys import Key
from veilframe.operators.skew import lookup_join
from veilframe.sources.files import FileSystem
from veilframe.sources.scratch import intermediates, materialize
from veilframe.sources.store import StoredTable
from veilframe.sources.tables import write_table

SURROGATE_KEY_COLUMN = "person_no"
REGISTERED_IN_COLUMN = "registered_in"
RUN_COLUMN = "run_no"

_RANGE_BITS = 12


@dataclass(frozen=True)
class SurrogateKeyRegistry:
    """A mapping from each raw `person` ID to a permanent surrogate key (SURROGATE_KEY_COLUMN).

    The registry at `root` is as sensitive as the raw table; store it separately from the release.
    `key` only randomises the order in which each run's new IDs are numbered.
    """

    root: str
    person: str
    key: Key

    def register(self, df: DataFrame, run_number: int) -> DataFrame:
        """Atomically assign the next surrogate keys to unregistered IDs and return the registry."""
        spark = df.sparkSession
        ids_df = df.select(column(self.person)).dropna().distinct()
        with intermediates(spark):
            if not StoredTable.exists(spark, self.root):
                return StoredTable.create(
                    self._numbered(ids_df, 0, run_number), self.root
                ).read()
            table = StoredTable.open(spark, self.root)
            new_ids_df = ids_df.join(table.read(), self.person, "anti")
            return table.append(
                self._numbered(new_ids_df, table.read().count(), run_number)
            ).read()

    def release(self, df: DataFrame, output_dir: str, run_number: int) -> None:
        """Publish one run, replacing the raw ID with SURROGATE_KEY_COLUMN and REGISTERED_IN_COLUMN.

        Surrogate keys are stored before they are published and each run is written atomically, so
        a run is safe to repeat whether or not it completed.
        """
        spark = df.sparkSession
        path = f"{output_dir}/{RUN_COLUMN}={run_number}"
        if not FileSystem(spark, output_dir).exists(path):
            with intermediates(spark):
                joined_df = lookup_join(
                    df, self.register(df, run_number), [self.person], "left"
                )
                write_table(joined_df.drop(self.person), path)

    def _numbered(
        self, ids_df: DataFrame, existing_count: int, run_number: int
    ) -> DataFrame:
        """Assign consecutive surrogate keys in keyed-hash order, in parallel over 4,096 ranges."""
        sort_hash = keyed_number(
            column(self.person), self.key.derive(f"registry order {run_number}")
        )
        hashed_df = materialize(ids_df.withColumn("_draw", sort_hash), "newcomers")
        hashed_df = hashed_df.withColumn(
            "_range", shiftright("_draw", NUMBER_BITS - _RANGE_BITS)
        )
        offset = (
            F.sum("count").over(Window.orderBy("_range"))
            - col("count")
            + existing_count
        )
        offsets_df = (
            hashed_df.groupBy("_range")
            .count()
            .select("_range", offset.alias("_before"))
        )
        range_window = Window.partitionBy("_range").orderBy(
            "_draw", column(self.person)
        )
        row_number = F.row_number().over(range_window)
        return hashed_df.join(broadcast(offsets_df), "_range").select(
            column(self.person),
            (col("_before") + row_number).alias(SURROGATE_KEY_COLUMN),
            lit(run_number).alias(REGISTERED_IN_COLUMN),
        )


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by `SurrogateKeyRegistry.release`, including RUN_COLUMN."""
    return spark.read.parquet(path).withColumn(RUN_COLUMN, col(RUN_COLUMN).cast("int"))
