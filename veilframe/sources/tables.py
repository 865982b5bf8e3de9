"""Helpers for reading and writing plain Parquet tables."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from veilframe.errors import StorageError
from veilframe.sources.files import FileSystem, staging_path

_RECEIPT_FILE = "_receipt"


def table_path(base_dir: str, name: str) -> str:
    """Return the path of a table's `<name>.parquet` file or directory."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    receipt: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Write a new table and return a DataFrame that reads from it.

    Data is staged next to `path` and then renamed, so an interrupted run leaves nothing at `path`.
    `receipt` is optional metadata committed atomically with the data. An existing table raises an
    error, unless `resume` is set, which treats it as the completed output of an earlier attempt.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, path)
    if fs.exists(path):
        if resume:
            return spark.read.schema(df.schema).parquet(path)
        raise StorageError(f"'{path}' exists already")
    staging_dir = staging_path(path)
    try:
        df.write.partitionBy(*partition_by).parquet(staging_dir)
        if receipt is not None:
            fs.write_text(f"{staging_dir}/{_RECEIPT_FILE}", receipt)
        fs.move(staging_dir, path)
    finally:
        fs.discard(staging_dir)
    return spark.read.schema(df.schema).parquet(path)


def read_receipt(spark: SparkSession, path: str) -> str | None:
    """Return the receipt that `write_table` stored with a table, if any."""
    fs = FileSystem(spark, path)
    receipt = f"{path}/{_RECEIPT_FILE}"
    return fs.read_text(receipt) if fs.exists(receipt) else None


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python task createDataFrame needs."""
    structs = [struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows]
    struct_array = array(*structs).cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(struct_array))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` tells Catalyst it is empty, so no tasks are run."""
    return spark.createDataFrame([], schema).limit(0)


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of a batch or streaming DataFrame."""
    return empty_table(df.sparkSession, df.schema)
