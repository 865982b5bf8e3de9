"""Temporary views for sharing batch and streaming DataFrames between jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from veilframe.errors import ViewExistsError


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Return the table, view or streaming view with the given name."""
    return spark.table(name)


def publish_view(table: DataFrame, name: str, immutable: bool = False) -> None:
    """Register a temporary view, replacing any view of that name unless `immutable` is set."""
    if not immutable:
        table.createOrReplaceTempView(name)
        return
    try:
        table.createTempView(name)
    except AnalysisException as error:
        if error.getCondition() != "TEMP_TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        raise ViewExistsError(
            f"view '{name}' exists already and views are immutable"
        ) from None


def persist_view(
    spark: SparkSession,
    name: str,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> int:
    """Eagerly cache a view and return its row count."""
    spark.catalog.cacheTable(name, storage_level)
    return read_view(spark, name).count()


def unique_view_name(label: str) -> str:
    """Generate a view name that is unique within the session."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_view(table: DataFrame, label: str) -> Iterator[str]:
    """Yield the name of a temporary view that is dropped on exit. Derived views remain usable."""
    name = unique_view_name(label)
    publish_view(table, name)
    try:
        yield name
    finally:
        table.sparkSession.catalog.dropTempView(name)
