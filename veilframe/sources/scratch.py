"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from veilframe.errors import SettingsError
from veilframe.session import is_local
from veilframe.sources.files import FileSystem, unique_path

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Paths to delete on exit from each active `intermediates` scope, outermost first.
_scratch_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())


def scratch_path(spark: SparkSession, label: str, keep: bool = False) -> str:
    """A new path inside the shared folder that `spark.checkpoint.dir` names.

    It is removed when the innermost `intermediates` block ends, or with `keep` the one around it.
    """
    path = unique_path(get_shared_dir(spark), label)
    if scopes := _scratch_scopes.get()[: -1 if keep else None]:
        scopes[-1].append(path)
    return path


def materialize(
    table: DataFrame,
    label: str = "step",
    keep: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Write an intermediate table to a `scratch_path` once and read it back.

    This truncates its lineage in a way that survives executor loss, and gives Spark accurate size
    statistics.
    """
    path = scratch_path(table.sparkSession, label, keep)
    table.write.parquet(path, compression=compression)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this scope on exit, even after an exception."""
    paths: list[str] = []
    token = _scratch_scopes.set((*_scratch_scopes.get(), paths))
    try:
        yield
    finally:
        _scratch_scopes.reset(token)
        for path in paths:
            FileSystem(spark, path).discard(path)


def get_shared_dir(spark: SparkSession) -> str:
    if (
        shared_dir := spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return shared_dir
    if is_local(spark):
        return f"file:{Path(_get_local_temp_dir().name).as_posix()}"
    raise SettingsError(
        "session",
        [f"'{_CHECKPOINT_DIR_SETTING}' must name a folder shared by the cluster"],
    )


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared directory, which lasts until process exit."""
    return tempfile.TemporaryDirectory(prefix="veilframe-", ignore_cleanup_errors=True)
