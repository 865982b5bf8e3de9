"""The view-to-view job: read a view, de-identify it, repartition, publish, cache and report."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any, Literal

from py4j.protocol import Py4JError
from pyspark import StorageLevel
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from veilframe.errors import JobError, ViewExistsError, raise_if_invalid
from veilframe.keys import NO_KEYS, Keyring
from veilframe.operators.batches import OutsideTemplate, transform_batches
from veilframe.operators.deidentify import deidentify
from veilframe.operators.partitioning import (
    repartition_table,
    has_shuffle,
    partition_count,
    partitioning_errors,
)
from veilframe.plans.settings import (
    min_value_errors,
    prefix_errors,
    setting_errors,
    filter_valid_settings,
)
from veilframe.plans.template import Template
from veilframe.sources.views import persist_view, publish_view, read_view

log = logging.getLogger(__name__)

StorageLevelName = Literal[
    "DISK_ONLY",
    "DISK_ONLY_2",
    "MEMORY_ONLY",
    "MEMORY_ONLY_2",
    "MEMORY_AND_DISK",
    "MEMORY_AND_DISK_2",
    "MEMORY_AND_DISK_DESER",
    "OFF_HEAP",
]


@dataclass(frozen=True)
class StageSettings:
    """Settings accepted by `run_stage` as keyword arguments."""

    name: str
    input_view: str
    output_view: str
    template: str
    id: str | None = None
    description: str | None = None
    num_partitions: int | None = None
    partition_by: Sequence[str] = ()
    immutable_views: bool = False
    persist: bool = False
    storage_level: StorageLevelName = "MEMORY_AND_DISK"
    batch_size: int = 1


@dataclass(frozen=True)
class StageResult:
    """A stage's published view. The row count, `records`, is set only if it was persisted."""

    settings: StageSettings
    view: DataFrame
    records: int | None = None

    def statistics(self) -> dict[str, int]:
        """Return column, partition and (if persisted) row counts, or an empty dict for a stream.

        Computed on demand because counting the partitions of an uncached view triggers the
        shuffles in its plan, unless `num_partitions` is configured.
        """
        if self.view.isStreaming:
            return {}
        num_columns = len(self.view.columns)
        configured_partitions = self.settings.num_partitions
        if self.records is None:
            partitions = configured_partitions or partition_count(self.view)
            return {"output_columns": num_columns, "num_partitions": partitions}
        # Spark plans zero partitions for a cached view that it knows is empty.
        partitions = (
            partition_count(self.view) if self.records else configured_partitions or 0
        )
        return {
            "output_columns": num_columns,
            "num_partitions": partitions,
            "records": self.records,
        }

    def report(self) -> dict[str, Any]:
        """Return the settings and any statistics available without an extra Spark job.

        The report contains no secret keys or cell values.
        """
        has_known_count = self.records is not None or self.settings.num_partitions
        has_cheap_stats = (
            self.view.isStreaming or has_known_count or not has_shuffle(self.view)
        )
        stats = (
            self.statistics()
            if has_cheap_stats
            else {"output_columns": len(self.view.columns)}
        )
        return asdict(self.settings) | stats


def run_stage(
    spark: SparkSession,
    templates: Iterable[Template | OutsideTemplate],
    keys: Keyring = NO_KEYS,
    /,
    **settings: Any,
) -> StageResult:
    """De-identify `input_view` with the named template and publish it as `output_view`.

    Keyword arguments are the fields of StageSettings. All validation errors for the settings,
    view and template are raised together before any data is read. Partitioning uses the
    de-identified values. A streaming input produces a streaming view, which is never cached.
    The job's `report` is logged.
    """
    templates_by_name = {template.name: template for template in templates}
    valid_settings = filter_valid_settings(StageSettings, settings)
    job = describe_job(valid_settings)
    errors = [
        *setting_errors(StageSettings, settings),
        *_misfits(spark, valid_settings, templates_by_name, keys),
    ]
    raise_if_invalid(job, errors)

    stage = StageSettings(**settings)
    with reported_as(job):
        result = _execute(spark, stage, templates_by_name[stage.template], keys)
    if log.isEnabledFor(logging.INFO):
        log.info("job '%s' is done: %s", stage.name, result.report())
    return result


def describe_job(settings: Mapping[str, Any]) -> str:
    details = ", ".join(
        f"{name}={value!r}" for name, value in settings.items() if name != "name"
    )
    return f"job '{settings.get('name', 'unnamed')}' ({details})"


@contextmanager
def reported_as(job: str) -> Iterator[None]:
    """Re-raise failures with only the job and error type: Spark messages can leak keys and data."""
    try:
        yield
    except ViewExistsError as error:
        raise ViewExistsError(f"{job} failed: {error}") from None
    except (PySparkException, Py4JError) as error:
        condition = (
            error.getCondition() if isinstance(error, PySparkException) else None
        )
        raise JobError(
            f"{job} failed with {condition or type(error).__name__}"
        ) from None


def _misfits(
    spark: SparkSession,
    settings: Mapping[str, Any],
    templates: Mapping[str, Template | OutsideTemplate],
    keys: Keyring,
) -> Iterator[str]:
    df = None
    if "input_view" in settings:
        try:
            df = read_view(spark, settings["input_view"])
        except AnalysisException as error:
            yield f"view '{settings['input_view']}' cannot be read ({error.getCondition()})"

    template = templates.get(settings.get("template"))
    if template is None and "template" in settings:
        yield f"there is no template '{settings['template']}'"
    if isinstance(template, Template) and df is not None:
        yield from prefix_errors(
            f"template '{template.name}'", template.problems(df, keys)
        )

    yield from min_value_errors(1, batch_size=settings.get("batch_size"))
    yield from partitioning_errors(
        None if df is None else df.columns,
        settings.get("num_partitions"),
        settings.get("partition_by", ()),
    )


def _execute(
    spark: SparkSession,
    stage: StageSettings,
    template: Template | OutsideTemplate,
    keys: Keyring,
) -> StageResult:
    df = read_view(spark, stage.input_view)
    if isinstance(template, OutsideTemplate):
        df = transform_batches(df, template.open_transformer, stage.batch_size)
    else:
        df = deidentify(df, template, keys)
    df = repartition_table(df, stage.num_partitions, stage.partition_by)
    publish_view(df, stage.output_view, stage.immutable_views)

    row_count = None
    if stage.persist and df.isStreaming:
        log.warning("job '%s' reads a stream, so 'persist' is ignored", stage.name)
    elif stage.persist:
        row_count = persist_view(
            spark, stage.output_view, getattr(StorageLevel, stage.storage_level)
        )
    return StageResult(stage, read_view(spark, stage.output_view), row_count)
