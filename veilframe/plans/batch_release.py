"""Release several related tables from one settings file, using a shared keyring.

    {
      "templates": {"members": {"columns": {"user_id": {"rule": "hash", "key": "people"}}}},
      "jobs": [{"name": "users", "source": "users.parquet", "template": "members"}],
      "link": {"column": "user_id", "table": "users"}
    }

Each job writes the table `<name>` in the output folder, and `manifest` is written last.
Templates defined in an external service are listed by name only, under "outside_templates", and
the caller supplies the `service` that applies them.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any, Literal

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from veilframe.errors import SettingsError, raise_if_invalid
from veilframe.functions.columns import column
from veilframe.keys import Keyring
from veilframe.operators.batches import OutsideTemplate, Transformer
from veilframe.operators.partitioning import partitioning_errors
from veilframe.plans.settings import (
    min_value_errors,
    prefix_errors,
    setting_errors,
    filter_valid_settings,
)
from veilframe.plans.stage import describe_job, reported_as, run_stage
from veilframe.plans.template import Template, read_template, shared_key_errors
from veilframe.sources.files import FileSystem
from veilframe.sources.tables import read_receipt, write_table
from veilframe.sources.views import passing_view, unique_view_name

MANIFEST = "manifest"

# Opens a client that applies the named external template.
Service = Callable[[str], AbstractContextManager[Transformer]]


@dataclass(frozen=True)
class ReleaseSettings:
    """Top-level schema of a settings file."""

    jobs: Sequence[Mapping[str, Any]]
    templates: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    outside_templates: Sequence[str] = ()
    link: Mapping[str, Any] | None = None


@dataclass(frozen=True)
class TableJob:
    """One entry of `jobs`. `source` is relative to the input folder, and `schema` is a DDL string.

    The settings from `num_partitions` onwards are passed to `run_stage`. The result stays
    registered as a temp view only if the job sets `output_view`.
    """

    name: str
    source: str
    template: str
    description: str | None = None
    format: Literal["parquet", "orc", "json", "csv"] = "parquet"
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    num_partitions: int | None = None
    partition_by: Sequence[str] = ()
    batch_size: int = 1
    persist: bool = False
    output_view: str | None = None


@dataclass(frozen=True)
class Link:
    """The join key that must stay consistent across tables, and the parent table of people."""

    column: str
    table: str


@dataclass(frozen=True)
class PreparedJob:
    """A job with its source and template resolved."""

    job: TableJob
    source_path: str
    source: DataFrame
    template: Template | OutsideTemplate

    def origin(self, keys: Keyring) -> str:
        """Return the provenance string that is stored with the table and checked on resume."""
        is_local = isinstance(self.template, Template)
        signature = self.template.signature(keys) if is_local else self.job.template
        return f"{self.source_path} {signature}"


@dataclass(frozen=True)
class WrittenTable:
    """A job's output as read back from storage, with its report of settings and statistics."""

    rows: DataFrame
    report: Mapping[str, Any]


def run_release(
    spark: SparkSession,
    settings_file: str,
    input_folder: str,
    output_folder: str,
    keys: Keyring,
    service: Service | None = None,
) -> DataFrame:
    """Validate all jobs, write their tables, and return the release manifest."""
    prepared_jobs, link = check_release(
        spark, settings_file, input_folder, keys, service
    )
    tables = {
        name: table.rows
        for name, table in run_jobs(prepared_jobs, output_folder, keys).items()
    }
    return write_table(
        describe_release(tables, link), f"{output_folder}/{MANIFEST}", resume=True
    )


def run_jobs(
    prepared_jobs: Sequence[PreparedJob], folder: str, keys: Keyring
) -> dict[str, WrittenTable]:
    """Write the tables of validated jobs and return them by name.

    Rerun to resume after an interruption: completed tables are reused, provided they came from the
    same source, template and keys, and the remaining tables are written.
    """
    spark = prepared_jobs[0].source.sparkSession
    existing = set(FileSystem(spark, folder).names(folder))
    raise_if_invalid(
        f"output folder '{folder}'",
        _resume_conflicts(prepared_jobs, folder, existing, keys),
    )
    written = {}
    for prepared in prepared_jobs:
        name = prepared.job.name
        path = f"{folder}/{prepared.job.name}"
        df = (
            spark.read.parquet(path)
            if name in existing
            else _write(prepared, path, keys)
        )
        written[name] = WrittenTable(df, json.loads(_receipt(spark, path)[1] or "{}"))
    return written


def check_release(
    spark: SparkSession,
    settings_file: str,
    input_folder: str,
    keys: Keyring,
    service: Service | None = None,
) -> tuple[list[PreparedJob], Link | None]:
    """Load and validate a settings file, reporting all errors together. No rows are read."""
    subject = f"settings file '{settings_file}'"
    settings = _read_settings(spark, settings_file, subject)
    errors = list(setting_errors(ReleaseSettings, settings))
    valid_settings = filter_valid_settings(ReleaseSettings, settings)
    if valid_settings.get("jobs") == []:
        errors.append("'jobs' is empty")

    templates = {}
    for name, spec in valid_settings.get("templates", {}).items():
        templates[name], spec_errors = read_template(name, spec)
        errors += prefix_errors(f"template '{name}'", spec_errors)
    errors += shared_key_errors(templates.values(), keys)
    for name in valid_settings.get("outside_templates", ()):
        if name in templates or service is None:
            errors.append(
                f"outside template '{name}' needs a name of its own and a service"
            )
        templates[name] = OutsideTemplate(name, service and partial(service, name))

    prepared_jobs = []
    name_counts = Counter(
        str(job.get("name")) for job in valid_settings.get("jobs", ())
    )
    for position, spec in enumerate(valid_settings.get("jobs", ()), start=1):
        prepared, spec_errors = _prepare_job(spark, spec, input_folder, templates, keys)
        spec_errors += _name_errors(spec.get("name"), name_counts)
        errors += prefix_errors(
            f"job {position} '{spec.get('name', 'unnamed')}'", spec_errors
        )
        prepared_jobs += [prepared] if prepared else []

    link = None
    if valid_settings.get("link") is not None:
        spec_errors = list(setting_errors(Link, valid_settings["link"]))
        link = None if spec_errors else Link(**valid_settings["link"])
        errors += prefix_errors(
            "link", spec_errors or _link_errors(link, prepared_jobs, name_counts)
        )
    raise_if_invalid(subject, errors)
    return prepared_jobs, link


def describe_release(tables: Mapping[str, DataFrame], link: Link | None) -> DataFrame:
    """Summarise each table's size, pseudonyms and number of rows that join to the parent table."""
    pseudonym = column(link.column) if link else lit(None)
    unioned = reduce(
        DataFrame.union,
        (
            df.select(
                pseudonym.cast("string").alias("pseudonym"), lit(index).alias("table")
            )
            for index, df in enumerate(tables.values())
        ),
    )
    row_counts = {name: col(f"_{index}") for index, name in enumerate(tables)}
    per_pseudonym = unioned.groupBy("pseudonym").agg(
        *(
            count_if(col("table") == index).alias(f"_{index}")
            for index in range(len(tables))
        )
    )
    is_linked = col("pseudonym").isNotNull() & (
        row_counts[link.table] > 0 if link else False
    )

    def build_summary(name: str) -> Column:
        table_pseudonym = when(row_counts[name] > 0, col("pseudonym"))
        return struct(
            lit(name).alias("table_name"),
            lit(len(tables[name].columns)).alias("output_columns"),
            coalesce(F.sum(row_counts[name]), lit(0)).alias("records"),
            count(table_pseudonym).alias("pseudonyms"),
            F.min(table_pseudonym).alias("least_pseudonym"),
            coalesce(F.sum(when(is_linked, row_counts[name])), lit(0)).alias(
                "linked_records"
            ),
        )

    summaries = per_pseudonym.agg(array(*map(build_summary, tables)).alias("tables"))
    return summaries.select(inline("tables"))


def _read_settings(spark: SparkSession, path: str, subject: str) -> Mapping[str, Any]:
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise SettingsError(subject, ["it does not exist"])
    try:
        settings = json.loads(fs.read_text(path))
    except json.JSONDecodeError as error:
        raise SettingsError(subject, [f"line {error.lineno}: {error.msg}"]) from None
    if not isinstance(settings, Mapping):
        raise SettingsError(subject, ["it must hold a JSON object"])
    return settings


def _resume_conflicts(
    prepared_jobs: Sequence[PreparedJob], folder: str, existing: set[str], keys: Keyring
) -> Iterator[str]:
    """Yield the conflicts that prevent resuming from an earlier run's output."""
    for prepared in prepared_jobs:
        name = prepared.job.name
        spark = prepared.source.sparkSession
        if name in existing and _receipt(spark, f"{folder}/{name}")[
            0
        ] != prepared.origin(keys):
            yield f"table '{name}' exists, but other settings or keys made it"
        if name not in existing and MANIFEST in existing:
            yield f"its release is complete without table '{name}'"


def _write(prepared: PreparedJob, path: str, keys: Keyring) -> DataFrame:
    job = prepared.job
    spark = prepared.source.sparkSession
    stage_fields = "name description template num_partitions partition_by batch_size persist".split()
    settings = {name: getattr(job, name) for name in stage_fields}
    output_view = job.output_view or unique_view_name("released")
    try:
        with passing_view(prepared.source, "raw") as input_view:
            views = {"input_view": input_view, "output_view": output_view}
            result = run_stage(spark, [prepared.template], keys, **views, **settings)
        with reported_as(
            describe_job({"name": job.name, "source": job.source, "target": path})
        ):
            receipt = f"{prepared.origin(keys)}\n{json.dumps(result.report())}"
            return write_table(result.view, path, receipt=receipt)
    finally:
        if not job.output_view:
            spark.catalog.dropTempView(output_view)


def _receipt(spark: SparkSession, path: str) -> tuple[str, str]:
    """Read a written table's provenance string and JSON job report."""
    provenance, _, report = (read_receipt(spark, path) or "").partition("\n")
    return provenance, report


def _prepare_job(
    spark: SparkSession,
    spec: Mapping[str, Any],
    input_folder: str,
    templates: Mapping[str, Template | OutsideTemplate],
    keys: Keyring,
) -> tuple[PreparedJob | None, list[str]]:
    errors = list(setting_errors(TableJob, spec))
    valid_settings = filter_valid_settings(TableJob, spec)
    job = TableJob(**{"name": "", "source": "", "template": ""} | valid_settings)

    template = templates.get(job.template)
    if template is None and "template" in valid_settings:
        errors.append(f"there is no template '{job.template}'")
    source = None
    path = f"{input_folder.rstrip('/')}/{job.source}"
    if job.schema is None and job.format in ("json", "csv"):
        errors.append(f"format '{job.format}' needs a 'schema'")
    elif "source" in valid_settings:
        try:
            source = _open_source(spark, job, path)
        except PySparkException as error:
            errors.append(
                f"source '{job.source}' cannot be read ({error.getCondition()})"
            )

    column_names = None if source is None else source.columns
    errors += partitioning_errors(column_names, job.num_partitions, job.partition_by)
    errors += min_value_errors(1, batch_size=job.batch_size)
    if source is None or template is None:
        return None, errors
    if isinstance(template, Template):
        errors += prefix_errors(
            f"template '{template.name}'", template.problems(source, keys)
        )
    return PreparedJob(job, path, source, template), errors


def _open_source(spark: SparkSession, job: TableJob, path: str) -> DataFrame:
    # Default to FAILFAST so that malformed records fail the job instead of becoming null.
    reader = spark.read.format(job.format).options(
        **{"mode": "FAILFAST", **job.options}
    )
    return reader.load(path, schema=job.schema)


def _name_errors(name: Any, name_counts: Counter) -> Iterator[str]:
    if not isinstance(name, str):
        return
    if name_counts[name] > 1:
        yield "another job has the same name"
    if (
        name == MANIFEST
        or not name.replace("-", "_").isidentifier()
        or name.startswith("_")
    ):
        yield f"the name must be a plain folder name other than '{MANIFEST}'"


def _link_errors(
    link: Link, prepared_jobs: Sequence[PreparedJob], name_counts: Counter
) -> Iterator[str]:
    if link.table not in name_counts:
        yield f"there is no job '{link.table}'"
    # External templates are opaque, so assume they all apply the same rule to the join key.
    rules = {prepared.job.name: "outside" for prepared in prepared_jobs} | {
        prepared.job.name: prepared.template.columns.get(link.column)
        for prepared in prepared_jobs
        if isinstance(prepared.template, Template)
    }
    for prepared in prepared_jobs:
        if link.column not in prepared.source.columns:
            yield f"table '{prepared.job.name}' has no column '{link.column}'"
        elif link.table in rules and rules[prepared.job.name] != rules[link.table]:
            yield f"tables '{prepared.job.name}' and '{link.table}' treat '{link.column}' differently"
