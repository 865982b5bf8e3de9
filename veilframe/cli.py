"""Command-line interface: validate or run a settings file, compare tables, or run a built-in job."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from veilframe.errors import SettingsError, StorageError, VeilframeError
from veilframe.keys import NO_KEYS, Keyring, read_keyring
from veilframe.operators.compare import compare_tables, write_diff
from veilframe.plans.batch_release import check_release, run_release
from veilframe.queries import discover_jobs
from veilframe.queries.membership import KEYS_SETTING, OUTPUT_SETTING, job_keys
from veilframe.session import build_session, unless_set
from veilframe.sources.files import FileSystem
from veilframe.sources.scratch import intermediates
from veilframe.sources.tables import write_table

EXIT_TABLES_DIFFER = 1
EXIT_FAILURE = 2

RESULT_NAME = "result"


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("veilframe").setLevel(logging.INFO)
    try:
        return options.command(options)
    except VeilframeError as error:
        print(error, file=sys.stderr)
        return EXIT_FAILURE


def _run_check(options: argparse.Namespace) -> int:
    jobs, _ = check_release(
        build_session(), options.settings, options.input, _load_keys(options)
    )
    print(f"{len(jobs)} jobs are ready to run")
    return 0


def _run_release(options: argparse.Namespace) -> int:
    spark, keys = build_session(), _load_keys(options)
    manifest_df = run_release(
        spark, options.settings, options.input, options.output, keys
    )
    for row in manifest_df.collect():
        print(json.dumps(row.asDict()))
    return 0


def _run_compare(options: argparse.Namespace) -> int:
    left_df, right_df = map(build_session().read.parquet, [options.left, options.right])
    if options.differences:
        only_left, only_right = write_diff(
            left_df, right_df, options.differences
        ).unmatched.values()
    else:
        only_left, only_right, _ = compare_tables(left_df, right_df).first()
    print(json.dumps({"only_left": only_left, "only_right": only_right}))
    return EXIT_TABLES_DIFFER if only_left or only_right else 0


def _list_jobs(options: argparse.Namespace) -> int:
    jobs = discover_jobs().items()
    print("\n".join(f"{name}: {job.__doc__.splitlines()[0]}" for name, job in jobs))
    return 0


def _run_job(options: argparse.Namespace) -> int:
    job = discover_jobs().get(options.name)
    if job is None:
        raise SettingsError(
            f"job '{options.name}'", ["'jobs' lists the names that exist"]
        )
    spark = build_session()
    path_settings = {KEYS_SETTING: options.keys, OUTPUT_SETTING: options.output}
    job_conf = {name: path for name, path in path_settings.items() if path}
    with unless_set(spark, job_conf), intermediates(spark):
        if not options.output:
            job(spark, options.input).show()
        elif not _claim_output(spark, options):
            write_table(job(spark, options.input), f"{options.output}/{RESULT_NAME}")
    return 0


def _claim_output(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Reserve the output directory for this job, input and key set. Return whether it has finished."""
    fs = FileSystem(spark, options.output)
    marker_path = f"{options.output}/_job.json"
    key_check_values = {name: key.check_value for name, key in job_keys(spark).items()}
    job_metadata = {
        "job": options.name,
        "input": options.input,
        "keys": key_check_values,
    }
    if not fs.names(options.output):
        fs.write_text(marker_path, json.dumps(job_metadata))
    elif (
        not fs.exists(marker_path)
        or json.loads(fs.read_text(marker_path)) != job_metadata
    ):
        raise StorageError(
            f"another job, input or key made the folder '{options.output}'"
        )
    return fs.exists(f"{options.output}/{RESULT_NAME}")


def _load_keys(options: argparse.Namespace) -> Keyring:
    return read_keyring(options.keys) if options.keys else NO_KEYS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="veilframe", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument("settings", help="JSON file with templates and jobs")
    inputs.add_argument(
        "--input", required=True, help="folder that holds the jobs' sources"
    )
    inputs.add_argument("--keys", help="local folder with one file per key")

    check = commands.add_parser(
        "check", parents=[inputs], help="report every problem of a file"
    )
    check.set_defaults(command=_run_check)

    release = commands.add_parser(
        "release", parents=[inputs], help="write tables and a manifest"
    )
    release.add_argument(
        "--output", required=True, help="folder to write to, or to resume in"
    )
    release.set_defaults(command=_run_release)

    compare = commands.add_parser(
        "compare", help="count the rows that only one table has"
    )
    compare.add_argument("left", help="Parquet table")
    compare.add_argument("right", help="Parquet table")
    compare.add_argument("--differences", help="new folder for the unmatched rows")
    compare.set_defaults(command=_run_compare)

    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    job = commands.add_parser("job", help="run a ready-made job")
    job.add_argument("name")
    job.add_argument(
        "--input", required=True, help="folder that holds the membership tables"
    )
    job.add_argument(
        "--output", help="folder to write to or resume in; default: show some rows"
    )
    key_group = job.add_mutually_exclusive_group(required=True)
    key_group.add_argument("--keys", help="local folder with one file per key")
    key_group.add_argument(
        "--sample-keys", action="store_true", help="use keys that protect nothing"
    )
    job.set_defaults(command=_run_job)
    return parser
