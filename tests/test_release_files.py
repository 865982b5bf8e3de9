"""CLI tests for releases configured by a settings file. All keys and personal data are synthetic."""

import json
import re
from contextlib import contextmanager

import pyarrow as pa
import pytest

from tests.support import (
    get_data_dir,
    hashed,
    settings,
    read_source_rows,
    collect_column,
)
from veilframe import JobError, SettingsError, run_release
from veilframe.cli import EXIT_FAILURE, EXIT_TABLES_DIFFER, main
from veilframe.lifecycle.upsert import UpsertTable
from veilframe.queries.membership import SAMPLE_KEYS

ALLOW_CORE_OVERRIDES_CONF = {
    "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"
}
RAW_VIEW_PATTERN = re.compile("raw_[0-9a-f]{12}")

HASH = {"rule": "hash", "key": "people"}
VISITS_SOURCE = {
    "source": "visits.csv",
    "format": "csv",
    "schema": "id string, minutes int",
}
SETTINGS = {
    "templates": {"ids": {"columns": {"id": HASH}}},
    "jobs": [
        {"name": "members", "source": "members", "template": "ids"},
        {"name": "visits", "template": "ids", "num_partitions": 2, **VISITS_SOURCE},
    ],
    "link": {"column": "id", "table": "members"},
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    spark.sql("SELECT * FROM VALUES 'a', 'b' AS members(id)").write.parquet(
        f"{tmp_path}/members"
    )
    (tmp_path / "visits.csv").write_text("a,1\na,2\nc,3\n,4\n")
    (tmp_path / "keys").mkdir()
    (tmp_path / "keys" / "people").write_text("test-hash-key")

    def run_command(command, config):
        path = tmp_path / "settings.json"
        path.write_text(config if isinstance(config, str) else json.dumps(config))
        input_args = ["--input", str(tmp_path), "--keys", f"{tmp_path}/keys"]
        output_args = ["--output", f"{tmp_path}/out"] if command == "release" else []
        return (
            main([command, str(path), *input_args, *output_args]),
            capsys.readouterr(),
        )

    return run_command


def test_failed_release_resumes_and_writes_manifest_last(spark, run, tmp_path):
    valid_csv = (tmp_path / "visits.csv").read_text()
    (tmp_path / "visits.csv").write_text("a,Ann Lee\n")
    exit_code, captured = run("release", SETTINGS)
    assert (
        exit_code == EXIT_FAILURE
        and "job 'visits'" in captured.err
        and "Ann Lee" not in captured.err
    )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["members"]
    first_run_files = set((tmp_path / "out" / "members").iterdir())

    (tmp_path / "visits.csv").write_text(valid_csv)
    for _ in range(2):
        exit_code, captured = run("release", SETTINGS)
        assert exit_code == 0
        assert [
            list(json.loads(line).values()) for line in captured.out.splitlines()
        ] == [
            ["members", 1, 2, 2, min(map(hashed, "ab")), 2],
            ["visits", 2, 4, 2, min(map(hashed, "ac")), 2],
        ]
    assert set((tmp_path / "out" / "members").iterdir()) == first_run_files
    visits_df = spark.read.parquet(f"{tmp_path}/out/visits").orderBy("minutes")
    assert collect_column(visits_df, "id") == list(map(hashed, ["a", "a", "c", None]))

    (tmp_path / "keys" / "people").write_text("another-key")
    exit_code, captured = run("release", SETTINGS)
    assert (
        exit_code == EXIT_FAILURE and "other settings or keys made it" in captured.err
    )


def test_reports_all_validation_errors_by_job_before_writing(run, tmp_path):
    invalid_config = {
        "templates": {
            **SETTINGS["templates"],
            "odd": {"columns": {"id": {"rule": "hash"}}},
        },
        "jobs": [
            {"name": "members", "source": "members", "template": "ids"},
            {
                "name": "visits",
                "template": "odd",
                "partition_by": ["day"],
                **VISITS_SOURCE,
            },
            {"name": "../up", "source": "nowhere", "template": "none", "speed": 11},
            {"source": "visits.csv", "format": "csv", "template": "ids"},
        ],
        "link": SETTINGS["link"],
    }
    exit_code, captured = run("release", invalid_config)
    assert exit_code == EXIT_FAILURE and not (tmp_path / "out").exists()
    assert captured.err.strip().split("\n  - ")[1:] == [
        "template 'odd': column 'id': 'key' is missing",
        "job 2 'visits': there is no column 'day' to partition by",
        "job 3 '../up': 'speed' is not a known setting",
        "job 3 '../up': there is no template 'none'",
        "job 3 '../up': source 'nowhere' cannot be read (PATH_NOT_FOUND)",
        "job 3 '../up': the name must be a plain folder name other than 'manifest'",
        "job 4 'unnamed': 'name' is missing",
        "job 4 'unnamed': format 'csv' needs a 'schema'",
        "link: tables 'visits' and 'members' treat 'id' differently",
    ]


def test_check_command_only_validates_settings(run):
    assert run("check", SETTINGS)[0] == 0
    exit_code, captured = run("check", '{\n"jobs": }')
    assert exit_code == EXIT_FAILURE and "line 2" in captured.err


def test_link_setting_is_optional(run):
    exit_code, captured = run("release", SETTINGS | {"link": None})
    assert exit_code == 0
    assert [json.loads(line)["records"] for line in captured.out.splitlines()] == [2, 4]


def test_lists_and_runs_builtin_jobs(spark, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "erase_on_request: Store hashed activity" in capsys.readouterr().out
    args = ["--input", get_data_dir("sf0.001"), "--output", f"{tmp_path}/bands"]
    with pytest.raises(SystemExit):
        main(["job", "bucket_float", *args])
    args.append("--sample-keys")
    assert main(["job", "bucket_float", *args]) == 0
    assert spark.read.parquet(f"{tmp_path}/bands/result").columns == [
        "row_id",
        "height",
    ]
    assert main(["job", "no_such_job", *args]) == EXIT_FAILURE


def test_builtin_jobs_accept_complete_set_of_custom_keys(spark, tmp_path, capsys):
    data_dir = get_data_dir("sf0.001")
    keys_dir = tmp_path / "keys"
    command = ["job", "view_scan", "--input", data_dir, "--output", f"{tmp_path}/out"]
    keys_dir.mkdir()
    assert main([*command, "--keys", str(keys_dir)]) == EXIT_FAILURE
    assert "there is no key 'hash'" in capsys.readouterr().err

    for name in SAMPLE_KEYS:
        (keys_dir / name).write_text(f"own {name}")
    assert main([*command, "--keys", str(keys_dir)]) == 0
    requested_ids = {
        row["user_id"] for row in read_source_rows(data_dir, "privacy_requests")
    }
    released_ids = collect_column(
        spark.read.parquet(f"{tmp_path}/out/result"), "user_id"
    )
    assert set(released_ids) == {
        hashed(user_id, "own hash") for user_id in requested_ids
    }


def test_failed_job_resumes_in_output_dir_and_cleans_up_raw_data(spark, tmp_path):
    def raise_job_error(*_, **__):
        raise JobError("stopped")

    scratch_dir = f"{tmp_path}/scratch"
    args = [
        "--input",
        get_data_dir("sf0.001"),
        "--output",
        f"{tmp_path}/out",
        "--sample-keys",
    ]
    with settings(spark, ALLOW_CORE_OVERRIDES_CONF), settings(
        spark, {"spark.checkpoint.dir": scratch_dir}
    ):
        for method_name, exit_code in [("merge", EXIT_FAILURE), ("load", 0)]:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(UpsertTable, method_name, raise_job_error)
                assert main(["job", "deidentify_upsert", *args]) == exit_code
        assert {path.name for path in tmp_path.glob("out/[a-z]*")} == {
            "hashed_members",
            "result",
        }
        assert main(["job", "deidentify_text_files", *args]) == EXIT_FAILURE

        for job in ("deidentify_text_files", "deidentify_stage"):
            assert main(["job", job, *args, "--output", f"{tmp_path}/{job}"]) == 0
    assert list((tmp_path / "scratch").iterdir()) == []
    assert not [
        view
        for view in spark.sql("SHOW VIEWS").collect()
        if RAW_VIEW_PATTERN.match(view.viewName)
    ]


def test_release_jobs_call_external_service_and_log_metrics(spark, tmp_path, caplog):
    @contextmanager
    def fake_service(template):
        def transform_batch(request):
            assert template != "broken"
            responses = [f"{template} {len(request)}"] * len(request)
            return request.set_column(0, "id", pa.array(responses))

        yield transform_batch

    def run_with_template(template, service=fake_service, **overrides):
        job = {
            "name": "people",
            "source": "people",
            "template": template,
            "batch_size": 10,
        } | overrides
        path = tmp_path / f"{template}.json"
        path.write_text(json.dumps({"outside_templates": [template], "jobs": [job]}))
        run_release(spark, str(path), str(tmp_path), f"{tmp_path}/out", {}, service)

    spark.range(25, numPartitions=1).selectExpr("string(id)").write.parquet(
        f"{tmp_path}/people"
    )
    with pytest.raises(
        SettingsError, match="(?s)a service.*job 1 'people': 'batch_size'"
    ):
        run_with_template("remote", service=None, batch_size=0)
    with pytest.raises(JobError):
        run_with_template("broken")
    assert not list(tmp_path.glob("out/*"))

    with caplog.at_level("INFO", logger="veilframe"):
        run_with_template("remote", persist=True, num_partitions=2)
    released_ids = collect_column(spark.read.parquet(f"{tmp_path}/out/people"), "id")
    assert sorted(released_ids) == ["remote 10"] * 20 + ["remote 5"] * 5
    expected_metrics = {
        "batch_size": 10,
        "output_columns": 1,
        "num_partitions": 2,
        "records": 25,
    }
    assert all(
        f"'{name}': {value}" in caplog.text for name, value in expected_metrics.items()
    )


def test_compare_exit_code_indicates_whether_tables_differ(spark, tmp_path, capsys):
    for name, row_count in {"short": 3, "long": 5}.items():
        spark.range(row_count).write.parquet(f"{tmp_path}/{name}")
    assert main(["compare", f"{tmp_path}/short", f"{tmp_path}/short"]) == 0
    diff_args = ["--differences", f"{tmp_path}/diff"]
    assert (
        main(["compare", f"{tmp_path}/short", f"{tmp_path}/long", *diff_args])
        == EXIT_TABLES_DIFFER
    )
    assert (
        capsys.readouterr().out.splitlines()[-1] == '{"only_left": 0, "only_right": 2}'
    )
