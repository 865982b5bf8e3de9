"""Test that output stays complete after task retries, on workers without this package installed."""

import subprocess
import sys
from pathlib import Path

# Task retries require a separate Spark session. The script runs from another directory, so only
# the driver process can import the package.
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from contextlib import contextmanager

from pyspark import TaskContext
from veilframe import Template, build_session, keyring, rules, table_diff, transform_batches
from veilframe.lifecycle.release import Release
from veilframe.operators.skew import lookup_join
from veilframe.sources.store import Layout

spark = build_session(settings={
    "spark.master": "local[4,2]",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    "spark.veilframe.rowsPerTask": "100",
    "spark.log.level": "OFF",
})
retried_calls = spark.sparkContext.accumulator(0)

@contextmanager
def dies_halfway_on_its_first_try():
    def call(request):
        if TaskContext.get().attemptNumber() > 0:
            retried_calls.add(1)
        elif request["id"][0].as_py() % 500 >= 250:
            raise ConnectionError
        return request
    yield call

raw = spark.range(2000, numPartitions=4).selectExpr("id", "string(10 + id % 3 * id) AS person")
scores = raw.selectExpr("person", "length(person) AS score").distinct()
template = Template("people", {"person": rules.TokenizeDigits("key")})
release = Release(spark, "release", template, keyring(key="made up for the test"))

flaky = transform_batches(raw, dies_halfway_on_its_first_try, batch_size=50)
release.create(lookup_join(flaky, scores, ["person"]), Layout("person"))
assert retried_calls.value > 0
assert release.read().count() == 2000
assert table_diff(release.read(), release.deidentify(raw.join(scores, "person"))).isEmpty()
"""


def test_release_is_complete_after_task_retries(tmp_path):
    command = [sys.executable, "-c", SCRIPT, str(Path(__file__).parents[1])]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr
