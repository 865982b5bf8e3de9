from collections.abc import Iterator

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from tests.odd_tables import write_edge_case_tables
from tests.support import get_data_dir, settings
from veilframe import build_session
from veilframe.operators.skew import ROWS_PER_TASK_SETTING

cloudpickle.register_pickle_by_value(tests)

# Exercise the large-table code paths on small inputs: disable automatic broadcast joins and lower
# the hot-key threshold to a few dozen rows.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK_SETTING: "40",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "veilframe-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            # Tests run thousands of tiny jobs, all too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_dir, like=get_data_dir("sf0.001"))
    return data_dir


@pytest.fixture(params=["typical", "odd"])
def folder(request, spark, odd_folder) -> Iterator[str]:
    """Yield a data directory: typical tables, or skewed edge cases with non-default Spark config."""
    if request.param == "typical":
        yield get_data_dir("sf0.001")
        return
    with settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.session.timeZone": "Australia/Lord_Howe"}
    ):
        yield odd_folder
