"""Tests that skew-aware operators match standard joins, window functions and graph traversal."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, lead, spark_partition_id

from tests.brute_force import components
from tests.support import assert_same_rows, get_query_plan, collect_rows, settings
from veilframe.operators.components import connected_components
from veilframe.operators.ordered import OrderedGroups
from veilframe.operators.skew import (
    SPLITS_COL,
    find_hot_keys,
    get_latest_records,
    lookup_join,
    repeat_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: 1/3 of rows are duplicates with key 7 and 1/6 have a null key."""
    return spark.range(1800, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 500 END AS key",
        "if(id % 3 = 0, 0, id) AS value",
    )


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_find_hot_keys_detects_only_skewed_keys(spark, skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert dict(
        hot_keys.mark(skewed).dropna(subset=SPLITS_COL).drop("value").collect()
    ) == {7: 16, None: 8}
    assert not find_hot_keys(spark.range(1000), ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(600).selectExpr(
        "int(nullif(id % 300, 0)) AS key", "id AS found"
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_query_plan(salted_df)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


def test_salting_distributes_duplicate_rows_across_partitions(spark, skewed):
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS found")
    with settings(spark, FIXED_PARTITIONS_CONF):
        assert get_max_partition_size(skewed.join(lookup_df, "key", "left")) >= 600
        assert (
            get_max_partition_size(lookup_join(skewed, lookup_df, ["key"], "left"))
            < 250
        )


def test_salting_distributes_hot_key_from_single_input_partition(spark):
    df = spark.range(2000, numPartitions=1).selectExpr("7L AS key", "id")
    with settings(spark, FIXED_PARTITIONS_CONF):
        assert (
            get_max_partition_size(
                lookup_join(df, spark.range(500).toDF("key"), ["key"])
            )
            < 400
        )


@pytest.mark.parametrize("broadcast_rows", [10_000, 10])
def test_splits_all_hot_keys_regardless_of_broadcast_threshold(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("veilframe.operators.skew._BROADCAST_ROWS", broadcast_rows)
    df = spark.range(2500 * 50).selectExpr("id % 2500 AS key")
    marked_df = find_hot_keys(df, ["key"]).mark(df)
    assert marked_df.select(SPLITS_COL).distinct().collect() == [(2,)]
    assert ("Broadcast" in get_query_plan(marked_df)) == (broadcast_rows > 2500)


def test_small_lookup_is_broadcast_without_sampling(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_query_plan(
            lookup_join(skewed, spark.range(5).toDF("key"), ["key"], "left")
        )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_get_latest_records_returns_whole_rows_and_sorts_nulls_first(spark):
    rows = [
        ("a", None, 9, "first"),
        ("a", 1, 1, "second"),
        ("a", 1, 2, None),
        ("b", None, 0, "x"),
    ]
    df = spark.createDataFrame(rows, "key string, at int, sequence int, `a.b` string")
    assert (
        sorted(get_latest_records(df, ["key"], ["at", "sequence"]).collect())
        == rows[2:]
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = [("a", 1), ("b", 40), ("c", 41), ("d", 4000)]
    repeated_df = repeat_rows(
        spark.createDataFrame(counts, "name string, times long"), "times"
    )
    assert sorted(repeated_df.groupBy("name").count().collect()) == counts
    assert get_max_partition_size(repeated_df) < 1000


def test_ordered_groups_match_standard_window_functions_on_hot_keys(spark):
    df = spark.range(900).selectExpr(
        "if(id % 3 < 2, id % 3, id % 50) AS key",
        "id * 37 % 5 AS at",
        "id AS tie",
        "nullif(id * id % 7, 2) AS value",
    )
    groups = OrderedGroups.of(df, ["key"], ["at", "tie"])
    assert groups.hot.select("_range").distinct().count() >= 8
    predicate = col("at") != 2
    actual_groups = (
        groups.with_previous("before", col("value"))
        .where(predicate)
        .with_next("after", col("value"))
        .with_running_sum("total", col("tie"))
    )

    window = Window.partitionBy("key").orderBy("at", "tie")
    expected_df = (
        df.withColumn("before", lag("value").over(window))
        .where(predicate)
        .withColumn("after", lead("value").over(window))
        .withColumn("total", F.sum("tie").over(window))
    )
    assert_same_rows(collect_rows(actual_groups.rows()), collect_rows(expected_df))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    node_ids = rng.sample(range(-(10**18), 10**18), 900)
    edges = [
        *zip(node_ids[:399], node_ids[1:400]),
        *((node_ids[400], leaf) for leaf in node_ids[401:700]),
        *((rng.choice(node_ids[700:]), rng.choice(node_ids[700:])) for _ in range(150)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    groups = (
        components_df.groupBy("component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    )
    assert {frozenset(group.nodes) for group in groups} == components(edges)
    assert components_df.count() == len({node for edge in edges for node in edge})
