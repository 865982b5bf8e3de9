"""Connected components by iterative graph contraction.

Each iteration ranks the nodes randomly. Tasks first merge nodes connected within their own edge
partition, then every node joins its lowest-ranked neighbour (Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions", 2018). The graph shrinks by a constant
factor per iteration, so the iteration count is logarithmic in the length of the longest path.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from veilframe.operators.skew import lookup_join, rows_per_task
from veilframe.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` in the BIGINT edge list (`a`, `b`)."""
    leader_mappings = []
    for seed in count():
        edges = materialize(edges.distinct(), "edges")
        num_partitions = math.ceil(edges.count() / rows_per_task(edges.sparkSession))
        stars = materialize(_local_stars(edges, max(num_partitions, 1), seed), "stars")
        if num_partitions <= 1:
            break
        leader = min_by("component", xxhash64("component", lit(seed)))
        leader_mappings.append(
            materialize(stars.groupBy("node").agg(leader.alias("leader")), "leaders")
        )
        edges = _contract_edges(stars, leader_mappings[-1])

    components = stars
    for leaders in reversed(leader_mappings):
        leader_components = components.withColumnRenamed("node", "leader")
        joined_df = lookup_join(leaders, leader_components, ["leader"], "left")
        component = coalesce("component", "leader").alias("component")
        components = materialize(joined_df.select("node", component), "components")
    return components


def _contract_edges(stars: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders and drop self-loops."""
    source_mapped_df = stars.join(leaders, "node").select(
        col("leader").alias("other"), col("component").alias("node")
    )
    mapped_df = lookup_join(
        materialize(source_mapped_df.distinct(), "edges"), leaders, ["node"]
    )
    return mapped_df.where("other != leader").select(
        least("other", "leader").alias("a"), greatest("other", "leader").alias("b")
    )


def _local_stars(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Reduce each partition's connected components to star graphs.

    Range partitioning the distinct edges avoids skew, even if most of them share one node.
    """
    ranks = [
        xxhash64(endpoint, lit(seed)).alias(f"rank_{endpoint}") for endpoint in "ab"
    ]
    partitioned_df = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    return partitioned_df.select("a", "b", *ranks).mapInArrow(
        _partition_stars, "node long, component long"
    )


def _partition_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node to the lowest-ranked node reachable within this partition."""
    if not (batches := list(batches)):
        return
    a, b, rank_a, rank_b = (
        values.to_numpy() for values in pa.Table.from_batches(batches).columns
    )
    nodes, first_idx, endpoints = np.unique(
        np.append(a, b), return_index=True, return_inverse=True
    )
    by_rank = np.argsort(np.append(rank_a, rank_b)[first_idx])
    nodes, (src, dst) = nodes[by_rank], np.argsort(by_rank)[endpoints].reshape(2, -1)

    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
