"""Chosen Path trees for similarity join candidate generation (Christiani, Pagh, Sivertsen, 2018).

Each tree node picks one MinHash position and partitions its sets by their value at that position.
Two sets land in the same child with probability equal to their Jaccard similarity. A small node
becomes a leaf, and its sketches are compared pairwise. A larger node forks into enough independent
subtrees that a pair at the threshold is expected to survive in one of them. A node that does not
shrink when split is a dense cluster of similar sets, and is emitted as a single candidate group.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from veilframe.llm.corpus import map_groups
from veilframe.llm.shingles import SKETCH_SIZE, find_component_roots
from veilframe.llm.sparse_join import sparse_join, bloom_prefilter
from veilframe.llm.texts import Texts, group_bounds, mix
from veilframe.sources.scratch import materialize

# Counting node sizes requires a shuffle, so it is only done every few levels.
_LEVELS_PER_PASS = 4
_PASSES = 4


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to find a pair at the similarity threshold with probability `recall`.

    This bound applies to pairs that must reach the deepest level. Most pairs stop after one pass
    and have a much lower false negative rate.
    """

    threshold: float
    recall: float
    leaf_size: int

    @property
    def forks(self) -> int:
        return math.ceil(self.threshold**-_LEVELS_PER_PASS)

    @property
    def min_agreement(self) -> int:
        """Minimum matching positions between two sketches, chosen for negligible recall loss."""
        return int(
            np.searchsorted(np.cumsum(self._agreements()), 1e-4 * (1 - self.recall))
        )

    @property
    def trees(self) -> int:
        pass_probs = np.linspace(0, 1, SKETCH_SIZE + 1) ** _LEVELS_PER_PASS
        survival_probs = pass_probs
        for _ in range(_PASSES - 1):
            survival_probs = pass_probs * (1 - (1 - survival_probs) ** self.forks)
        survival_probs[: self.min_agreement] = 0
        pmf = self._agreements()
        return next(
            n for n in count(1) if pmf @ (1 - survival_probs) ** n <= 1 - self.recall
        )

    def candidates(self, sets: DataFrame) -> DataFrame:
        """Return candidate groups (`group`, `set_id`, `size`) from (`set_id`, `sketch`) rows."""
        roots = explode(sequence(lit(1), lit(self.trees))).alias("node")
        sets = sets.select("set_id", "sketch")
        size = col("size")
        nodes = _expand_paths(
            sets.select("*", roots, lit(math.inf).alias("size_before"))
        )
        # Most sets are now singletons in every tree; prefilter to avoid shuffling their sketches.
        sets = materialize(bloom_prefilter(sets, nodes, ["set_id"]), "sketches")

        should_split = (size > self.leaf_size) & (
            size * self.forks < col("size_before")
        )
        forks = explode(array(*(xxhash64("node", lit(n)) for n in range(self.forks))))
        leaf_dfs = []
        while len(leaf_dfs) < _PASSES - 1 and not nodes.where(should_split).isEmpty():
            leaf_dfs.append(nodes.where(~should_split))
            paths = (
                nodes.where(should_split)
                .join(sets, "set_id")
                .withColumn("size_before", size)
            )
            nodes = _expand_paths(paths.withColumn("node", forks))

        leaves = reduce(DataFrame.union, leaf_dfs, nodes)
        small_leaves = leaves.where(size <= self.leaf_size).join(sets, "set_id")
        sketches = small_leaves.selectExpr("node", "set_id", "sketch AS text")
        cluster_fn = partial(_cluster_by_sketch, self.min_agreement)
        clusters = map_groups(
            sketches, "node", cluster_fn, "group long, set_id long, size long"
        )
        large_leaves = leaves.where(size > self.leaf_size).select(
            "node", "set_id", "size"
        )
        return materialize(clusters.distinct().union(large_leaves), "candidates")

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the matching position count for a pair at the threshold."""
        matches = np.arange(SKETCH_SIZE + 1)
        coeffs = np.array([float(math.comb(SKETCH_SIZE, n)) for n in matches])
        return (
            coeffs
            * self.threshold**matches
            * (1 - self.threshold) ** (SKETCH_SIZE - matches)
        )


def _expand_paths(paths: DataFrame) -> DataFrame:
    """Descend `_LEVELS_PER_PASS` levels and keep the nodes that contain more than one set."""

    def child_node(node: Column, _: Column) -> Column:
        position = pmod(node, lit(SKETCH_SIZE)).cast("int")
        return xxhash64(node, substring("sketch", 2 * position + 1, 2))

    descendant = aggregate(
        lit([*range(_LEVELS_PER_PASS)]), xxhash64("node"), child_node
    )
    # The explode blocks predicate pushdown, which would evaluate the path a second time.
    paths = paths.withColumn("node", explode(array(descendant)))
    sizes = paths.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    members = paths.select("node", "set_id", "size_before")
    return materialize(sparse_join(members, sizes, ["node"]), "nodes")


def _cluster_by_sketch(min_agreement: int, rows: pa.RecordBatch) -> dict:
    """Split each node into components of similar sketches, keyed by a hash of their member ids."""
    sketches = Texts.of(rows["text"]).data.view(np.uint16).reshape(-1, SKETCH_SIZE)
    ids = rows["set_id"].to_numpy()
    roots = np.zeros(len(rows), np.int64)
    for start, end in group_bounds(rows["node"].to_numpy()):
        agreement = (sketches[start:end, None] == sketches[start:end]).sum(
            axis=2, dtype=np.uint8
        )
        roots[start:end] = start + find_component_roots(agreement >= min_agreement)
    group_ids = np.zeros(len(rows), np.uint64)
    np.add.at(group_ids, roots, mix(ids))
    sizes = np.bincount(roots)[roots]
    columns = {"group": group_ids[roots].view(np.int64), "set_id": ids, "size": sizes}
    return {name: values[sizes > 1] for name, values in columns.items()}
