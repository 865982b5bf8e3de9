"""Near-duplicate detection using a Chosen Path similarity join over MinHash sketches.

Documents with identical shingle sets are first deduplicated by a 64-bit hash of the set.
`chosen_path` generates candidates, and every edge is then verified on the full sets. Pairs are
never materialized as rows: candidates are compared in bounded-size tiles, each of which emits only
a star graph per component. A dense cluster of duplicates takes one pass, because its centre is
replicated to every tile and only sets not connected to the centre are compared with all the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from veilframe.errors import raise_if_invalid
from veilframe.llm.chosen_path import ChosenPathForest
from veilframe.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    map_groups,
    map_slices,
    steps,
    exclude_documents,
)
from veilframe.llm.shingles import (
    find_component_roots,
    compute_minhash_sketch,
    generate_hash_multipliers,
    iter_shingle_sets,
    similar,
)
from veilframe.llm.sparse_join import bloom_prefilter
from veilframe.llm.texts import Texts, group_bounds
from veilframe.operators.components import connected_components
from veilframe.operators.skew import lookup_join
from veilframe.plans.settings import min_value_errors
from veilframe.session import unless_set
from veilframe.sources.scratch import materialize

# A set takes one block slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 2048

# The Parquet reader defaults to 4,096 rows per batch regardless of size; these rows are documents.
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "256"}


@dataclass(frozen=True)
class SimilarityParams:
    """Settings for near-duplicate detection.

    Documents match when their sets of `shingle_words`-word shingles reach the Jaccard `threshold`.
    `recall` and `leaf_size` configure the trees. A tile compares two blocks of `block_size` sets.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 128
    block_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        raise_if_invalid("similarity", self._problems())

    def _problems(self) -> Iterator[str]:
        yield from min_value_errors(
            1, shingle_words=self.shingle_words, block_size=self.block_size
        )
        if not 0.5 <= self.threshold <= 1:
            yield "'threshold' must be from 0.5 to 1"
        if not 0 < self.recall < 1:
            yield "'recall' must lie between 0 and 1"


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (minimum connected id) and `kept`.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle forms one
    shingle. Text that is null or has no words never matches. `kept` is true when `doc_id` equals
    `component_id`, so a row with a null id is kept only if all ids in its component are null.
    Different texts with the same id are separate documents.
    """
    component_id = col("first.doc_id")
    return _find_components(docs, similarity).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Keep exactly one unchanged row per component, the first in `DOC_KEY` order."""
    is_first = (col("first.doc") == col("doc")) & (
        col("first.version") == col("version")
    )
    with steps(docs.sparkSession):
        counts = (
            _find_components(docs, similarity)
            .groupBy(*DOC_KEY, is_first.alias("is_first"))
            .count()
        )
        duplicates = materialize(
            counts.where("NOT is_first OR count > 1"), "surplus", keep=True
        )
    if (repeated := duplicates.where("is_first")).isEmpty():
        return exclude_documents(docs, duplicates)
    canonical_row = min_by("row", to_json("row")).alias("row")
    deduped = (
        with_doc_key(docs)
        .join(repeated, DOC_KEY, "semi")
        .groupBy(*DOC_KEY)
        .agg(canonical_row)
    )
    return exclude_documents(docs, duplicates).union(deduped.select("row.*"))


def _find_components(docs: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Return each row's `doc_id`, `DOC_KEY`, `n_shingles` and its component's `first` document."""
    doc_ref = struct(*DOC_KEY, "doc_id")
    with steps(docs.sparkSession), unless_set(docs.sparkSession, _SMALL_BATCH_CONF):
        texts = with_doc_key(docs).select("doc_id", *DOC_KEY, "text")
        sketch_fn = partial(
            _compute_sketches,
            similarity.shingle_words,
            generate_hash_multipliers(similarity.seed),
        )
        schema = "doc_id long, doc long, version int, n_shingles long, set_id long, sketch binary"
        sketches = materialize(map_slices(texts, sketch_fn, schema), "sketches")
        sets = sketches.where("n_shingles > 0").groupBy("set_id")
        set_aggs = (first(name).alias(name) for name in ("n_shingles", "sketch"))
        sets = materialize(sets.agg(F.min(doc_ref).alias("first"), *set_aggs), "sets")

        forest = ChosenPathForest(
            similarity.threshold, similarity.recall, similarity.leaf_size
        )
        groups = _merge_overlapping(forest.candidates(sets), similarity.block_size)
        edges = _find_verified_edges(
            groups,
            _load_candidate_shingles(groups, sets, texts, similarity),
            similarity,
        )

        components = connected_components(edges).withColumnRenamed("node", "set_id")
        first_docs = (
            components.join(sets, "set_id")
            .groupBy("component")
            .agg(F.min("first").alias("lead"))
        )
        labelled = lookup_join(
            components, materialize(first_docs, "firsts"), ["component"]
        )
        first_doc = coalesce("lead", "first").alias("first")
        first_docs = materialize(
            sets.join(labelled, "set_id", "left").select("set_id", first_doc), "firsts"
        )
        rows = lookup_join(sketches.drop("sketch"), first_docs, ["set_id"], "left")
        return materialize(
            rows.withColumn("first", coalesce("first", doc_ref)), "classes", keep=True
        )


def _merge_overlapping(candidates: DataFrame, block_size: int) -> DataFrame:
    """Merge overlapping candidate groups and return `group`, `set_id` and `support`.

    `support` is the total size of the candidate groups containing the set. Different trees produce
    largely the same groups, so overlapping groups are merged when that shuffles fewer sets to
    tiles. This holds for dense clusters of duplicates but not for long chains.
    """
    clusters = connected_components(
        candidates.selectExpr("`group` AS a", "set_id AS b")
    )
    size = col("size")
    per_set = candidates.groupBy("set_id").agg(
        collect_list("group").alias("groups"),
        F.sum(size).alias("support"),
        F.sum(ceil(size / block_size)).alias("sent"),
    )
    per_set = materialize(
        per_set.join(clusters.withColumnRenamed("node", "set_id"), "set_id")
    )
    should_merge = (count("*") * ceil(count("*") / block_size) <= F.sum("sent")).alias(
        "merge"
    )
    flagged = _with_totals(per_set, "component", should_merge)
    groups = when(col("merge"), array("component")).otherwise(col("groups"))
    return materialize(
        flagged.select(explode(groups).alias("group"), "set_id", "support")
    )


def _load_candidate_shingles(
    groups: DataFrame, sets: DataFrame, texts: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Recompute each candidate's shingles from its text and add its block slot count (`places`)."""

    def pack_shingles(rows: pa.RecordBatch) -> dict:
        packed = [
            shingles.tobytes() for shingles in iter_shingle_sets(rows["text"], width)
        ]
        return {"set_id": rows["set_id"], "text": pa.array(packed, pa.binary())}

    width = similarity.shingle_words
    keys = materialize(
        sets.join(groups, "set_id", "semi").select("set_id", "first.*"), "wanted"
    )
    docs = (
        bloom_prefilter(texts, keys, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .join(keys, DOC_KEY)
    )
    shingle_sets = map_slices(
        docs.select("set_id", "text"), pack_shingles, "set_id long, text binary"
    )
    n_slots = ceil(length("text") / (8 * _SHINGLES_PER_SLOT))
    return materialize(shingle_sets.withColumn("places", n_slots), "shingles")


def _find_verified_edges(
    groups: DataFrame, shingle_sets: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the connected components of each group's similar pairs."""
    link_fn = partial(
        _link_tiles, Fraction(similarity.threshold).limit_denominator(10_000)
    )
    n_blocks = ceil(F.sum("places") / similarity.block_size)

    def compare_tiles(tiled: DataFrame, shingles: DataFrame) -> DataFrame:
        rows = tiled.join(shingles.drop("places"), "set_id")
        return materialize(
            map_groups(rows, "tile", link_fn, "group long, set_id long, root long")
        )

    members = groups.join(shingle_sets.select("set_id", "places"), "set_id")
    centre = max_by("set_id", struct("support", "set_id")).alias("centre")
    members = materialize(
        _with_totals(members, "group", n_blocks.alias("blocks"), centre), "members"
    )

    is_centre = col("set_id") == col("centre")
    block_ids = when(is_centre, _block_indices("blocks")).otherwise(_own("blocks"))
    edges = compare_tiles(
        _assign_to_tiles(members, block_ids, array(lit(0)), asks=True), shingle_sets
    )

    unmatched = edges.join(members.where("blocks > 1"), ["group", "set_id"]).where(
        "root != centre"
    )
    if not (unmatched := materialize(unmatched, "apart")).isEmpty():
        probe_blocks = materialize(
            unmatched.groupBy("group").agg(n_blocks.alias("askers")), "askers"
        )
        targets = materialize(members.join(probe_blocks, "group"), "asked")
        tiled = _assign_to_tiles(
            unmatched.join(probe_blocks, "group"),
            _block_indices("blocks"),
            _own("askers"),
            asks=True,
        )
        tiled = tiled.union(
            _assign_to_tiles(
                targets, _own("blocks"), _block_indices("askers"), asks=False
            )
        )
        edges = edges.union(
            compare_tiles(tiled, bloom_prefilter(shingle_sets, targets, ["set_id"]))
        )
    return edges.where("set_id != root").selectExpr("set_id AS a", "root AS b")


def _with_totals(rows: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Join per-key aggregates back onto `rows`.

    Unlike a window, this allows map-side aggregation of a hot key, and the join can split its rows.
    """
    return rows.join(materialize(rows.groupBy(key).agg(*aggs), "totals"), key)


def _own(n_blocks_col: str) -> Column:
    return array(pmod(xxhash64("set_id", lit(n_blocks_col)), n_blocks_col))


def _block_indices(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _assign_to_tiles(
    members: DataFrame, columns: Column, rows: Column, asks: bool
) -> DataFrame:
    """Replicate each member to its group's tiles at the given column and row indices."""
    exploded = members.withColumn("column", explode(columns)).withColumn(
        "row", explode(rows)
    )
    tile = xxhash64("group", "column", "row").alias("tile")
    return exploded.select(tile, "group", "set_id", "centre", lit(asks).alias("asks"))


def _compute_sketches(
    width: int, multipliers: np.ndarray, rows: pa.RecordBatch
) -> dict:
    sets = list(iter_shingle_sets(rows["text"], width))
    sketches = [
        compute_minhash_sketch(shingles, multipliers) if len(shingles) else None
        for shingles in sets
    ]
    return {name: rows[name] for name in ("doc_id", *DOC_KEY)} | {
        "n_shingles": np.fromiter(map(len, sets), np.int64),
        "set_id": np.array([shingles.sum() for shingles in sets]).view(np.int64),
        "sketch": pa.array(sketches, pa.binary()),
    }


def _link_tiles(threshold: Fraction, rows: pa.RecordBatch) -> dict:
    """Label each set with its component's `root` in the tile, preferring the group's centre."""
    packed = Texts.of(rows["text"])
    ids = rows["set_id"].to_numpy()
    shingles = packed.data.view(np.uint64)
    bounds = packed.bounds // 8
    is_probe = rows["asks"].to_numpy(zero_copy_only=False)
    root_idx = np.zeros(len(rows), np.int64)
    for start, end in group_bounds(rows["tile"].to_numpy()):
        tile_shingles = shingles[bounds[start] : bounds[end]]
        sizes = np.diff(bounds[start : end + 1])
        adjacency = similar(
            tile_shingles, sizes, np.flatnonzero(is_probe[start:end]), threshold
        )
        root_idx[start:end] = start + find_component_roots(adjacency)
    root_ids = ids.copy()
    is_centre = ids == rows["centre"].to_numpy()
    root_ids[root_idx[is_centre]] = ids[is_centre]
    return {"group": rows["group"], "set_id": ids, "root": root_ids[root_idx]}
