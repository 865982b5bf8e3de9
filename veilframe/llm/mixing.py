"""Mix data sources to target weights using capped water-filling.

The budget is allocated to sources in proportion to their weights. A source that would exceed
`max_epochs` is capped, and its excess is redistributed until every allocation fits. Each document
is repeated once per full epoch, and those with the lowest seeded random draws get one extra copy.
The sampling cutoff is computed exactly, so the document text is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    inline,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from veilframe.errors import raise_if_invalid
from veilframe.llm.corpus import WORD_PATTERN, with_doc_key, steps
from veilframe.operators.ordered import OrderedGroups
from veilframe.operators.skew import lookup_join
from veilframe.plans.settings import min_value_errors
from veilframe.sources.scratch import materialize

# Draws have 63 bits. The top 12 bucket each source into 4,096 separately aggregated ranges.
_RANGE_SHIFT = 51


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan from `plan_mix` that sets copies per document. `quotas` has a row per source."""

    quotas: DataFrame
    seed: int

    def report(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `copies` for each row.

        `size`, `source_size`, `target` and `taken` are measured in words.
        """
        sampled_words = (col("size") * col("copies")).alias("taken")
        rows = self._with_copies(_assign_random_draws(docs, self.seed).drop("row"))
        return rows.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of `docs` repeated its planned number of times."""
        rows = self._with_copies(_assign_random_draws(docs, self.seed).drop("size"))
        return rows.select(inline(array_repeat("row", "copies")))

    def _with_copies(self, draws: DataFrame) -> DataFrame:
        copies = col("epochs") + (col("draw") <= col("last_draw")).cast("int")
        return lookup_join(draws, self.quotas, ["key"]).withColumn(
            "copies", copies.cast("int")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3,
    budget: float | None = None,
    seed: int = 0,
) -> MixPlan:
    """Allocate `budget` words (default: the corpus word count) across the sources in `docs`.

    `weights` needs `source` and `weight` columns. Each source is sampled to within half a document
    of its target. If the budget exceeds the combined caps, every weighted source gets its cap.

    Null is treated as a regular source. Sources with no positive weight or no words are excluded,
    and duplicate weight entries are summed. Null text has size 0. Duplicate rows each count toward
    the size and get the same number of copies, so they behave like one larger document.
    """
    raise_if_invalid("mix", min_value_errors(0, max_epochs=max_epochs, budget=budget))
    with steps(docs.sparkSession):
        draws = materialize(
            _assign_random_draws(docs, seed).select("key", "draw", "size"), "draws"
        )
        draws = draws.withColumn("range", shiftright("draw", _RANGE_SHIFT))
        ranges = materialize(draws.groupBy("key", "range").agg(_sum("size")), "ranges")

        sizes = ranges.groupBy("key").agg(F.sum("size").alias("source_size"))
        weights = (
            weights.where("weight > 0")
            .groupBy(_source_key("source"))
            .agg(_sum("weight"))
        )
        sources = materialize(sizes.join(weights, "key", "left").fillna(0), "sources")
        sources = sources.withColumn(
            "target", _allocate_budget(sources, max_epochs, budget)
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        sources = sources.withColumn("epochs", epochs)

        quotas = sources.join(
            _find_sampling_cutoffs(sources, ranges, draws), "key", "left"
        )
        return MixPlan(
            materialize(quotas.fillna({"last_draw": -1}), "quotas", keep=True), seed
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the `cycle` weights round-robin to sources, sorted by code point with nulls last."""
    source = col("source").cast("string")
    sources = docs.select(source, source.isNull().alias("missing"), lit(0).alias("all"))
    ordered = OrderedGroups.of(sources.distinct(), ["all"], ["missing", "source"])
    weight = lit([float(weight) for weight in cycle])[(col("number") - 1) % len(cycle)]
    numbered = ordered.with_running_sum("number", lit(1)).rows()
    return numbered.select("source", weight.alias("weight"))


def _allocate_budget(
    sources: DataFrame, max_epochs: float, budget: float | None
) -> Column:
    """Compute targets by raising words per unit weight until uncapped sources fill the budget."""
    weight = col("weight").cast("double")
    cap = col("source_size") * float(max_epochs)
    total = F.sum("source_size") if budget is None else lit(budget)
    level = 0.0
    while True:
        capped = weight * level >= cap
        remaining = total - F.sum(when(capped, cap).otherwise(0))
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return least(weight * level, cap)
        level = next_level


def _find_sampling_cutoffs(
    sources: DataFrame, ranges: DataFrame, draws: DataFrame
) -> DataFrame:
    """Find the cutoff draw for each source's fractional epoch, sorting only the range it is in."""
    remainders = sources.selectExpr("key", "target - epochs * source_size AS wanted")
    cutoff_ranges = (
        ranges.join(remainders, "key")
        .withColumn("wanted", col("wanted") - _preceding_size_sum("range"))
        .where("wanted >= 0 AND wanted < size")
        .drop("size")
    )
    by_draw = draws.join(cutoff_ranges, ["key", "range"]).groupBy(
        "key", "range", "wanted", "draw"
    )
    reduces_error = _preceding_size_sum("draw") + col("size") / 2 < col("wanted")
    cutoff = when(reduces_error, col("draw")).otherwise(
        shiftleft("range", _RANGE_SHIFT) - 1
    )
    candidates = by_draw.agg(_sum("size")).select("key", cutoff.alias("reached"))
    return candidates.groupBy("key").agg(F.max("reached").alias("last_draw"))


def _assign_random_draws(docs: DataFrame, seed: int) -> DataFrame:
    return with_doc_key(docs).select(
        "doc_id",
        "row",
        _source_key("row.source"),
        shiftrightunsigned(xxhash64(lit(seed), "doc", "version"), 1).alias("draw"),
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size"),
    )


def _source_key(source_col: str) -> Column:
    """Encode the source as a null-safe join key, keeping null distinct from every string."""
    return coalesce(concat(lit("="), col(source_col).cast("string")), lit("")).alias(
        "key"
    )


def _preceding_size_sum(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - col(
        "size"
    )


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)
