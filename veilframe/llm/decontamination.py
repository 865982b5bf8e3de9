"""Benchmark decontamination by spaced seeds, in built-in functions only.

A mask such as `1011111` hashes the words under its ones and ignores those under its zeros, so a
changed word need not hide a passage (Ma, Tromp and Li, "PatternHunter", 2002). The masks are
checked to be lossless: wherever the allowed substitutions fall in a window, one mask avoids them
all. Equal hashes align a benchmark item with a document, and the words are then compared there.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from veilframe.errors import raise_if_invalid
from veilframe.functions.columns import evaluate_once
from veilframe.llm.corpus import DOC_KEY, with_doc_key, once, steps, exclude_documents
from veilframe.llm.sparse_join import sparse_join
from veilframe.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """A leak is `window` consecutive words of an item, with at most `substitutions` changed.

    A shorter item must occur whole, with as many substitutions as the masks are sure to find at
    its length. One that is shorter than every mask is an everyday phrase, and never matches.
    Benchmarks of up to `broadcast_words` words are sent to every task; larger ones are shuffled,
    together with those seeds of the documents that pass a Bloom filter.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1011111", "1110001101")
    broadcast_words: int = 1_000_000

    def __post_init__(self) -> None:
        raise_if_invalid("spaced seeds", self._problems())

    def tolerated(self, length: int) -> int:
        """How many substitutions can never hide a run of this many words; -1 if no mask fits."""
        placed = [
            {start + place for place, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for changed in combinations(range(length), count):
                if not any(seed.isdisjoint(changed) for seed in placed):
                    return count - 1
        return self.substitutions

    def _problems(self) -> Iterator[str]:
        if not all(
            mask.startswith("1") and set(mask) <= {"0", "1"} for mask in self.masks
        ):
            yield "a mask is made of ones and zeros, and starts with a one"
        elif not 0 <= self.substitutions == self.tolerated(self.window):
            yield f"the masks can miss {self.window} words with {self.substitutions} substitutions"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Per row: `doc_id`, `contaminated`, `n_items`, and the `overlaps` with benchmark items.

    `benchmark` has an `item_id` and a `text`. Words are runs of letters and digits in lower case.
    An overlap gives the `item_id` and the document's `first_word` and `last_word`, from 0. Null
    and empty texts on either side match nothing, repeated items count once, and an item without
    an id still contaminates.
    """
    overlaps = sort_array(collect_set(struct("first_word", "last_word", "item_id")))
    found = (
        _find_overlaps(docs, benchmark, seeds)
        .groupBy(*DOC_KEY)
        .agg(overlaps.alias("overlaps"))
    )
    overlaps = coalesce("overlaps", array())
    return (
        with_doc_key(docs)
        .join(found, DOC_KEY, "left")
        .select(
            "doc_id",
            (size(overlaps) > 0).alias("contaminated"),
            size(array_distinct(overlaps["item_id"])).cast("long").alias("n_items"),
            overlaps.alias("overlaps"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The rows in which `find_contamination` finds nothing, as they are."""
    return exclude_documents(docs, _find_overlaps(docs, benchmark, seeds))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """The `KEY`, `item_id`, `first_word` and `last_word` of every verified alignment."""
    with steps(docs.sparkSession):
        items = benchmark.select("item_id", _words().alias("words")).distinct()
        items = materialize(
            items.withColumn("item", xxhash64("item_id", "words")), "items"
        )
        item_seeds = _generate_seeds(items, ["item"], seeds).withColumnRenamed(
            "place", "item_place"
        )
        texts = with_doc_key(docs).select(*DOC_KEY, "text")
        split = texts.withColumns({"version": once(col("version")), "words": _words()})
        text_seeds = _generate_seeds(split, DOC_KEY, seeds)
        if (
            items.agg(F.sum(size("words") + 1)).first()[0] or 0
        ) <= seeds.broadcast_words:
            items, hits = broadcast(items), text_seeds.join(
                broadcast(item_seeds), "seed"
            )
        else:
            hits = sparse_join(text_seeds, item_seeds, ["seed"])

        shift = (col("place") - col("item_place")).alias("shift")
        aligned = hits.select(*DOC_KEY, "item", shift).distinct().join(items, "item")
        alignment = struct("item", "shift", size("words").alias("length"))
        suspects = aligned.groupBy(*DOC_KEY).agg(
            collect_list(alignment).alias("alignments")
        )

        excerpts = _extract_excerpts(sparse_join(texts, suspects, DOC_KEY))
        return materialize(
            _verify_alignments(excerpts.join(items, "item"), seeds),
            "overlaps",
            keep=True,
        )


def _words() -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _generate_seeds(
    table: DataFrame, carried: Sequence[str], seeds: SpacedSeeds
) -> DataFrame:
    """The `seed` of every mask at every `place` where it fits into `words`."""
    words, place = col("words"), col("place")
    last = greatest(size(words) - min(map(len, seeds.masks)), lit(0))
    places = table.select(
        *carried, words, explode(sequence(lit(0), last)).alias("place")
    )
    hashes = [
        when(
            place + len(mask) <= size(words),
            xxhash64(
                lit(mask), *(words[place + n] for n, bit in enumerate(mask) if int(bit))
            ),
        )
        for mask in seeds.masks
    ]
    return places.select(*carried, place, explode(array(*hashes)).alias("seed"))


def _extract_excerpts(suspects: DataFrame) -> DataFrame:
    """For each alignment, the document's words that lie opposite the item."""

    def excerpt(words: Column, alignment: Column) -> Column:
        item = alignment["item"].alias("item")
        shift = alignment["shift"].alias("shift")
        start = greatest(shift, lit(0))
        opposite = F.slice(words, start + 1, shift + alignment["length"] - start)
        return struct(item, shift, opposite.alias("excerpt"))

    each = evaluate_once(
        _words(), lambda words: transform("alignments", lambda one: excerpt(words, one))
    )
    return suspects.select(*DOC_KEY, inline(each))


def _verify_alignments(aligned: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep alignments on which enough equal words lie within one window."""
    words = col("words")
    excerpt = col("excerpt")
    shift = col("shift")
    window = least(size(words), lit(seeds.window))
    tolerated = lit([seeds.tolerated(length) for length in range(seeds.window + 1)])
    start = greatest(shift, lit(0))
    skipped = greatest(-shift, lit(0))
    equal = transform(
        excerpt, lambda word, n: when(word == words[skipped + n], start + n)
    )

    def close_runs(places: Column) -> Column:
        ends = F.slice(places, window - tolerated[window], size(places))
        runs = arrays_zip(places.alias("first"), ends.alias("last"))
        return F.filter(runs, lambda run: run["last"] - run["first"] < window)

    def outline(runs: Column) -> Column:
        first = array_min(runs["first"])
        last = array_max(runs["last"])
        whole = struct(first.alias("first_word"), last.alias("last_word"))
        return when((size(runs) > 0) & (size(excerpt) >= window), array(whole))

    overlap = evaluate_once(evaluate_once(array_compact(equal), close_runs), outline)
    return aligned.select(*DOC_KEY, "item_id", inline(overlap))
