"""Near-duplicate line removal using an exact set-similarity join built from native Spark functions.

Each line's words are sorted by ascending frequency. Two lines that meet the threshold must share a
word within a short prefix (prefix filter), be similar in size (length filter), and have enough
words after the shared one (positional filter); see Xiao, Wang, Lin and Yu, 2008. The Hamming
distance between their parity bitmaps is also at most the number of words they differ in (bitmap
filter); see Sandes, Teodoro and Melo, 2020. The filters have no false negatives, and candidate
pairs are verified against their full sets of 64-bit word hashes.

Identical word sets are deduplicated before the join. Lines in large near-duplicate clusters are
first compared with a few early representatives, so those that match skip pairwise comparison.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from fractions import Fraction
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    contains,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from veilframe.errors import raise_if_invalid
from veilframe.functions.columns import any_of, evaluate_once
from veilframe.llm.corpus import DOC_KEY, with_doc_key, once, steps
from veilframe.llm.sparse_join import sparse_join, bloom_prefilter
from veilframe.operators.skew import broadcast_if_small, estimated_bytes
from veilframe.session import unless_set
from veilframe.sources.scratch import materialize

# Words are counted in hash buckets, whose number scales with the corpus up to this limit. The
# result is the same for any word ordering, so collisions only add a few candidate pairs.
_MAX_BUCKET_BITS = 22
_BYTES_PER_BUCKET = 2048
# Packing adjacent bucket counts into one row greatly reduces task memory and shuffle size.
_BUCKETS_PER_ROW = 8
# A token is a word hash with this many leading bits replaced by its bucket's frequency rank.
_RANK_BITS = 8

# Lines with at least this many distinct words use a 128-bit bitmap instead of a 64-bit one.
_LONG_LINE_THRESHOLD = 80
_LARGE_CLUSTER_THRESHOLD = 16

_SINGLE_BIT_MASKS = [1 << bit for bit in range(63)] + [-1 << 63]

_OTHER_WHITESPACE = "\t\x0b\x0c\r"

# JVM lowercasing avoids the validating copy that Spark makes for ICU.
_JAVA_CASE_MAPPINGS_CONF = {"spark.sql.icu.caseMappings.enabled": "false"}

_WORD_COUNT_CONF = {
    # Spark guards against subqueries that reference lambda variables. The frequency lookup does not.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    # Size the aggregate's first-level fast hash map to hold a task's word counts.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    # Keep cache batches small: they are built in memory, and one line may be a whole document.
    "spark.sql.inMemoryColumnarStorage.batchSize": "1000",
}

_SIGNATURE_COLUMNS = ["set_id", "bits", "upper_bits", "size"]


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose word set has Jaccard similarity >= `threshold` with an earlier line's.

    Returns one row per input row: `doc_id`, the remaining `text`, the original `n_lines`,
    `n_removed`, and the zero-based `removed` line numbers. Lines are split on line feeds. Words are
    lowercased and split on ASCII whitespace. The earlier line may be in the same document and may
    itself be removed. Blank lines are kept, null text becomes an empty string, and identical input
    rows do not count as duplicates of each other.
    """
    raise_if_invalid(
        "similar lines", [] if 0 < threshold <= 1 else ["'threshold' must be in (0, 1]"]
    )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = with_doc_key(docs).drop("row")
    bucket_bits = (estimated_bytes(docs) // _BYTES_PER_BUCKET).bit_length()
    bucket_bits = min(max(bucket_bits, _RANK_BITS), _MAX_BUCKET_BITS)
    with steps(docs.sparkSession), unless_set(
        docs.sparkSession, _JAVA_CASE_MAPPINGS_CONF
    ):
        sets, exact_dups = _deduplicate_word_sets(texts, min_jaccard, bucket_bits)
        cluster_dups = _find_verified_duplicates(
            _find_cluster_pairs(sets, min_jaccard), sets, texts, min_jaccard
        )
        prefix_dups = _find_verified_duplicates(
            _find_prefix_pairs(sets, cluster_dups, min_jaccard),
            sets,
            texts,
            min_jaccard,
        )
        removed = cluster_dups.union(prefix_dups).select("first.*").union(exact_dups)
        removed = removed.groupBy(*DOC_KEY).agg(
            sort_array(collect_set("line")).alias("removed")
        )
        return _rebuild_documents(
            texts.join(materialize(removed, "removed", keep=True), DOC_KEY, "left")
        )


def _deduplicate_word_sets(
    texts: DataFrame, min_jaccard: Fraction, bucket_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize the signature of each distinct word set and the locations of its duplicates."""
    location = struct(*DOC_KEY, "line")
    with ExitStack() as caches:
        with unless_set(texts.sparkSession, _WORD_COUNT_CONF), _cache_on_disk(
            _hash_line_words(texts)
        ) as hashed_lines:
            lines = caches.enter_context(
                _cache_on_disk(
                    _compute_signatures(hashed_lines, min_jaccard, bucket_bits)
                )
            )
            # Populate this cache so the word hashes can be unpersisted before the next shuffle.
            lines.count()
        earliest = F.min(
            struct(location.alias("first"), *_SIGNATURE_COLUMNS[1:], "prefix")
        )
        sets = lines.groupBy("set_id").agg(
            earliest.alias("earliest"), count("*").alias("copies")
        )
        sets = materialize(sets.select("set_id", "copies", "earliest.*"), "sets")
        repeated_sets = sets.where("copies > 1").select("set_id", "first")
        exact_dups = sparse_join(lines, repeated_sets, ["set_id"]).where(
            location != col("first")
        )
        return sets, materialize(exact_dups.select(*DOC_KEY, "line"), "lines")


def _split_lines(text: Column) -> Column:
    """Split text into lines, normalizing other whitespace to spaces. Most texts skip the regex."""
    # Spark searches bytes faster than strings.
    text_bytes = text.cast("binary")
    has_other_whitespace = any_of(
        contains(text_bytes, lit(char.encode())) for char in _OTHER_WHITESPACE
    )
    normalized = regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    return split(when(has_other_whitespace, normalized).otherwise(text), "\n")


def _words(line: Column) -> Column:
    """Return the hashes of the distinct lowercased words in a line from `_split_lines`."""
    hashes = transform(split(lower(line), " "), lambda word: xxhash64(word))
    return array_except(hashes, array(xxhash64(lit(""))))


def _hash_line_words(texts: DataFrame) -> DataFrame:
    """Return the document key, line number and hashed `words` of each line."""
    exploded_lines = posexplode(_split_lines(col("text"))).alias("line", "content")
    lines = texts.withColumn("version", once(col("version"))).select(
        *DOC_KEY, exploded_lines
    )
    return lines.select(*DOC_KEY, "line", _words(col("content")).alias("words"))


@contextmanager
def _cache_on_disk(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on disk within the context. Unlike Parquet, this copies arrays in bulk."""
    try:
        yield table.persist(StorageLevel.DISK_ONLY)
    finally:
        table.unpersist(blocking=True)


def _build_frequency_masks(hashed_lines: DataFrame, bucket_bits: int) -> Column:
    """Build an array of per-bucket XOR masks that convert word hashes to tokens.

    A bucket's rank is its log-scaled count, so tokens sort by ascending frequency.
    """
    bucket = _bucket(col("word"), bucket_bits)
    slots = range(_BUCKETS_PER_ROW)
    bucket_slot = bucket.bitwiseAND(_BUCKETS_PER_ROW - 1)
    grouped = hashed_lines.select(explode("words").alias("word")).groupBy(
        (bucket - bucket_slot).alias("id")
    )
    counts = array(
        *(F.sum((bucket_slot == slot).cast("long")) for slot in slots)
    ).alias("counts")
    all_row_ids = hashed_lines.sparkSession.range(0, 1 << bucket_bits, _BUCKETS_PER_ROW)
    bucket_counts = all_row_ids.join(grouped.agg(counts), "id", "left")

    def build_xor_mask(slot: Column) -> Column:
        rank = floor(2.5 * log2(coalesce(col("counts")[slot], lit(0)) + 1))
        leading_bits = shiftright(col("id") + slot, bucket_bits - _RANK_BITS)
        return shiftleft(rank.bitwiseXOR(leading_bits), 64 - _RANK_BITS)

    entries = collect_list(
        struct("id", transform(lit(list(slots)), build_xor_mask).alias("flips"))
    )
    return bucket_counts.agg(flatten(sort_array(entries)["flips"])).scalar()


def _bucket(word: Column, bucket_bits: int) -> Column:
    return shiftrightunsigned(word, 64 - bucket_bits)


def _compute_signatures(
    hashed_lines: DataFrame, min_jaccard: Fraction, bucket_bits: int
) -> DataFrame:
    """Return the location, signature and prefix of each non-blank line for candidate filtering.

    Spark interprets lambdas without codegen, so the per-word ones do only a lookup and an XOR.
    """
    frequency_masks = _build_frequency_masks(hashed_lines, bucket_bits)

    def to_token(word: Column) -> Column:
        # Spark only uses a primitive sort for arrays with non-nullable elements.
        return coalesce(
            frequency_masks[_bucket(word, bucket_bits)].bitwiseXOR(word), lit(0)
        )

    lines = hashed_lines.where(F.size("words") > 0)
    tokens = col("tokens")
    size = F.size("tokens").cast("long")
    prefix_size = (
        size - ceil(size * min_jaccard.numerator / min_jaccard.denominator) + 1
    )
    return lines.withColumn("tokens", sort_array(transform("words", to_token))).select(
        *DOC_KEY,
        "line",
        xxhash64(tokens).alias("set_id"),
        _parity_bitmap(tokens, _SINGLE_BIT_MASKS).alias("bits"),
        when(
            size >= _LONG_LINE_THRESHOLD,
            _parity_bitmap(tokens, [0] * 64 + _SINGLE_BIT_MASKS),
        ).alias("upper_bits"),
        size.alias("size"),
        transform(F.slice(tokens, 1, prefix_size), lambda token: F.hash(token)).alias(
            "prefix"
        ),
    )


def _parity_bitmap(tokens: Column, xor_masks: list[int]) -> Column:
    """XOR together one entry of `xor_masks` per token, indexed by the token's low bits."""
    lookup = lit(xor_masks)
    index_mask = len(xor_masks) - 1
    zero = lit(0).cast("long")
    return aggregate(
        tokens,
        zero,
        lambda acc, token: acc.bitwiseXOR(lookup[token.bitwiseAND(index_mask)]),
    )


def _meets_threshold(
    overlap: Column, total_size: Column, min_jaccard: Fraction
) -> Column:
    """Check whether two sets with this overlap and summed size meet the Jaccard threshold."""
    return (
        overlap * (min_jaccard.numerator + min_jaccard.denominator)
        >= total_size * min_jaccard.numerator
    )


def _may_match(min_jaccard: Fraction) -> Column:
    """Build the bitmap and length filter predicate for the signatures aliased `a` and `b`."""
    total_size = col("a.size") + col("b.size")
    folded_xor, upper_xor = (
        col(f"a.{name}").bitwiseXOR(col(f"b.{name}"))
        for name in _SIGNATURE_COLUMNS[1:3]
    )
    hamming_128 = bit_count(upper_xor) + bit_count(upper_xor.bitwiseXOR(folded_xor))
    return (
        _meets_threshold(
            total_size - bit_count(folded_xor), 2 * total_size, min_jaccard
        )
        & _meets_threshold(least("a.size", "b.size"), total_size, min_jaccard)
        & _meets_threshold(
            total_size - coalesce(hamming_128, lit(0)), 2 * total_size, min_jaccard
        )
    )


def _find_cluster_pairs(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Find candidate pairs of a set and an earlier large-cluster representative (one per token).

    Edits introduce rare words, so near-duplicates differ early in the prefix and agree at its end.
    """
    cluster_key = xxhash64(
        *(try_element_at("prefix", lit(index)) for index in (-1, -2))
    )
    clustered = sets.withColumn("family", cluster_key)
    large_clusters = (
        clustered.groupBy("family")
        .count()
        .where(col("count") >= _LARGE_CLUSTER_THRESHOLD)
    )
    last_index = F.size("prefix") - 1
    key_tokens = array(
        *(col("prefix")[index] for index in (last_index, ceil(last_index / 2)))
    )
    representatives = (
        sparse_join(clustered, large_clusters, ["family"])
        .withColumn("token", explode(key_tokens))
        .groupBy("token")
        .agg(F.min(struct("first", *_SIGNATURE_COLUMNS)).alias("head"))
    )
    representatives = materialize(representatives.select("token", "head.*"), "heads")
    # The join token may not be the pair's first shared token, so the positional filter does not apply.
    pairs = (
        _explode_prefixes(sets)
        .alias("a")
        .join(
            broadcast_if_small(representatives, representatives.count()).alias("b"),
            "token",
        )
    )
    return _ids(
        pairs.where(_may_match(min_jaccard)).where("a.first > b.first")
    ).distinct()


def _find_prefix_pairs(
    sets: DataFrame, known_dups: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Find all pairs that pass the filters, except those whose later set is in `known_dups`."""
    probes = _explode_prefixes(sets.join(known_dups, "set_id", "anti"))
    banded_probes = probes.withColumn("token", _token_join_key(_size_band(col("size"))))
    self_join_pairs = _join_prefix_entries(
        banded_probes, _build_prefix_index(probes, min_jaccard), min_jaccard
    ).where("a.size > b.size OR a.size = b.size AND a.set_id > b.set_id")
    dup_entries = materialize(
        _explode_prefixes(sets.join(known_dups, "set_id", "semi")), "variants"
    )
    known_dup_pairs = _join_prefix_entries(
        probes, broadcast_if_small(dup_entries, dup_entries.count()), min_jaccard
    )
    return (
        _ids(self_join_pairs)
        .union(_ids(known_dup_pairs.where("a.first > b.first")))
        .distinct()
    )


def _build_prefix_index(entries: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Index each set as the smaller side of a pair, under every size band a match could be in.

    The smaller set needs more overlap, so a shorter prefix is enough. The later the first shared
    token appears, the tighter the upper bound on the other set's size.
    """
    size = col("size")
    remaining = col("size") - col("position")
    max_match_size = (
        remaining
        * (min_jaccard.numerator + min_jaccard.denominator)
        / min_jaccard.numerator
        - size
    )
    bands = explode(sequence(_size_band(size), _size_band(max_match_size)))
    index = entries.where(
        _meets_threshold(remaining, 2 * size, min_jaccard)
    ).withColumn("band", bands)
    return index.withColumn("token", _token_join_key(col("band")))


def _token_join_key(band: Column) -> Column:
    """Hash token and band to an unsigned 32-bit join key, so radix sort skips the top four bytes."""
    return shiftrightunsigned(xxhash64("token", band), 32)


def _size_band(size: Column) -> Column:
    """Bucket sizes to within about a factor of two, so the join skips very different lengths."""
    return floor(2.5 * sqrt(sqrt(size)))


def _explode_prefixes(sets: DataFrame) -> DataFrame:
    return sets.select(
        *_SIGNATURE_COLUMNS, "first", posexplode("prefix").alias("position", "token")
    )


def _join_prefix_entries(
    entries: DataFrame, others: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Join entries as `a` and `b` on token, applying the positional, bitmap and length filters."""
    max_overlap = least(
        *(col(f"{side}.size") - col(f"{side}.position") for side in "ab")
    )
    is_candidate = _may_match(min_jaccard) & _meets_threshold(
        max_overlap, col("a.size") + col("b.size"), min_jaccard
    )
    return entries.alias("a").join(others.alias("b"), "token").where(is_candidate)


def _ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(col("a.set_id").alias("one"), col("b.set_id").alias("other"))


def _find_verified_duplicates(
    pairs: DataFrame, sets: DataFrame, texts: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Verify candidate pairs and return the later set's `set_id` and `first` location per match."""
    pairs = materialize(pairs, "pairs")
    candidate_ids = pairs.select(
        explode(array("one", "other")).alias("set_id")
    ).distinct()
    candidates = sparse_join(sets, candidate_ids, ["set_id"]).select(
        "first.*", "first", "set_id"
    )
    candidates = candidates.groupBy(*DOC_KEY).agg(
        collect_list(struct("set_id", "first")).alias("wanted")
    )

    def with_words(lines: Column, candidate: Column) -> Column:
        return candidate.withField("words", _words(lines[candidate["first"]["line"]]))

    candidates_with_words = evaluate_once(
        _split_lines(col("text")),
        lambda lines: transform("wanted", partial(with_words, lines)),
    )
    # Prefilter on the document id alone to avoid computing checksums for non-candidate texts.
    candidates = materialize(candidates, "wanted")
    word_sets = (
        bloom_prefilter(texts, candidates, ["doc"])
        .join(candidates, DOC_KEY)
        .select(inline(candidates_with_words))
    )
    # Both joins below reuse this shuffle.
    word_sets = word_sets.dropDuplicates(["set_id"])
    for side in ("one", "other"):
        pairs = pairs.join(word_sets.toDF(side, f"{side}_place", f"{side}_words"), side)
    total_size = F.size("one_words").cast("long") + F.size("other_words")
    overlap = F.size(array_intersect("one_words", "other_words")).cast("long")
    later_id = expr("IF(one_place > other_place, one, other)").alias("set_id")
    later_location = greatest("one_place", "other_place").alias("first")
    return materialize(
        pairs.where(_meets_threshold(overlap, total_size, min_jaccard))
        .select(later_id, later_location)
        .distinct()
    )


def _rebuild_documents(marked_docs: DataFrame) -> DataFrame:
    lines = col("lines")
    removed = coalesce("removed", array())
    kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
    remaining_text = array_join(
        transform(kept_indices, lambda index: lines[index]), "\n"
    )
    text = when(isnull("removed"), col("text")).otherwise(remaining_text)
    return marked_docs.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        text.alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(removed).cast("long").alias("n_removed"),
        removed.alias("removed"),
    )
