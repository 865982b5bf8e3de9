"""Selective joins that avoid shuffling the mostly unmatched rows of the large side."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    collect_list,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from veilframe.operators.skew import fits_broadcast
from veilframe.sources.scratch import materialize

# The blocked Bloom filter has up to 2**20 64-bit words (8 MB). Each key sets bits in a single word.
_MOST_WORD_BITS = 20
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 8
_SATURATED_KEYS_PER_WORD = 32


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Materialize `lookup_df` and inner join to it, dropping most unmatched rows before any shuffle.

    Using a regular shuffle on both sides lets adaptive query execution split skewed partitions.
    """
    lookup_df = materialize(lookup_df, "partners")
    return (
        df if fits_broadcast(lookup_df) else bloom_prefilter(df, lookup_df, join_keys)
    ).join(lookup_df, list(join_keys))


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep rows matching a materialized `lookup_df` without a shuffle, allowing false positives."""
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, list(join_keys), "semi")
    may_match = build_bloom_filter(lookup_df, join_keys)
    return df if may_match is None else df.where(may_match)


def sparse_anti_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Anti join to a materialized `lookup_df`, scanning `df` twice to avoid most of the shuffle."""
    if (may_match := build_bloom_filter(lookup_df, join_keys)) is None:
        return df.join(lookup_df, list(join_keys), "anti")
    return df.where(~may_match).unionByName(
        df.where(may_match).join(lookup_df, list(join_keys), "anti")
    )


def build_bloom_filter(lookup_df: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Build a Bloom filter predicate from the join keys of a materialized `lookup_df`.

    The filtered columns must have the same names and types. Returns None if a filter would not
    help, because `lookup_df` is small enough to broadcast or large enough to saturate it.
    """
    if fits_broadcast(lookup_df):
        return None
    if (n_keys := lookup_df.count()) >= _SATURATED_KEYS_PER_WORD << _MOST_WORD_BITS:
        return None
    n_words = 1 << min((n_keys // _KEYS_PER_WORD).bit_length(), _MOST_WORD_BITS)
    key_hash = xxhash64(*join_keys)
    word_index = shiftrightunsigned(key_hash, 32).bitwiseAND(n_words - 1)
    bits = (single_bit_mask(shiftright(key_hash, 6 * i)) for i in range(_BITS_PER_KEY))
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    zeros = lookup_df.sparkSession.range(n_words).select("id", lit(0).alias("bits"))
    words = (
        zeros.union(lookup_df.select(word_index, mask))
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
    )
    bitset = words.agg(sort_array(collect_list(struct("id", "bits")))["bits"]).scalar()
    return bitset[word_index].bitwiseAND(mask) == mask


def single_bit_mask(bit_index: Column) -> Column:
    """Return a BIGINT with one bit set, at the position given by the low six bits of `bit_index`."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
