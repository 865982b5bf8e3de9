"""Tokenise free text and annotate it with a lexicon built from the corpus and known phrases."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_size,
    btrim,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    ifnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from veilframe.functions.columns import column
from veilframe.operators.skew import lookup_join
from veilframe.sources.scratch import materialize

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = rf"[{_WORD_CHARS}]++(?:['’-][{_WORD_CHARS}]++)*+"
_WORD_OR_SEPARATOR_PATTERN = rf"{_WORD_PATTERN}|[^{_WORD_CHARS}]++"

# Minimum number of distinct authors for a word to count as common, even in a small corpus.
_MIN_AUTHORS = 3

TOKENS_COL = "_pieces"
LEXICON_ENTRIES_COL = "_facts"

_TERMS_COL = "_terms"
_ROW_COL = "_row"


def split(notes: DataFrame, text_col: str) -> DataFrame:
    """Pad notes with spaces, tokenise as separator, word, ..., separator, and materialise them."""
    tokenized = _with_terms(notes, column(text_col))
    return materialize(
        tokenized.withColumn(_ROW_COL, monotonically_increasing_id()), "words"
    )


def lexicon(
    notes: DataFrame,
    known_phrases: Sequence[DataFrame],
    author_col: str,
    min_share: float,
) -> DataFrame:
    """Build a lexicon from the output of `split`, keyed by `term`, the hash of a word or bigram.

    A word is common (`everyday`) if at least `min_share` of the authors use it, in as many distinct
    texts. Phrase labels start at 1: `part` is the label of a known phrase containing the word, and
    `kind` is the label of one that contains the bigram or consists of the word alone.
    """
    author = xxhash64(column(author_col)).alias("writer")
    text_hash = xxhash64(_TERMS_COL).alias("text")
    words = array_distinct(
        F.filter(_TERMS_COL, lambda _, position: position % 2 == 1)
    ).alias("words")
    occurrences = notes.select(author, text_hash, words).withColumn(
        "term", explode_outer("words")
    )
    support = least(*(approx_count_distinct(name, 0.1) for name in ("writer", "text")))
    min_support = max(
        _MIN_AUTHORS, min_share * notes.agg(approx_count_distinct(author)).first()[0]
    )
    common_terms = (
        occurrences.groupBy("term")
        .agg((support >= min_support).alias("everyday"))
        .where("everyday")
    )

    known_terms = (
        _phrase_terms(phrases, kind)
        for kind, phrases in enumerate(known_phrases, start=1)
    )
    terms = reduce(lambda acc, df: acc.unionByName(df, True), known_terms, common_terms)
    merged = (
        terms.dropna(subset="term")
        .groupBy("term")
        .agg(
            ifnull(F.max("everyday"), lit(False)).alias("everyday"),
            *(ifnull(F.min(name), lit(0)).alias(name) for name in ("part", "kind")),
        )
    )
    return materialize(merged, "lexicon")


def with_lexicon_entries(notes: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Add LEXICON_ENTRIES_COL to the output of `split`: matching lexicon rows by token position."""
    exploded = notes.select(
        _ROW_COL, posexplode(_TERMS_COL).alias("place", "term")
    ).dropna()
    entry = struct("place", "term", "everyday", "part", "kind")
    matches = lookup_join(exploded, lexicon_df, ["term"]).groupBy(_ROW_COL)
    matches = matches.agg(collect_list(entry).alias(LEXICON_ENTRIES_COL))
    return notes.drop(_TERMS_COL).join(matches, _ROW_COL, "left").drop(_ROW_COL)


def _with_terms(df: DataFrame, text: Column) -> DataFrame:
    """Add tokens and their term hashes: a unigram for each word, a bigram for each inner gap."""
    tokens = col(TOKENS_COL)

    def hash_term(token: Column, position: Column) -> Column:
        # Normalise to uppercase, because lowercasing does not reverse it for letters like U+00DF.
        prev_word, next_word = (
            upper(get(tokens, position + offset)) for offset in (-1, 1)
        )
        bigram_hash = xxhash64(prev_word, btrim(token, lit(" \t\r\n")), next_word)
        is_inner = position.between(1, array_size(tokens) - 2)
        return when(position % 2 == 1, xxhash64(upper(token))).when(
            is_inner, bigram_hash
        )

    padded = concat(lit(" "), ifnull(text, lit("")), lit(" "))
    tokenized = df.withColumn(
        TOKENS_COL, regexp_extract_all(padded, lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    )
    return tokenized.withColumn(_TERMS_COL, transform(tokens, hash_term))


def _phrase_terms(phrases: DataFrame, kind: int) -> DataFrame:
    tokenized = _with_terms(phrases.toDF("phrase"), col("phrase"))
    is_single_word = (array_size(TOKENS_COL) == 3).alias("alone")
    terms = tokenized.select(
        is_single_word, posexplode_outer(_TERMS_COL).alias("place", "term")
    )
    is_word = col("place") % 2 == 1
    match_kind = when(~is_word | col("alone"), kind).alias("kind")
    return terms.select("term", when(is_word, kind).alias("part"), match_kind)
