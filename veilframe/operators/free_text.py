"""Detect and redact identifiers in free text. Texts are scanned in full, regardless of length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract_all,
    split,
    trim,
    when,
)

from veilframe.functions.columns import column
from veilframe.functions.hashing import keyed_hash
from veilframe.functions.text import (
    PII_PATTERNS,
    PiiKind,
    count_pii,
    literal_pattern,
    redact_pii,
)
from veilframe.keys import Key
from veilframe.operators.skew import lookup_join


def redact_and_count(
    df: DataFrame, text: str, kinds: Sequence[PiiKind] = tuple(PII_PATTERNS)
) -> DataFrame:
    """Redact contact and card details and add a count column per kind (`emails`, `phones`, ...)."""
    for kind in kinds:
        count_col = f"{kind}s"
        redacted = when(col(count_col) > 0, redact_pii(column(text), [kind]))
        df = df.withColumn(count_col, count_pii(column(text), kind))
        df = df.withColumn(text, redacted.otherwise(column(text)))
    return df


def redact_own_names(
    notes: DataFrame, people: DataFrame, key: Key, *, person: str, text: str, name: str
) -> DataFrame:
    """Replace the name of each note's subject with "[<hash>]" and count matches in `replaced`.

    `people` must have one row per `person`. The name is hashed the same way as in a table column,
    so pseudonyms are consistent across text and tables. Matching uses the trimmed name and is
    case-insensitive for ASCII letters.
    """
    named_people = people.where(trim(column(name)) != "")
    name_lookup = named_people.select(column(person), column(name).alias("_name"))
    segments = split(column(text), literal_pattern(trim("_name")))
    split_df = lookup_join(notes, name_lookup, [person], "left").withColumn(
        "_pieces", segments
    )

    num_matches = coalesce(array_size("_pieces") - 1, lit(0))
    pseudonym = concat(lit("["), keyed_hash(col("_name"), key), lit("]"))
    redacted = call_function("array_join", col("_pieces"), pseudonym)
    updates = {
        text: when(num_matches > 0, redacted).otherwise(column(text)),
        "replaced": num_matches,
    }
    return split_df.withColumns(updates).drop("_name", "_pieces")


def find_residual_ids(
    notes: DataFrame,
    people: DataFrame,
    *,
    note: str,
    person: str,
    text: str,
    min_digits: int = 5,
) -> DataFrame:
    """Find notes containing a known person ID as a complete digit sequence, without exposing it.

    `hits` is the number of matches, `people` is the number of distinct IDs matched, and `own_id`
    is true if one of them belongs to the note's subject.
    """
    digit_runs = regexp_extract_all(column(text), lit(f"[0-9]{{{min_digits},}}"), 0)
    candidates = notes.select(
        column(note), column(person), explode(digit_runs).alias("_id")
    )
    candidates = candidates.select(
        column(note), "_id", column(person).eqNullSafe(candidates._id).alias("_own")
    )
    known_ids = people.select(column(person).alias("_id")).distinct()
    return (
        lookup_join(candidates, known_ids, ["_id"], "semi")
        .groupBy(column(note))
        .agg(
            count("*").cast("int").alias("hits"),
            count_distinct("_id").cast("int").alias("people"),
            bool_or("_own").alias("own_id"),
        )
    )
