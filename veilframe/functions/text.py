"""Text masking, normalisation and PII redaction."""

import string
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    repeat,
    replace,
    right,
    substring_index,
    translate,
    trim,
    when,
)

from veilframe.functions.columns import text_or_null

PiiKind = Literal["email", "phone", "card", "ip"]

# Regex for each kind of PII, in redaction order. The email pattern only matches from the start
# of a word or the end of the previous match and uses possessive quantifiers, so a long unbroken
# string is scanned in linear time without overflowing the stack.
PII_PATTERNS: dict[PiiKind, str] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._+-]))"
        r"[A-Za-z0-9._+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "phone": r"\+[0-9](?:[ -]?[0-9]){7,14}",
    "card": r"[0-9]{4}(?:[ -]?[0-9]{4}){3}",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
}

# Required character and minimum length for each kind of PII. These cheap checks let most
# values skip the regex.
_PII_PREFILTERS = {
    "email": ("@", 5),
    "phone": ("+", 9),
    "card": ("", 16),
    "ip": (".", 7),
}


def has_detail(text: Column, kind: PiiKind) -> Column:
    return _may_contain_pii(text, kind) & text.rlike(PII_PATTERNS[kind])


def count_pii(text: Column, kind: PiiKind) -> Column:
    """Count the matches for one kind of PII. Null input returns 0."""
    match_count = regexp_count(text, lit(PII_PATTERNS[kind]))
    return when(_may_contain_pii(text, kind), match_count).otherwise(0)


def _may_contain_pii(text: Column, kind: PiiKind) -> Column:
    required_char, min_length = _PII_PREFILTERS[kind]
    return (octet_length(text) >= min_length) & text.contains(required_char)


def redact_pii(text: Column, kinds: Sequence[PiiKind] = tuple(PII_PATTERNS)) -> Column:
    """Replace PII with placeholders such as [EMAIL], applying `kinds` in order."""
    for kind in kinds:
        text = regexp_replace(text, PII_PATTERNS[kind], f"[{kind.upper()}]")
    return text


def literal_pattern(text: Column) -> Column:
    """Build a regex that matches `text` literally, ignoring case for ASCII letters only."""
    escaped = replace(text, lit("\\E"), lit("\\E\\\\E\\Q"))
    return concat(lit("(?i)\\Q"), escaped, lit("\\E"))


def mask_digits(value: Column, keep_last: int = 0, mask: str = "#") -> Column:
    """Mask all but the last `keep_last` ASCII digits, leaving other characters unchanged."""
    lookahead = f"(?=(?:[^0-9]*+[0-9]){{{keep_last}}})" if keep_last else ""
    return regexp_replace(value, "[0-9]" + lookahead, "\\" + mask)


def mask_characters(
    value: Column, keep_last: int | Column = 0, mask: str = "*"
) -> Column:
    """Mask all but the last `keep_last` code points, preserving the length."""
    suffix_length = lit(keep_last)
    return concat(
        repeat(lit(mask), length(value) - suffix_length), right(value, suffix_length)
    )


def mask_email(value: Column, mask: str = "*") -> Column:
    """Mask everything before the last '@', or the whole value if there is none."""
    domain_length = length(substring_index(value, "@", -1))
    return mask_characters(
        value, when(value.contains("@"), domain_length + 1).otherwise(0), mask
    )


def ascii_lower(value: Column) -> Column:
    """Lowercase A-Z only, so the result is independent of platform and locale."""
    lowercased = translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return when(value.rlike("[A-Z]"), lowercased).otherwise(value)


def normalise_email(value: Column) -> Column:
    """Trim and ASCII-lowercase an email address. Return null if it has no '@'."""
    return text_or_null(value.contains("@"), ascii_lower(trim(value)))


def normalise_phone(value: Column, min_digits: int = 7) -> Column:
    """Return the ASCII digits of a phone number, or null if there are fewer than `min_digits`."""
    has_min_digits = value.rlike(rf"\A(?:[^0-9]*+[0-9]){{{min_digits}}}")
    return text_or_null(has_min_digits, regexp_replace(value, "[^0-9]+", ""))
