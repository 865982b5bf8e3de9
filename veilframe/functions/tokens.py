"""Format-preserving tokenisation: a reversible one-to-one mapping of equal-length digit strings.

`depth` is the array nesting depth of the strings in the column.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column

from veilframe.functions.arrow import map_text
from veilframe.functions.cipher import MAX_DIGITS, MIN_DIGITS, permute_digits
from veilframe.functions.columns import text_or_null, transform_at_depth
from veilframe.keys import Key

_DIGIT_QUANTIFIER = f"{{{MIN_DIGITS},{MAX_DIGITS}}}"


def is_digit_string(value: Column) -> Column:
    """Check for 2 to 24 ASCII digits and nothing else. A trailing newline is rejected."""
    return value.rlike(rf"\A[0-9]{_DIGIT_QUANTIFIER}\z")


def is_formatted_number(value: Column) -> Column:
    """Check for 2 to 24 ASCII digits, allowing any other characters around or between them."""
    return value.rlike(rf"\A[^0-9]*+(?:[0-9][^0-9]*+){_DIGIT_QUANTIFIER}\z")


def tokenize_digits(value: Column, key: Key, depth: int = 0) -> Column:
    """Tokenise a digit string. Invalid input returns null, never the original value."""
    return _permute_column(value, key, depth, is_digit_string, inverse=False)


def tokenize_formatted(value: Column, key: Key, depth: int = 0) -> Column:
    """Tokenise a number's digits in place. Formatting is preserved and does not affect them."""
    return _permute_column(value, key, depth, is_formatted_number, inverse=False)


def detokenize(value: Column, key: Key, depth: int = 0) -> Column:
    """Recover the original value of a plain or formatted token using only the key."""
    return _permute_column(value, key, depth, is_formatted_number, inverse=True)


def _permute_column(
    value: Column,
    key: Key,
    depth: int,
    is_valid: Callable[[Column], Column],
    inverse: bool,
) -> Column:
    permute = partial(
        permute_digits, secret=key.derive("digit tokens").secret, inverse=inverse
    )
    tokens = map_text(permute, value, depth)
    return transform_at_depth(
        lambda raw, token: text_or_null(is_valid(raw), token), depth, value, tokens
    )
