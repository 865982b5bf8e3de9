"""Hashing of selected members in JSON strings.

Spark's JSON readers accept trailing text after the closing brace, and either reformat long numbers
or reject duplicate keys, which would leak or corrupt data here. Instead, a regex fast path handles
non-objects and flat objects with no selected member. A strict parser splits the rest once, in
Arrow batches, and copies unselected members verbatim. The hashing itself runs in Spark.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    ifnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from veilframe.functions.arrow import map_text
from veilframe.functions.columns import any_of, evaluate_once, transform_at_depth
from veilframe.functions.hashing import keyed_hash
from veilframe.keys import Key

# JSON token patterns (RFC 8259), compatible with both Java and Python regex engines.
_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SCALAR = rf"(?:{_STRING}|{_NUMBER}|true|false|null)"
_MEMBER_NAME = rf"({_STRING}){_WHITESPACE}:{_WHITESPACE}"

_OBJECT_START = rf"\A{_WHITESPACE}\{{{_WHITESPACE}"
_AFTER_MEMBER = rf'{_WHITESPACE}(?:,{_WHITESPACE}(?=")|(?=\}}))'
_FLAT_OBJECT = (
    rf"{_OBJECT_START}(?:{_MEMBER_NAME}{_SCALAR}{_AFTER_MEMBER})*+\}}{_WHITESPACE}\z"
)

_match_start = re.compile(_OBJECT_START).match
_match_name = re.compile(_MEMBER_NAME).match
_match_after_member = re.compile(_AFTER_MEMBER).match
_match_opening = re.compile(
    rf"{_SCALAR}|\[{_WHITESPACE}]|\{{{_WHITESPACE}}}|([\[{{]){_WHITESPACE}"
).match
_match_closing = re.compile(rf"{_WHITESPACE}([,\]}}]){_WHITESPACE}").match

_PARTS_SCHEMA = (
    StructType()
    .add("others", StringType())
    .add("colons", ArrayType(StringType()))
    .add("values", ArrayType(BinaryType()))
)


def hash_json_members(
    value: Column, members: Sequence[str], key: Key, depth: int = 0
) -> Column:
    """Hash top-level members of a JSON object and return a struct of `document` and `hashes`.

    Selected members are replaced with their keyed hash if they are strings, and null otherwise.
    `hashes` lists the new values in `members` order. Both fields are null unless the input is a
    single well-formed object (of any depth), since malformed JSON may contain sensitive data.
    """

    def hash_document(text: Column, parts: Column) -> Column:
        hashes = transform(parts["values"], lambda raw: keyed_hash(raw, key))
        passthrough = when(parts.isNull() & text.rlike(_OBJECT_START), text)
        components = struct(
            parts.alias("parts"), hashes.alias("hashes"), passthrough.alias("untouched")
        )
        return evaluate_once(components, partial(_assemble_json, members))

    return transform_at_depth(
        hash_document, depth, value, _parse_json_parts(value, members, depth)
    )


def is_malformed_json(value: Column, depth: int = 0) -> Column:
    """Return true for non-null strings that are not a single well-formed JSON object."""

    def is_malformed(text: Column, parts: Column) -> Column:
        parse_failed = parts.isNotNull() & parts["others"].isNull()
        return text.isNotNull() & (parse_failed | ~text.rlike(_OBJECT_START))

    return transform_at_depth(
        is_malformed, depth, value, _parse_json_parts(value, (), depth)
    )


def _parse_json_parts(value: Column, members: Sequence[str], depth: int) -> Column:
    """Parse each string into a `_PARTS_SCHEMA` struct.

    The fields are null if parsing fails. The struct itself is null if the regex fast path applies.
    """

    def select_parser_input(text: Column) -> Column:
        markers = ["\\", *(json.dumps(name, ensure_ascii=False) for name in members)]
        needs_parser = any_of(map(text.contains, markers)) | ~text.rlike(_FLAT_OBJECT)
        return when(text.rlike(_OBJECT_START) & needs_parser, text)

    split = partial(_split_batch, members=tuple(members))
    return map_text(
        split,
        transform_at_depth(select_parser_input, depth, value),
        depth,
        _PARTS_SCHEMA,
    )


def _assemble_json(members: Sequence[str], known: Column) -> Column:
    others = known["parts"]["others"]
    hashes = known["hashes"]

    def format_member(index: int, name: str) -> Column:
        value = ifnull(concat(lit('"'), hashes[index], lit('"')), lit("null"))
        # A missing member has a null colon, so the whole concatenation is null.
        return concat(lit(json.dumps(name)), known["parts"]["colons"][index], value)

    body = concat_ws(
        ",", when(others != "", others), *starmap(format_member, enumerate(members))
    )
    document = when(others.isNotNull(), concat(lit("{"), body, lit("}")))
    document = document.otherwise(known["untouched"])
    return struct(document.alias("document"), hashes.alias("hashes"))


def _split_batch(texts: pa.Array, members: Sequence[str]) -> pa.Array:
    # Numeric values are never used, so skip converting them. This allows numbers of any size.
    decoder = json.JSONDecoder(
        parse_int=len, parse_float=len, parse_constant=_raise_invalid_json
    )
    encoded = texts.dictionary_encode()
    results = [
        _split_object(text, decoder, members) for text in encoded.dictionary.to_pylist()
    ]
    values_type = pa.list_(
        pa.binary() if texts.type == pa.string() else pa.large_binary()
    )
    parts_type = pa.struct(
        {"others": texts.type, "colons": pa.list_(texts.type), "values": values_type}
    )
    return pa.array(results, parts_type).take(encoded.indices)


def _split_object(
    text: str, decoder: json.JSONDecoder, members: Sequence[str]
) -> tuple:
    others, selected, is_compact = [], {}, True
    try:
        for name, colon, value, source in _iter_members(text, decoder):
            is_compact &= colon == ":"
            if name in members:
                is_string = isinstance(value, str)
                selected[name] = (
                    value.encode(errors="surrogatepass") if is_string else None
                )
            else:
                others.append(source)
    except ValueError:
        return None, None, None
    # Keep rewritten members compact if the input has no whitespace around its colons.
    colons = dict.fromkeys(selected, ":" if is_compact else ": ")
    return (
        ",".join(others),
        list(map(colons.get, members)),
        list(map(selected.get, members)),
    )


def _iter_members(
    text: str, decoder: json.JSONDecoder
) -> Iterator[tuple[str, str, object, str]]:
    """Yield (name, colon with spacing, value, source) per member. Raise ValueError if malformed."""
    start = _match_start(text).end()
    while name_match := _match_name(text, start):
        try:
            value, end = decoder.raw_decode(text, name_match.end())
        except RecursionError:
            value, end = None, _find_nested_value_end(text, name_match.end())
        name = (
            decoder.decode(name_match[1])
            if "\\" in name_match[1]
            else name_match[1][1:-1]
        )
        yield name, text[name_match.end(1) : name_match.end()], value, text[start:end]
        start = _require_token(_match_after_member(text, end)).end()
    if text[start:].rstrip(" \t\n\r") != "}":
        _raise_invalid_json("the end")


def _find_nested_value_end(text: str, position: int) -> int:
    """Validate a JSON value and return its end offset, using a stack to avoid the recursion limit."""
    bracket_stack = []
    while True:
        token = _require_token(_match_opening(text, position))
        if token[1]:
            bracket_stack.append("]" if token[1] == "[" else "}")
        else:
            while (
                bracket_stack
                and (token := _require_token(_match_closing(text, token.end())))[1]
                != ","
            ):
                if token[1] != bracket_stack.pop():
                    _raise_invalid_json("a bracket")
        if not bracket_stack:
            return token.end()
        if bracket_stack[-1] == "}":
            token = _require_token(_match_name(text, token.end()))
        position = token.end()


def _require_token(token: re.Match | None) -> re.Match:
    return token or _raise_invalid_json("a token")


def _raise_invalid_json(what: str) -> None:
    raise ValueError(f"{what} is not JSON")
