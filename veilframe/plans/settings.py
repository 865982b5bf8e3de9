"""Validate a mapping of settings against the fields of a dataclass."""

import dataclasses
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from types import NoneType, UnionType
from typing import Any, Literal, Union, get_args, get_origin, get_type_hints

_TYPE_DESCRIPTIONS = {
    str: "text",
    int: "a whole number",
    float: "a number",
    bool: "true or false",
    NoneType: "null",
}


def setting_errors(shape: type, values: Mapping[str, Any]) -> Iterator[str]:
    """Yield an error for each missing, mistyped or unknown setting, without exposing values."""
    hints = _field_type_hints(shape)
    for field in dataclasses.fields(shape):
        if field.name in values:
            if not _matches_type(values[field.name], hints[field.name]):
                yield f"'{field.name}' must be {_describe(hints[field.name])}"
        elif field.default is field.default_factory is dataclasses.MISSING:
            yield f"'{field.name}' is missing"
    for name in values:
        if name not in hints:
            yield f"'{name}' is not a known setting"


def filter_valid_settings(shape: type, values: Mapping[str, Any]) -> dict[str, Any]:
    """Return the known, correctly typed settings so validation can continue after an error."""
    hints = _field_type_hints(shape)
    return {
        name: value
        for name, value in values.items()
        if name in hints and _matches_type(value, hints[name])
    }


def prefix_errors(prefix: str, errors: Iterable[str]) -> list[str]:
    """Prefix each error message with its location."""
    return [f"{prefix}: {error}" for error in errors]


def min_value_errors(min_value: int, **values: int | None) -> Iterator[str]:
    """Yield an error for each value below `min_value`, ignoring None."""
    for name, value in values.items():
        if value is not None and value < min_value:
            yield f"'{name}' must be at least {min_value}"


@cache
def _field_type_hints(shape: type) -> dict[str, Any]:
    hints = get_type_hints(shape)
    return {field.name: hints[field.name] for field in dataclasses.fields(shape)}


def _matches_type(value: Any, hint: Any) -> bool:
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin in (Union, UnionType):
        return any(_matches_type(value, option) for option in type_args)
    if origin is Literal:
        return value in type_args
    if origin is Sequence:
        return isinstance(value, list | tuple) and all(
            _matches_type(v, type_args[0]) for v in value
        )
    if origin is Mapping:
        return isinstance(value, Mapping) and all(
            isinstance(name, str) and _matches_type(item, type_args[1])
            for name, item in value.items()
        )
    if hint is Any:
        return True
    return isinstance(value, hint) and (hint is bool or not isinstance(value, bool))


def _describe(hint: Any) -> str:
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin in (Union, UnionType):
        return " or ".join(map(_describe, type_args))
    if origin is Literal:
        return "one of " + ", ".join(type_args)
    if origin is Sequence:
        return f"a list, each item {_describe(type_args[0])}"
    if origin is Mapping:
        return "a mapping"
    return _TYPE_DESCRIPTIONS.get(hint, f"a {hint.__name__.lower()}")
