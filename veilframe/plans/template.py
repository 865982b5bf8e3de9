"""Templates: reusable, secret-free descriptions of how to de-identify a table."""

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from veilframe.errors import raise_if_invalid
from veilframe.keys import Key, Keyring
from veilframe.plans.rules import (
    KeyedRule,
    Rule,
    condition_errors,
    rule_schema_errors,
    rules_from_settings,
)
from veilframe.plans.settings import setting_errors, filter_valid_settings


@dataclass(frozen=True)
class Template:
    """De-identification rules for sensitive columns. Other columns pass through unchanged.

    `keep_rows` is a SQL predicate on the input; rows where it is false or null are dropped.
    """

    name: str
    columns: Mapping[str, Rule]
    keep_rows: str | None = None

    def __post_init__(self):
        raise_if_invalid(
            f"template '{self.name}'", setting_errors(Template, vars(self))
        )

    @classmethod
    def from_settings(cls, name: str, settings: Mapping[str, Any]) -> "Template":
        """Build a template from a settings mapping, raising all validation errors together."""
        template, errors = read_template(name, settings)
        raise_if_invalid(f"template '{name}'", errors)
        return template

    def to_settings(self) -> dict[str, Any]:
        """Serialize the template to a dict for a settings file."""
        rules = {name: rule.to_settings() for name, rule in self.columns.items()}
        return {"columns": rules, "keep_rows": self.keep_rows}

    def only(self, column_names: Iterable[str]) -> "Template":
        """Return a copy of the template with only the rules for the given columns."""
        selected = set(column_names)
        return replace(
            self, columns={n: rule for n, rule in self.columns.items() if n in selected}
        )

    def keyed_rules(self) -> list[KeyedRule]:
        rules = (
            nested_rule for rule in self.columns.values() for nested_rule in rule.walk()
        )
        return [rule for rule in rules if isinstance(rule, KeyedRule)]

    def problems(self, df: DataFrame, keys: Keyring) -> Iterator[str]:
        """Yield errors from validating the template against `df` and `keys`. No data is read."""
        yield from rule_schema_errors("column", self.columns, df.schema, df)
        if self.keep_rows is not None:
            yield from condition_errors(self.keep_rows, df)
        for name in sorted({rule.key for rule in self.keyed_rules()}):
            if not isinstance(keys.get(name), Key):
                yield f"there is no key '{name}'"
        yield from shared_key_errors([self], keys)

    def check(self, df: DataFrame, keys: Keyring) -> None:
        raise_if_invalid(f"template '{self.name}'", self.problems(df, keys))

    def signature(self, keys: Keyring) -> str:
        """Return a non-secret digest of the rules and keys, to verify they produced stored data."""
        key_check_values = {
            rule.key: keys[rule.key].check_value for rule in self.keyed_rules()
        }
        serialized = json.dumps([self.to_settings(), key_check_values], sort_keys=True)
        return hashlib.sha256(serialized.encode()).hexdigest()


def read_template(name: str, settings: Mapping[str, Any]) -> tuple[Template, list[str]]:
    """Return a template built from the valid settings, along with any validation errors."""
    errors = []
    values = {**settings, "name": name}
    if isinstance(values.get("columns"), Mapping):
        values["columns"] = rules_from_settings("column", values["columns"], errors)
    errors += setting_errors(Template, values)
    return (
        Template(**{"columns": {}, **filter_valid_settings(Template, values)}),
        errors,
    )


def shared_key_errors(templates: Iterable[Template], keys: Keyring) -> Iterator[str]:
    """Yield an error for each key reused across purposes.

    Key reuse is unsafe: the hash of a crafted input could reveal a date-shift offset.
    """
    usages_by_key = defaultdict(set)
    for template in templates:
        for rule in template.keyed_rules():
            if rule.key in keys:
                usages_by_key[keys[rule.key]].add((rule.purpose, rule.key))
    for usages in usages_by_key.values():
        if len({purpose for purpose, _ in usages}) > 1:
            details = ", ".join(
                f"'{name}' for {purpose}" for purpose, name in sorted(usages)
            )
            yield f"one secret serves several purposes: {details}"
