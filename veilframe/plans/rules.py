"""De-identification rules that a template can assign to a column.

Every rule is deterministic, preserves the column's type and propagates nulls. Invalid values also
become null, so a raw value is never released by accident. Rules that reference other columns read
the input row, so their order does not matter.
"""

import dataclasses
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any, ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_keys,
    substring,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from veilframe.errors import SettingsError, raise_if_invalid
from veilframe.functions import bands, dates, encryption, hashing, text, tokens
from veilframe.functions.bands import Number
from veilframe.functions.columns import (
    any_of,
    column,
    quote_identifier,
    transform_at_depth,
)
from veilframe.functions.json_members import hash_json_members, is_malformed_json
from veilframe.keys import Keyring
from veilframe.plans.cells import Cells, element_type
from veilframe.plans.settings import min_value_errors, prefix_errors, setting_errors
from veilframe.sources.tables import empty_like

_TEXT_TYPES = (StringType,)
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}

_RULE_REGISTRY: dict[str, type["Rule"]] = {}


@dataclass(frozen=True)
class Rule:
    """Base class. Subclasses declared with `kind="..."` are registered for settings files."""

    kind: ClassVar[str]
    accepts: ClassVar[tuple[type, ...]] = (DataType,)

    def __init_subclass__(cls, kind: str | None = None):
        if kind:
            cls.kind = kind
            _RULE_REGISTRY[kind] = cls

    def __post_init__(self):
        raise_if_invalid(f"rule '{self.kind}'", setting_errors(type(self), vars(self)))
        raise_if_invalid(f"rule '{self.kind}'", self.parameter_problems())

    def rewrite(self, cells: Cells, keys: Keyring) -> Column:
        """Return the de-identified values."""
        raise NotImplementedError

    def rejects(self, cells: Cells) -> Column:
        """Return whether the row contains a value that is invalid for this rule."""
        return lit(False)

    def parameter_problems(self) -> Iterable[str]:
        return ()

    def misfits(self, dtype: DataType, df: DataFrame) -> Iterator[str]:
        """Yield errors if this rule is incompatible with `dtype` or the schema of `df`."""
        if isinstance(dtype, self.accepts):
            yield from self._misfits(dtype, df)
        else:
            yield f"rule '{self.kind}' cannot take {dtype.simpleString()}"

    def _misfits(self, dtype: DataType, df: DataFrame) -> Iterable[str]:
        return ()

    def walk(self) -> Iterator["Rule"]:
        """Yield this rule and all nested rules, depth first."""
        yield self
        for value in vars(self).values():
            for child in value.values() if isinstance(value, Mapping) else [value]:
                if isinstance(child, Rule):
                    yield from child.walk()

    def to_settings(self) -> dict[str, Any]:
        """Serialise the rule to a dict for a settings file."""
        return {"rule": self.kind} | {
            name: _to_serializable(value) for name, value in vars(self).items()
        }


@dataclass(frozen=True)
class KeyedRule(Rule):
    """A rule that uses a named key. Only rules with the same `purpose` may share a key."""

    purpose: ClassVar[str]
    key: str


@dataclass(frozen=True)
class Keep(Rule, kind="keep"):
    """Leave the value unchanged. This is the default for columns without a rule."""

    def rewrite(self, cells, keys):
        return cells.values


@dataclass(frozen=True)
class Nullify(Rule, kind="nullify"):
    """Set the value to null but keep the column."""

    def rewrite(self, cells, keys):
        return cells.map(lambda value: lit(None).cast(cells.dtype))


@dataclass(frozen=True)
class Replace(Rule, kind="replace"):
    """Replace every non-null value with a constant."""

    accepts = (StringType, BooleanType, NumericType)
    value: str | bool | int | float

    def rewrite(self, cells, keys):
        constant = lit(self.value).cast(cells.dtype)
        return cells.map(lambda value: when(value.isNotNull(), constant))

    def _misfits(self, dtype, df):
        return _constant_type_errors([self.value], dtype)


@dataclass(frozen=True)
class Hash(KeyedRule, kind="hash"):
    """HMAC-SHA-256: base64 for STRING, the digest for BINARY and a 60-bit integer for BIGINT."""

    accepts = (StringType, BinaryType, LongType)
    purpose = "hashing"

    def rewrite(self, cells, keys):
        hash_by_type = {
            BinaryType: hashing.keyed_digest,
            LongType: hashing.keyed_number,
        }
        hash_fn = hash_by_type.get(type(cells.dtype), hashing.keyed_hash)
        return cells.map(lambda value: hash_fn(value, keys[self.key]))


@dataclass(frozen=True)
class HashJsonMembers(KeyedRule, kind="hash_json_members"):
    """Hash top-level members of a JSON object. Text that is not a JSON object becomes null."""

    accepts = _TEXT_TYPES
    purpose = "hashing"
    members: Sequence[str]

    def rewrite(self, cells, keys):
        results = hash_json_members(
            cells.values, self.members, keys[self.key], cells.depth
        )
        return transform_at_depth(
            lambda result: result["document"], cells.depth, results
        )

    def rejects(self, cells):
        is_malformed = is_malformed_json(cells.values, cells.depth)
        return Cells(is_malformed, BooleanType(), cells.depth).any(lambda flag: flag)


@dataclass(frozen=True)
class TokenizeDigits(KeyedRule, kind="tokenize_digits"):
    """Replace a string of 2 to 24 digits with a numeric token of the same length."""

    accepts = _TEXT_TYPES
    purpose = "tokenising"

    def rewrite(self, cells, keys):
        return tokens.tokenize_digits(cells.values, keys[self.key], cells.depth)

    def rejects(self, cells):
        return cells.any(lambda value: ~tokens.is_digit_string(value))


@dataclass(frozen=True)
class TokenizeFormatted(KeyedRule, kind="tokenize_formatted"):
    """Tokenise the digits of a phone or card number and keep its punctuation."""

    accepts = _TEXT_TYPES
    purpose = "tokenising"

    def rewrite(self, cells, keys):
        return tokens.tokenize_formatted(cells.values, keys[self.key], cells.depth)

    def rejects(self, cells):
        return cells.any(lambda value: ~tokens.is_formatted_number(value))


@dataclass(frozen=True)
class Detokenize(TokenizeFormatted, kind="detokenize"):
    """Reverse `TokenizeDigits` or `TokenizeFormatted` using the same key."""

    def rewrite(self, cells, keys):
        return tokens.detokenize(cells.values, keys[self.key], cells.depth)


@dataclass(frozen=True)
class Encrypt(KeyedRule, kind="encrypt"):
    """Encrypt any text into a pseudonym that a key holder can reverse without a crosswalk."""

    accepts = _TEXT_TYPES
    purpose = "encrypting"

    def rewrite(self, cells, keys):
        return cells.map(lambda value: encryption.encrypt(value, keys[self.key]))


@dataclass(frozen=True)
class Decrypt(Encrypt, kind="decrypt"):
    """Decrypt the output of `Encrypt` using the same key."""

    def rewrite(self, cells, keys):
        return cells.map(lambda value: encryption.decrypt(value, keys[self.key]))


@dataclass(frozen=True)
class ShiftDate(KeyedRule, kind="shift_date"):
    """Shift a date or timestamp by a secret day offset derived from the `context` column.

    All of a person's dates get the same offset in every table, so intervals are preserved.
    """

    accepts = _TEMPORAL_TYPES
    purpose = "shifting"
    context: str
    min_days: int
    max_days: int

    def rewrite(self, cells, keys):
        days = dates.derive_day_offset(
            column(self.context), keys[self.key], self.min_days, self.max_days
        )
        return cells.map(lambda value: dates.shift_days(value, cells.dtype, days))

    def rejects(self, cells):
        return cells.any(lambda value: column(self.context).isNull())

    def parameter_problems(self):
        return min_value_errors(self.min_days, max_days=self.max_days)

    def _misfits(self, dtype, df):
        if self.context not in df.columns:
            yield f"there is no context column '{self.context}'"
        elif not isinstance(
            df.schema[self.context].dataType, (StringType, IntegralType)
        ):
            yield f"context column '{self.context}' must hold text or whole numbers"


@dataclass(frozen=True)
class Truncate(Rule, kind="truncate"):
    """Truncate a date or timestamp to the start of its UTC second, day, year or other unit."""

    accepts = _TEMPORAL_TYPES
    unit: dates.TimeUnit = "second"

    def rewrite(self, cells, keys):
        return cells.map(
            lambda value: dates.truncate_time(value, cells.dtype, self.unit)
        )


@dataclass(frozen=True)
class Bucket(Rule, kind="bucket"):
    """Replace a number with its bucket label. Labels default to the 1-based bucket index."""

    accepts = (NumericType,)
    edges: Sequence[Number]
    labels: Sequence[Number] | None = None

    def rewrite(self, cells, keys):
        return cells.map(
            lambda value: bands.bucket(value, cells.dtype, self.edges, self.labels)
        )

    def rejects(self, cells):
        return cells.any(
            lambda value: bands.bucket(
                value, cells.dtype, self.edges, self.labels
            ).isNull()
        )

    def parameter_problems(self):
        return bands.find_band_errors(self.edges, self.labels)

    def _misfits(self, dtype, df):
        return _constant_type_errors(self.labels or [len(self.edges) - 1], dtype)


@dataclass(frozen=True)
class Clamp(Rule, kind="clamp"):
    """Clamp numbers to the given bounds, so that outliers are not identifiable."""

    accepts = (NumericType,)
    lowest: Number | None = None
    highest: Number | None = None

    def rewrite(self, cells, keys):
        lowest, highest = (
            lit(limit).cast(cells.dtype) for limit in (self.lowest, self.highest)
        )
        return cells.map(
            lambda value: when(
                value.isNotNull(), least(greatest(value, lowest), highest)
            )
        )

    def parameter_problems(self):
        if not self._limits:
            yield "'lowest' or 'highest' is needed"
        elif self._limits != sorted(self._limits):
            yield "'lowest' must not exceed 'highest'"

    def _misfits(self, dtype, df):
        return _constant_type_errors(self._limits, dtype)

    @property
    def _limits(self) -> list[Number]:
        return [limit for limit in (self.lowest, self.highest) if limit is not None]


@dataclass(frozen=True)
class FloorDivide(Rule, kind="floor_divide"):
    """Floor-divide an integer, for example by 10 to generalise a year to its decade."""

    accepts = (IntegralType,)
    divisor: int

    def rewrite(self, cells, keys):
        return cells.map(
            lambda value: bands.floor_divide(value, self.divisor).cast(cells.dtype)
        )

    def parameter_problems(self):
        return min_value_errors(1, divisor=self.divisor)


@dataclass(frozen=True)
class KeepPrefix(Rule, kind="keep_prefix"):
    """Keep the first `length` code points of a string, such as the area of a postcode."""

    accepts = _TEXT_TYPES
    length: int

    def rewrite(self, cells, keys):
        return cells.map(lambda value: substring(value, 1, self.length))

    def parameter_problems(self):
        return min_value_errors(0, length=self.length)


@dataclass(frozen=True, kw_only=True)
class MaskRule(Rule):
    """Base class for rules that replace characters with `mask`, preserving the length."""

    accepts = _TEXT_TYPES
    mask: str = "*"

    def parameter_problems(self):
        if len(self.mask) != 1:
            yield "'mask' must be one character"


@dataclass(frozen=True)
class MaskEmail(MaskRule, kind="mask_email"):
    """Mask the local part of an email address."""

    def rewrite(self, cells, keys):
        return cells.map(lambda value: text.mask_email(value, self.mask))


@dataclass(frozen=True)
class MaskCharacters(MaskRule, kind="mask_characters"):
    """Mask all characters except the last `keep_last`."""

    keep_last: int = 0

    def rewrite(self, cells, keys):
        return cells.map(
            lambda value: text.mask_characters(value, self.keep_last, self.mask)
        )

    def parameter_problems(self):
        return [
            *super().parameter_problems(),
            *min_value_errors(0, keep_last=self.keep_last),
        ]


@dataclass(frozen=True)
class MaskDigits(MaskCharacters, kind="mask_digits"):
    """Mask all ASCII digits except the last `keep_last`, preserving punctuation."""

    def rewrite(self, cells, keys):
        return cells.map(
            lambda value: text.mask_digits(value, self.keep_last, self.mask)
        )


@dataclass(frozen=True)
class Redact(Rule, kind="redact"):
    """Replace contact and card details in free text with a placeholder for their PII type."""

    accepts = _TEXT_TYPES
    details: Sequence[text.PiiKind] = tuple(text.PII_PATTERNS)

    def rewrite(self, cells, keys):
        return cells.map(lambda value: text.redact_pii(value, self.details))


@dataclass(frozen=True)
class When(Rule, kind="when"):
    """Choose between two rules by a SQL condition on the input row. Null counts as false."""

    condition: str
    then: Rule
    otherwise: Rule

    def rewrite(self, cells, keys):
        return self._choose(
            self.then.rewrite(cells, keys), self.otherwise.rewrite(cells, keys)
        )

    def rejects(self, cells):
        return self._choose(self.then.rejects(cells), self.otherwise.rejects(cells))

    def _choose(self, then: Column, otherwise: Column) -> Column:
        return when(expr(self.condition), then).otherwise(otherwise)

    def _misfits(self, dtype, df):
        yield from condition_errors(self.condition, df)
        yield from self.then.misfits(dtype, df)
        yield from self.otherwise.misfits(dtype, df)


@dataclass(frozen=True)
class Fields(Rule, kind="fields"):
    """Apply rules to the named fields of a struct, leaving other fields unchanged."""

    accepts = (StructType,)
    fields: Mapping[str, Rule]

    def rewrite(self, cells, keys):
        def with_field(structs: Column, name: str, values: Column) -> Column:
            return transform_at_depth(
                lambda struct, value: struct.withField(quote_identifier(name), value),
                cells.depth,
                structs,
                values,
            )

        structs = cells.values
        for name, rule in self.fields.items():
            structs = with_field(structs, name, rule.rewrite(cells.field(name), keys))
        return structs

    def rejects(self, cells):
        return any_of(
            rule.rejects(cells.field(name)) for name, rule in self.fields.items()
        )

    def _misfits(self, dtype, df):
        return rule_schema_errors("field", self.fields, dtype, df)


@dataclass(frozen=True)
class Each(Rule, kind="each"):
    """Apply a rule to every array element or map value, preserving order, duplicates and keys."""

    accepts = (ArrayType, MapType)
    element: Rule

    def rewrite(self, cells, keys):
        rewritten = self.element.rewrite(cells.elements(), keys)
        if isinstance(cells.dtype, MapType):
            return transform_at_depth(
                map_from_arrays, cells.depth, cells.map(map_keys), rewritten
            )
        return rewritten

    def rejects(self, cells):
        return self.element.rejects(cells.elements())

    def _misfits(self, dtype, df):
        return self.element.misfits(element_type(dtype), df)


def rule_from_settings(settings: Any) -> Rule:
    """Build a rule from a mapping such as {"rule": "hash", "key": "members"}."""
    kind = settings.get("rule") if isinstance(settings, Mapping) else None
    if not isinstance(kind, str) or kind not in _RULE_REGISTRY:
        raise SettingsError(
            "rule", [f"'rule' must be one of {', '.join(sorted(_RULE_REGISTRY))}"]
        )
    rule_cls = _RULE_REGISTRY[kind]
    params = {name: value for name, value in settings.items() if name != "rule"}
    errors = []
    for field in dataclasses.fields(rule_cls):
        if field.type is Rule and field.name in params:
            params |= rules_from_settings(
                "setting", {field.name: params[field.name]}, errors
            )
        elif field.type == Mapping[str, Rule] and isinstance(
            params.get(field.name), Mapping
        ):
            params[field.name] = rules_from_settings(
                "field", params[field.name], errors
            )
    raise_if_invalid(f"rule '{kind}'", [*setting_errors(rule_cls, params), *errors])
    return rule_cls(**params)


def rules_from_settings(
    label: str, settings: Mapping[str, Any], errors: list[str]
) -> dict[str, Rule]:
    """Build named rules. An invalid rule is reported in `errors` and replaced with `Nullify`."""
    rules = {}
    for name, value in settings.items():
        try:
            rules[name] = rule_from_settings(value)
        except SettingsError as error:
            errors += prefix_errors(f"{label} '{name}'", error.problems)
            rules[name] = Nullify()
    return rules


def rule_schema_errors(
    label: str, rules: Mapping[str, Rule], schema: StructType, df: DataFrame
) -> Iterator[str]:
    """Validate named rules against the columns or fields of a schema and yield any errors."""
    for name, rule in rules.items():
        if name in schema.names:
            yield from prefix_errors(
                f"{label} '{name}'", rule.misfits(schema[name].dataType, df)
            )
        else:
            yield f"there is no {label} '{name}'"


def condition_errors(condition: str, df: DataFrame) -> Iterator[str]:
    # Use an empty DataFrame, because Spark's error would expose the real plan and any keys in it.
    empty_df = empty_like(df)
    try:
        dtype = empty_df.where(condition).selectExpr(condition).schema[0].dataType
    except AnalysisException as error:
        yield f"condition '{condition}' does not fit the table ({error.getCondition()})"
    else:
        if not isinstance(dtype, BooleanType):
            yield f"condition '{condition}' must be true or false, not {dtype.simpleString()}"


def _constant_type_errors(constants: Iterable[Any], dtype: DataType) -> Iterator[str]:
    for constant in constants:
        if not _can_represent(dtype, constant):
            yield f"{dtype.simpleString()} cannot hold {constant!r}"


def _can_represent(dtype: DataType, constant: Any) -> bool:
    if isinstance(constant, str | bool):
        return isinstance(
            dtype, StringType if isinstance(constant, str) else BooleanType
        )
    if isinstance(dtype, IntegralType):
        limit = 2 ** (_INTEGER_BITS[type(dtype)] - 1)
        return -limit <= constant < limit and constant == int(constant)
    if isinstance(dtype, DecimalType):
        in_range = abs(constant) < 10 ** (dtype.precision - dtype.scale)
        return (
            in_range
            and -Decimal(str(constant)).normalize().as_tuple().exponent <= dtype.scale
        )
    return isinstance(dtype, FractionalType)


def _to_serializable(value: Any) -> Any:
    if isinstance(value, Rule):
        return value.to_settings()
    if isinstance(value, Mapping):
        return {name: _to_serializable(item) for name, item in value.items()}
    return list(value) if isinstance(value, tuple) else value
