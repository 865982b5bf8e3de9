"""Finds string fields that need a rule because they contain PII or can link tables."""

from collections.abc import Iterator, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from veilframe.functions.columns import any_of
from veilframe.functions.text import PII_PATTERNS, has_detail
from veilframe.plans.cells import Cells, element_type
from veilframe.plans.rules import Each, Fields, Hash, Redact, Rule
from veilframe.plans.template import Template
from veilframe.sources.scratch import materialize

_PII_FULL_MATCH_PATTERN = rf"\A *+(?:{'|'.join(PII_PATTERNS.values())}) *+\z"
_COUNT_COLUMNS = ["filled", *(f"{kind}s" for kind in PII_PATTERNS), "whole"]
_FINDING_SCHEMA = ", ".join(
    ["path string", *(f"{name} bigint" for name in _COUNT_COLUMNS), "suggestion string"]
)


def scan_for_pii(df: DataFrame) -> DataFrame:
    """Return PII counts per string field `path`, such as "cards[].card_no", in one full scan.

    Counts the rows where the field is non-null (`filled`), contains `emails`, `phones`, `cards`
    or `ips`, or fully matches a PII pattern (`whole`). The `suggestion` is "hash" if most non-null
    rows are full matches, "redact" if any PII is found, and null otherwise.
    """
    leaves = (
        leaf
        for field in df.schema
        for leaf in _iter_text_fields(field.name, Cells.of(field))
    )
    findings = array(*(_build_finding(*leaf) for leaf in leaves)).cast(
        f"array<struct<{_FINDING_SCHEMA}>>"
    )
    return df.agg(findings.alias("findings")).select(inline("findings"))


def draft_template(df: DataFrame, key: str) -> Template:
    """Build a template from `scan_for_pii` suggestions. Add rules for names and ids manually."""
    rules = {"hash": Hash(key), "redact": Redact()}
    suggestions = scan_for_pii(df).select("path", "suggestion").dropna().collect()
    rules_by_path = {path: rules[suggestion] for path, suggestion in suggestions}
    return Template("draft", _build_field_rules("", df.schema, rules_by_path))


def find_linked_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find cross-table pairs of string fields that share values and so need the same rule and key.

    Field paths look like "users.cards[].card_no". `left_values`, `right_values` and
    `shared_values` count distinct non-empty strings, and `containment` is the fraction of the
    smaller field's values that are shared. Values are shuffled once, and pairs are generated per
    distinct set of fields rather than per value.
    """
    leaves = sorted(
        (
            (path, name, cells)
            for name, df in tables.items()
            for field in df.schema
            for path, cells in _iter_text_fields(
                f"{name}.{field.name}", Cells.of(field)
            )
        ),
        key=lambda leaf: leaf[0],
    )
    value_dfs = (
        _values(
            df,
            {
                i: cells
                for i, (_, table_name, cells) in enumerate(leaves)
                if table_name == name
            },
        )
        for name, df in tables.items()
    )
    field_ids = sort_array(collect_set("field")).alias("fields")
    field_sets_df = (
        reduce(DataFrame.union, value_dfs)
        .groupBy("value")
        .agg(field_ids)
        .groupBy("fields")
        .count()
    )
    field_sets_df = materialize(field_sets_df, "field-sets").withColumn(
        "left", explode("fields")
    )

    paths, table_names = (
        lit([leaf[i] for leaf in leaves]).cast("array<string>") for i in (0, 1)
    )
    left, right = col("left"), col("right")
    pairs_df = (
        field_sets_df.withColumn("right", explode("fields"))
        .where((left < right) & (table_names[left] != table_names[right]))
        .groupBy(left, right)
        .agg(F.sum("count").alias("shared_values"))
    )
    for side in ("left", "right"):
        pairs_df = pairs_df.join(
            field_sets_df.groupBy(left).sum("count").toDF(side, f"{side}_values"), side
        )
    containment = col("shared_values") / least("left_values", "right_values")
    return pairs_df.select(
        paths[left].alias("left_field"),
        paths[right].alias("right_field"),
        *(f"{prefix}_values" for prefix in ("left", "right", "shared")),
        containment.alias("containment"),
    )


def _values(df: DataFrame, fields: Mapping[int, Cells]) -> DataFrame:
    """Unpivot the fields into one row per `field` id and non-empty `value`, in a single scan."""

    def flatten_values(cells: Cells) -> Column:
        values = array(cells.values)
        for _ in range(cells.depth):
            values = flatten(array_compact(values))
        return values.cast("array<string>")

    structs = (
        struct(lit(field_id), flatten_values(cells))
        for field_id, cells in fields.items()
    )
    schema = "struct<field int, values array<string>>"
    entries = array(*(entry.cast(schema) for entry in structs)).cast(f"array<{schema}>")
    unpivoted_df = df.select(inline(entries))
    return unpivoted_df.select("field", explode("values").alias("value")).where(
        "value != ''"
    )


def _iter_text_fields(path: str, cells: Cells) -> Iterator[tuple[str, Cells]]:
    if isinstance(cells.dtype, StringType):
        yield path, cells
    elif isinstance(cells.dtype, ArrayType | MapType):
        yield from _iter_text_fields(f"{path}[]", cells.elements())
    elif isinstance(cells.dtype, StructType):
        for name in cells.dtype.names:
            yield from _iter_text_fields(f"{path}.{name}", cells.field(name))


def _build_finding(path: str, cells: Cells) -> Column:
    non_null_count = count_if(cells.any(isnotnull))
    pii_counts = [
        count_if(cells.any(partial(has_detail, kind=kind))) for kind in PII_PATTERNS
    ]
    full_match_count = count_if(
        cells.any(lambda text: text.rlike(_PII_FULL_MATCH_PATTERN))
    )
    suggestion = when(2 * full_match_count > non_null_count, "hash").when(
        any_of(n > 0 for n in pii_counts), "redact"
    )
    return struct(lit(path), non_null_count, *pii_counts, full_match_count, suggestion)


def _build_field_rules(
    prefix: str, schema: StructType, rules_by_path: Mapping[str, Rule]
) -> dict[str, Rule]:
    rules = {
        field.name: _build_rule(prefix + field.name, field.dataType, rules_by_path)
        for field in schema
    }
    return {name: rule for name, rule in rules.items() if rule}


def _build_rule(
    path: str, dtype: DataType, rules_by_path: Mapping[str, Rule]
) -> Rule | None:
    if isinstance(dtype, ArrayType | MapType):
        element_rule = _build_rule(f"{path}[]", element_type(dtype), rules_by_path)
        return element_rule and Each(element_rule)
    if isinstance(dtype, StructType):
        field_rules = _build_field_rules(f"{path}.", dtype, rules_by_path)
        return Fields(field_rules) if field_rules else None
    return rules_by_path.get(path)
