"""Small test cases with hand-computed expected results. All people and IDs are synthetic."""

import pytest
from pyspark.sql.functions import col, timestamp_micros

from tests.support import hashed
from veilframe import Template, keyring, rules
from veilframe.operators import catalogue, free_text, profile, timelines
from veilframe.risk import anonymity, linkage
from veilframe.tuning.band_reports import compute_change_impact

KEYS = keyring(hash="test-hash-key")
EXACT = Template("exact", {})
DECADES = Template("decades", {"age": rules.FloorDivide(10)})


@pytest.fixture
def table(spark):
    return lambda columns, rows: spark.sql(
        f"SELECT * FROM VALUES {rows} AS listed({columns})"
    )


@pytest.fixture
def patients(table):
    return table(
        "person, age, grade",
        "('a', 31, 'A'), ('a', 31, 'A'), ('b', 31, 'B'), ('c', 35, 'B'), ('d', 52, NULL), "
        "('d', 52, NULL)",
    )


def collect_sorted_tuples(df, select_exprs: str) -> list[tuple]:
    return sorted(
        map(tuple, df.selectExpr(*select_exprs.split(", ")).collect()), key=str
    )


def test_class_sizes(patients):
    sizes_df = anonymity.compute_class_sizes(patients, ["age"])
    assert collect_sorted_tuples(
        sizes_df, "class_size, classes, records, share_at_most"
    ) == [
        (1, 1, 1, 1 / 6),
        (2, 1, 2, 3 / 6),
        (3, 1, 3, 1.0),
    ]


def test_class_diversity(patients):
    diversity_df = anonymity.compute_class_diversity(patients, ["age"], "grade")
    assert collect_sorted_tuples(
        diversity_df, "age, records, known, values, top_share, distance"
    ) == [
        pytest.approx((31, 3, 3, 2, 2 / 3, 1 / 6)),
        (35, 1, 1, 1, 1.0, 0.5),
        (52, 2, 0, 0, None, None),
    ]


def test_suppression_counts_people_not_rows(patients):
    released_df = anonymity.suppress_small_classes(
        patients, ["age"], "person", k=2
    ).distinct()
    assert collect_sorted_tuples(released_df, "person, age, suppressed") == [
        ("a", 31, False),
        ("b", 31, False),
        ("c", None, True),
        ("d", None, True),
    ]


def test_selects_minimal_acceptable_generalisation(patients):
    levels = {"age": [rules.Keep(), rules.FloorDivide(10), rules.Nullify()]}
    candidates_df = anonymity.search_generalisations(
        patients, levels, k=2, max_percent_at_risk=10
    )
    assert collect_sorted_tuples(
        candidates_df, "age_level, classes, at_risk, acceptable, chosen"
    ) == [
        (0, 3, 1, False, False),
        (1, 2, 0, True, True),
        (2, 1, 0, True, False),
    ]


def test_singling_out_risk(patients):
    risk_df = linkage.compute_singling_out_risk(
        patients, "person", ["age"], [EXACT, DECADES]
    )
    assert collect_sorted_tuples(
        risk_df, "detail, events, revealing, exposed, people"
    ) == [
        ("decades", 6, 2, 1, 4),
        ("exact", 6, 3, 2, 4),
    ]


def test_linkage_risk(table, patients):
    external_df = table("firm, age", "('x', 31), ('x', 35), ('x', 59), ('x', NULL)")
    risk_df = linkage.compute_linkage_risk(
        patients, external_df, ["age"], "firm", [EXACT, DECADES]
    )
    assert collect_sorted_tuples(
        risk_df, "detail, contacts, matched, singled_out, mean_risk"
    ) == [
        ("decades", 4, 3, 0, pytest.approx((1 / 4 + 1 / 4 + 1 / 2) / 4)),
        ("exact", 4, 2, 1, pytest.approx((1 / 3 + 1) / 4)),
    ]


def test_timeline_gaps(table):
    rows = "('a', 1, 5), ('a', 1, 5), ('a', 2, 9), ('a', 3, 6), ('b', 4, 1)"
    raw_events_df = table("person, id, at", rows)
    events_df = raw_events_df.withColumn("at", timestamp_micros("at"))
    gaps_df = timelines.timeline_gaps(events_df, person="person", event="id", at="at")
    assert collect_sorted_tuples(
        gaps_df, "person, events, unix_micros(first_at), span_us, longest_gap_us"
    ) == [
        ("a", 3, 5, 4, 3),
        ("b", 1, 1, 0, None),
    ]


def test_version_history(table):
    changes_df = table(
        "person, at, number, gone, town",
        "('a', 1, 1, false, 'X'), ('a', 2, 2, false, 'X'), ('a', 3, 3, false, 'Y'), "
        "('a', 4, 4, true, NULL), ('a', 6, 5, false, 'Y')",
    )
    history_df = timelines.version_history(
        changes_df,
        person="person",
        at="at",
        sequence="number",
        values=["town"],
        is_delete=col("gone"),
    )
    assert collect_sorted_tuples(
        history_df, "version_no, town, valid_from, valid_to"
    ) == [
        (1, "X", 1, 3),
        (2, "Y", 3, 4),
        (3, "Y", 6, None),
    ]


def test_catalogue_tags_describe_and_protect_columns(table, patients):
    tags_df = table(
        "column_path, description, is_private, security_level",
        "('t.person', 'Who', true, 9), ('t.grade', NULL, true, 2), ('u.age', 'Years', false, 0)",
    )
    tagged_df = catalogue.attach_tags(patients, "t", tags_df)
    metadata_df = catalogue.describe_columns(tagged_df)
    assert collect_sorted_tuples(
        metadata_df, "ordinal, column_name, description, security_level, filled"
    ) == [
        (1, "person", "Who", 9, 6),
        (2, "age", None, None, 6),
        (3, "grade", None, 2, 4),
    ]
    masking_rules = catalogue.template_for_clearance(
        tagged_df.schema, 2, "hash"
    ).columns
    assert masking_rules == {"person": rules.Hash("hash"), "age": rules.Nullify()}


def test_redacts_own_names_and_finds_residual_ids(table):
    people_df = table("person, name", "('11111', 'Ann Lee'), ('22222', 'Bo')")
    notes_df = table(
        "id, person, text",
        "(1, '11111', 'ANN LEE met Bo: 22222, 22222, 11111'), (2, '22222', 'Ann Lee 111111')",
    )
    column_kwargs = {"person": "person", "text": "text"}
    redacted_df = free_text.redact_own_names(
        notes_df, people_df, KEYS["hash"], name="name", **column_kwargs
    )
    assert collect_sorted_tuples(redacted_df, "id, text, replaced") == [
        (1, f"[{hashed('Ann Lee')}] met Bo: 22222, 22222, 11111", 1),
        (2, "Ann Lee 111111", 0),
    ]
    residual_ids_df = free_text.find_residual_ids(
        notes_df, people_df, note="id", **column_kwargs
    )
    assert collect_sorted_tuples(residual_ids_df, "id, hits, people, own_id") == [
        (1, 3, 2, True)
    ]


def test_release_profile(patients):
    template = Template("bands", {"age": rules.Bucket([30, 40])})
    profile_df = profile.release_profile(patients, template, KEYS, ["age", "grade"])
    columns = "column_name, nulls_before, nulls_after, distinct_before, distinct_after, unchanged"
    assert collect_sorted_tuples(profile_df, columns) == [
        ("age", 0, 2, 3, 1, 0),
        ("grade", 2, 2, 2, 2, 4),
    ]


def test_change_impact(patients):
    old, new = (
        Template("bands", {"age": rules.Bucket([0, edge, 99])}) for edge in (40, 33)
    )
    assert collect_sorted_tuples(
        compute_change_impact(patients, old, new, k=2),
        "old_age, new_age, records, exposed",
    ) == [
        (1, 1, 3, False),
        (1, 2, 1, True),
        (2, 2, 2, False),
    ]
