"""Test learned bands, adaptive bands, models and the name tagger against known ground truth."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.brute_force import roc_auc, min_squared_error, median_split_partitions
from tests.support import get_data_dir, collect_rows, collect_column
from veilframe import Template, deidentify, rules
from veilframe.operators import words
from veilframe.operators.name_tagger import NameTagger
from veilframe.risk.inference import infer_attribute
from veilframe.sources.tables import read_table
from veilframe.tuning import adaptive_bands as bands_module
from veilframe.tuning.adaptive_bands import compute_adaptive_bands
from veilframe.tuning.learned_bands import to_bucket_rule, learn_bands
from veilframe.tuning.utility import evaluate_utility


@pytest.mark.parametrize(
    ("dtype", "values"),
    [
        ("float", [170.0] * 50),
        ("float", [50.0, 250.0, 250.0, 170.5]),
        ("float", [50.0, *(200 + step / 2**14 for step in range(60))]),
        ("double", [1.5**step for step in range(80)]),
        ("int", [step**2 % 97 for step in range(120)]),
    ],
    ids=["constant", "few", "tight cluster", "wide", "whole numbers"],
)
def test_learned_bands_are_near_optimal_and_convert_to_bucket_rule(
    spark, dtype, values
):
    invalid = [None] if dtype == "int" else [None, float("nan"), float("-inf")]
    df = spark.createDataFrame(
        [(value,) for value in values + invalid], f"value {dtype}"
    )
    bands = learn_bands(df, "value", 6)
    assert len(bands) == min(6, len(set(values)))
    assert sum(band.error for band in bands) <= 1.07 * min_squared_error(values, 6)

    rule = to_bucket_rule(bands, df.schema["value"].dataType)
    bucketed_df = deidentify(df, Template("learned", {"value": rule})).dropna()
    counts_df = bucketed_df.groupBy("value").count().orderBy("value")
    assert collect_column(counts_df, "count") == [band.records for band in bands]


@pytest.mark.parametrize("k", [1, 30, 160])
def test_splits_of_oversized_groups_match_reference(spark, as_if_huge, k):
    rng = random.Random(k)
    points = [
        (rng.randrange(4), rng.random(), rng.randrange(-9, 9)) for _ in range(110)
    ]
    points += [(3, 0.5, 0)] * 55
    df = spark.createDataFrame([*points, (None, 1.0, 1)], "a int, b double, c long")
    actual = compute_adaptive_bands(df, ["a", "b", "c"], k).collect()
    assert sorted(map(tuple, actual)) == median_split_partitions(points, k)


def test_initial_splits_produce_multiple_groups_for_tasks(spark, monkeypatch):
    group_paths = []
    original_finish = bands_module._finish_in_tasks

    def finish_spy(cells_df, *args):
        group_paths.extend(collect_column(cells_df.select("path").distinct(), "path"))
        return original_finish(cells_df, *args)

    monkeypatch.setattr(bands_module, "_finish_in_tasks", finish_spy)
    actual = compute_adaptive_bands(spark.range(64), ["id"], k=4).collect()
    assert sorted(map(tuple, actual)) == median_split_partitions(
        [(n,) for n in range(64)], 4
    )
    assert sorted(group_paths) == ["LL", "LR", "RL", "RR"]


@pytest.fixture
def members(spark):
    """Return rows where `active` and `grade` correlate with age and `noise` is uninformative."""
    return spark.range(4000, numPartitions=2).selectExpr(
        "id",
        "id % 5 = 0 AS held_out",
        "int(pmod(hash(id), 80)) AS age",
        "if(id % 50 = 1, double('NaN'), pmod(hash(id, 1), 400)) AS noise",
        "age + pmod(hash(id, 2), 20) < 50 AS active",
        "char(65 + int((age + pmod(hash(id, 3), 10)) / 30)) AS grade",
    )


def test_coarse_bands_reduce_utility_and_held_out_labels_do_not_leak(members):
    def evaluate(df):
        template = Template("coarse", {"age": rules.Bucket([0, 10, 80])})
        return evaluate_utility(
            df, template, {}, ["age", "noise"], "active", "held_out"
        )

    utility = evaluate(members)
    aucs = dict(utility.quality.collect())
    test_rows = collect_rows(utility.scores.where("held_out"))
    assert aucs["raw_score"] > 0.97 and aucs["released_score"] < 0.7
    labels = [row["active"] for row in test_rows]
    for model, auc in aucs.items():
        assert auc == pytest.approx(
            roc_auc([r[model] for r in test_rows], labels), abs=1e-3
        )

    flipped_utility = evaluate(members.withColumn("active", expr("active != held_out")))
    expected = collect_column(utility.scores, "raw_score")
    assert collect_column(flipped_utility.scores, "raw_score") == pytest.approx(
        expected, abs=1e-6
    )


def test_inference_ignores_noise_feature_and_held_out_labels(members):
    attack = infer_attribute(members, ["noise", "age"], "grade", "held_out")
    accuracy = attack.accuracy.first()
    predictions_df = attack.guesses.orderBy("id")
    assert accuracy.held_out_rows == 800
    assert accuracy.model > 0.88 and accuracy.baseline < 0.45
    is_correct = [
        row["guess"] == row["grade"]
        for row in collect_rows(predictions_df)
        if row["held_out"]
    ]
    assert accuracy.model == pytest.approx(np.mean(is_correct))

    relabelled_df = members.withColumn("grade", expr("if(held_out, 'Z', grade)"))
    relabelled_attack = infer_attribute(
        relabelled_df, ["noise", "age"], "grade", "held_out"
    )
    assert collect_column(
        relabelled_attack.guesses.orderBy("id"), "guess"
    ) == collect_column(predictions_df, "guess")


def test_inference_predicts_majority_class_for_unseen_values_and_null_if_untrained(
    spark,
):
    rows = [
        ("a", "X", False),
        ("a", "X", False),
        (None, "Y", False),
        ("new", None, True),
    ]
    df = spark.createDataFrame(rows, "area string, grade string, held_out boolean")
    unseen = (
        infer_attribute(df, ["area"], "grade", "held_out")
        .guesses.where("held_out")
        .first()
    )
    assert (unseen.guess, unseen.confidence) == ("X", pytest.approx(2 / 3))
    untrained = infer_attribute(df.where("held_out"), ["area"], "grade", "held_out")
    assert untrained.guesses.select("guess", "confidence").collect() == [(None, None)]


@pytest.fixture(scope="module")
def notes(spark):
    return read_table(spark, get_data_dir("sf0.01"), "support_notes")


@pytest.fixture(scope="module")
def half(spark):
    names_df = read_table(spark, get_data_dir("sf0.01"), "users").select("name")
    return names_df.where("hash(name) % 2 = 0")


@pytest.fixture(scope="module")
def tagger(spark, notes, half):
    streets_df = read_table(spark, get_data_dir("sf0.01"), "user_profiles").select(
        "address.street"
    )
    known_entities = {"name": half, "street": streets_df}
    return NameTagger.fit(notes, known_entities, person="user_id", text="note_text")


def redacted(tagger, texts) -> list[str]:
    df = tagger.lexicon.sparkSession.createDataFrame(
        enumerate(texts), "id long, text string"
    )
    return collect_column(tagger.redact(df, text="text").orderBy("id"), "text")


# Synthetic sentences, names and streets; none of them appear in the sample tables.
UNSEEN_SENTENCES = [
    "The parcel was collected by {} at noon.",
    "We wrote to {}, who has not replied.",
    "Refund approved for {} after review.",
    "According to {} the invoice is wrong.",
]
UNSEEN_NAMES = [
    "Imogen Thackeray",
    "Ottoline",
    "Jan Willem Oudekerk",
    "NGOZI EZE",
    "Ирина Волкова",
    "佐藤花子",
]


def test_fully_redacts_unseen_names_and_streets_in_unseen_sentences(tagger):
    tags = dict.fromkeys(UNSEEN_NAMES, "[NAME]") | {"7 Foxglove Lane": "[STREET]"}
    cases = [(sentence, phrase) for sentence in UNSEEN_SENTENCES for phrase in tags]
    actual = redacted(tagger, [sentence.format(phrase) for sentence, phrase in cases])
    assert actual == [sentence.format(tags[phrase]) for sentence, phrase in cases]


def test_detects_lowercase_names_from_context(tagger):
    sentences = [
        "spoke with {} about a late fee.",
        "a relative, {}, rang on their behalf.",
    ]
    cases = [
        (sentence, name.lower()) for sentence in sentences for name in UNSEEN_NAMES
    ]
    actual = redacted(tagger, [sentence.format(name) for sentence, name in cases])
    assert actual == [sentence.format("[NAME]") for sentence, _ in cases]


def test_fully_redacts_known_names(tagger, half):
    names = collect_column(half.where("name RLIKE '^[A-Za-z]+,? [A-Za-z]+$'"), "name")
    texts = [
        f"queue 5 | {case_fn(name)} | 12"
        for name in names
        for case_fn in (str, str.lower)
    ]
    assert set(redacted(tagger, texts)) == {"queue 5 | [NAME] | 12"}


def test_unseen_sentences_without_pii_are_unchanged(tagger):
    non_pii_phrases = ["the courier", "our branch", "a colleague", "desk 4"]
    texts = [
        sentence.format(phrase)
        for sentence in UNSEEN_SENTENCES
        for phrase in non_pii_phrases
    ]
    texts += [
        "Nothing happened. Maybe later!",
        "Order 5512 shipped in 3 boxes.",
        "Thanks.",
    ]
    assert redacted(tagger, texts) == texts


def test_lexicon_does_not_limit_common_word_count_or_length(spark):
    text = " ".join([*(f"w{i}" for i in range(60_000)), "long" * 50])
    df = spark.createDataFrame(
        [(n, f"{text} own{n}") for n in range(4)], "id long, text string"
    )
    lexicon_df = words.lexicon(
        words.split(df, "text"), [df.select("text").limit(0)], "id", 0.5
    )
    assert lexicon_df.where("everyday").count() == 60_001


def test_tagger_redacts_held_out_member_names(notes, half, tagger):
    input_df = notes.withColumn("raw", col("note_text"))

    known_names = set(collect_column(half, "name"))
    pattern = "(?:Spoke with|A relative,) (.+?)(?: about|,)"
    is_redacted = [
        not any(word in row["note_text"] for word in name.split())
        for row in collect_rows(tagger.redact(input_df, text="note_text"))
        for name in set(re.findall(pattern, row["raw"] or "")) - known_names
    ]
    assert len(is_redacted) > 50 and np.mean(is_redacted) >= 0.95


def test_tagger_generalizes_to_unseen_names_and_streets(spark):
    # All notes, names and streets in this test are synthetic.
    rng = random.Random(5)

    def make_word() -> str:
        return "".join(
            rng.choice("bdfgklmnprstvž") + rng.choice("aeiouø") for _ in range(4)
        )

    def make_entities() -> dict[str, str]:
        street = f"{rng.randint(1, 200)} {make_word().title()} {rng.choice(['Road', 'Close'])}"
        return {
            "name": f"{make_word()} {make_word()}".title(),
            "street": street,
            "thing": make_word(),
        }

    sentences = [
        "Rang {name} about the {thing} form.",
        "{name} moved to {street}, by Monday",
        "Parcel 77 went to {street}.\r\nThe {thing} desk knows 🙂 ",
    ]
    known_entities = [make_entities() for _ in range(300)]
    texts = [rng.choice(sentences).format(**entities) for entities in known_entities]
    # Neighbours' names use a separate sentence pattern and are not in any lookup table.
    neighbour_sentence = "A neighbour ({name}) called."
    texts += [neighbour_sentence.format(**make_entities()) for _ in range(60)]

    def make_df(texts):
        return spark.createDataFrame(list(enumerate(texts)), "id long, text string")

    tags = {"name": "[NAME]", "street": "[STREET]"}
    unchanged = [None, "", " ", "🙂"]
    phrases = {
        kind: make_df(entities[kind] for entities in known_entities).drop("id")
        for kind in tags
    }
    tagger = NameTagger.fit(make_df(texts), phrases, person="id", text="text")

    cases = [
        (sentence, make_entities())
        for sentence in [*sentences, neighbour_sentence] * 10
    ]
    cases.append(((sentences[0] + " ") * 3000, make_entities()))
    unseen_df = make_df(
        [sentence.format(**entities) for sentence, entities in cases] + unchanged
    )
    actual = collect_column(tagger.redact(unseen_df, text="text").orderBy("id"), "text")
    assert (
        actual
        == [sentence.format(**entities | tags) for sentence, entities in cases]
        + unchanged
    )
