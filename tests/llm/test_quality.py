from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    create_labels_df,
    make_edge_case_documents,
    create_documents_df,
)
from tests.support import assert_same_rows, collect_rows
from veilframe.functions.logistic import sigmoid
from veilframe.llm.boosting import BoostingParams, Forest
from veilframe.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_classifier,
)
from veilframe.llm.quality_rules import fit_ngram_model
from veilframe.llm.training import Calibration, sample_labelled_texts


def make_mixed_quality_corpus(seed: int, n_docs: int) -> list:
    """Generate a corpus in which every fourth document is low quality."""
    generator = TextGenerator(seed)
    texts = (
        generator.prose(generator.randint(8, 30)) if n % 4 else generator.junk()
        for n in range(n_docs)
    )
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def training(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (None, 0),
        (5, None),
        (10_000, 0),
    ]
    documents = [
        *make_mixed_quality_corpus(17, 400),
        *make_edge_case_documents(TextGenerator(18)),
    ]
    return create_documents_df(spark, documents), create_labels_df(spark, labels)


@pytest.fixture(scope="module")
def ngram_model(training):
    return fit_ngram_model(*training)


@pytest.fixture(scope="module")
def classifier(training):
    return fit_quality_classifier(*training)


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (None, "d")]
    )
    invalid_labels = [(2, 0), (2, 1), (3, None), (5, 1), (None, 1)]
    labels = create_labels_df(spark, [(1, 1), (1, 1), (4, 0), *invalid_labels])
    sample_df = sample_labelled_texts(docs, labels, 10, seed=0).select(
        "doc_id", "label", "text"
    )
    assert sorted(sample_df.collect()) == [(1, 1, "a"), (4, 0, "")]
    assert sample_labelled_texts(docs, labels, 1, seed=0).count() == 1


def test_calibration_recovers_slope_and_offset():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 10, 20_000)
    calibration = Calibration.fit(
        margins, rng.random(20_000) < sigmoid(0.3 * margins - 1)
    )
    assert (calibration.slope, calibration.offset) == pytest.approx((0.3, -1), rel=0.1)


def test_base_counts_match_brute_force(spark, ngram_model):
    generator = TextGenerator(19)
    eight_gram = "a b c d e f g h"
    texts = [f"{eight_gram} x {eight_gram}", eight_gram, "a " * 8, "a " * 9]
    texts += ["l\nl\n\n\n \n \nl\r\nl", "<é> #1 & 50%"]
    texts += [f"{'a ' * 9}{generator.line(n_words)}" for n_words in (20, 21)] + [
        generator.line(19)
    ]
    documents = [*enumerate(texts), *make_edge_case_documents(generator)]
    rows = collect_rows(ngram_model.apply_rules(create_documents_df(spark, documents)))
    for row in rows:
        assert row.pop("kept") == (
            0.5 <= row.pop("score") <= 1 and not row["base_failed"]
        )
    expected = [
        {"doc_id": doc_id} | brute_force.base_counts(text) for doc_id, text in documents
    ]
    assert_same_rows(rows, expected)


def test_ngram_model_on_held_out_texts(spark, ngram_model):
    rows = collect_rows(
        ngram_model.apply_rules(
            create_documents_df(spark, make_mixed_quality_corpus(20, 300))
        )
    )
    assert sum(row["kept"] == (row["doc_id"] % 4 > 0) for row in rows) >= 297
    assert np.mean([row["score"] for row in rows]) == pytest.approx(0.75, abs=0.03)


def test_classifier_on_held_out_texts(spark, classifier):
    rows = collect_rows(
        classifier.score(create_documents_df(spark, make_mixed_quality_corpus(21, 300)))
    )
    assert sum((row["score"] >= 0.3) == (row["doc_id"] % 4 > 0) for row in rows) >= 297


def test_classifier_scores_all_edge_case_rows(spark, classifier):
    documents = make_edge_case_documents(TextGenerator(22))
    rows = collect_rows(classifier.score(create_documents_df(spark, documents)))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in documents
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_document_statistics_match_known_values(spark):
    docs = create_documents_df(
        spark, [(1, "Go go go, 42!\nGo go go, 42!\nend |"), (2, None)]
    )
    row, null_text_row = sorted(
        collect_rows(compute_document_statistics(docs)), key=lambda row: row["doc_id"]
    )
    assert (row["n_words"], row["n_lines"], row["distinct_words"]) == (10, 3, 0.6)
    assert (row["repeated_lines"], row["unfinished_lines"], row["digits"]) == (
        1 / 3,
        1 / 3,
        4 / 24,
    )
    assert set(null_text_row.values()) == {0, 2}


def test_flat_traversal_matches_per_tree_traversal():
    rows = np.random.default_rng(1).normal(size=(3000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.3)).astype(int)
    forest = Forest.fit(rows[:2500], labels[:2500], BoostingParams(trees=30, depth=3))

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (1 if row[features[node]] <= thresholds[node] else 2)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    margins = [
        forest.base + sum(traverse_tree(row, *tree) for tree in trees)
        for row in rows[2500:]
    ]
    scores = forest.probabilities(rows[2500:])
    assert scores == pytest.approx(sigmoid(np.array(margins)))
    assert np.mean((scores > 0.5) == labels[2500:]) > 0.97


def test_empty_training_set_yields_neutral_scores(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(1, TextGenerator(23).line(30))])
    for score_fn in (
        fit_ngram_model(empty_df, create_labels_df(spark, [])).apply_rules,
        fit_quality_classifier(empty_df, create_labels_df(spark, [])).score,
    ):
        assert score_fn(empty_df).collect() == []
        assert score_fn(docs).first()["score"] == 0.5
