from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    TOXIC_WORDS,
    TextGenerator,
    create_labels_df,
    make_edge_case_documents,
    create_documents_df,
)
from tests.support import assert_same_rows, collect_rows
from veilframe.llm.toxicity import fit_toxicity, maximal_segments


def find_max_scoring_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the top-scoring segment by brute force (shortest on ties), then recurse on both sides."""
    spans = [
        (a, b)
        for a, b in combinations(range(start, end + 1), 2)
        if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    best = (a, b - 1, sum(scores[a:b]))
    return [
        *find_max_scoring_segments(scores, start, a),
        best,
        *find_max_scoring_segments(scores, b, end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert maximal_segments(hits, -2) == find_max_scoring_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(12)
    texts = [generator.prose(15) if n % 5 else generator.toxic(15) for n in range(400)]
    # Duplicates of a toxic document must not cause its benign words to be learned as toxic.
    duplicate_text = f"{generator.toxic(3)} gardening club"
    documents = [
        *enumerate(texts + [duplicate_text] * 30),
        *make_edge_case_documents(generator),
    ]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(430)]
    labels += [(1, 1), (None, 1), (2, None), (10_000, 0), (10_020, 0), (777_777, 1)]
    return fit_toxicity(
        create_documents_df(spark, documents), create_labels_df(spark, labels)
    )


def test_held_out_accuracy(spark, model):
    generator = TextGenerator(13)
    texts = [
        (generator.prose if n % 2 else generator.toxic)(generator.randint(2, 60))
        for n in range(300)
    ]
    rows = collect_rows(model.score(create_documents_df(spark, enumerate(texts))))
    assert sum((row["score"] >= 0.7) == (row["doc_id"] % 2 == 0) for row in rows) >= 297


def test_finds_all_toxic_passages_in_long_document(spark, model):
    generator = TextGenerator(14)
    passage = " ".join(TOXIC_WORDS[:3]).upper() + "!"
    text = f"{generator.line(30_000)} {passage} {generator.line(30_000)} {passage}"
    (row,) = collect_rows(model.score(create_documents_df(spark, [(1, text)])))
    spans = [
        (passage["first_word"], passage["last_word"]) for passage in row["passages"]
    ]
    assert spans == [(30_000, 30_002), (60_003, 60_005)] and row["score"] > 0.7


def test_edge_case_rows_are_non_toxic_and_preserved(spark, model):
    documents = [
        *make_edge_case_documents(TextGenerator(15)),
        (1, "gardening club and gardening club"),
    ]
    rows = collect_rows(model.score(create_documents_df(spark, documents)))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in documents
    )
    assert all(0 <= row["score"] < 0.1 and row["passages"] == [] for row in rows)
    filtered_df = model.drop_toxic(
        create_documents_df(spark, [*documents, (None, TextGenerator(16).toxic(4))])
    )
    assert_same_rows(
        collect_rows(filtered_df), collect_rows(create_documents_df(spark, documents))
    )


@pytest.mark.parametrize("labels, score", [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)])
def test_score_falls_back_to_prior_without_toxic_labels(spark, labels, score):
    documents_df = create_documents_df(spark, [(1, "some words"), (2, None)])
    baseline_model = fit_toxicity(documents_df, create_labels_df(spark, labels))
    assert [
        row["score"] for row in collect_rows(baseline_model.score(documents_df))
    ] == pytest.approx([score] * 2)
    assert baseline_model.score(create_documents_df(spark, [])).collect() == []
