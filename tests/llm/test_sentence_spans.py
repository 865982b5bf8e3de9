import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    make_edge_case_documents,
    create_documents_df,
)
from tests.support import assert_same_rows, collect_rows
from veilframe.llm.sentence_spans import SentenceSpans, remove_repeated_spans


def test_removes_only_later_occurrence_of_span(spark):
    documents = [
        (2, 'New start. One two. Three "four!"\nFive six? The end.'),
        (1, 'One two.  Three "four!" Five six?'),
        (3, "One two. Five six? Too few in a row."),
    ]
    result = remove_repeated_spans(
        create_documents_df(spark, documents), SentenceSpans(3, 6, 50)
    )
    assert {row["doc_id"]: row["text"] for row in collect_rows(result)} == dict(
        documents
    ) | {2: "New start. The end."}


@pytest.mark.parametrize("spans", [SentenceSpans(), SentenceSpans(2, 1, 10)])
def test_matches_brute_force(spark, as_if_huge, spans):
    generator = TextGenerator(3)
    passage = generator.prose(10)
    long_sentence = generator.line(60)
    texts = [
        f"{generator.prose(4)}\n{passage}\n{generator.prose(3)}" for _ in range(30)
    ]
    texts += [generator.edited(passage, 1) for _ in range(10)] + [
        generator.prose(9) for _ in range(10)
    ]
    texts += [f"{generator.prose(2)} {long_sentence}" for _ in range(3)]
    texts += [
        "Yes. " * 200,
        (generator.prose(6) + " ") * 3,
        "Yes. No. Yes.",
        "Yes. No. Yes.",
    ]
    generator.shuffle(texts)
    documents = [*enumerate(texts), *make_edge_case_documents(generator)]
    assert_same_rows(
        collect_rows(
            remove_repeated_spans(create_documents_df(spark, documents), spans)
        ),
        brute_force.expected_span_dedup(
            documents, spans.sentences, spans.min_words, spans.enough_words
        ),
    )


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_no_sentences(spark, documents):
    result = remove_repeated_spans(create_documents_df(spark, documents))
    assert [row["text"] for row in collect_rows(result)] == [""] * len(documents)
