import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    make_edge_case_documents,
    create_documents_df,
)
from tests.support import assert_same_rows, collect_rows
from veilframe.llm import repeated_bytes
from veilframe.llm.cutting import cut_spans
from veilframe.llm.repeated_bytes import remove_repeated_bytes
from veilframe.llm.run_length_index import RunLengthIndex, build_suffix_array
from veilframe.llm.texts import Texts


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", max_size=12), min_size=1, max_size=6))
def test_matching_statistics_reference_preceding_suffix(texts):
    symbols = [
        symbol
        for n, text in enumerate(texts)
        for symbol in [*text.encode(), n - len(texts)]
    ]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lengths, sources = RunLengthIndex.of(
        Texts.of(pa.array(texts))
    ).matching_statistics()
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        assert lengths[start] == len(
            os.path.commonprefix([symbols[prev_start:], symbols[start:]])
        )
        assert not lengths[start] or sources[start] == prev_start


def test_duplicate_texts_do_not_increase_run_count():
    text = TextGenerator(1).line(30)
    single_index, duplicated_index = (
        RunLengthIndex.of(Texts.of(pa.array([text] * n_copies)))
        for n_copies in (1, 200)
    )
    assert len(duplicated_index.heads) == len(single_index.heads)


def test_suffix_array_handles_ranks_too_large_to_pack():
    symbols = np.array([5, 1 << 22, 5, 1 << 22, 5, 0])
    assert build_suffix_array(symbols).tolist() == [5, 4, 2, 0, 3, 1]


def corpus() -> list:
    generator = TextGenerator(2)
    passage = generator.prose(12)
    header = generator.line(11)[:60]
    texts = [
        f"{generator.prose(3)} {passage[n * 7 :]} {generator.prose(2)}"
        for n in range(15)
    ]
    texts += [f"{header} {generator.prose(4)}" for _ in range(30)]
    texts += [generator.edited(passage, 2) for _ in range(20)] + [passage] * 12
    texts += [
        "ab" * 400,
        "é" * 51,
        "é" * 50,
        generator.line(9) * 7,
        passage[:99],
        passage + passage,
    ]
    texts += ["k" * 50 + "l" * 10, "l" * 40 + "m" * 5, "k" * 50 + "l" * 50]
    generator.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents(generator)]


@pytest.mark.parametrize("length, pieces_per_key", [(100, 512), (100, 4), (12, 512)])
def test_matches_brute_force(spark, as_if_huge, length, pieces_per_key):
    result = remove_repeated_bytes(
        create_documents_df(spark, corpus()), length, pieces_per_key
    )
    assert_same_rows(
        collect_rows(result), brute_force.expected_byte_dedup(corpus(), length)
    )


def test_emits_one_span_per_duplicate_document(spark, monkeypatch):
    text = TextGenerator(3).line(300)
    captured_spans = []

    def spy_cut_spans(docs, spans):
        captured_spans.extend(
            (row["doc"], row["start"], row["end"]) for row in collect_rows(spans)
        )
        return cut_spans(docs, spans)

    monkeypatch.setattr(repeated_bytes, "cut_spans", spy_cut_spans)
    documents = list(enumerate([text] * 30))
    result = remove_repeated_bytes(
        create_documents_df(spark, documents), pieces_per_key=8
    )
    assert sorted(captured_spans) == [
        (doc_id, 0, len(text.encode())) for doc_id in range(1, 30)
    ]
    assert_same_rows(
        collect_rows(result), brute_force.expected_byte_dedup(documents, 100)
    )


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "short")]])
def test_handles_empty_table_and_short_texts(spark, documents):
    result = remove_repeated_bytes(create_documents_df(spark, documents))
    assert_same_rows(
        collect_rows(result), brute_force.expected_byte_dedup(documents, 100)
    )
