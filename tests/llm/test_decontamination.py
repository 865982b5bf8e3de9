from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    make_edge_case_documents,
    create_documents_df,
)
from tests.support import assert_same_rows, collect_rows
from veilframe import SettingsError
from veilframe.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast_words", [1_000_000, 0])
def test_matches_brute_force(spark, as_if_huge, broadcast_words):
    generator = TextGenerator(7)
    short_words = generator.words(13)
    long_text = generator.line(40)
    items = [
        (1, " ".join(short_words)),
        (2, long_text),
        (2, long_text),
        (3, None),
        (4, "la " * 15),
        (5, ""),
    ]
    texts = [
        " ".join(
            "other" if n in edit_positions else word
            for n, word in enumerate(short_words)
        )
        for n_edits in (2, 3)
        for edit_positions in combinations(range(13), n_edits)
    ]
    texts += [
        f"{generator.prose(2)} {generator.edited(long_text, n)} {generator.prose(2)}"
        for n in range(16)
    ]
    texts += [
        " ".join(long_text.split()[span])
        for n in (12, 13)
        for span in (slice(n), slice(-n, None))
    ]
    texts += [
        long_text.upper().replace(" ", ",\n"),
        f"{long_text} {items[0][1]}",
        "la " * 300,
    ]
    documents = [
        *enumerate(texts),
        (None, long_text),
        (900, long_text),
        (900, long_text),
        *make_edge_case_documents(generator),
    ]

    seeds = SpacedSeeds(broadcast_words=broadcast_words)
    docs = create_documents_df(spark, documents)
    benchmark = create_benchmark_df(spark, items)
    actual = collect_rows(find_contamination(docs, benchmark, seeds))
    for row in actual:
        row["overlaps"] = sorted({overlap["item_id"] for overlap in row["overlaps"]})
    expected = []
    for doc_id, text in documents:
        item_ids = sorted(
            {
                item_id
                for item_id, item in items
                if brute_force.contains_benchmark_item(text, item)
            }
        )
        contamination = {
            "contaminated": bool(item_ids),
            "n_items": len(item_ids),
            "overlaps": item_ids,
        }
        expected.append({"doc_id": doc_id} | contamination)
    assert_same_rows(actual, expected)


def test_handles_short_items_and_null_item_ids(spark):
    items = [(1, "a b c d e f g h"), (2, "too short to count"), (None, "p q r s t u v")]
    documents = [
        (1, "X y: a b c d e f g h!"),
        (2, "a z c d e f g h"),
        (3, "too short to count"),
    ]
    docs = create_documents_df(spark, [*documents, (4, "p q r s t u v")])
    actual = collect_rows(find_contamination(docs, create_benchmark_df(spark, items)))
    assert {
        row["doc_id"]: row["overlaps"] for row in actual if row["contaminated"]
    } == {
        1: [{"first_word": 2, "last_word": 9, "item_id": 1}],
        4: [{"first_word": 0, "last_word": 6, "item_id": None}],
    }
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, items))
    assert_same_rows(
        collect_rows(clean_df), collect_rows(docs.where("doc_id IN (2, 3)"))
    )


def test_empty_tables(spark):
    rows = [(1, TextGenerator(8).line(20))]
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(SettingsError, match="can miss"):
        SpacedSeeds(masks=["111111"])
