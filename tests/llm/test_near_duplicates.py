from fractions import Fraction

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    make_edge_case_documents,
    create_documents_df,
)
from tests.support import assert_same_rows, collect_rows
from veilframe import SettingsError
from veilframe.llm import near_duplicates
from veilframe.llm.chosen_path import ChosenPathForest
from veilframe.llm.near_duplicates import (
    SimilarityParams,
    drop_near_duplicates,
    find_near_duplicates,
)
from veilframe.sources.scratch import materialize


def corpus() -> list:
    """Build near-threshold pairs, a transitive chain, a large cluster, copies and shared headers."""
    generator = TextGenerator(5)
    texts = ["Tiny TEXT", "tiny\ttext", "tiny text too", "École", "école"]
    for _ in range(40):
        words = generator.words(104)
        texts += [" ".join(words), " ".join(words[: generator.choice([88, 89])])]
    chain_words = generator.words(500)
    cluster_text = generator.line(150)
    header = generator.line(60)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 6)]
    texts += [
        generator.edited(cluster_text, generator.randint(1, 3)) for _ in range(120)
    ]
    texts += [f"{header} {generator.line(25)}" for _ in range(60)] + [
        generator.line(40)
    ] * 50
    generator.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents(generator)]


def test_matches_brute_force(spark):
    result = find_near_duplicates(
        create_documents_df(spark, corpus()), SimilarityParams(0.85)
    )
    assert_same_rows(
        collect_rows(result), brute_force.near_duplicates(corpus(), Fraction("0.85"))
    )


def test_matches_brute_force_with_small_leaf_and_block_sizes(spark):
    params = SimilarityParams(0.85, leaf_size=4, block_size=16)
    result = find_near_duplicates(create_documents_df(spark, corpus()), params)
    assert_same_rows(
        collect_rows(result), brute_force.near_duplicates(corpus(), Fraction("0.85"))
    )


def test_keeps_one_row_per_cluster(spark):
    generator = TextGenerator(6)
    text = generator.line(200)
    other_text = generator.line(50)
    documents = [
        (7, text),
        (3, generator.edited(text, 1)),
        (None, text),
        (5, other_text),
        (5, other_text),
    ]
    docs = create_documents_df(spark, [*documents, (8, None), (9, ""), (9, "")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [documents[1], (5, other_text), (8, None), (9, "")]
    assert (
        sorted((row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df))
        == expected
    )


def test_reads_texts_in_small_parquet_batches(spark, monkeypatch):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = {}

    def spy_materialize(df, label="step", **options):
        batch_sizes[label] = int(spark.conf.get(conf_key))
        return materialize(df, label, **options)

    monkeypatch.setattr(near_duplicates, "materialize", spy_materialize)
    find_near_duplicates(create_documents_df(spark, [(1, TextGenerator(7).line(20))]))
    assert max(batch_sizes["sketches"], batch_sizes["shingles"]) <= 256
    assert spark.conf.get(conf_key, None) is None


def test_empty_table(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_higher_recall_requires_more_trees():
    tree_counts = [
        ChosenPathForest(0.85, recall, 128).trees for recall in (0.9, 0.99, 0.999)
    ]
    assert tree_counts == sorted(set(tree_counts))
    assert ChosenPathForest(1, 0.999, 128).trees == 1


def test_rejects_invalid_settings():
    with pytest.raises(SettingsError, match="(?s)threshold.*recall"):
        SimilarityParams(threshold=0.1, recall=1)
