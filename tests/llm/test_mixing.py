from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    make_edge_case_documents,
    create_documents_df,
)
from tests.support import assert_same_rows, collect_rows
from veilframe.llm.mixing import assign_cyclic_weights, plan_mix

SOURCES = ["", "B", "a", "hot", "é", "～", "\U0001f642", None]
WEIGHTS = dict(zip(SOURCES, [5, 2, 1, 5, 2, 1, 5, 2]))


def create_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def test_weights_cycle_in_code_point_order(spark):
    docs = create_documents_df(spark, [(1, "a")] * 16, source=SOURCES[::-1] * 2)
    assert dict(assign_cyclic_weights(docs, [5, 2, 1]).collect()) == WEIGHTS


@pytest.mark.parametrize(
    "weights, max_epochs, budget",
    [(WEIGHTS, 3, None), ({"hot": 1, "a": 9, "B": 0, "absent": 4}, 1.5, 10**9)],
)
def test_each_source_is_within_half_a_document_of_target(
    spark, as_if_huge, weights, max_epochs, budget
):
    generator = TextGenerator(9)
    sources = generator.choices(SOURCES, [1, 30, 30, 200, 4, 30, 8, 20], k=3000)
    texts = [generator.line(generator.randint(0, 40)) for _ in sources]
    docs = create_documents_df(spark, enumerate(texts), source=sources)
    mix = plan_mix(docs, create_weights_df(spark, weights), max_epochs, budget)
    rows = collect_rows(mix.report(docs))

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row["size"] == len(texts[row["doc_id"]].split())
        source_sizes[sources[row["doc_id"]]] += row["size"]
        sampled_sizes[sources[row["doc_id"]]] += row["taken"]
    targets = brute_force.allocate_budget(
        source_sizes, weights, max_epochs, budget or source_sizes.total()
    )
    assert len(rows) == len(texts)
    for row in rows:
        source = sources[row["doc_id"]]
        assert row["source_size"] == source_sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert abs(row["copies"] - targets[source] / source_sizes[source]) < 1
        assert abs(sampled_sizes[source] - targets[source]) <= 20
    sampled_counts = Counter(row["doc_id"] for row in collect_rows(mix.sample(docs)))
    assert sampled_counts == Counter({row["doc_id"]: row["copies"] for row in rows})


def test_edge_case_mix_is_independent_of_partitioning(spark):
    generator = TextGenerator(10)
    documents = [
        *make_edge_case_documents(generator),
        *enumerate(generator.prose(300) for _ in range(60)),
    ]
    docs = create_documents_df(spark, documents, source=["blank", *[None, "a"] * 37])
    baseline, repartitioned, reseeded = (
        collect_rows(
            plan_mix(df, assign_cyclic_weights(df, [5, 2, 1]), seed=seed).report(df)
        )
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert Counter(row["doc_id"] for row in baseline) == Counter(
        doc_id for doc_id, _ in documents
    )
    assert [row["target"] for row in baseline if row["source_size"] == 0] == [0]
    assert_same_rows(baseline, repartitioned)
    assert sorted(map(repr, baseline)) != sorted(map(repr, reseeded))


def test_empty_table(spark):
    docs = create_documents_df(spark, [], source=[])
    mixed_df = plan_mix(docs, assign_cyclic_weights(docs, [1])).sample(docs)
    assert (mixed_df.columns, mixed_df.collect()) == (docs.columns, [])
