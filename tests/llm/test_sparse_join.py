import pytest

from veilframe.llm.sparse_join import build_bloom_filter, sparse_anti_join, sparse_join

pytestmark = pytest.mark.usefixtures("as_if_huge")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probe_df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 100)
    filtered_df = probe_df.where(build_bloom_filter(lookup_df, ["id"]))
    assert (
        filtered_df.where("id % 100 = 0").count() == 1000 and filtered_df.count() < 6000
    )


@pytest.mark.parametrize("most_word_bits", [20, 0])
def test_joins_are_exact_with_and_without_bloom_filter(
    spark, monkeypatch, most_word_bits
):
    monkeypatch.setattr("veilframe.llm.sparse_join._MOST_WORD_BITS", most_word_bits)
    probe_df = spark.range(3000).selectExpr("id % 1000 AS id")
    lookup_df = spark.range(0, 2000, 10)
    assert (build_bloom_filter(lookup_df, ["id"]) is None) == (most_word_bits == 0)
    assert sparse_join(probe_df, lookup_df, ["id"]).count() == 300
    assert sparse_anti_join(probe_df, lookup_df, ["id"]).count() == 2700
