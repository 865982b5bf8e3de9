from fractions import Fraction

import pytest
from pyspark.sql.functions import col, udf

from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    make_edge_case_documents,
    create_documents_df,
)
from tests.support import assert_same_rows, collect_rows, settings
from veilframe import SettingsError
from veilframe.llm import similar_lines
from veilframe.llm.similar_lines import remove_similar_lines
from veilframe.sources.scratch import materialize


def corpus() -> list:
    generator = TextGenerator(4)
    lines = ["", " \t", "a b c d", "A b\tc d e\r", "d c b a a", "a b c", "solo", "SOLO"]
    for size in (3, 9, 20, 45, 76, 84, 300):
        line = generator.line(size)
        lines += [
            generator.edited(line, generator.randint(0, size // 6 + 1))
            for _ in range(12)
        ]
        lines += [
            f"{line} {generator.line(n_extra)}"
            for n_extra in range(size // 4 - 1, size // 4 + 2)
        ]
    common_line = generator.line(30)
    lines += [
        generator.edited(common_line, generator.randint(0, 3)) for _ in range(400)
    ]
    generator.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    return [*enumerate(texts), *make_edge_case_documents(generator)]


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_matches_brute_force(spark, as_if_huge, threshold):
    result = remove_similar_lines(
        create_documents_df(spark, corpus()), float(threshold)
    )
    assert_same_rows(
        collect_rows(result),
        brute_force.expected_line_dedup(corpus(), Fraction(threshold)),
    )


def test_deduplicates_against_previously_removed_lines(spark):
    documents = [(1, "a b c d"), (2, "a b c d e\n\nkept"), (3, "b c d e")]
    result = collect_rows(remove_similar_lines(create_documents_df(spark, documents)))
    assert {row["doc_id"]: row["text"] for row in result} == {
        1: "a b c d",
        2: "\nkept",
        3: "",
    }


def test_matches_lines_at_threshold_for_all_lengths(spark):
    texts = []
    for size in range(4, 130):
        words = [f"w{size}x{n}" for n in range(size + size // 4)]
        texts += sorted(
            [" ".join(words[:size]), " ".join(words)], reverse=size % 2 == 0
        )
    result = collect_rows(
        remove_similar_lines(create_documents_df(spark, enumerate(texts)))
    )
    removed_counts = {row["doc_id"]: row["n_removed"] for row in result}
    assert removed_counts == {doc_id: doc_id % 2 for doc_id in range(len(texts))}


def test_computes_counts_and_signatures_in_single_scan(spark, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    reads_by_step = {}

    def read_text(doc_id):
        read_count.add(1)
        return f"line {doc_id}"

    def spy_materialize(df, label="step", **options):
        materialized_df = materialize(df, label, **options)
        reads_by_step[label] = read_count.value
        return materialized_df

    monkeypatch.setattr(similar_lines, "materialize", spy_materialize)
    text_col = udf(read_text).asNondeterministic()("id").alias("text")
    remove_similar_lines(
        spark.range(5, numPartitions=1).select(col("id").alias("doc_id"), text_col)
    )
    assert reads_by_step["lines"] == 5


def test_materializes_only_one_hash_prefix_per_word_set(spark, monkeypatch):
    hash_row_counts = []

    def spy_materialize(df, label="step", **options):
        materialized_df = materialize(df, label, **options)
        if {"prefix", "words"} & set(df.columns):
            hash_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(similar_lines, "materialize", spy_materialize)
    documents = [(1, "a b c d\nd c b a"), (2, "A\tb c d\na b c d e\nkept\r")]
    result = collect_rows(remove_similar_lines(create_documents_df(spark, documents)))
    assert {row["doc_id"]: row["text"] for row in result} == {1: "a b c d", 2: "kept\r"}
    assert hash_row_counts == [3]


@pytest.mark.parametrize("bucket_bits", [8, 13])
def test_prefixes_contain_rarest_words(spark, bucket_bits):
    # Synthetic hashes in distinct buckets. Each line has three shared words and one unique word.
    hashes = [(n - 128 << 56) + n for n in range(0, 256, 5)]
    rows = [
        (doc_id, 0, 0, [*hashes[:3], rare_hash])
        for doc_id, rare_hash in enumerate(hashes[3:])
    ]
    hashed_df = spark.createDataFrame(
        rows, "doc long, version int, line int, words array<long>"
    )
    with settings(spark, similar_lines._WORD_COUNT_CONF):
        signatures = collect_rows(
            similar_lines._compute_signatures(hashed_df, Fraction(4, 5), bucket_bits)
        )
    assert [len(row["prefix"]) for row in signatures] == [1] * len(rows)
    assert len({row["prefix"][0] for row in signatures}) == len(rows)


def test_empty_table(spark):
    assert remove_similar_lines(create_documents_df(spark, [])).collect() == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(SettingsError, match="threshold"):
        remove_similar_lines(create_documents_df(spark, []), 0)
