"""Tests for the built-in jobs and the pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    create_labels_df,
    make_edge_case_documents,
    create_documents_df,
)
from tests.llm.test_token_files import get_tokenizer_path
from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_rows,
    read_source_rows,
    collect_column,
)
from veilframe.llm import queries
from veilframe.sources.scratch import materialize


def write_tables(spark, data_dir, documents, toxicity_labels, benchmark_items) -> str:
    sources = [[None, "a", "b"][index % 3] for index in range(len(documents))]
    tables = {
        "documents": create_documents_df(spark, documents, source=sources),
        "labels": create_labels_df(spark, toxicity_labels).withColumnRenamed(
            "label", "toxic"
        ),
        "benchmark": create_documents_df(spark, benchmark_items).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator(24)
    texts = [generator.prose(30) if n % 5 else generator.toxic(30) for n in range(300)]
    item = generator.line(20)
    texts += [
        generator.edited(texts[1], 1),
        texts[2],
        f"{generator.prose(9)} {generator.edited(item, 1)}",
    ]
    documents = [*enumerate(texts), *make_edge_case_documents(generator)]
    toxicity_labels = [(n, int(n % 5 == 0)) for n in range(300)]
    data_dir = write_tables(
        spark, tmp_path, documents, toxicity_labels, [(1, item), (None, None)]
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    raw, non_toxic, deduplicated, decontaminated, mixed, tokenized = (
        Counter(collect_column(df, "doc_id")) for df in stage_dfs
    )
    assert raw - non_toxic == Counter(range(0, 300, 5))
    assert non_toxic - deduplicated == Counter([300, 301, 10_020, None])
    assert deduplicated - decontaminated == Counter([302])
    assert mixed.keys() <= decontaminated.keys() and max(
        mixed[n] for n in range(300)
    ) in (2, 3)
    assert tokenized == mixed


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert (result.columns, result.collect()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        [],
    )


@pytest.fixture(scope="module")
def sample():
    rows = read_source_rows(get_data_dir("sf0.01"), "documents")
    return sorted((row["doc_id"], row["text"]) for row in rows)


def test_near_duplicates_on_sample_data(spark, sample):
    actual = collect_rows(queries.near_duplicate_classes(spark, get_data_dir("sf0.01")))
    assert_same_rows(actual, brute_force.near_duplicates(sample, Fraction("0.85")))


def test_repeated_bytes_on_sample_data(spark, sample):
    expected = brute_force.expected_byte_dedup(sample, 100)
    for row in expected:
        row["n_spans"] = len(row.pop("removed"))
        row["kept_sha256"] = hashlib.sha256(row.pop("kept")).hexdigest()
    assert_same_rows(
        collect_rows(queries.repeated_byte_digests(spark, get_data_dir("sf0.01"))),
        expected,
    )


def test_base_counts_on_sample_data(spark, sample):
    rows = collect_rows(queries.quality_verdicts(spark, get_data_dir("sf0.01")))
    labels = read_source_rows(get_data_dir("sf0.01"), "labels")
    predictions = {row["doc_id"]: row["kept"] for row in rows if not row["base_failed"]}
    is_correct = [
        predictions[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in predictions
    ]
    assert np.mean(is_correct) >= 0.98
    expected = [
        {"doc_id": doc_id} | brute_force.base_counts(text) for doc_id, text in sample
    ]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )


def test_token_digests_on_sample_data(spark, sample):
    encode = Tokenizer.from_file(get_tokenizer_path()).encode
    expected = []
    offset = 0
    for doc_id, text in sample:
        token_ids = np.array([*encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(queries.token_digests(spark, get_data_dir("sf0.01")).collect())
        == expected
    )


@pytest.mark.parametrize(
    "job, label, modulo, remainder, threshold",
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, sample, job, label, modulo, remainder, threshold
):
    labels = {
        row["doc_id"]: row[label]
        for row in read_source_rows(get_data_dir("sf0.01"), "labels")
    }
    rows = collect_rows(job(spark, get_data_dir("sf0.01")))
    assert len(rows) == len(sample)
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % modulo == remainder
        )
        assert row["predicted"] == (row["score"] >= threshold)
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        >= 0.95
    )
