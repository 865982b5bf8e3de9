"""Predefined jobs over a directory containing the `documents`, `labels` and `benchmark` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from veilframe.llm.decontamination import find_contamination
from veilframe.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from veilframe.llm.near_duplicates import SimilarityParams, find_near_duplicates
from veilframe.llm.quality_classifier import fit_quality_classifier
from veilframe.llm.quality_rules import fit_ngram_model
from veilframe.llm.repeated_bytes import remove_repeated_bytes
from veilframe.llm.sentence_spans import remove_repeated_spans
from veilframe.llm.similar_lines import remove_similar_lines
from veilframe.llm.token_files import read_token_files, write_token_files
from veilframe.llm.toxicity import ToxicityModel, fit_toxicity
from veilframe.operators.partitioning import ensure_min_parallelism
from veilframe.sources.scratch import scratch_path
from veilframe.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which benchmark items each document overlaps, and where."""
    return find_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component at 85% similarity."""
    return find_near_duplicates(
        _read_documents(spark, sf_dir), SimilarityParams(threshold=0.85)
    )


def without_similar_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    return remove_similar_lines(_read_documents(spark, sf_dir))


def without_repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with duplicates of earlier sentence spans removed."""
    return remove_repeated_spans(_read_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    docs = _read_documents(spark, sf_dir)
    return plan_default_mix(docs).report(docs)


def repeated_byte_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return counts and a checksum for each document."""
    return remove_repeated_bytes(_read_documents(spark, sf_dir), min_length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out."""
    docs = _read_documents(spark, sf_dir)
    scored = train_toxicity_model(docs, sf_dir).score(docs)
    return scored.select(
        *_prediction_columns(_is_toxicity_holdout(), TOXICITY_THRESHOLD), "passages"
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document as token ids, then read them back and summarize them."""
    return write_and_summarize_tokens(read_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every document with the base rules and the n-gram model."""
    docs = _read_documents(spark, sf_dir)
    return fit_ngram_model(docs, _read_labels(spark, sf_dir, "quality")).apply_rules(
        docs
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, with a fifth of the labels held out."""
    docs = _read_documents(spark, sf_dir)
    is_holdout = _is_in_id_bucket(0, modulo=5)
    model = fit_quality_classifier(
        docs, _read_labels(spark, sf_dir, "quality").where(~is_holdout)
    )
    return model.score(docs).select(*_prediction_columns(is_holdout, QUALITY_THRESHOLD))


def train_toxicity_model(docs: DataFrame, sf_dir: str) -> ToxicityModel:
    labels = _read_labels(docs.sparkSession, sf_dir, "toxic")
    return fit_toxicity(docs, labels.where(~_is_toxicity_holdout()))


def plan_default_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MAX_EPOCHS)


def write_and_summarize_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return each stored document's offset, token count and checksum.

    The vocabulary is loaded from `tokenizer_dir`, which defaults to $TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = scratch_path(spark, "token-files", keep=True)
    write_token_files(docs, path, os.path.join(vocab_dir, TOKENIZER_FILE), EOS_TOKEN_ID)
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, sf_dir, "documents"))


def _read_labels(spark: SparkSession, sf_dir: str, label_column: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").select(
        "doc_id", col(label_column).alias("label")
    )


def _is_toxicity_holdout() -> Column:
    return _is_in_id_bucket(1, modulo=3)


def _is_in_id_bucket(remainder: int, modulo: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % modulo).eqNullSafe(remainder)


def _prediction_columns(is_holdout: Column, threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), is_holdout.alias("held_out"), col("score"), predicted]
