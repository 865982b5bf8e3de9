"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. All but the last return input rows unmodified, preserving all
columns. Null text is treated as empty, null IDs sort last, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from veilframe.llm.decontamination import drop_contaminated
from veilframe.llm.near_duplicates import drop_near_duplicates
from veilframe.llm.queries import (
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    plan_default_mix,
    write_and_summarize_tokens,
)
from veilframe.sources.scratch import intermediates, materialize
from veilframe.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Empty texts are kept; duplicates get the same prediction."""
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest row per near-duplicate cluster. Texts with no words are singletons."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that overlap the benchmark, including all duplicates. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, preserving its ID. Null counts as a separate source."""
    return plan_default_mix(docs).sample(docs)


def as_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files, including duplicates and empty texts, and return a summary."""
    return write_and_summarize_tokens(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
    ("token_files", as_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with intermediates(spark):
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            docs = materialize(
                stage(spark, docs, sf_dir), name, keep=stage_number == len(STAGES)
            )
    return docs
