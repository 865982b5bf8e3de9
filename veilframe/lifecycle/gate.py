"""Write-audit-publish gate that only publishes tables with no leaked raw identifiers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    xxhash64,
)
from pyspark.sql.types import StringType

from veilframe.errors import raise_if_invalid
from veilframe.functions.columns import column
from veilframe.operators.skew import lookup_join
from veilframe.sources.files import FileSystem, staging_path
from veilframe.sources.scratch import intermediates, materialize
from veilframe.sources.tables import write_table

REPORT_NAME = "audit"

# Characters that occur in IDs, account numbers, email addresses and IP addresses.
_IDENTIFIER_CHAR_PATTERN = "[A-Za-z0-9._+@-]"


def publish_if_clean(
    candidates: Mapping[str, DataFrame],
    identifiers_df: DataFrame,
    output_dir: str,
    min_length: int = 8,
) -> DataFrame:
    """Stage the tables, audit the written data, and move those that pass into `output_dir`.

    Returns the `audit_texts` report, which is written there last. Rejected tables are deleted.
    Safe to rerun after an interruption: already published tables are kept and audited in place.
    """
    raise_if_invalid(
        "release gate",
        [f"no table may be called '{REPORT_NAME}'"] * (REPORT_NAME in candidates),
    )
    spark = identifiers_df.sparkSession
    fs = FileSystem(identifiers_df.sparkSession, output_dir)
    published = fs.names(output_dir)
    staging_dir = staging_path(output_dir)
    if REPORT_NAME in published:
        return spark.read.parquet(f"{output_dir}/{REPORT_NAME}")
    parent_dirs = {
        name: output_dir if name in published else staging_dir for name in candidates
    }
    try:
        with intermediates(spark):
            written_tables = {
                name: write_table(df, f"{parent_dirs[name]}/{name}", resume=True)
                for name, df in candidates.items()
            }
            report_df = materialize(
                audit_texts(written_tables, identifiers_df, min_length), "audit"
            )
            rejected = {
                row.table_name for row in report_df.where("NOT published").collect()
            }
            for name in sorted(candidates.keys() - rejected - set(published)):
                fs.move(f"{staging_dir}/{name}", f"{output_dir}/{name}")
            return write_table(report_df, f"{output_dir}/{REPORT_NAME}")
    finally:
        fs.discard(staging_dir)


def audit_texts(
    tables: Mapping[str, DataFrame], identifiers_df: DataFrame, min_length: int = 8
) -> DataFrame:
    """Scan the top-level string columns of Parquet tables for leaked identifiers.

    `identifiers_df` must have a single column. A word is a sequence of letters, digits and
    `._+@-`, with trailing dots removed. It counts as a leak if it has at least `min_length`
    characters and equals an identifier, ignoring ASCII case.

    For each `table_name` and `column_name`, the report gives the non-null count (`filled`), the
    number of `leaking_rows`, the number of distinct leaked `identifiers`, and whether the table
    can be `published`. It never includes the identifier values.
    """
    word_pattern = f"{_IDENTIFIER_CHAR_PATTERN}{{{min_length},}}"
    searchable_df = identifiers_df.toDF("word").where(
        col("word").rlike(rf"\A{word_pattern}\z")
    )
    lookup_df = searchable_df.select(lower("word").alias("word")).distinct()

    group_cols = ["table_name", "column_name"]
    cell_dfs = [_unpivot_text_cells(*item) for item in tables.items()]
    word_col = explode(regexp_extract_all("text", lit(word_pattern), 0)).alias("word")
    words_df = reduce(DataFrame.union, cell_dfs).select(
        *group_cols, "file", "row", word_col
    )
    words_df = materialize(
        words_df.withColumn("word", lower(rtrim("word", lit(".")))), "words"
    )
    leaks_df = (
        lookup_join(words_df, lookup_df, ["word"], "semi")
        .groupBy(*group_cols)
        .agg(
            count_distinct("file", "row").alias("leaking_rows"),
            count_distinct("word").alias("identifiers"),
        )
    )
    counts_df = reduce(
        DataFrame.union, (_count_populated_cells(*item) for item in tables.items())
    )
    is_clean = F.max("leaking_rows").over(Window.partitionBy("table_name")) == 0
    return (
        counts_df.join(leaks_df, group_cols, "left")
        .fillna(0)
        .withColumn("published", is_clean)
    )


def _get_text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def _unpivot_text_cells(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot string columns, adding a file path hash and row index to distinguish duplicates."""
    map_args = (
        arg for name in _get_text_columns(df) for arg in (lit(name), column(name))
    )
    return df.select(
        lit(table_name).alias("table_name"),
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
        explode(create_map(*map_args).cast("map<string, string>")).alias(
            "column_name", "text"
        ),
    )


def _count_populated_cells(table_name: str, df: DataFrame) -> DataFrame:
    map_args = (
        arg
        for name in _get_text_columns(df)
        for arg in (lit(name), count(column(name)))
    )
    counts_df = df.agg(create_map(*map_args).cast("map<string, long>").alias("counts"))
    return counts_df.select(
        lit(table_name).alias("table_name"),
        explode("counts").alias("column_name", "filled"),
    )
