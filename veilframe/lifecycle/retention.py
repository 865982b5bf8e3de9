"""In-place de-identification of raw rows once their retention period ends."""

from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from veilframe.errors import SettingsError
from veilframe.functions.columns import column
from veilframe.lifecycle.release import (
    DEIDENTIFIED,
    Release,
    Rewrite,
    rewrite_partitions,
)
from veilframe.operators.deidentify import build_release_columns
from veilframe.sources.store import Layout


@dataclass(frozen=True)
class RetainedTable:
    """A table whose raw rows expire based on the TIMESTAMP column `at`.

    An added DEIDENTIFIED column flags processed rows. The table is partitioned by `period`, so a
    run only rewrites partitions with newly expired rows.
    """

    release: Release
    at: str
    period: Literal["day", "month"] = "day"

    def __post_init__(self):
        if self.at in self.release.template.columns:
            raise SettingsError(
                "retention", [f"column '{self.at}' must not have a rule"]
            )

    def load(self, raw_df: DataFrame) -> None:
        self.release.template.check(raw_df, self.release.keys)
        self.release.store(
            raw_df.withColumn(DEIDENTIFIED, lit(False)), Layout(self.at, self.period)
        )

    def expire(self, cutoff: datetime) -> Rewrite:
        """De-identify raw rows whose timestamp is null or before the cutoff.

        Raises a LeftoversError while files from earlier runs still contain their raw values.
        """
        if cutoff.tzinfo is None:
            raise SettingsError("retention", ["the cutoff needs a time zone"])
        table = self.release.open()
        template = self.release.template
        should_expire = ~col(DEIDENTIFIED) & (
            column(self.at).isNull() | (column(self.at) < cutoff)
        )
        affected_partitions = table.parts_of(table.read().where(should_expire))

        df = table.read(affected_partitions).where(
            ~should_expire | expr(template.keep_rows or "true")
        )
        release_cols = build_release_columns(df, template, self.release.keys)
        updated_cols = {
            name: when(should_expire, release_cols[name]).otherwise(column(name))
            for name in template.columns
        }
        updated_df = df.withColumns(
            updated_cols | {DEIDENTIFIED: col(DEIDENTIFIED) | should_expire}
        )
        return rewrite_partitions(
            table, updated_df, affected_partitions
        ).without_leftovers()
