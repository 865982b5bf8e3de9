"""A stored, de-identified table together with the template and keys used to create it."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from veilframe.errors import LeftoversError, SettingsError, StorageError
from veilframe.functions.columns import column
from veilframe.keys import Keyring
from veilframe.operators.deidentify import deidentify
from veilframe.plans.template import Template
from veilframe.sources.store import Layout, StoredTable

log = logging.getLogger(__name__)

# Flags the rows that are already de-identified in a release that temporarily retains raw data.
DEIDENTIFIED = "deidentified"


@dataclass(frozen=True)
class Release:
    """A handle to a stored release, passed to lifecycle jobs."""

    spark: SparkSession
    root: str
    template: Template
    keys: Keyring

    @property
    def signature(self) -> str:
        return self.template.signature(self.keys)

    def exists(self) -> bool:
        return StoredTable.exists(self.spark, self.root)

    def create(self, raw_df: DataFrame, layout: Layout | None = None) -> StoredTable:
        """De-identify a table and store it."""
        return self.store(self.deidentify(raw_df), layout)

    def store(self, df: DataFrame, layout: Layout | None = None) -> StoredTable:
        """Store a DataFrame as is, without applying the template."""
        return StoredTable.create(df, self.root, layout, self.signature)

    def open(self) -> StoredTable:
        """Open the stored table, verifying that it was created with this template and these keys.

        With a different key no pseudonyms would match, so an erasure would silently delete nothing.
        """
        table = StoredTable.open(self.spark, self.root)
        if table.made_by != self.signature:
            raise StorageError(
                f"another template or key made the release at '{self.root}'"
            )
        return table

    def read(self) -> DataFrame:
        return self.open().read()

    def deidentify(self, raw_df: DataFrame) -> DataFrame:
        return deidentify(raw_df, self.template, self.keys)

    def as_stored(
        self, people_df: DataFrame, person: str
    ) -> tuple[DataFrame, list[str]]:
        """Convert raw IDs to their stored form and return the result with its join keys."""
        stored_types = {
            field.name: field.dataType.simpleString() for field in self.open().schema
        }
        if (
            dict(people_df.dtypes).get(person) != stored_types.get(person)
            or person not in stored_types
        ):
            # A different type produces different pseudonyms, which would silently match nothing.
            raise SettingsError(
                "request", [f"column '{person}' must be typed as in the release"]
            )

        id_template = Template(self.template.name, self.template.only([person]).columns)
        lookup_df = deidentify(people_df, id_template, self.keys)
        join_keys = [person]
        if DEIDENTIFIED in stored_types:
            raw_df = people_df.withColumn(DEIDENTIFIED, lit(False))
            lookup_df = lookup_df.withColumn(DEIDENTIFIED, lit(True)).union(raw_df)
            join_keys = [person, DEIDENTIFIED]
        return lookup_df.where(column(person).isNotNull()), join_keys


@dataclass(frozen=True)
class Rewrite:
    """The result of rewriting a stored table.

    `leftovers` lists directories of superseded rows written by earlier runs. They are no longer
    part of the table, but remain in storage until an operator deletes them.
    """

    parts: int
    leftovers: list[str]

    def without_leftovers(self) -> "Rewrite":
        """Raise if superseded files remain. Used by jobs that must physically remove old values."""
        if self.leftovers:
            raise LeftoversError(self.leftovers)
        return self


def rewrite_partitions(
    table: StoredTable,
    df: DataFrame,
    partitions: Collection[str] | None,
    gathered: bool = False,
) -> Rewrite:
    """Overwrite the given partitions (all if None) with `df`, then purge superseded files."""
    if partitions is None or partitions:
        table = table.rewrite(df, partitions, gathered)
    leftover_dirs = table.purge()
    if leftover_dirs:
        log.warning(
            "superseded rows are left for you to delete: %s", ", ".join(leftover_dirs)
        )
    return Rewrite(
        len(table.folders if partitions is None else partitions), leftover_dirs
    )
