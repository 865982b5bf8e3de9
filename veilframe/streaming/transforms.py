"""Transformations applied to a raw stream before it is written to a sink."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from veilframe.functions.columns import column
from veilframe.keys import Keyring
from veilframe.operators.deidentify import deidentify
from veilframe.operators.skew import broadcast_if_small, fits_broadcast, lookup_join
from veilframe.plans.template import Template
from veilframe.sources.scratch import materialize


def deidentify_and_deduplicate(
    stream: DataFrame,
    template: Template,
    keys: Keyring,
    message_id: Sequence[str],
    forget_after: tuple[str, str] | None = None,
    thin_floods: bool = False,
) -> DataFrame:
    """De-identify and deduplicate an at-least-once stream, emitting each message exactly once.

    Deduplication runs after the rules, so the state store holds only released message IDs. They
    are retained indefinitely so that a late first delivery is never dropped. If the maximum delay
    is known, bound the state with a watermark: `forget_after=(time column, "30 days")`.

    Spark shuffles all duplicates of a message to one task. If there can be millions, set
    `thin_floods` to drop most of them before the shuffle, at the cost of a Python round trip.
    """
    if thin_floods:
        deduplicate = partial(_deduplicate_batch, list(message_id))
        stream = stream.mapInArrow(
            lambda batches: map(deduplicate, batches), stream.schema
        )
    release_df = deidentify(stream, template, keys)
    if forget_after is None:
        return release_df.dropDuplicates(list(message_id))
    return release_df.withWatermark(*forget_after).dropDuplicatesWithinWatermark(
        list(message_id)
    )


def _deduplicate_batch(message_id: list[str], batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = pa.table(batch.select(message_id)).append_column(
        "_row", [np.arange(batch.num_rows)]
    )
    first_rows = ids.group_by(message_id, use_threads=False).aggregate(
        [("_row", "min")]
    )
    return batch.take(first_rows["_row_min"].combine_chunks())


@dataclass(frozen=True)
class Enrichment:
    """A transform for `append_batches` that joins person attributes and drops withheld people."""

    lookup: DataFrame
    person: str

    @classmethod
    def of(
        cls, attributes_df: DataFrame, withheld_df: DataFrame, join_key: str
    ) -> "Enrichment":
        """Materialize both inputs as one lookup table. `attributes_df` has one row per person."""
        flags_df = (
            withheld_df.select(column(join_key))
            .distinct()
            .selectExpr("*", "true AS _withheld")
        )
        lookup_df = attributes_df.join(flags_df, join_key, "full").where(
            column(join_key).isNotNull()
        )
        return cls(materialize(lookup_df, "lookup"), join_key)

    def __call__(self, batch: DataFrame) -> DataFrame:
        """Enrich and filter a micro-batch. Skewed join keys are detected per batch."""
        joined_df = lookup_join(batch, self.entries_for(batch), [self.person], "left")
        return joined_df.where("_withheld IS NULL").drop("_withheld")

    def entries_for(self, batch: DataFrame) -> DataFrame:
        """Return the lookup, pruned to the batch's keys if large, to avoid shuffling all of it."""
        if fits_broadcast(self.lookup):
            return self.lookup
        key_type = self.lookup.schema[self.person].dataType
        key_hash = xxhash64(column(self.person).try_cast(key_type))
        hashes_df = materialize(
            batch.select(key_hash.alias("_present")).distinct(), "people"
        )
        hashes_df = broadcast_if_small(hashes_df, hashes_df.count())
        return self.lookup.join(hashes_df, key_hash == col("_present"), "semi")
