"""Record linkage within a table and across separately released tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, conv, lit, posexplode, substring

from veilframe.functions.columns import column, columns
from veilframe.functions.hashing import keyed_digest, keyed_hash
from veilframe.functions.text import normalise_email
from veilframe.keys import Key
from veilframe.operators.components import connected_components
from veilframe.operators.skew import lookup_join


def assign_linked_pseudonyms(
    records: DataFrame, record_id: str, identifiers: Sequence[Column], key: Key
) -> DataFrame:
    """Assign one `pseudonym` to each group of records transitively linked by shared identifiers.

    `record_id` must be a unique BIGINT and the identifiers must be strings. The pseudonym is the
    keyed hash of the group's minimum ID, and `group_size` is its record count.
    """
    exploded = records.select(
        column(record_id).alias("b"),
        posexplode(array(*identifiers)).alias("kind", "value"),
    ).where("value IS NOT NULL")
    # Link each record only to the lowest ID sharing the value, which keeps the edge count linear.
    value_stats = exploded.groupBy("kind", "value").agg(
        F.min("b").alias("a"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        exploded, value_stats.where("holders > 1"), ["kind", "value"]
    ).where("a != b")

    components = connected_components(edges.select("a", "b"))
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    linked_nodes = lookup_join(components, component_stats, ["component"])
    all_nodes = records.select(column(record_id).alias("node")).join(
        linked_nodes, "node", "left"
    )
    return all_nodes.select(
        col("node").alias(record_id),
        keyed_hash(coalesce("least", "node").cast("string"), key).alias("pseudonym"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def count_by_email_hash(
    contacts: DataFrame,
    email: str,
    key: Key,
    by: Sequence[str] = (),
    count: str = "records",
) -> DataFrame:
    """Count rows per `email_hash` and `by` columns, for matching against another party's data."""
    addresses = contacts.select(
        *columns(by), normalise_email(column(email)).alias("_address")
    )
    counts = (
        addresses.where("_address IS NOT NULL")
        .groupBy(*columns(by), "_address")
        .count()
    )
    email_hash = keyed_hash(col("_address"), key).alias("email_hash")
    return counts.select(*columns(by), email_hash, col("count").alias(count))


def sample_by_person(
    df: DataFrame, person: str, key: Key, sample_buckets: int
) -> DataFrame:
    """Hash people into 256 buckets and return all rows in the first `sample_buckets` of them.

    Selection depends only on the person and key, so it is consistent across tables and stable
    as they grow. Sample membership cannot be computed without the key.
    """
    first_byte = conv(F.hex(substring(keyed_digest(column(person), key), 1, 1)), 16, 10)
    return df.where(first_byte.cast("int") < sample_buckets)
