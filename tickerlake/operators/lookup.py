"""Lookup joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.totals import block_count
from tickerlake.workspace import stored_copy

BROADCAST_BYTES = 16 << 20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Left-join `lookup`, which has one or a few rows per key. The `salt_by` columns of `rows` must vary within a key.

    The lookup table is measured and, if small, broadcast to avoid shuffling `rows`. Otherwise both sides are
    salted. Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    Leave `salt_by` empty if keys are unique in `rows`, which is then scanned only once.
    """
    lookup = stored_copy(lookup)
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), "left")
    if not salt_by:
        return rows.join(lookup, list(keys), "left")
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), block_count(rows)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")
