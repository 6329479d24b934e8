"""Hashes of content, and the order by hash that messages and stored tables share."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SYMBOL_HASH = "shiftrightunsigned(xxhash64(symbol), 32)"


def symbol_hash() -> Column:
    """Return an unsigned 32-bit hash of `symbol`."""
    return F.expr(_SYMBOL_HASH)


def symbol_hash_bucket(num_buckets: int) -> Column:
    """Return the zero-based bucket of `symbol_hash`, splitting the hash space into `num_buckets` equal ranges."""
    return F.expr(f"shiftright({_SYMBOL_HASH} * {num_buckets}, 32)")


def content_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum string: the row count and the sum of row hashes."""
    return F.concat_ws(
        "/", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(28,0)"))
    )
