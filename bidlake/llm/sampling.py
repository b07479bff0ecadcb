"""Deterministic, bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 48


def sample_by_hash(df: DataFrame, sample_size: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of at most ``sample_size`` rows, selected by a hash of the key columns."""
    hash_bucket = pmod(xxhash64(*keys), lit(_HASH_BUCKETS))
    # Filter first: with only a limit, every task would send ``sample_size`` rows to the single final task.
    fraction = (2 * sample_size + 64) / max(df.count(), 1)
    return (
        df.filter(hash_bucket < fraction * _HASH_BUCKETS)
        .orderBy(hash_bucket, *keys)
        .limit(sample_size)
    )
