"""Surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_replace, sha2


def surrogate_key(table: str, business_key: Column) -> Column:
    """Build a deterministic, UUID-formatted key from the table name and the business key.

    Unlike a random UUID, it is stable across reruns and task retries, and can be recomputed for a join.
    A null business key and an empty string produce different keys.
    """
    hash_input = concat_ws("=", lit(table), business_key)
    return regexp_replace(
        sha2(hash_input, 256), "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
