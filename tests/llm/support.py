"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "key _key _copy _copies _piece _shift _language _slice count size fingerprint weight root start".split()


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_corpus(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Create a multi-partition DataFrame from tuples of ID, text and any columns in ``extra_schema``."""
    return table(
        spark, f"doc_id long, text string{extra_schema and ', '}{extra_schema}", rows
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def has_clashing_columns(docs: DataFrame) -> bool:
    """Return whether ``docs`` is non-empty and preserves the values added by :func:`with_conflicting_columns`."""
    rows = docs.collect()
    return bool(rows) and all(
        row[name] == name
        for row in rows
        for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    )
