"""Union DataFrames with different schemas."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def union_with_label(batches: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union batches with :func:`union_by_name`, prepending a ``label_col`` column with each batch's name."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in batches.items()
    )
