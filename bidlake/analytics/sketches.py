"""Approximate aggregates from compact sketches that can be merged instead of recomputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
)

from bidlake.functions.numbers import services_requested
from bidlake.schema import APPLICANT_COL, APPLICATION_COL, STATE_COL, YEAR_COL

# 2^14 registers give a standard error below 1%.
_HLL_PRECISION = 14
# This sketch size keeps the quantile rank error below 0.1%.
_KLL_K = 8192

_DISTINCT_COUNT_COLUMNS = {"applications": APPLICATION_COL, "applicants": APPLICANT_COL}


def build_distinct_sketches(filings: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of applications and applicants per funding year and state."""

    def build_sketch(column: str) -> Column:
        # HLL sketches ignore empty strings, so hash the value first.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, _HLL_PRECISION)

    return filings.groupBy(YEAR_COL, STATE_COL).agg(
        count("*").alias("row_count"),
        *(
            build_sketch(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches from one or more loads to estimate distinct counts overall, per year, and per year and state."""
    rollup_df = sketches.rollup(YEAR_COL, STATE_COL).agg(
        (2 - bit_count(grouping_id())).alias("depth"),
        F.sum("row_count").alias("row_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )
    return rollup_df.select(
        "depth", YEAR_COL, STATE_COL, "row_count", *_DISTINCT_COUNT_COLUMNS
    )


def request_size_quantiles(filings: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of request totals per service type."""
    requests = filings.select(
        "row_id", "service_type", services_requested().alias("total")
    ).distinct()
    sketches = requests.groupBy("service_type").agg(
        count("*").alias("requests"),
        kll_sketch_agg_bigint("total", _KLL_K).alias("sketch"),
    )
    return sketches.select(
        "service_type",
        "requests",
        *(
            kll_sketch_get_quantile_bigint("sketch", lit(p / 100)).alias(f"p{p}_total")
            for p in (50, 90, 99)
        ),
    )
