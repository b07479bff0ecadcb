"""Stratified sampling of applications for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit, md5

from bidlake.operators.ordered import group_sum, with_window_measures, long_row_number
from bidlake.operators.skew import find_hot_keys
from bidlake.operators.versions import deduplicate_by_preference
from bidlake.schema import APPLICATION_COL, STATE_COL, YEAR_COL
from bidlake.storage.scratch import materialize


def stratified_sample(filings: DataFrame, sampling_interval: int = 50) -> DataFrame:
    """Sample one in ``sampling_interval`` applications, rounded up, from each funding year and state.

    Selects the application numbers with the lowest MD5 hashes, so the sample is deterministic. ``weight``
    is the number of applications that each sampled row represents.
    """
    keyed_filings = filings.filter(col(APPLICATION_COL).isNotNull())
    deduped = materialize(
        deduplicate_by_preference(keyed_filings).select(
            APPLICATION_COL, "row_id", YEAR_COL, STATE_COL
        )
    )
    ranked = with_window_measures(
        deduped.withColumn("lot", md5(APPLICATION_COL)),
        find_hot_keys(deduped, YEAR_COL, STATE_COL),
        ["lot", "row_id"],
        {"place": long_row_number(), "stratum_size": group_sum(lit(1))},
    )
    sample_size = ceil(col("stratum_size") / sampling_interval)
    return ranked.filter(col("place") <= sample_size).select(
        *deduped.columns,
        "stratum_size",
        (col("stratum_size") / sample_size).alias("weight")
    )
