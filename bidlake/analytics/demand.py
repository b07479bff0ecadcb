"""Service demand metrics, aggregated over each application's live requests."""

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    grouping_id,
    size,
    sort_array,
    struct,
)

from bidlake.functions.capacity import megabits
from bidlake.functions.numbers import exact_sum, services_requested
from bidlake.operators.quantiles import build_histogram, compute_percentiles
from bidlake.operators.versions import live_requests, top_n_per_key
from bidlake.schema import APPLICANT_COL, APPLICATION_COL, STATE_COL, YEAR_COL
from bidlake.storage.scratch import materialize, workspace

DEMAND_LEVELS = (YEAR_COL, STATE_COL, "service_category", "service_type")


def demand_rollup(
    filings: DataFrame, levels: Sequence[str] = DEMAND_LEVELS
) -> DataFrame:
    """Roll up requests, applications and services over ``levels``. ``depth`` is the number of levels grouped by."""
    # Pre-aggregate to one row per application and group, so the rollup has fewer rows to expand.
    per_application = (
        live_requests(filings)
        .groupBy(*levels, APPLICATION_COL)
        .agg(
            count("*").alias("requests"),
            exact_sum(services_requested()).alias("services"),
        )
    )
    rollup_df = per_application.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("requests").alias("requests"),
        count_distinct(struct(APPLICATION_COL)).alias("applications"),
        F.sum("services").alias("total_services"),
    )
    return rollup_df.select(
        "depth", *levels, "requests", "applications", "total_services"
    )


def top_applicants(filings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top applicants by total services requested for each funding year and state."""
    totals = (
        live_requests(filings)
        .filter(col(APPLICANT_COL).isNotNull())
        .groupBy(YEAR_COL, STATE_COL, APPLICANT_COL)
        .agg(
            count("*").alias("requests"),
            exact_sum(services_requested()).alias("total_services"),
        )
    )
    ranked = top_n_per_key(
        totals,
        [YEAR_COL, STATE_COL],
        [desc("total_services"), APPLICANT_COL],
        top_n,
        "place",
    )
    return ranked.select(
        YEAR_COL, STATE_COL, "place", APPLICANT_COL, "requests", "total_services"
    )


def bandwidth_percentiles_by_type(filings: DataFrame) -> DataFrame:
    """Compute exact percentiles of the minimum capacity in Mbps per funding year and service type."""
    histogram, hot_keys = build_histogram(
        live_requests(filings),
        [YEAR_COL, "service_type"],
        megabits(col("minimum_capacity")),
    )
    percentiles = {"p25_mbps": 0.25, "p50_mbps": 0.5, "p90_mbps": 0.9}
    return compute_percentiles(histogram, hot_keys, percentiles).withColumnRenamed(
        "size", "requests"
    )


def find_service_bundles(
    filings: DataFrame, min_support_pct: int = 1, min_applications: int = 5
) -> DataFrame:
    """Find sets of two or more service types that co-occur in at least ``min_support_pct`` percent of applications.

    A set must also occur in at least ``min_applications`` applications. Those with no service type are excluded.
    """
    with workspace(filings.sparkSession) as scratch_dir:
        typed_requests = live_requests(filings).filter(col("service_type").isNotNull())
        items = materialize(
            typed_requests.select(APPLICATION_COL, "service_type").distinct(),
            scratch_dir,
        )
        total_applications = items.select(APPLICATION_COL).distinct().count()
        min_count = max(
            math.ceil(total_applications * min_support_pct / 100), min_applications
        )
        # An infrequent type cannot be part of a frequent itemset. Pruning those bounds the basket size.
        frequent_items = (
            items.groupBy("service_type").count().filter(col("count") >= min_count)
        )
        frequent_types = [row["service_type"] for row in frequent_items.collect()]
        baskets = (
            items.filter(col("service_type").isin(frequent_types))
            .groupBy(APPLICATION_COL)
            .agg(collect_set("service_type").alias("items"))
            .filter(size("items") >= 2)
        )
        return _find_frequent_itemsets(
            materialize(baskets.select("items")), min_count, total_applications
        )


def _find_frequent_itemsets(
    baskets: DataFrame, min_count: int, total_applications: int
) -> DataFrame:
    # FPGrowth takes a fraction and rounds the resulting count up, so subtract 0.5 to get exactly min_count.
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.filter((size("items") >= 2) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), " + ").alias("bundle"),
        size("items").alias("type_count"),
        col("freq").alias("applications"),
        (col("freq") / max(total_applications, 1)).alias("support"),
    )
