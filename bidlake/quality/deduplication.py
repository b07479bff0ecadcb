"""Deduplication diagnostics: what is dropped, and where the row selected per application affects the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    ifnull,
    lit,
    max_by,
    struct,
    when,
)

from bidlake.functions.dates import certified_month
from bidlake.functions.numbers import exact_sum, rounded_ratio, services_requested
from bidlake.operators.versions import FEED_PREFERENCE, first_row_per_key
from bidlake.schema import APPLICATION_COL, YEAR_COL


def build_deduplication_funnel(filings: DataFrame) -> DataFrame:
    """Count the rows and applications at each deduplication stage, per funding year."""
    records = filings.groupBy(
        YEAR_COL, APPLICATION_COL, "row_id", FEED_PREFERENCE.priority.alias("priority")
    ).count()
    applications = records.groupBy(YEAR_COL, APPLICATION_COL).agg(
        F.sum("count").alias("raw_rows"),
        count("*").alias("distinct_rows"),
        count("priority").alias("eligible_rows"),
        F.min("priority").alias("best"),
    )
    return applications.groupBy(YEAR_COL).agg(
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("raw_rows", "distinct_rows", "eligible_rows")
        ),
        count("*").alias("applications"),
        count("best").alias("kept_applications"),
        count_if(col("best") == 1).alias("current_applications"),
        count_if(col("best").isNull()).alias("lost_applications"),
    )


def find_conflicting_candidates(filings: DataFrame) -> DataFrame:
    """Find applications whose preferred-version rows differ in total services or certification month."""
    summary_cols = [
        services_requested().alias("total"),
        certified_month().alias("month"),
    ]
    eligible = filings.filter(FEED_PREFERENCE.eligible)
    candidates = eligible.select(
        "row_id", APPLICATION_COL, "form_version", *summary_cols
    ).distinct()
    # Count distinct months with a bitmask (bit 0 for a null month) to avoid an extra shuffle.
    month_bit = call_function("shiftleft", lit(1), ifnull("month", lit(0)))
    version_stats = candidates.groupBy(APPLICATION_COL, "form_version").agg(
        count("*").alias("candidates"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        bit_count(bit_or(month_bit)).cast("bigint").alias("month_count"),
    )
    preferred = first_row_per_key(
        version_stats, [APPLICATION_COL], [FEED_PREFERENCE.priority]
    )
    return preferred.filter("min_total != max_total OR month_count > 1")


def summary_sensitivity(filings: DataFrame) -> DataFrame:
    """Compute the monthly average total under three tie-breaking rules for an application's preferred-version rows.

    ``published`` is the rule used by the silver tables. ``least`` and ``greatest`` select the row with the
    minimum and maximum total, showing how much an arbitrary tie-break could change each average.
    """
    eligible = filings.filter(FEED_PREFERENCE.eligible).withColumn(
        "total", services_requested()
    )
    default_sort_key = FEED_PREFERENCE.merit(eligible)
    version_score = -FEED_PREFERENCE.priority
    rules = {
        "published": default_sort_key,
        "least": struct(version_score, -col("total"), default_sort_key),
        "greatest": struct(version_score, "total", default_sort_key),
    }
    month_and_total = struct(certified_month().alias("month"), "total")
    selected = (
        eligible.groupBy(APPLICATION_COL)
        .agg(
            *(
                max_by(month_and_total, sort_key).alias(rule)
                for rule, sort_key in rules.items()
            )
        )
        .unpivot([], list(rules), "rule", "figures")
        .select("rule", "figures.*")
    )

    def compute_average(rule: str) -> Column:
        total = when(col("rule") == rule, col("total"))
        return rounded_ratio(exact_sum(total), count(total)).alias(f"avg_{rule}")

    return selected.groupBy("month").agg(*map(compute_average, rules))
