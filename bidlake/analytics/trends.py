"""Daily, monthly and yearly filing trends.

Window functions run on data already at daily or yearly grain, so the date range bounds each window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    ifnull,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from bidlake.functions.dates import iso_date, year_number
from bidlake.functions.numbers import services_requested
from bidlake.operators.monthly import (
    TOTAL_SERVICES_COL,
    pivot_month_columns,
    aggregate_monthly_services,
)
from bidlake.operators.quantiles import build_histogram, compute_percentiles
from bidlake.operators.versions import FEED_PREFERENCE, deduplicate_by_preference
from bidlake.schema import APPLICANT_COL, APPLICATION_COL, STATE_COL, YEAR_COL


def pivot_monthly_averages_by_state(filings: DataFrame) -> DataFrame:
    """Return each state's application count and average services requested, with one column per month."""
    monthly = aggregate_monthly_services(
        deduplicate_by_preference(filings).withColumn(
            TOTAL_SERVICES_COL, services_requested()
        ),
        [STATE_COL],
    )
    return monthly.groupBy(STATE_COL).agg(
        F.sum("applications").alias("rfps_analyzed"),
        *pivot_month_columns("avg_services_requested")
    )


def yearly_growth(filings: DataFrame) -> DataFrame:
    """Count applications per state and funding year, with year-over-year growth and a running total."""
    yearly = (
        deduplicate_by_preference(filings)
        .withColumn(YEAR_COL, year_number(col(YEAR_COL)))
        .filter(col(YEAR_COL).isNotNull())
        .groupBy(STATE_COL, YEAR_COL)
        .agg(
            count("*").alias("applications"),
            count_distinct(APPLICANT_COL).alias("applicants"),
        )
    )
    state_window = Window.partitionBy(STATE_COL).orderBy(YEAR_COL)
    previous_count = ifnull(
        F.sum("applications").over(state_window.rangeBetween(-1, -1)), lit(0)
    )
    return yearly.withColumns(
        {
            "previous_applications": previous_count,
            "growth": try_divide(col("applications") - previous_count, previous_count),
            "running_applications": F.sum("applications").over(state_window),
        }
    )


def count_daily_open_bids(filings: DataFrame) -> DataFrame:
    """Count the applications that are open for bids, newly opened and closing, per state and day.

    Only each application's start and end dates are aggregated. The days in between are forward-filled
    afterwards, so the cost per application does not grow with the length of its bidding period.
    """
    periods = deduplicate_by_preference(filings).select(
        STATE_COL,
        iso_date(col("certified_date_time")).alias("opened"),
        date_sub(iso_date(col("allowable_contract_date")), 1).alias("closing"),
    )
    events = (
        periods.filter("opened <= closing")
        .unpivot(STATE_COL, ["opened", "closing"], "event", "day")
        .groupBy(STATE_COL, "day")
        .agg(
            *(
                count_if(col("event") == event).alias(event)
                for event in ("opened", "closing")
            )
        )
    )
    state_window = Window.partitionBy(STATE_COL).orderBy("day")
    open_at_day_end = F.sum(col("opened") - col("closing")).over(state_window)
    intervals = events.withColumns(
        {"overnight": open_at_day_end, "next_event": lead("day").over(state_window)}
    )
    gap_days = when(col("overnight") > 0, datediff("next_event", "day") - 1).otherwise(
        0
    )
    filled = intervals.withColumn("later", explode(sequence(lit(0), gap_days)))
    opened, closing = (
        when(col("later") == 0, col(event)).otherwise(0)
        for event in ("opened", "closing")
    )
    return filled.select(
        STATE_COL,
        date_add("day", col("later")).alias("bid_date"),
        (col("overnight") + closing).alias("open_bids"),
        opened.alias("opened"),
        closing.alias("closing"),
    )


def cohort_retention(filings: DataFrame) -> DataFrame:
    """Group applicants into cohorts by first funding year and compute each cohort's yearly retention."""
    applicant_years = (
        filings.filter(FEED_PREFERENCE.eligible)
        .select(APPLICANT_COL, year_number(col(YEAR_COL)).alias(YEAR_COL))
        .dropna()
        .distinct()
    )
    cohorts = (
        applicant_years.withColumn(
            "cohort_year", F.min(YEAR_COL).over(Window.partitionBy(APPLICANT_COL))
        )
        .groupBy("cohort_year", YEAR_COL)
        .agg(count("*").alias("applicants"))
    )
    # Every member is active in the cohort's first year, so the maximum yearly count is the cohort size.
    cohort_size = F.max("applicants").over(Window.partitionBy("cohort_year"))
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": col("applicants") / cohort_size}
    )


def amendment_delays(filings: DataFrame) -> DataFrame:
    """Count amended applications per funding year, with percentiles of the days from original to first amendment.

    Each application is assigned to the earliest year in its original rows. Delays are measured between
    publication dates, so they show how long after filing a year's metrics may still change.
    """
    is_original = col("form_version") == "Original"
    published_date = col("published_at").cast("date")
    applications = (
        filings.filter(FEED_PREFERENCE.eligible & col(APPLICATION_COL).isNotNull())
        .groupBy(APPLICATION_COL)
        .agg(
            F.min(when(is_original, year_number(col(YEAR_COL)))).alias(YEAR_COL),
            datediff(
                F.min(when(~is_original, published_date)),
                F.min(when(is_original, published_date)),
            ).alias("days"),
        )
    )
    histogram, hot_keys = build_histogram(applications, [YEAR_COL], col("days"))
    percentiles = {"p50_days": 0.5, "p90_days": 0.9, "max_days": 1.0}
    return compute_percentiles(histogram, hot_keys, percentiles).withColumnRenamed(
        "size", "amended"
    )
