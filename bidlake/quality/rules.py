"""Validation rules that flag rows and applications for review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    datediff,
    greatest,
    lit,
    size,
    struct,
    when,
)

from bidlake.functions.dates import is_year, iso_date
from bidlake.functions.numbers import whole_number
from bidlake.functions.text import null_if_blank
from bidlake.operators.ordered import with_window_measures, previous_row
from bidlake.operators.quantiles import build_histogram, compute_percentiles
from bidlake.operators.skew import find_hot_keys, salted_lookup_join
from bidlake.operators.versions import FEED_PREFERENCE, deduplicate_by_preference
from bidlake.schema import APPLICANT_COL, APPLICATION_COL, YEAR_COL
from bidlake.storage.lake import Lake
from bidlake.storage.scratch import materialize

VALIDATED_PATH = "quality/validated_filings"

# Maps each rule name to the column it checks and a predicate that is true for valid values.
RULES = {
    "missing_application": (
        APPLICATION_COL,
        lambda text: null_if_blank(text).isNotNull(),
    ),
    "unknown_version": ("form_version", lambda _: FEED_PREFERENCE.eligible),
    "bad_year": (YEAR_COL, is_year),
    "bad_certified_date": (
        "certified_date_time",
        lambda text: iso_date(text).isNotNull(),
    ),
    "bad_quantity": (
        "quantity",
        lambda text: text.isNull() | whole_number(text).isNotNull(),
    ),
    "bad_entities": (
        "entities",
        lambda text: text.isNull() | whole_number(text).isNotNull(),
    ),
}


def validate(lake: Lake, filings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and store the distinct rows, and return the clean and quarantined DataFrames.

    Quarantined rows have a ``problems`` array with the ``rule_name`` and ``bad_value`` of each violation.
    Both outputs are partitions of a single write, so they always come from the same run.
    """

    def check_rule(rule_name: str) -> Column:
        column, is_valid = RULES[rule_name]
        violation = struct(
            lit(rule_name).alias("rule_name"), col(column).alias("bad_value")
        )
        return when(is_valid(col(column)), array()).otherwise(array(violation))

    validated = filings.distinct().withColumn(
        "problems", concat(*map(check_rule, RULES))
    )
    outcome = when(size("problems") == 0, "clean").otherwise("quarantine")
    stored = lake.store(
        VALIDATED_PATH,
        validated.withColumn("outcome", outcome),
        partition_by=["outcome"],
    )
    return (
        stored.filter("outcome = 'clean'").drop("outcome", "problems"),
        stored.filter("outcome = 'quarantine'").drop("outcome"),
    )


def check_bidding_windows(filings: DataFrame, required_days: int = 28) -> DataFrame:
    """Check each application's days from certification to the allowable contract date against ``required_days``."""
    days = col("window_days")
    return (
        deduplicate_by_preference(filings)
        .select(
            APPLICATION_COL,
            iso_date(col("certified_date_time")).alias("certified_date"),
            iso_date(col("allowable_contract_date")).alias("contract_date"),
        )
        .withColumn("window_days", datediff("contract_date", "certified_date"))
        .withColumn(
            "verdict",
            when(days.isNull(), "unknown")
            .when(days < required_days, "short")
            .otherwise("ok"),
        )
    )


def find_refiled_applications(filings: DataFrame, within_days: int = 30) -> DataFrame:
    """Find applications certified at most ``within_days`` days after the applicant's previous one for that year."""
    applications = deduplicate_by_preference(filings).select(
        APPLICATION_COL,
        APPLICANT_COL,
        YEAR_COL,
        "row_id",
        iso_date(col("certified_date_time")).alias("certified"),
    )
    applications = materialize(
        applications.dropna(subset=[APPLICANT_COL, YEAR_COL, "certified"])
    )
    with_previous = with_window_measures(
        applications,
        find_hot_keys(applications, APPLICANT_COL, YEAR_COL),
        ["certified", "row_id"],
        {"before": previous_row(APPLICATION_COL, "certified")},
    )
    return with_previous.select(
        APPLICATION_COL,
        APPLICANT_COL,
        YEAR_COL,
        col("before")[APPLICATION_COL].alias("previous_application_number"),
        datediff("certified", "before.certified").alias("days_between"),
    ).filter(col("days_between") <= within_days)


def find_quantity_outliers(filings: DataFrame, max_deviations: int = 10) -> DataFrame:
    """Find quantities over ``max_deviations`` median absolute deviations (MAD) from their service type's median.

    Medians are used because the outliers would distort a mean. The MAD is clamped to a minimum of 1
    to avoid flagging every small variation in service types with nearly constant quantities.
    """
    df = filings.select(
        "row_id",
        APPLICATION_COL,
        "service_type",
        whole_number(col("quantity")).alias("quantity"),
    )
    histogram, hot_keys = build_histogram(
        df.drop(APPLICATION_COL).distinct(), ["service_type"], col("quantity")
    )
    medians = compute_percentiles(histogram, hot_keys, {"median_quantity": 0.5}).drop(
        "size"
    )
    deviations = salted_lookup_join(histogram, medians, hot_keys).withColumn(
        "value", F.abs(col("value") - col("median_quantity"))
    )
    stats = compute_percentiles(
        deviations, hot_keys, {"median_deviation": 0.5}, carry=["median_quantity"]
    ).drop("size")
    threshold = max_deviations * greatest("median_deviation", lit(1))
    return (
        salted_lookup_join(df, materialize(stats), find_hot_keys(df, "service_type"))
        .filter(F.abs(col("quantity") - col("median_quantity")) > threshold)
        .distinct()
    )
