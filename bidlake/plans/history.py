"""Point-in-time queries and change history for applications and applicants."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from bidlake.operators.ordered import (
    group_sum,
    next_row,
    with_window_measures,
    long_row_number,
    previous_row,
)
from bidlake.operators.skew import find_hot_keys, with_key_aggregates
from bidlake.operators.versions import FEED_PREFERENCE, MODIFIED_COL
from bidlake.schema import APPLICANT_COL, APPLICANT_FIELDS, APPLICATION_COL, REQUEST_COL

APPLICANT_DETAILS = tuple(name for name in APPLICANT_FIELDS if name != APPLICANT_COL)

# Fields compared to detect whether an amendment changed a request.
_REQUEST_TERM_FIELDS = (
    "quantity",
    "entities",
    "minimum_capacity",
    "maximum_capacity",
    "service_type",
)


def get_versions_as_of(filings: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return each application's preferred row among those published strictly before each cutoff date.

    ``superseded_later`` is true if a different row is preferred over the full history. All cutoffs are
    computed in a single aggregation, which keeps one row per application and cutoff.
    """
    eligible_df = filings.filter(FEED_PREFERENCE.eligible)
    candidate = struct(
        FEED_PREFERENCE.merit(eligible_df).alias("merit"),
        "row_id",
        "form_version",
        MODIFIED_COL,
    )
    published_date = col("published_at").cast("date")

    def preferred_as_of(cutoff: date) -> Column:
        preferred = F.max(when(published_date < lit(cutoff), col("contender")))
        return struct(lit(cutoff).alias("as_of"), preferred.alias("best"))

    return (
        eligible_df.select(
            APPLICATION_COL, "published_at", candidate.alias("contender")
        )
        .groupBy(APPLICATION_COL)
        .agg(
            F.max("contender").alias("final"),
            array(*map(preferred_as_of, cutoffs)).alias("states"),
        )
        .select(APPLICATION_COL, "final", inline("states"))
        .filter(col("best").isNotNull())
        .select(
            "as_of",
            APPLICATION_COL,
            "best.row_id",
            "best.form_version",
            f"best.{MODIFIED_COL}",
            (col("best.row_id") != col("final.row_id")).alias("superseded_later"),
        )
    )


def find_amended_requests(filings: DataFrame) -> DataFrame:
    """Return the requests added, removed or changed by each application's latest amendment.

    Compares the latest revision of the Original version with the latest revision of the Current version.
    """
    eligible_df = filings.filter(
        FEED_PREFERENCE.eligible & col(APPLICATION_COL).isNotNull()
    )
    version_filters = {
        "original": col("form_version") == "Original",
        "current": col("form_version") == "Current",
    }
    # Wrap the timestamp in a struct so that revisions with a null timestamp are not dropped.
    revision = struct(MODIFIED_COL)
    latest_revisions = {
        f"latest_{version}": F.max(when(is_version, revision))
        for version, is_version in version_filters.items()
    }
    request = struct("row_id", struct(*_REQUEST_TERM_FIELDS).alias("terms"))

    def pivot_versions(df: DataFrame) -> DataFrame:
        latest_for_version = when(
            version_filters["current"], col("latest_current")
        ).otherwise(col("latest_original"))
        return (
            df.filter(
                f"latest_original IS NOT NULL AND latest_current IS NOT NULL AND {REQUEST_COL} IS NOT NULL"
            )
            .filter(revision == latest_for_version)
            .groupBy(APPLICATION_COL, REQUEST_COL)
            .agg(
                *(
                    F.min(when(is_version, request)).alias(version)
                    for version, is_version in version_filters.items()
                )
            )
        )

    pivoted_df = with_key_aggregates(
        eligible_df,
        find_hot_keys(eligible_df, APPLICATION_COL),
        latest_revisions,
        pivot_versions,
    )
    change_type = (
        when(col("original").isNull(), "added")
        .when(col("current").isNull(), "removed")
        .otherwise("changed")
    )
    return pivoted_df.filter(
        ~col("original.terms").eqNullSafe(col("current.terms"))
    ).select(
        APPLICATION_COL,
        REQUEST_COL,
        change_type.alias("change_type"),
        *(
            col(f"{version}.row_id").alias(f"{version}_row_id")
            for version in version_filters
        ),
        *(
            col(f"{version}.terms.quantity").alias(f"{version}_quantity")
            for version in version_filters
        ),
    )


def build_applicant_history(filings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of applicant attributes, with contiguous, non-overlapping validity periods."""
    applicants_df = filings.filter(col(APPLICANT_COL).isNotNull()).select(
        "published_at", "row_id", *APPLICANT_FIELDS
    )
    hot_keys = find_hot_keys(applicants_df, APPLICANT_COL)
    order_cols = ["published_at", "row_id"]
    measures = {
        "place": long_row_number(),
        "size": group_sum(lit(1)),
        "before": previous_row(*APPLICANT_DETAILS),
    }
    numbered_df = with_window_measures(
        applicants_df, hot_keys, order_cols, measures, distinct=True
    )
    period_starts_df = numbered_df.filter(
        ~struct(*APPLICANT_DETAILS).eqNullSafe(col("before"))
    ).drop("before")
    periods_df = with_window_measures(
        period_starts_df,
        hot_keys,
        order_cols,
        {"period_no": long_row_number(), "after": next_row("published_at", "place")},
    )
    return periods_df.select(
        APPLICANT_COL,
        "period_no",
        *APPLICANT_DETAILS,
        col("published_at").alias("valid_from"),
        col("after.published_at").alias("valid_to"),
        (coalesce("after.place", col("size") + 1) - col("place")).alias("row_count"),
    )
