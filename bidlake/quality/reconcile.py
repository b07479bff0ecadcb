"""Reconciliation of the feed with the independent export, using a union and aggregation instead of a join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, ifnull, lit, when

from bidlake.operators.batches import union_with_label
from bidlake.operators.versions import FEED_PREFERENCE
from bidlake.plans.audit import AUDITED_FIELDS, monthly_quantity_mixed_dates
from bidlake.schema import APPLICATION_COL, REQUEST_COL, YEAR_COL

_SIDES = ("feed", "export")


def compare_applications(
    feed: DataFrame, export: DataFrame, funding_year: str
) -> DataFrame:
    """Return each side's version and request count, the shared request count and a ``status`` per application."""
    combined = _union_sides(
        feed, export, funding_year, APPLICATION_COL, REQUEST_COL, "form_version"
    )
    # A request counts for a side if its highest-priority version is the application's preferred version on that side.
    request_priorities = (
        combined.filter(FEED_PREFERENCE.eligible)
        .groupBy(APPLICATION_COL, REQUEST_COL)
        .agg(
            *(
                F.min(_value_for_side(side, FEED_PREFERENCE.priority)).alias(side)
                for side in _SIDES
            )
        )
    )
    request_counts = request_priorities.groupBy(APPLICATION_COL, *_SIDES).agg(
        F.count(REQUEST_COL).alias("requests")
    )
    # Each application's window partition has at most eight rows, one per combination of versions.
    best_priorities = {
        f"{side}_best": F.min(side).over(Window.partitionBy(APPLICATION_COL))
        for side in _SIDES
    }
    is_best = {side: col(side) == col(f"{side}_best") for side in _SIDES}
    versions = lit(list(FEED_PREFERENCE.versions))
    comparison = (
        request_counts.withColumns(best_priorities)
        .groupBy(APPLICATION_COL)
        .agg(
            *(
                get(versions, F.min(side) - 1).alias(f"{side}_version")
                for side in _SIDES
            ),
            *(
                F.sum(when(is_best[side], col("requests"))).alias(f"{side}_requests")
                for side in _SIDES
            ),
            F.sum(
                when(is_best["feed"] & is_best["export"], col("requests")).otherwise(0)
            ).alias("shared_requests"),
        )
    )
    status = (
        when(col("export_version").isNull(), "feed_only")
        .when(col("feed_version").isNull(), "export_only")
        .when(col("feed_version") != col("export_version"), "version_differs")
        .when(
            greatest("feed_requests", "export_requests") > col("shared_requests"),
            "requests_differ",
        )
        .otherwise("match")
    )
    return comparison.withColumn("status", status)


def compare_months(feed: DataFrame, export: DataFrame, funding_year: str) -> DataFrame:
    """Compare application counts and average quantities per certification month, using the same logic on both sides."""
    monthly = monthly_quantity_mixed_dates(
        _union_sides(feed, export, funding_year, *AUDITED_FIELDS), ["side"]
    )
    application_counts = {
        side: ifnull(F.max(_value_for_side(side, col("applications"))), lit(0))
        for side in _SIDES
    }
    return monthly.groupBy("month").agg(
        *(
            count.alias(f"{side}_applications")
            for side, count in application_counts.items()
        ),
        (application_counts["feed"] - application_counts["export"]).alias(
            "application_gap"
        ),
        *(
            F.max(_value_for_side(side, col("avg_quantity"))).alias(
                f"{side}_avg_quantity"
            )
            for side in _SIDES
        ),
    )


def _union_sides(
    feed: DataFrame, export: DataFrame, funding_year: str, *columns: str
) -> DataFrame:
    tables = (
        df.filter(col(YEAR_COL) == funding_year).select(*columns)
        for df in (feed, export)
    )
    return union_with_label(dict(zip(_SIDES, tables)), "side")


def _value_for_side(side: str, value: Column) -> Column:
    return when(col("side") == side, value)
