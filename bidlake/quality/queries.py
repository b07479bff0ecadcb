"""Queries that run the data quality checks on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from bidlake.dataset import load, load_repartitioned
from bidlake.quality import deduplication, drift, profile, reconcile, rules, sampling
from bidlake.schema import (
    APPLICANT_COL,
    APPLICATION_COL,
    DEFAULT_YEAR,
    TEXT_FIELDS,
    document_url,
)
from bidlake.storage.lake import Lake


def validate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rule violation in the quarantined rows, with the invalid value."""
    _, quarantined = rules.validate(
        Lake.in_scratch(spark), load(spark, data_dir, "filings")
    )
    violations = quarantined.select("row_id", APPLICATION_COL, inline("problems"))
    return violations.select("row_id", "rule_name", APPLICATION_COL, "bad_value")


def bidding_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each application allows at least 28 days for bidding."""
    return rules.check_bidding_windows(load(spark, data_dir, "filings"))


def repeat_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications filed within 30 days of the applicant's previous one for the same funding year."""
    return rules.find_refiled_applications(load(spark, data_dir, "filings"))


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quantities that are outliers for their service type."""
    return rules.find_quantity_outliers(load(spark, data_dir, "filings"))


def version_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and applications at each deduplication stage, per funding year."""
    return deduplication.build_deduplication_funnel(load(spark, data_dir, "filings"))


def ambiguous_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications where the row selected by deduplication affects the monthly summary."""
    return deduplication.find_conflicting_candidates(load(spark, data_dir, "filings"))


def summary_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly averages under different deduplication tie-breaking rules."""
    return deduplication.summary_sensitivity(load(spark, data_dir, "filings"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, padding, cardinality, length and mode for every string field in the feed."""
    return profile.profile_columns(load(spark, data_dir, "filings"), _text_columns())


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field drift in null rates and formats between each update batch and the feed."""
    feed, updates = (
        load_repartitioned(spark, data_dir, name)
        for name in ("filings", "filing_updates")
    )
    return drift.compute_format_drift(feed, updates, _text_columns())


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each export column, and count the values that force it to be a string."""
    export = load(spark, data_dir, "export_rows").drop("line_id")
    return profile.infer_types(export, export.columns)


def frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent applications, applicants and contacts in the feed."""
    return profile.find_frequent_values(
        load(spark, data_dir, "filings"),
        [APPLICATION_COL, APPLICANT_COL, "contact_email"],
    )


def reconcile_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the export by application, for the default funding year."""
    feed = load(spark, data_dir, "filings")
    export = load(spark, data_dir, "export_rows")
    return reconcile.compare_applications(feed, export, DEFAULT_YEAR)


def reconcile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the export by month, for the default funding year."""
    feed = load(spark, data_dir, "filings")
    export = load(spark, data_dir, "export_rows")
    return reconcile.compare_months(feed, export, DEFAULT_YEAR)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of applications, stratified by funding year and state."""
    return sampling.stratified_sample(load(spark, data_dir, "filings"))


def _text_columns() -> dict[str, Column]:
    return {name: col(name) for name in TEXT_FIELDS} | {
        "rfp_documents.url": document_url()
    }
