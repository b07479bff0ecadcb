"""Analytics queries over the filings table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bidlake.analytics import demand, identity, networks, sketches, trends
from bidlake.dataset import load
from bidlake.storage.lake import Lake


def service_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live requests by year, state, category and type, with subtotals at every level."""
    return demand.demand_rollup(load(spark, data_dir, "filings"))


def top_applicants_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten applicants by services requested for each state and funding year."""
    return demand.top_applicants(load(spark, data_dir, "filings"))


def bandwidth_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the minimum bandwidth per funding year and service type."""
    return demand.bandwidth_percentiles_by_type(load(spark, data_dir, "filings"))


def service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of service types that are frequently requested together."""
    return demand.find_service_bundles(load(spark, data_dir, "filings"))


def monthly_pivot_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run summary's monthly pivot for every state."""
    return trends.pivot_monthly_averages_by_state(load(spark, data_dir, "filings"))


def year_over_year_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's application count with the previous funding year."""
    return trends.yearly_growth(load(spark, data_dir, "filings"))


def open_bids_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications open for bids per state and day."""
    return trends.count_daily_open_bids(load(spark, data_dir, "filings"))


def applicant_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by funding year for each cohort of first-time applicants."""
    return trends.cohort_retention(load(spark, data_dir, "filings"))


def amendment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days from original filing to first amendment per funding year."""
    return trends.amendment_delays(load(spark, data_dir, "filings"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applications and applicants by year and state from stored sketches."""
    hll_sketches = sketches.build_distinct_sketches(load(spark, data_dir, "filings"))
    return sketches.estimate_distinct_counts(
        Lake.in_scratch(spark).store("sketches/distinct_counts", hll_sketches)
    )


def approx_request_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of request size per service type."""
    return sketches.request_size_quantiles(load(spark, data_dir, "filings"))


def contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contact emails by shared phone numbers."""
    return networks.cluster_emails_by_phone(load(spark, data_dir, "filings"))


def applicant_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applicants by shared contacts."""
    return networks.cluster_applicants_by_contact(load(spark, data_dir, "filings"))


def similar_applicant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of applicants in the same state with near-duplicate names."""
    return networks.find_similar_names(load(spark, data_dir, "filings"))


def resolve_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each applicant number to its canonical applicant."""
    return identity.resolve_entities(load(spark, data_dir, "filings"))
