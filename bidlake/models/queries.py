"""Queries that train the models on a data directory's historical filings and score funding year 2025."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidlake.dataset import load
from bidlake.models.amendments import predict_amendment_risk
from bidlake.models.forecast import forecast_season
from bidlake.models.requests import estimate_quantities, predict_types
from bidlake.models.segments import segment_applicants

HELD_OUT_YEAR = "2025"
# A funding year's filing season is the twelve months before it starts in July.
HELD_OUT_SEASON_START = date(2024, 7, 1)


def predict_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the service type for requests that lack one or belong to the held-out year."""
    return predict_types(load(spark, data_dir, "filings"), HELD_OUT_YEAR)


def impute_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantity for requests that lack a valid one or belong to the held-out year."""
    return estimate_quantities(load(spark, data_dir, "filings"), HELD_OUT_YEAR)


def predict_amendment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the amendment probability for each application in the held-out year."""
    return predict_amendment_risk(load(spark, data_dir, "filings"), HELD_OUT_YEAR)


def forecast_monthly_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual application counts by state and month for the held-out season."""
    return forecast_season(load(spark, data_dir, "filings"), HELD_OUT_SEASON_START)


def applicant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applicants into six segments by filing volume, service category and amendment rate."""
    return segment_applicants(load(spark, data_dir, "filings"))
