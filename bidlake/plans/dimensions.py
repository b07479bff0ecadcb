"""Dimension tables that deduplicate filings to one record per applicant, contact and document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    trim,
    when,
)

from bidlake.functions.dates import iso_date
from bidlake.functions.text import (
    email_address,
    link_extension,
    link_host,
    null_if_blank,
)
from bidlake.plans.history import APPLICANT_DETAILS
from bidlake.schema import APPLICANT_COL, APPLICATION_COL, STATE_COL, document_url


def build_applicant_dimension(filings: DataFrame) -> DataFrame:
    """Return one row per applicant number with the latest non-blank value of each attribute."""

    def latest_non_blank(col_name: str) -> Column:
        order_key = when(
            null_if_blank(col(col_name)).isNotNull(), struct("published_at", "row_id")
        )
        return max_by(col_name, order_key).alias(col_name)

    return (
        filings.filter(col(APPLICANT_COL).isNotNull())
        .groupBy(APPLICANT_COL)
        .agg(
            *map(latest_non_blank, APPLICANT_DETAILS),
            count_distinct(APPLICATION_COL).alias("applications"),
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
        )
    )


def build_contact_dimension(filings: DataFrame) -> DataFrame:
    """Return each contact email's most frequent name and distinct application, applicant and state counts."""
    attributes = {
        "contact_name": null_if_blank(trim("contact_name")),
        "applications": col(APPLICATION_COL),
        "applicants": col(APPLICANT_COL),
        "states": col(STATE_COL),
    }
    contacts_df = (
        filings.filter(col("contact_email").contains("@"))
        .select(
            "row_id",
            "published_at",
            "contact_email",
            *(expr.alias(name) for name, expr in attributes.items()),
        )
        .distinct()
        .withColumn("email", email_address(col("contact_email")))
    )
    # Counting per (fact, value) pair gives the most frequent name and all distinct counts in a single pass.
    value_counts_df = (
        contacts_df.unpivot(
            ["email", "published_at"], list(attributes), "fact", "value"
        )
        .groupBy("email", "fact", "value")
        .agg(count("*").alias("rows"), F.max("published_at").alias("published_at"))
    )

    def has_value(attribute: str) -> Column:
        return (col("fact") == attribute) & col("value").isNotNull()

    most_frequent_name = F.min(
        when(has_value("contact_name"), struct(-col("rows"), "value"))
    )["value"]
    return value_counts_df.groupBy("email").agg(
        most_frequent_name.alias("contact_name"),
        *(
            count_if(has_value(attribute)).alias(attribute)
            for attribute in ("applications", "applicants", "states")
        ),
        F.max("published_at").alias("last_published_at"),
    )


def build_document_dimension(filings: DataFrame) -> DataFrame:
    """Return one row per bid document URL with its host, file extension, and application and applicant counts."""
    url = col("url")
    return (
        filings.withColumn("url", document_url())
        .filter(url.isNotNull())
        .groupBy("url")
        .agg(
            link_host(url).alias("host"),
            link_extension(url).alias("extension"),
            count_distinct(APPLICATION_COL).alias("applications"),
            count_distinct(APPLICANT_COL).alias("applicants"),
            F.min(iso_date(col("rfp_upload_date"))).alias("first_upload_date"),
        )
    )
