"""Link contacts and applicants by shared attributes and name similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lower, trim

from bidlake.functions.text import email_address, phone_number, trigrams
from bidlake.operators.components import group_by_shared_links
from bidlake.operators.similarity import find_similar_pairs
from bidlake.operators.skew import find_hot_keys, with_key_aggregates
from bidlake.operators.versions import first_row_per_key
from bidlake.schema import APPLICANT_COL, STATE_COL
from bidlake.storage.scratch import materialize


def cluster_emails_by_phone(filings: DataFrame) -> DataFrame:
    """Assign each contact email to a cluster of emails transitively connected by shared phone numbers."""
    raw_contacts = filings.filter(col("contact_email").contains("@")).select(
        "contact_email", "contact_phone"
    )
    links = materialize(
        raw_contacts.distinct().select(
            email_address(col("contact_email")).alias("email"),
            phone_number(col("contact_phone")).alias("phone"),
        )
    )
    members = materialize(
        group_by_shared_links(links, "email", "phone").withColumnRenamed(
            "group", "cluster_id"
        )
    )
    return with_key_aggregates(
        members, find_hot_keys(members, "cluster_id"), {"cluster_size": count("*")}
    )


def cluster_applicants_by_contact(filings: DataFrame) -> DataFrame:
    """Assign each applicant to a network of applicants transitively connected by shared contact emails."""
    raw_contacts = filings.filter(col(APPLICANT_COL).isNotNull()).select(
        APPLICANT_COL, "contact_email"
    )
    links = materialize(
        raw_contacts.distinct().select(
            APPLICANT_COL, email_address(col("contact_email")).alias("email")
        )
    )
    # Applicants sharing an email are in the same network, so count it once, under the smallest applicant number.
    email_counts = (
        links.filter(col("email").isNotNull())
        .groupBy("email")
        .agg(F.min(APPLICANT_COL).alias(APPLICANT_COL))
        .groupBy(APPLICANT_COL)
        .agg(count("*").alias("emails"))
    )
    networks = group_by_shared_links(links, APPLICANT_COL, "email").withColumnRenamed(
        "group", "network_id"
    )
    members = materialize(
        networks.join(email_counts, APPLICANT_COL, "left").fillna(0, "emails")
    )
    aggregates = {"network_size": count("*"), "network_contacts": F.sum("emails")}
    return with_key_aggregates(
        members, find_hot_keys(members, "network_id"), aggregates
    ).drop("emails")


def find_similar_names(
    filings: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find same-state applicant pairs whose latest names have a trigram similarity of at least ``threshold``."""
    valid_filings = filings.filter(
        f"{APPLICANT_COL} IS NOT NULL AND billed_entity_name IS NOT NULL AND {STATE_COL} IS NOT NULL"
    )
    latest = first_row_per_key(
        valid_filings, [APPLICANT_COL], [desc("published_at"), desc("row_id")]
    )
    tokenized_names = latest.select(
        col(APPLICANT_COL).alias("item"),
        col(STATE_COL).alias("block"),
        trigrams(lower(trim("billed_entity_name"))).alias("tokens"),
    )
    return find_similar_pairs(tokenized_names, threshold).select(
        col("item_a").alias("number_a"),
        col("item_b").alias("number_b"),
        col("block").alias(STATE_COL),
        "similarity",
    )
