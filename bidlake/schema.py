"""Feed field names and explicit schemas for the input tables.

The feed sends every business field as a string and omits null fields, so schemas are declared rather
than inferred. A field missing from every record then becomes a null column instead of failing the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

APPLICATION_COL = "application_number"
APPLICANT_COL = "billed_entity_number"
REQUEST_COL = "service_request_id"
STATE_COL = "billed_entity_state"
YEAR_COL = "funding_year"
DOCUMENTS_COL = "rfp_documents"

DEFAULT_YEAR = "2024"

# The feed's business fields, grouped by subject and listed in published order.
FORM_FIELDS = (
    "application_number",
    "form_version",
    "funding_year",
    "quantity",
    "entities",
    "minimum_capacity",
    "maximum_capacity",
    "rfp_documents",
    "rfp_identifier",
    "rfp_upload_date",
    "fcc_form_470_status",
    "allowable_contract_date",
    "certified_date_time",
    "last_modified_date_time",
)
APPLICANT_FIELDS = (
    "billed_entity_name",
    "billed_entity_number",
    "billed_entity_phone",
    "billed_entity_email",
    "billed_entity_city",
    "billed_entity_state",
    "billed_entity_zip",
)
CONTACT_FIELDS = (
    "contact_name",
    "contact_email",
    "contact_phone",
    "contact_phone_ext",
    "contact_address1",
    "contact_address2",
    "contact_city",
    "contact_state",
    "contact_zip",
)
SERVICE_FIELDS = ("service_category", "service_type", "service_request_id")

BUSINESS_FIELDS = FORM_FIELDS + APPLICANT_FIELDS + CONTACT_FIELDS + SERVICE_FIELDS
TEXT_FIELDS = tuple(name for name in BUSINESS_FIELDS if name != DOCUMENTS_COL)

# Maps CSV export headers to feed field names.
EXPORT_HEADERS = {
    "Application Number": "application_number",
    "Form Version": "form_version",
    "Funding Year": "funding_year",
    "Certified Date/Time": "certified_date_time",
    "Quantity": "quantity",
    "Entities": "entities",
    "Billed Entity Number": "billed_entity_number",
    "Billed Entity Name": "billed_entity_name",
    "Billed Entity State": "billed_entity_state",
    "Service Type": "service_type",
    "Service Request ID": "service_request_id",
    "Contact Address 1": "contact_address1",
    "Contact Zip": "contact_zip",
    "Minimum Capacity": "minimum_capacity",
}


def text_fields(*names: str) -> list[StructField]:
    """Return a nullable string field for each name."""
    return [StructField(name, StringType()) for name in names]


FILINGS_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        *(
            StructField(
                name,
                (
                    StructType(text_fields("url"))
                    if name == DOCUMENTS_COL
                    else StringType()
                ),
            )
            for name in BUSINESS_FIELDS
        ),
        StructField("published_at", TimestampNTZType()),
    ]
)
FILING_UPDATES_SCHEMA = StructType(
    [*FILINGS_SCHEMA, StructField("batch_no", IntegerType())]
)
FEED_PAGES_SCHEMA = StructType(
    [
        StructField("pull_id", LongType()),
        StructField("funding_year", StringType()),
        StructField("page", IntegerType()),
        StructField("page_limit", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("elapsed_ms", IntegerType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)
LANDED_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("line", StringType()),
    ]
)
EXPORT_ROWS_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        *text_fields(
            "application_number",
            "form_version",
            "funding_year",
            "certified_date_time",
            "quantity",
            "entities",
            "billed_entity_number",
            "billed_entity_name",
            "billed_entity_state",
            "service_type",
            "service_request_id",
        ),
    ]
)
EXPORT_LINES_SCHEMA = StructType(
    [StructField("line_id", LongType()), *text_fields("file_name", "line")]
)


def document_url() -> Column:
    """Return the bid document URL, whether ``rfp_documents`` is a struct or a map."""
    return col(DOCUMENTS_COL)["url"]


def flatten_documents(df: DataFrame) -> DataFrame:
    """Replace the nested ``rfp_documents`` column with its URL, as ``rfp_url`` in the same position."""
    return df.select(
        *(
            document_url().alias("rfp_url") if name == DOCUMENTS_COL else name
            for name in df.columns
        )
    )
