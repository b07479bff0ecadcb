"""Silver table definitions. All tables are derived from the same deduplicated rows, one per application."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from bidlake.functions.capacity import capacity_unit, capacity_value
from bidlake.functions.dates import month_name
from bidlake.functions.keys import surrogate_key
from bidlake.functions.numbers import services_requested
from bidlake.operators.monthly import TOTAL_SERVICES_COL, aggregate_monthly_services
from bidlake.schema import (
    APPLICANT_FIELDS,
    APPLICATION_COL,
    CONTACT_FIELDS,
    SERVICE_FIELDS,
    document_url,
)

UNIQUE_ID_COL = "unique_id"

_NON_STRING_TYPES = {
    TOTAL_SERVICES_COL: LongType(),
    "avg_services_requested": DoubleType(),
    "month": IntegerType(),
}


@dataclass(frozen=True)
class SilverTable:
    """A published table's name, its columns, and the transform that builds it from the deduplicated rows."""

    name: str
    columns: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame]
    key: str = UNIQUE_ID_COL
    """The primary key column, which identifies a row across table versions."""

    @property
    def folder(self) -> str:
        return f"{self.name}.csv"

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, _NON_STRING_TYPES.get(name, StringType()))
                for name in self.columns
            ]
        )

    def rows(self, kept: DataFrame) -> DataFrame:
        return self.derive(kept).select(*self.columns)


def _derive_rfp(kept: DataFrame) -> DataFrame:
    derived_cols = {
        "request_for_proposal_document": document_url(),
        TOTAL_SERVICES_COL: services_requested(),
    }
    for capacity_col in ("minimum_capacity", "maximum_capacity"):
        derived_cols[f"{capacity_col}_value"] = capacity_value(col(capacity_col))
        derived_cols[f"{capacity_col}_unit"] = capacity_unit(col(capacity_col))
    return kept.withColumns(derived_cols)


def _derive_monthly_summary(kept: DataFrame) -> DataFrame:
    monthly = aggregate_monthly_services(
        kept.withColumn(TOTAL_SERVICES_COL, services_requested())
    )
    return monthly.withColumn("month_name", month_name(col("month")))


def _define_subject_table(name: str, fields: Sequence[str]) -> SilverTable:
    def add_surrogate_key(kept: DataFrame) -> DataFrame:
        return kept.withColumn(UNIQUE_ID_COL, surrogate_key(name, col(APPLICATION_COL)))

    return SilverTable(name, (UNIQUE_ID_COL, *fields), add_surrogate_key)


# The published tables. Columns are listed in the order that downstream consumers expect.
RFP = SilverTable(
    "rfp_table",
    (
        "application_number",
        "request_for_proposal_document",
        "rfp_identifier",
        "rfp_upload_date",
        "minimum_capacity_value",
        "minimum_capacity_unit",
        "maximum_capacity_value",
        "maximum_capacity_unit",
        "total_services_requested",
        "form_version",
        "funding_year",
        "fcc_form_470_status",
        "allowable_contract_date",
        "certified_date_time",
        "last_modified_date_time",
    ),
    _derive_rfp,
    APPLICATION_COL,
)
BILLED_ENTITIES = _define_subject_table("billed_entities_table", APPLICANT_FIELDS)
CONTACTS = _define_subject_table("contacts_table", CONTACT_FIELDS)
SERVICES = _define_subject_table("services_table", SERVICE_FIELDS)
MONTHLY_SUMMARY = SilverTable(
    "monthly_summary",
    ("month_name", "avg_services_requested", "month"),
    _derive_monthly_summary,
    "month",
)

MAIN_TABLES = (RFP, BILLED_ENTITIES, CONTACTS, SERVICES)
ALL_TABLES = (*MAIN_TABLES, MONTHLY_SUMMARY)
