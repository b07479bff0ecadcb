"""Row-level projections and exports of the feed for downstream use. Duplicate records are removed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object

from bidlake.functions.capacity import megabits
from bidlake.functions.dates import iso_date, month_name, year_number
from bidlake.functions.json_text import row_json
from bidlake.functions.numbers import product_of_counts, whole_number
from bidlake.operators.monthly import TOTAL_SERVICES_COL
from bidlake.schema import APPLICATION_COL, DOCUMENTS_COL, YEAR_COL
from bidlake.storage.formats import write_json_text
from bidlake.storage.lake import Lake

JSON_EXPORT_PATH = "exports/filings.json"
JSON_EXPORT_FIELDS = (
    "row_id",
    APPLICATION_COL,
    "form_version",
    "quantity",
    "billed_entity_name",
    "contact_address1",
    "contact_address2",
    DOCUMENTS_COL,
)


def cast_filings(filings: DataFrame) -> DataFrame:
    """Cast each record's numeric and date fields to their types. Invalid values become null."""
    parsed_df = filings.select(
        "row_id",
        APPLICATION_COL,
        year_number(col(YEAR_COL)).alias(YEAR_COL),
        whole_number(col("quantity")).alias("quantity"),
        whole_number(col("entities")).alias("entities"),
        iso_date(col("certified_date_time")).alias("certified_date"),
        iso_date(col("allowable_contract_date")).alias("contract_date"),
        iso_date(col("last_modified_date_time")).alias("modified_date"),
    ).distinct()
    month = F.month("certified_date")
    return parsed_df.select(
        "row_id",
        APPLICATION_COL,
        YEAR_COL,
        "quantity",
        "entities",
        product_of_counts(col("quantity"), col("entities")).alias(TOTAL_SERVICES_COL),
        "certified_date",
        "contract_date",
        "modified_date",
        month.alias("month"),
        month_name(month).alias("month_name"),
    )


def normalize_capacities(filings: DataFrame) -> DataFrame:
    """Convert both capacities to Mbps and flag records whose minimum exceeds their maximum."""
    return (
        filings.select("row_id", "minimum_capacity", "maximum_capacity")
        .distinct()
        .withColumns(
            {
                f"{bound}_mbps": megabits(col(f"{bound}_capacity"))
                for bound in ("minimum", "maximum")
            }
        )
        .withColumn("inverted", col("minimum_mbps") > col("maximum_mbps"))
    )


def export_json(lake: Lake, filings: DataFrame) -> DataFrame:
    """Write the records as JSON Lines, omitting null fields, and return the written lines."""
    with lake.replacing(JSON_EXPORT_PATH) as path:
        write_json_text(
            filings.select(*JSON_EXPORT_FIELDS)
            .distinct()
            .select(row_json(*JSON_EXPORT_FIELDS)),
            path,
            "none",
        )
    lines = lake.spark.read.text(lake.locate(JSON_EXPORT_PATH).path)
    row_id = get_json_object("value", "$.row_id").cast("bigint")
    return lines.select(row_id.alias("row_id"), col("value").alias("row_json"))
