"""Batch jobs that run on the tables in a data directory. Each publishes to a new scratch lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidlake.dataset import union_filings_and_updates, load, load_repartitioned
from bidlake.functions.dates import month_name
from bidlake.operators.batches import union_by_name, union_with_label
from bidlake.operators.monthly import sort_by_month
from bidlake.operators.versions import deduplicate_by_preference
from bidlake.operators.years import list_funding_years, filter_by_year
from bidlake.plans import (
    archive,
    audit,
    bronze,
    copies,
    dimensions,
    editions,
    history,
    refresh,
    reports,
    silver,
    tables,
)
from bidlake.plans.deliveries import (
    CURRENT_FIELDS,
    PreferredRowStore,
    IncrementalSummary,
    build_change_log,
    merge_deliveries,
)
from bidlake.plans.linked import FOREIGN_KEYS, publish_linked
from bidlake.schema import (
    APPLICANT_COL,
    APPLICATION_COL,
    DEFAULT_YEAR,
    DOCUMENTS_COL,
    REQUEST_COL,
    YEAR_COL,
    flatten_documents,
)
from bidlake.sources.feeds import TableFeed
from bidlake.storage.lake import ALL_YEARS, Lake, year_folder_name
from bidlake.storage.scratch import materialize

RETAINED_EDITIONS = 3
# This year predates the feed, so its receipt shows the result of an empty extract.
YEAR_WITHOUT_DATA = "1999"


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job for the default funding year: extract, land, publish, and return the run summary."""
    return refresh.refresh(
        Lake.in_scratch(spark),
        TableFeed(load(spark, data_dir, "filings")),
        DEFAULT_YEAR,
    )


def extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paginated extract of the default funding year and return the bronze records."""
    lake = Lake.in_scratch(spark)
    bronze.extract(lake, TableFeed(load(spark, data_dir, "filings")), DEFAULT_YEAR)
    return flatten_documents(bronze.read_bronze(lake, [DEFAULT_YEAR]))


def extract_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each funding year, plus 1999, and report how many pages and records were fetched and landed."""
    filings = load(spark, data_dir, "filings")
    years = [*list_funding_years(filings), YEAR_WITHOUT_DATA]
    return bronze.extract_years(Lake.in_scratch(spark), TableFeed(filings), years)


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small landed files into the archive and report its contents by month."""
    lake = Lake.in_scratch(spark)
    archive.compact(lake, load(spark, data_dir, "landed_lines"))
    return archive.archive_report(lake)


def land_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the whole feed as gzipped CSV and return the bronze records."""
    lake = Lake.in_scratch(spark)
    bronze.land(lake, load_repartitioned(spark, data_dir, "filings"), ALL_YEARS, "csv")
    bronze_df = bronze.read_bronze(lake, [ALL_YEARS], "csv")
    has_documents = col(DOCUMENTS_COL).isNotNull().alias("has_rfp_documents")
    return flatten_documents(
        bronze_df.select(*bronze_df.columns[:-1], has_documents, "published_at")
    )


def normalize_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default year from bronze and return row and null counts for each silver column."""
    lake = Lake.in_scratch(spark)
    bronze.land(lake, _filter_by_year(load(spark, data_dir, "filings")), DEFAULT_YEAR)
    refresh.normalize(lake, DEFAULT_YEAR)
    return reports.column_completeness(lake, DEFAULT_YEAR)


def rfp_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the requests for proposal for all years, with split capacities and totals."""
    return _publish_and_read_table(spark, data_dir, tables.RFP)


def billed_entities_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the applicant for each application."""
    return _publish_and_read_table(spark, data_dir, tables.BILLED_ENTITIES)


def contacts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the contact for each application."""
    return _publish_and_read_table(spark, data_dir, tables.CONTACTS)


def services_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the service request for each application."""
    return _publish_and_read_table(spark, data_dir, tables.SERVICES)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the average services requested per certification month, across all years."""
    return sort_by_month(
        _publish_and_read_table(spark, data_dir, tables.MONTHLY_SUMMARY)
    )


def linked_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four tables with stable surrogate keys and join them on those keys."""
    joined_df = publish_linked(
        Lake.in_scratch(spark), load(spark, data_dir, "filings"), ALL_YEARS
    )
    return joined_df.select(
        APPLICATION_COL,
        *FOREIGN_KEYS,
        "form_version",
        APPLICANT_COL,
        "billed_entity_name",
        "contact_email",
        "service_type",
        REQUEST_COL
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish 2023 without a monthly summary and 2024 with one, and return the report for each year."""
    lake = Lake.in_scratch(spark)
    filings = load(spark, data_dir, "filings")
    tables_by_year = {"2023": tables.MAIN_TABLES, "2024": tables.ALL_TABLES}
    for year, year_tables in tables_by_year.items():
        silver.publish_year(lake, _filter_by_year(filings, year), year, year_tables)
    return union_by_name(reports.summarize_year(lake, year) for year in tables_by_year)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of the default year's ``rfp_table`` as JSON strings."""
    lake = Lake.in_scratch(spark)
    silver.publish_year(
        lake,
        _filter_by_year(load(spark, data_dir, "filings")),
        DEFAULT_YEAR,
        [tables.RFP],
    )
    preview_df = reports.preview_table(lake, DEFAULT_YEAR, tables.RFP.name)
    return preview_df.select(
        "row_no", APPLICATION_COL, "form_version", "certified_date_time", "row_json"
    )


def backfill_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every funding year in one run and return the monthly summaries."""
    lake = Lake.in_scratch(spark)
    refresh.backfill(lake, load(spark, data_dir, "filings"))
    return refresh.read_monthly_summaries(lake)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every funding year and return each table's file count, size in bytes and write count."""
    lake = Lake.in_scratch(spark)
    filings = load(spark, data_dir, "filings")
    silver.publish_years(lake, filings, list_funding_years(filings))
    return reports.build_file_inventory(lake)


def rebuild_from_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from raw JSON lines, without the feed, and return the monthly summaries."""
    lake = Lake.in_scratch(spark)
    refresh.rebuild(lake, load_repartitioned(spark, data_dir, "landed_lines"))
    return refresh.read_monthly_summaries(lake).drop("month_name")


def year_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per year after a backfill and a rerun of the default year with later deliveries."""
    lake = Lake.in_scratch(spark)
    _replace_default_year(lake, data_dir)
    return reports.year_overview(lake)


def year_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per year after overwriting the default year and after rolling back its bronze and silver."""
    lake = Lake.in_scratch(spark)
    _replace_default_year(lake, data_dir)
    # Evaluated lazily after the rollback, but still correct because a rollback leaves the data files in place.
    replaced_df = reports.year_overview(lake)
    for first_edition in editions.list_editions(lake, DEFAULT_YEAR).editions[:1]:
        editions.restore_edition(
            lake, DEFAULT_YEAR, first_edition.name, with_bronze=True
        )
    return union_with_label(
        {"replaced": replaced_df, "rolled_back": reports.year_overview(lake)}, "phase"
    )


def republish_some_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish two of the default year's five tables with later deliveries and list each edition's tables."""
    lake = Lake.in_scratch(spark)
    updated_df = _filter_by_year(_load_deliveries(spark, data_dir))
    silver.publish_year(
        lake,
        _filter_by_year(load(spark, data_dir, "filings")),
        DEFAULT_YEAR,
        edition="first",
    )
    silver.publish_year(
        lake,
        updated_df,
        DEFAULT_YEAR,
        [tables.RFP, tables.MONTHLY_SUMMARY],
        edition="corrected",
    )
    return editions.edition_contents(lake, DEFAULT_YEAR)


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the default year with later deliveries and return the row- and cell-level diff of its five tables."""
    lake = Lake.in_scratch(spark)
    silver.publish_year(
        lake,
        _filter_by_year(load(spark, data_dir, "filings")),
        DEFAULT_YEAR,
        edition="first",
    )
    silver.publish_year(
        lake, _filter_by_year(_load_deliveries(spark, data_dir)), DEFAULT_YEAR
    )
    return editions.compare_editions(lake, DEFAULT_YEAR, "first")


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts visible to readers before a refresh, after it is interrupted, and after it restarts."""
    lake = Lake.in_scratch(spark)
    updated_df = _filter_by_year(_load_deliveries(spark, data_dir))
    counts_by_phase = {}

    silver.publish_year(
        lake, _filter_by_year(load(spark, data_dir, "filings")), DEFAULT_YEAR
    )
    counts_by_phase["before"] = materialize(
        reports.count_table_rows(lake, DEFAULT_YEAR)
    )

    # A killed run does not clean up, so its uncommitted files are still present on restart.
    uncommitted_draft = lake.draft(year_folder_name("silver", DEFAULT_YEAR))
    silver.write_tables(
        spark,
        {uncommitted_draft: deduplicate_by_preference(updated_df)},
        tables.MAIN_TABLES[:2],
    )
    counts_by_phase["stopped"] = materialize(
        reports.count_table_rows(lake, DEFAULT_YEAR)
    )

    silver.publish_year(lake, updated_df, DEFAULT_YEAR)
    counts_by_phase["restarted"] = reports.count_table_rows(lake, DEFAULT_YEAR)
    return union_with_label(counts_by_phase, "phase")


def silver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the default year's editions, one per delivery, after expiring all but three and rolling back by one."""
    lake = Lake.in_scratch(spark)
    deliveries_df = _filter_by_year(_load_deliveries(spark, data_dir))
    batches_df = materialize(deliveries_df.select("batch_no").distinct())
    for (batch_no,) in sorted(batches_df.collect()):
        silver.publish_year(
            lake,
            deliveries_df.filter(col("batch_no") <= batch_no),
            DEFAULT_YEAR,
            edition=str(batch_no),
        )
    editions.expire_editions(lake, DEFAULT_YEAR, RETAINED_EDITIONS)
    retained = editions.list_editions(lake, DEFAULT_YEAR).editions
    if len(retained) > 1:
        editions.restore_edition(lake, DEFAULT_YEAR, retained[-2].name)
    overview_df = editions.edition_overview(lake, DEFAULT_YEAR).withColumn(
        "batch_no", col("edition").cast("int")
    )
    return batches_df.join(overview_df.drop("edition"), "batch_no", "left").fillna(
        "expired", "state"
    )


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw export file, returning its application count and average quantity per month."""
    return audit.audit_files(load(spark, data_dir, "export_lines"))


def monthly_avg_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's average quantity per certification month, parsing both of its date formats."""
    monthly_df = audit.monthly_quantity_mixed_dates(
        load(spark, data_dir, "export_rows")
    )
    month_name_col = month_name(col("month"), capitalised=True).alias("month_name")
    return monthly_df.select(
        "month", month_name_col, "applications", "quantities", "avg_quantity"
    )


def merge_filing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and each later delivery in order, and return the stored preferred rows."""
    return _build_merged_store(Lake.in_scratch(spark), data_dir).read()


def refresh_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications inserted or updated by each later delivery."""
    return build_change_log(
        _build_merged_store(Lake.in_scratch(spark), data_dir)
    ).filter("batch_no != 0")


def incremental_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary snapshots stored after the initial load and after each later delivery."""
    lake = Lake.in_scratch(spark)
    summary = IncrementalSummary(
        lake.root / "current/monthly_summary", _build_merged_store(lake, data_dir)
    )
    summary.catch_up()
    batch_no = col("delivery").cast("int").alias("batch_no")
    return summary.history().select(
        batch_no, "month", "applications", "avg_services_requested"
    )


def filings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's version as of 1 February of each year from 2021 to 2026."""
    cutoffs = [date(year, 2, 1) for year in range(2021, 2027)]
    return history.get_versions_as_of(load(spark, data_dir, "filings"), cutoffs)


def amendment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service requests added, removed or changed by amendments."""
    return history.find_amended_requests(load(spark, data_dir, "filings"))


def applicant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of applicant attributes."""
    periods_df = history.build_applicant_history(load(spark, data_dir, "filings"))
    return Lake.in_scratch(spark).store("dimensions/applicant_history", periods_df)


def applicant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the applicant dimension, with one consolidated record per applicant."""
    applicants_df = dimensions.build_applicant_dimension(
        load(spark, data_dir, "filings")
    )
    return Lake.in_scratch(spark).store("dimensions/applicants", applicants_df)


def contact_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the contact dimension, with one record per contact email."""
    contacts_df = dimensions.build_contact_dimension(load(spark, data_dir, "filings"))
    return Lake.in_scratch(spark).store("dimensions/contacts", contacts_df)


def rfp_document_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per linked bid document, with the number of applications that reference it."""
    return dimensions.build_document_dimension(load(spark, data_dir, "filings"))


def typed_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a typed Parquet copy of the feed, partitioned by funding year."""
    typed_df = copies.cast_filings(load(spark, data_dir, "filings"))
    return Lake.in_scratch(spark).store(
        "typed/filings", typed_df, partition_by=[YEAR_COL]
    )


def capacity_in_mbps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's capacities to Mbps and flag inverted ranges."""
    return copies.normalize_capacities(load(spark, data_dir, "filings"))


def rows_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as JSON lines and return them."""
    return copies.export_json(Lake.in_scratch(spark), load(spark, data_dir, "filings"))


def _filter_by_year(df: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    return filter_by_year(df, year)


def _load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_filings_and_updates(
        load(spark, data_dir, "filings"), load(spark, data_dir, "filing_updates")
    )


def _replace_default_year(lake: Lake, data_dir: str) -> None:
    refresh.backfill(lake, load(lake.spark, data_dir, "filings"))
    refresh.backfill(
        lake, _filter_by_year(_load_deliveries(lake.spark, data_dir)).drop("batch_no")
    )


def _publish_and_read_table(
    spark: SparkSession, data_dir: str, table: tables.SilverTable
) -> DataFrame:
    lake = Lake.in_scratch(spark)
    silver.publish_year(lake, load(spark, data_dir, "filings"), ALL_YEARS, [table])
    return silver.read_table(lake, table, [ALL_YEARS])


def _build_merged_store(lake: Lake, data_dir: str) -> PreferredRowStore:
    store = PreferredRowStore(lake.root / "current/preferred")
    merge_deliveries(
        store,
        _load_deliveries(lake.spark, data_dir).select(*CURRENT_FIELDS, APPLICANT_COL),
    )
    return store
