"""Reports on a lake's published data, computed only from the stored tables."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    regexp_extract,
    row_number,
    struct,
)

from bidlake.errors import TableNotFoundError, UnreadableTableError
from bidlake.functions.json_text import row_json
from bidlake.operators.batches import union_by_name, union_with_label
from bidlake.operators.monthly import pivot_month_columns
from bidlake.plans.bronze import read_bronze
from bidlake.plans.silver import (
    open_table,
    locate_published_tables,
    read_table,
    read_tables,
)
from bidlake.plans.tables import (
    ALL_TABLES,
    MAIN_TABLES,
    MONTHLY_SUMMARY,
    RFP,
    SilverTable,
)
from bidlake.schema import APPLICATION_COL, YEAR_COL
from bidlake.storage.formats import read_csv
from bidlake.storage.lake import Lake
from bidlake.storage.scratch import materialize

PREVIEW_ROWS = 100


def summarize_year(lake: Lake, year: str) -> DataFrame:
    """Return a one-row summary of a published year: table count, application count and monthly averages.

    The month columns are null if no summary is stored. Raises ``TableNotFoundError`` if ``rfp_table`` is missing.
    """
    folders = locate_published_tables(lake, year)
    applications_df = (
        open_table(lake.spark, RFP, {year: folders}).select(APPLICATION_COL).distinct()
    )
    summary_folder = folders.pop(MONTHLY_SUMMARY.name, None)
    monthly_df = read_csv(
        lake.spark,
        [summary_folder.path] if summary_folder else [],
        MONTHLY_SUMMARY.schema,
    )
    return union_by_name(
        [applications_df.agg(count("*").alias("applications")), monthly_df]
    ).agg(
        lit(year).alias("ano"),
        lit(len(folders)).cast("bigint").alias("total_files_created"),
        F.max("applications").alias("rfps_analyzed"),
        *pivot_month_columns("avg_services_requested"),
    )


def preview_table(
    lake: Lake, year: str, name: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a published table's first ``limit`` rows, sorted by all columns, with ``row_no`` and ``row_json``.

    ``name`` may end in ``.csv``. Raises ``TableNotFoundError`` if the table is not published, and
    ``UnreadableTableError`` if its files cannot be read as that table. The schema is inferred for tables
    not written by this library.
    """
    name = name.removesuffix(".csv")
    folder = locate_published_tables(lake, year).get(name)
    if folder is None:
        raise TableNotFoundError(f"No table {name!r} is published for {year}.")
    schema = next((table.schema for table in ALL_TABLES if table.name == name), None)
    try:
        df = read_csv(lake.spark, [folder.path], schema)
        order_cols = [asc_nulls_last(f"`{column}`") for column in df.columns]
        preview_df = materialize(df.orderBy(*order_cols).limit(limit))
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableTableError(
            f"{folder.path} cannot be read as {name}."
        ) from error
    row_no = row_number().over(Window.orderBy(*order_cols))
    return preview_df.select(
        row_no.alias("row_no"), "*", row_json("*").alias("row_json")
    )


def count_table_rows(lake: Lake, year: str) -> DataFrame:
    """Return the ``row_count`` of each of a year's four main tables."""
    counts = {
        name: df.agg(count("*").alias("row_count"))
        for name, df in read_tables(lake, year).items()
    }
    return union_with_label(counts, "table_name")


def column_completeness(
    lake: Lake, year: str, tables: Sequence[SilverTable] = MAIN_TABLES
) -> DataFrame:
    """Return the row count and null count for each column of each stored table."""

    def count_nulls(df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(col(name).isNull()).alias("null_count"),
            )
            for name in df.columns
        ]
        return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))

    table_dfs = read_tables(lake, year, tables)
    return union_with_label(
        {name: count_nulls(df) for name, df in table_dfs.items()}, "table_name"
    )


def year_overview(lake: Lake) -> DataFrame:
    """Count the bronze records, applications and amended applications for each stored year."""
    bronze_df = read_bronze(lake, lake.years("bronze")).select(YEAR_COL)
    silver_df = read_table(lake, RFP, lake.years("silver")).select(
        YEAR_COL, "form_version"
    )
    return (
        union_with_label({"bronze": bronze_df, "silver": silver_df}, "layer")
        .groupBy(YEAR_COL)
        .agg(
            count_if(col("layer") == "bronze").alias("bronze_rows"),
            count_if(col("layer") == "silver").alias("rfp_rows"),
            count_if(col("form_version") == "Current").alias("current_rows"),
        )
    )


def build_file_inventory(lake: Lake) -> DataFrame:
    """Return the file count, size in bytes and number of distinct writes for each published year and table.

    Only file names and sizes are read. More than one write means that an external writer added
    files, and that the table probably contains duplicate rows.
    """
    paths = [
        folder.path
        for year in lake.years("silver")
        for folder in locate_published_tables(lake, year).values()
    ]
    files_df = (
        lake.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
    )

    def extract_from_path(pattern: str) -> Column:
        return regexp_extract("path", pattern, 1)

    year = extract_from_path(r".*/silver/([0-9]{4})/files/").alias(YEAR_COL)
    table_name = extract_from_path(r".*/files/([^/]+)\.csv/").alias("table_name")
    write_id = extract_from_path(
        r"([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*\z"
    )
    return files_df.groupBy(year, table_name).agg(
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        count_distinct(write_id).alias("writes"),
    )
