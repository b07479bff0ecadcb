"""Publish and read the silver tables of a funding year.

A year's tables are stored as parts of one lake dataset, so a single pointer update switches them all atomically.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidlake.concurrency import run_concurrently
from bidlake.errors import TableNotFoundError
from bidlake.operators.versions import (
    FEED_PREFERENCE,
    Preference,
    deduplicate_by_preference,
)
from bidlake.operators.years import filter_by_year, partition_by_year
from bidlake.plans.tables import ALL_TABLES, MAIN_TABLES, SilverTable
from bidlake.schema import APPLICATION_COL, BUSINESS_FIELDS, YEAR_COL
from bidlake.storage.formats import read_csv, write_csv
from bidlake.storage.lake import Draft, Lake, year_folder_name
from bidlake.storage.location import Location
from bidlake.storage.scratch import materialize, workspace


def publish_year(
    lake: Lake,
    df: DataFrame,
    year: str,
    tables: Sequence[SilverTable] = ALL_TABLES,
    edition: str | None = None,
    inputs: Mapping[str, str] | None = None,
) -> None:
    """Publish ``tables`` built from ``df`` as a new ``edition`` of ``year``, named by its timestamp by default.

    The year's other tables are carried over to the new edition without being copied. ``inputs`` records lineage:
    the versions of the lake tables that ``df`` was read from.
    """
    deduped_df = deduplicate_by_preference(df).select(*BUSINESS_FIELDS)
    with workspace(lake.spark) as scratch, lake.draft(
        year_folder_name("silver", year)
    ) as draft:
        # Deduplicating once avoids a shuffle per table and ensures all tables are built from the same rows.
        write_tables(
            lake.spark,
            {
                draft: (
                    materialize(deduped_df, scratch) if len(tables) > 1 else deduped_df
                )
            },
            tables,
        )
        draft.commit(edition, inputs)


def publish_years(
    lake: Lake,
    df: DataFrame,
    years: Sequence[str],
    preference: Preference = FEED_PREFERENCE,
    inputs: Mapping[str, Mapping[str, str]] | None = None,
) -> None:
    """Publish all tables for each four-digit year in ``years``, deduplicating per year in a single shuffle.

    No year is committed until all are written. ``inputs`` maps each year to its lineage; see :func:`publish_year`.
    """
    deduped_df = deduplicate_by_preference(
        df.filter(df[YEAR_COL].isin(*years)), [YEAR_COL, APPLICATION_COL], preference
    )
    with workspace(lake.spark) as scratch, ExitStack() as stack:
        deduped_df, _ = partition_by_year(deduped_df.select(*BUSINESS_FIELDS), scratch)
        drafts = {
            year: stack.enter_context(lake.draft(year_folder_name("silver", year)))
            for year in years
        }
        write_tables(
            lake.spark,
            {draft: filter_by_year(deduped_df, year) for year, draft in drafts.items()},
            ALL_TABLES,
        )
        for year, draft in drafts.items():
            draft.commit(inputs=(inputs or {}).get(year))


def write_tables(
    spark: SparkSession,
    dfs_by_draft: Mapping[Draft, DataFrame],
    tables: Sequence[SilverTable],
) -> None:
    """Write ``tables`` to each draft from its deduplicated rows. They are not visible to readers until committed."""

    def write_table(draft: Draft, table: SilverTable) -> None:
        write_csv(table.rows(dfs_by_draft[draft]), draft.folder(table.folder).path)

    run_concurrently(
        spark,
        (
            partial(write_table, draft, table)
            for draft in dfs_by_draft
            for table in tables
        ),
    )


def locate_published_tables(lake: Lake, year: str) -> dict[str, Location]:
    """Return the folders of a year's published tables, keyed by table name and all from the same edition."""
    parts = lake.locate_parts(year_folder_name("silver", year))
    return {
        part.removesuffix(".csv"): folder
        for part, folder in parts.items()
        if part.endswith(".csv")
    }


def read_table(lake: Lake, table: SilverTable, years: Sequence[str]) -> DataFrame:
    """Read a published table for one or more years, using its declared schema."""
    return open_table(
        lake.spark, table, {year: locate_published_tables(lake, year) for year in years}
    )


def read_tables(
    lake: Lake, year: str, tables: Sequence[SilverTable] = MAIN_TABLES
) -> dict[str, DataFrame]:
    """Read a year's tables, keyed by name. All are pinned to the same edition, even if the year is republished."""
    folders_by_year = {year: locate_published_tables(lake, year)}
    return {
        table.name: open_table(lake.spark, table, folders_by_year) for table in tables
    }


def open_table(
    spark: SparkSession,
    table: SilverTable,
    folders_by_year: Mapping[str, Mapping[str, Location]],
) -> DataFrame:
    """Read a table from each year's :func:`locate_published_tables` result.

    Raises ``TableNotFoundError`` if the table is missing for any year.
    """
    if missing_years := [
        year for year, folders in folders_by_year.items() if table.name not in folders
    ]:
        raise TableNotFoundError(
            f"No {table.name} is published for {', '.join(missing_years)}."
        )
    return read_csv(
        spark,
        [folders[table.name].path for folders in folders_by_year.values()],
        table.schema,
    )
