"""List, read, compare, roll back and expire the editions (snapshots) of a year's silver tables.

Every publish creates an edition, even if it writes only one table. Data files are never moved, so a rollback only
writes a small pointer, regardless of table size, and does not need the feed or bronze.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from bidlake.errors import TableNotFoundError
from bidlake.operators.batches import union_by_name
from bidlake.operators.changes import CHANGES_SCHEMA, diff_snapshots
from bidlake.plans.tables import ALL_TABLES, RFP, SilverTable
from bidlake.storage.formats import read_csv
from bidlake.storage.lake import Lake, year_folder_name
from bidlake.storage.location import Location
from bidlake.storage.pointers import Edition, Pointer

_OVERVIEW_SCHEMA = "edition string, state string, rfp_rows bigint, current_rows bigint"
_CONTENTS_SCHEMA = "edition string, state string, table_name string, carried_over boolean, row_count bigint"


def list_editions(lake: Lake, year: str) -> Pointer:
    """Return the year's pointer: its readable ``editions``, ordered by first publication, and the ``live`` one."""
    return lake.pointer(year_folder_name("silver", year))


def read_edition(lake: Lake, year: str, name: str, table: SilverTable) -> DataFrame:
    """Read a table as of the named edition. Raises ``TableNotFoundError`` if the edition is unknown or expired."""
    return _read(lake, year, _find_edition(lake, year, name), table)


def restore_edition(
    lake: Lake, year: str, name: str, with_bronze: bool = False
) -> None:
    """Make the named edition live, switching all of its tables atomically. The previous live edition is retained.

    ``with_bronze`` also restores the edition's source extract, so that normalising the year again does not republish
    a bad extract. If that extract is unknown or missing, ``TableNotFoundError`` is raised before any change is made.
    """
    edition = _find_edition(lake, year, name)
    if with_bronze and not edition.inputs:
        raise TableNotFoundError(
            f"The edition {name!r} was not made from this lake's bronze."
        )
    target_versions = {
        year_folder_name("silver", year): edition.version,
        **(edition.inputs if with_bronze else {}),
    }
    for table, version in target_versions.items():
        lake.readable(table, version)
    for table, version in target_versions.items():
        lake.make_live(table, version)


def expire_editions(lake: Lake, year: str, keep: int) -> list[Location]:
    """Expire all of a year's editions except the ``keep`` newest and the live one; see :meth:`Lake.expire`.

    Tables still referenced by a retained edition are preserved, even if the edition that wrote them expires.
    """
    return lake.expire(year_folder_name("silver", year), keep)


def edition_overview(lake: Lake, year: str) -> DataFrame:
    """Return each readable ``edition`` with its ``state`` (live or kept) and total and amended application counts."""
    pointer = list_editions(lake, year)
    count_dfs = (
        _read(lake, year, edition, RFP).agg(
            *_edition_label_columns(pointer, edition),
            count("*").alias("rfp_rows"),
            count_if(col("form_version") == "Current").alias("current_rows"),
        )
        for edition in pointer.editions
    )
    return union_by_name([lake.spark.createDataFrame([], _OVERVIEW_SCHEMA), *count_dfs])


def edition_contents(lake: Lake, year: str) -> DataFrame:
    """Return each table's ``row_count`` per readable edition, and whether it was ``carried_over`` unchanged."""
    pointer = list_editions(lake, year)
    count_dfs = (
        _read(lake, year, edition, table).agg(
            *_edition_label_columns(pointer, edition),
            lit(table.name).alias("table_name"),
            lit(edition.parts[table.folder] != edition.version).alias("carried_over"),
            count("*").alias("row_count"),
        )
        for edition in pointer.editions
        for table in ALL_TABLES
        if table.folder in edition.parts
    )
    return union_by_name([lake.spark.createDataFrame([], _CONTENTS_SCHEMA), *count_dfs])


def compare_editions(
    lake: Lake, year: str, before: str, after: str | None = None
) -> DataFrame:
    """Diff two editions per ``table_name`` with :func:`diff_snapshots`. ``after`` defaults to the live edition.

    Use this to audit a refresh or preview a rollback. Tables shared by both editions are not read, and a table missing
    from an edition is treated as empty.
    """
    old_edition = _find_edition(lake, year, before)
    new_edition = (
        _find_edition(lake, year, after) if after else list_editions(lake, year).live
    )

    def read_or_empty(edition: Edition, table: SilverTable) -> DataFrame:
        is_published = table.folder in edition.parts
        return (
            _read(lake, year, edition, table)
            if is_published
            else lake.spark.createDataFrame([], table.schema)
        )

    diff_dfs = (
        diff_snapshots(
            read_or_empty(old_edition, table),
            read_or_empty(new_edition, table),
            table.key,
        ).withColumn("table_name", lit(table.name))
        for table in ALL_TABLES
        if old_edition.parts.get(table.folder) != new_edition.parts.get(table.folder)
    )
    return union_by_name(
        [
            lake.spark.createDataFrame([], f"table_name string, {CHANGES_SCHEMA}"),
            *diff_dfs,
        ]
    )


def summarize_changes(changes_df: DataFrame) -> DataFrame:
    """Count the added, removed and changed ``rows`` from :func:`compare_editions` by table and column."""
    return changes_df.groupBy("table_name", "change", "column_name").agg(
        count("*").alias("rows")
    )


def _edition_label_columns(pointer: Pointer, edition: Edition) -> tuple[Column, Column]:
    return lit(edition.name).alias("edition"), lit(
        "live" if edition == pointer.live else "kept"
    ).alias("state")


def _find_edition(lake: Lake, year: str, name: str) -> Edition:
    """Return the latest edition with the given name."""
    matches = [
        edition
        for edition in list_editions(lake, year).editions
        if edition.name == name
    ]
    if not matches:
        raise TableNotFoundError(f"{year} has no edition {name!r}.")
    return matches[-1]


def _read(lake: Lake, year: str, edition: Edition, table: SilverTable) -> DataFrame:
    folder = lake.folders(year_folder_name("silver", year), edition).get(table.folder)
    if folder is None:
        raise TableNotFoundError(f"The edition {edition.name!r} has no {table.name}.")
    return read_csv(lake.spark, [folder.path], table.schema)
