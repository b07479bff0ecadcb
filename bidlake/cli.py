"""The command line. Reports are printed as JSON lines; the cluster is chosen through ``spark-submit``."""

import argparse
import inspect
import json
import os
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

import bidlake
from bidlake.catalog import all_queries
from bidlake.errors import BidlakeError
from bidlake.functions.json_text import row_json
from bidlake.plans import archive, audit, bronze, editions, refresh, reports
from bidlake.schema import DEFAULT_YEAR, FILINGS_SCHEMA, LANDED_LINES_SCHEMA
from bidlake.sources import discovery, evolution
from bidlake.sources.feeds import Feed, RestFeed, TableFeed
from bidlake.sources.text_files import read_numbered_lines
from bidlake.storage.lake import ALL_YEARS, ROOT_PART, Lake, year_folder_name

TOKEN_ENV_VAR = "BIDLAKE_FEED_TOKEN"

_DISPLAY_ROW_LIMIT = 20


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the process's exit status."""
    options = _build_parser().parse_args(arguments)
    try:
        options.run(options)
    except (BidlakeError, SparkRuntimeException) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(options: argparse.Namespace) -> None:
    """Pull a funding year, land it, publish its tables, and report the run."""
    _print_report(
        refresh.refresh(_open_lake(options), _create_feed(options), options.year)
    )


def _extract(options: argparse.Namespace) -> None:
    """Pull a funding year and land it in bronze, leaving silver alone."""
    print(
        json.dumps(
            bronze.extract(
                _open_lake(options), _create_feed(options), options.year
            )._asdict()
        )
    )


def _normalize(options: argparse.Namespace) -> None:
    """Publish a funding year's tables from what bronze holds."""
    refresh.normalize(_open_lake(options), options.year)


def _backfill(options: argparse.Namespace) -> None:
    """Refresh every funding year in a Parquet table of filings."""
    lake = _open_lake(options)
    refresh.backfill(lake, _read_filings(options.filings))
    _print_report(refresh.read_monthly_summaries(lake).orderBy("funding_year", "month"))


def _rebuild(options: argparse.Namespace) -> None:
    """Publish every funding year from raw JSON files, without calling the feed."""
    lake = _open_lake(options)
    refresh.rebuild(lake, read_numbered_lines(lake.spark, options.files))
    _print_report(refresh.read_monthly_summaries(lake).orderBy("funding_year", "month"))


def _discover(options: argparse.Namespace) -> None:
    """Store raw JSON files as a table with a column for each of their fields, and list those."""
    lake = _open_lake(options)
    lines = read_numbered_lines(lake.spark, options.files)
    if options.batch:
        columns = evolution.add_batch(lake, lines, options.batch)
    else:
        columns = discovery.get_field_column_mapping(
            discovery.write_discovered(lake, lines)
        )
    for member, column in columns.items():
        print(
            json.dumps(
                {
                    "field": member,
                    "column": column,
                    "declared": member in FILINGS_SCHEMA.names,
                }
            )
        )


def _summary(options: argparse.Namespace) -> None:
    """Report on a published funding year."""
    _print_report(reports.summarize_year(_open_lake(options), options.year))


def _inventory(options: argparse.Namespace) -> None:
    """List the published tables of all years with their files and sizes."""
    _print_report(
        reports.build_file_inventory(_open_lake(options)).orderBy(
            "funding_year", "table_name"
        )
    )


def _preview(options: argparse.Namespace) -> None:
    """Show the first hundred rows of a published table."""
    preview = reports.preview_table(_open_lake(options), options.year, options.name)
    _print_report(preview.orderBy("row_no").drop("row_no", "row_json"))


def _editions(options: argparse.Namespace) -> None:
    """List a funding year's editions, oldest first, with the folders of their tables."""
    lake = _open_lake(options)
    listed = editions.list_editions(lake, options.year)
    for edition in listed.editions:
        folders = lake.folders(year_folder_name("silver", options.year), edition)
        paths = {part: folder.path for part, folder in folders.items()}
        print(
            json.dumps(
                {
                    "edition": edition.name,
                    "live": edition == listed.live,
                    "tables": paths,
                }
            )
        )


def _diff(options: argparse.Namespace) -> None:
    """Count the rows and cells that differ between two editions of a funding year."""
    lake = _open_lake(options)
    changes = editions.compare_editions(
        lake, options.year, options.before, options.after
    )
    if options.output:
        changes.write.parquet(options.output)
        changes = lake.spark.read.schema(changes.schema).parquet(options.output)
    _print_report(
        editions.summarize_changes(changes).orderBy(
            "table_name", "change", "column_name"
        )
    )


def _rollback(options: argparse.Namespace) -> None:
    """Make another edition of a funding year the live one."""
    editions.restore_edition(
        _open_lake(options), options.year, options.edition, options.with_bronze
    )


def _expire(options: argparse.Namespace) -> None:
    """Withdraw a funding year's or another table's older editions, and list their folders for removal."""
    for folder in _open_lake(options).expire(
        options.name or year_folder_name("silver", options.year), options.keep
    ):
        print(json.dumps({"path": folder.path}))


def _locate(options: argparse.Namespace) -> None:
    """Print the folders that hold a funding year's or another table's live edition, for other tools to read."""
    lake = _open_lake(options)
    name = options.name or year_folder_name("silver", options.year)
    for part, folder in (
        lake.locate_parts(name) or {ROOT_PART: lake.locate(name)}
    ).items():
        print(json.dumps({"table": part or name, "path": folder.path}))


def _compact(options: argparse.Namespace) -> None:
    """Fold a Parquet table of landed lines into the archive, and report on its months."""
    lake = _open_lake(options)
    archive.compact(
        lake, lake.spark.read.schema(LANDED_LINES_SCHEMA).parquet(options.lines)
    )
    _print_report(archive.archive_report(lake).orderBy("landed_month"))


def _expirable(options: argparse.Namespace) -> None:
    """List the folders in a lake that readers have not been sent to for some days."""
    for version in _open_lake(options).expirable(timedelta(days=options.days)):
        print(json.dumps({"path": version.path}))


def _audit(options: argparse.Namespace) -> None:
    """Summarise an independent CSV export."""
    if options.by_file:
        _print_report(
            audit.audit_by_file(
                _get_spark_session(), options.export, options.multi_line
            ).orderBy("file_name", "month")
        )
    else:
        _print_report(
            audit.audit_export(
                _get_spark_session(), options.export, options.year, options.multi_line
            )
        )


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result = all_queries()[options.name](_get_spark_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _print_report(result.limit(_DISPLAY_ROW_LIMIT))


def _list(_options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bidlake", description=bidlake.__doc__)
    commands = parser.add_subparsers(required=True)
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="the output folder")
    year = argparse.ArgumentParser(add_help=False)
    year.add_argument(
        "--year",
        default=DEFAULT_YEAR,
        help=f"a funding year or {ALL_YEARS} (default: %(default)s)",
    )
    name = argparse.ArgumentParser(add_help=False)
    name.add_argument(
        "--name",
        help="a table to take instead of the year's silver, such as bronze/2024/files/raw.json",
    )
    feed = argparse.ArgumentParser(add_help=False)
    source = feed.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--feed",
        nargs=2,
        metavar=("HOST", "DATASET"),
        help=f"a REST dataset; its token is ${TOKEN_ENV_VAR}",
    )
    source.add_argument("--table", help="a Parquet table of filings to use as the feed")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(_refresh, lake, year, feed)
    command(_extract, lake, year, feed)
    command(_normalize, lake, year)
    command(_backfill, lake).add_argument("filings", help="the Parquet table")
    command(_rebuild, lake).add_argument(
        "files", help="a folder or pattern of JSON line files"
    )
    discover = command(_discover, lake)
    discover.add_argument("files", help="a folder or pattern of JSON line files")
    discover.add_argument(
        "--batch",
        help="add them under this name to the earlier batches, and list only new fields",
    )
    command(_summary, lake, year)
    command(_inventory, lake)
    command(_preview, lake, year).add_argument(
        "name", help="the table, such as rfp_table"
    )
    command(_editions, lake, year)
    diff = command(_diff, lake, year)
    diff.add_argument("before", help="see the editions command")
    diff.add_argument(
        "after", nargs="?", help="another edition (default: the live one)"
    )
    diff.add_argument(
        "--output", help="a new folder for all differences with their values"
    )
    rollback = command(_rollback, lake, year)
    rollback.add_argument("edition", help="see the editions command")
    rollback.add_argument(
        "--with-bronze",
        action="store_true",
        help="also restore the extract that it was made from",
    )
    expire = command(_expire, lake, year, name)
    expire.add_argument(
        "--keep", type=int, required=True, help="how many of the newest stay"
    )
    command(_locate, lake, year, name)
    command(_compact, lake).add_argument("lines", help="the Parquet table")
    command(_expirable, lake).add_argument(
        "--days", type=float, default=7, help="their least age (default: 7)"
    )
    export = command(_audit, year)
    export.add_argument("export", help="the CSV file or folder")
    export.add_argument(
        "--by-file",
        action="store_true",
        help="audit each file alone, under its own header",
    )
    export.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in quoted cells"
    )
    query = command(_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--data", required=True, help="the folder with the input tables")
    query.add_argument(
        "--output",
        help=f"a new folder for the result; without it, {_DISPLAY_ROW_LIMIT} rows are shown",
    )
    command(_list)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("bidlake").getOrCreate()


def _open_lake(options: argparse.Namespace) -> Lake:
    return Lake(_get_spark_session(), options.lake)


def _read_filings(path: str) -> DataFrame:
    return _get_spark_session().read.schema(FILINGS_SCHEMA).parquet(path)


def _create_feed(options: argparse.Namespace) -> Feed:
    if options.table:
        return TableFeed(_read_filings(options.table))
    return RestFeed(*options.feed, token=os.environ.get(TOKEN_ENV_VAR))


def _print_report(report: DataFrame) -> None:
    for (line,) in report.select(row_json("*")).collect():
        print(line)
