"""Partitioning and filtering by funding year, the granularity at which bronze and silver are overwritten."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bidlake.functions.dates import is_year
from bidlake.schema import YEAR_COL
from bidlake.storage.location import Location


def list_funding_years(df: DataFrame) -> list[str]:
    """Return the distinct four-digit funding years in ascending order."""
    return sorted(
        row[YEAR_COL]
        for row in df.select(YEAR_COL)
        .filter(is_year(col(YEAR_COL)))
        .distinct()
        .collect()
    )


def partition_by_year(
    df: DataFrame, output_dir: Location
) -> tuple[DataFrame, list[str]]:
    """Write rows with a four-digit funding year, partitioned by year for pruning; return the data and its years."""
    df.filter(is_year(col(YEAR_COL))).write.partitionBy(YEAR_COL).parquet(
        output_dir.path
    )
    partitioned_df = (
        output_dir.spark.read.schema(df.schema)
        .parquet(output_dir.path)
        .select(*df.columns)
    )
    return partitioned_df, [
        name.removeprefix(f"{YEAR_COL}=") for name in output_dir.names()
    ]


def filter_by_year(df: DataFrame, year: str) -> DataFrame:
    """Return the rows whose funding year exactly matches the string ``year``."""
    return df.filter(col(YEAR_COL) == year)
