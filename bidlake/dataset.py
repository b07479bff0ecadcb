"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bidlake import schema
from bidlake.storage.location import escape_glob

SCHEMAS = {
    "filings": schema.FILINGS_SCHEMA,
    "filing_updates": schema.FILING_UPDATES_SCHEMA,
    "feed_pages": schema.FEED_PAGES_SCHEMA,
    "landed_lines": schema.LANDED_LINES_SCHEMA,
    "export_rows": schema.EXPORT_ROWS_SCHEMA,
    "export_lines": schema.EXPORT_LINES_SCHEMA,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply :func:`load`, then :func:`repartition_if_small`, for jobs that parse or compress every row."""
    return repartition_if_small(load(spark, data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a stored table to one partition per core if it has fewer; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def load_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 4096
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The streaming file source rejects a path to a single file but accepts a glob that matches one.
    # The same glob also matches a directory of part files.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
    )


def union_filings_and_updates(filings: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the initial filings, as ``batch_no`` 0, with their incremental updates."""
    return filings.withColumn("batch_no", lit(0)).unionByName(updates)
