"""Read text files as a DataFrame of lines, the input for validating raw JSON and CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from bidlake.operators.skew import find_hot_keys, salted_lookup_join
from bidlake.storage.scratch import materialize


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``line`` with its ``line_id``, ``file_name`` and file modification time (``landed_at``).

    IDs are unique and increase within a file, even when Spark reads it in multiple splits. The line
    separator is LF, so a preceding CR is preserved.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("landed_at"),
            monotonically_increasing_id().alias("read_no"),
            col("value").alias("line"),
        )
    )
    # Lines are read in order within a split, so numbering them only requires each split's line count.
    split_stats = lines.groupBy("file_name", "split").agg(
        F.min("read_no").alias("first"), count("*").alias("size")
    )
    running_total = F.sum("size").over(Window.orderBy("file_name", "split"))
    offsets = split_stats.select(
        "file_name",
        "split",
        (running_total - col("size") - col("first")).alias("shift"),
    )
    joined = salted_lookup_join(
        lines, offsets, find_hot_keys(lines, "file_name", "split"), "left"
    )
    return joined.select(
        (col("read_no") + col("shift")).alias("line_id"),
        "file_name",
        "landed_at",
        "line",
    )
