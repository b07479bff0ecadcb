"""Audit and replay past feed downloads ("pulls") from the request log, which has one row per request.

A page's records come from the first attempt, within the attempt limit, that returned status 200 and a
valid JSON array. A pull is complete if every page through the first empty one was fetched successfully.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    lit,
    overlay,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from bidlake.functions.json_text import with_parsed_json
from bidlake.operators.ordered import with_window_measures, running_sum
from bidlake.operators.skew import HotKeys, find_hot_keys, salted_lookup_join
from bidlake.operators.versions import first_row_per_key
from bidlake.schema import FILINGS_SCHEMA
from bidlake.sources.paging import PagingConfig
from bidlake.storage.formats import read_json, write_json_text
from bidlake.storage.lake import Lake
from bidlake.storage.location import Location
from bidlake.storage.scratch import materialize, table_folder, workspace

REPLAYED = "bronze/replayed/files/raw.json"

_ORIGIN_FIELD = StructField(
    "_origin",
    StructType()
    .add("pull_id", LongType())
    .add("page", IntegerType())
    .add("record_no", IntegerType()),
)


def get_pull_status(
    log_df: DataFrame, max_attempts: int = PagingConfig.attempts
) -> DataFrame:
    """Return each pull's ``outcome``, the ``stop_page`` to resume from, and counts for the pages before it.

    The outcome is complete or empty if the stop page returned no records, failed if that page
    exhausted its attempts, and stopped if the pull ended before either happened.
    """
    pages_df = _select_final_requests(log_df, max_attempts).drop("records")
    return _aggregate_pull_status(
        pages_df, find_hot_keys(log_df, "pull_id"), max_attempts
    )


def replay_pulls(
    lake: Lake, log_df: DataFrame, max_attempts: int = PagingConfig.attempts
) -> DataFrame:
    """Write the records of every complete pull to the bronze layer as gzipped JSON, and read them back.

    Each record keeps all its fields and gains an ``_origin`` lineage struct, which the result
    flattens into ``pull_id``, ``page`` and ``record_no``.
    """
    with workspace(lake.spark) as scratch_dir, lake.replacing(REPLAYED) as path:
        records_df = _extract_complete_pull_records(log_df, max_attempts, scratch_dir)
        origin_json = to_json(struct("pull_id", "page", "record_no"))
        # A non-object element keeps its position in the page, but is written with only _origin.
        record = col("record")
        has_fields = (
            record.startswith('{"') & record.endswith("}") & ~record.contains("\n")
        )
        json_suffix = when(has_fields, overlay(record, lit(","), 1)).otherwise("}")
        write_json_text(
            records_df.select(concat(lit('{"_origin":'), origin_json, json_suffix)),
            path,
        )
    landed_df = read_json(
        lake.spark,
        [lake.locate(REPLAYED).path],
        StructType([_ORIGIN_FIELD, *FILINGS_SCHEMA]),
    )
    return landed_df.select("_origin.*", *FILINGS_SCHEMA.names)


def count_page_overlaps(
    log_df: DataFrame, max_attempts: int = PagingConfig.attempts
) -> DataFrame:
    """Count total records, distinct records and records on more than one page for each complete pull.

    Offset pagination has no snapshot isolation. If the feed changes during a pull, records at page
    boundaries are duplicated and others may be skipped, so a pull with overlaps is worth rerunning.
    """
    records_df = _extract_complete_pull_records(
        log_df, max_attempts, table_folder(log_df.sparkSession)
    )
    counts_df = records_df.groupBy("pull_id", unhex(sha2("record", 256))).agg(
        count("*").alias("times"),
        (F.min("page") < F.max("page")).alias("on_several_pages"),
    )
    return counts_df.groupBy("pull_id").agg(
        F.sum("times").alias("records"),
        count("*").alias("distinct_records"),
        count_if("on_several_pages").alias("overlapping_records"),
    )


def _extract_complete_pull_records(
    log_df: DataFrame, max_attempts: int, scratch_dir: Location
) -> DataFrame:
    """Return each ``record`` of the complete pulls as JSON. Response bodies are parsed once, into ``scratch_dir``."""
    hot_keys = find_hot_keys(log_df, "pull_id")
    pages_df = materialize(_select_final_requests(log_df, max_attempts), scratch_dir)
    complete_df = _aggregate_pull_status(
        pages_df.drop("records"), hot_keys, max_attempts
    ).filter("outcome = 'complete'")
    return (
        salted_lookup_join(
            pages_df.filter("page >= 1 AND size > 0"),
            complete_df.select("pull_id", "stop_page"),
            hot_keys,
        )
        .filter("page < stop_page")
        .select("pull_id", "page", posexplode("records").alias("index", "record"))
        .select("pull_id", "page", (col("index") + 1).alias("record_no"), "record")
    )


def _select_final_requests(log_df: DataFrame, max_attempts: int) -> DataFrame:
    """Select the first successful request per pull and page, or else the last one within ``max_attempts``.

    ``records`` and ``size`` are null if no attempt succeeded.
    """
    is_within_limit = col("attempt").between(1, max_attempts)
    body = when(is_within_limit & (col("status") == 200), col("body"))
    requests_df = with_parsed_json(
        log_df, "records", body, ArrayType(StringType())
    ).select(
        "pull_id",
        "page",
        when(is_within_limit, col("attempt")).alias("attempt"),
        "records",
        array_size("records").alias("size"),
    )
    successful_attempt = when(col("size").isNotNull(), col("attempt"))
    return first_row_per_key(
        requests_df,
        ["pull_id", "page"],
        [successful_attempt.asc_nulls_last(), desc_nulls_last("attempt")],
    )


def _aggregate_pull_status(
    pages_df: DataFrame, hot_keys: HotKeys, max_attempts: int
) -> DataFrame:
    page = col("page")
    size = col("size")
    attempt = col("attempt")
    non_empty_flag = when((page >= 1) & (size > 0), 1).otherwise(0)
    cumulative_df = with_window_measures(
        pages_df, hot_keys, ["page"], {"filled_so_far": running_sum(non_empty_flag)}
    )
    # A page is reachable if every preceding page has records.
    is_reachable = col("filled_so_far") - non_empty_flag == page.cast("bigint") - 1
    is_consumed = is_reachable & (size > 0)
    outcome = (
        when(
            count_if(is_reachable & (size == 0)) > 0,
            when(count_if(is_consumed) > 0, "complete").otherwise("empty"),
        )
        .when(
            count_if(is_reachable & size.isNull() & (attempt == max_attempts)) > 0,
            "failed",
        )
        .otherwise("stopped")
    )
    return cumulative_df.groupBy("pull_id").agg(
        outcome.alias("outcome"),
        (count_if(is_consumed) + 1).cast("int").alias("stop_page"),
        F.sum(when(is_consumed, size).otherwise(0)).alias("records"),
        count_if(is_consumed & (attempt > 1)).alias("retried_pages"),
    )
