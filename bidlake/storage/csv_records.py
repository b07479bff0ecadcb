"""Splittable record reader for external CSV files, including those with multi-line fields.

Spark's built-in reader processes a multi-line file in a single task, because a split cannot tell whether it starts
inside a quoted field. This module computes record boundaries for both start states of each run (a chunk of consecutive
lines). A prefix scan with one row per run then resolves the actual state. Only multi-line records are shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    ifnull,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    trim,
    when,
)

from bidlake.storage.quotes import check_quotes, is_complete_record
from bidlake.storage.scratch import materialize

# Possible start states of a line or run: outside or inside a quoted field.
_QUOTE_STATES = ("outside", "inside")
_RUN_KEYS = ["file_name", "split", "run"]
_RUN_LINES_SCHEMA = (
    "file_name string, split long, line_no long, line string, run long, "
    "open_outside boolean, record_outside long, open_inside boolean, record_inside long"
)


class CsvFiles(NamedTuple):
    """CSV files split into records but not yet parsed into fields."""

    records: DataFrame
    """The ``file_name`` and raw text (``line``) of each non-blank record, including headers."""
    files: DataFrame
    """One row per file with records: its ``file_name``, first line (``header``) and line ``count``."""


def read_records(
    spark: SparkSession, paths: Sequence[str], multi_line: bool = False
) -> CsvFiles:
    """Split CSV files into records. Raises ``MalformedFileError`` on an unclosed quote.

    Lines end at LF, CRLF or CR. Quoted fields may span lines only with ``multi_line``; their line breaks become LF.
    """
    lines = spark.read.text(list(paths)).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        make_valid_utf8("value").alias("line"),
    )
    is_non_blank = trim("line") != ""
    files = materialize(
        lines.filter(is_non_blank)
        .groupBy("file_name")
        .agg(
            min_by("line", struct("split", "line_no")).alias("header"),
            count("*").alias("count"),
            # collect_set makes Spark use hash aggregation instead of sorting every line.
            array_min(collect_set(is_complete_record(col("line")))).alias("closed"),
        )
    )
    if not files.filter("NOT closed").isEmpty():
        check_quotes(spark, paths, multi_line)
        lines = _assemble_records(lines)
    return CsvFiles(
        lines.select("file_name", "line").filter(is_non_blank), files.drop("closed")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    line = col("line")
    open_flags = {
        "open_outside": ~is_complete_record(line),
        "open_inside": ~is_complete_record(concat(lit('"'), line)),
    }
    # Materialize, because a second scan may split the files differently.
    run_lines = materialize(
        lines.withColumns(open_flags).mapInArrow(_split_into_runs, _RUN_LINES_SCHEMA)
    )
    # Use a left join so Spark never broadcasts the lines: they compress well, so it underestimates their size.
    resolved = run_lines.join(
        materialize(_resolve_run_start_states(run_lines)), _RUN_KEYS, "left"
    )
    numbered = resolved.withColumn(
        "record", col("records_before") + F.abs(_select_by_quote_state("record"))
    )
    is_single_line = (_select_by_quote_state("record") > 0) & ~_select_by_quote_state(
        "open"
    )
    sorted_lines = sort_array(collect_list(struct("split", "line_no", "line")))["line"]
    merged = (
        numbered.filter(~is_single_line)
        .groupBy("file_name", "record")
        .agg(array_join(sorted_lines, "\n").alias("line"))
    )
    return (
        numbered.filter(is_single_line)
        .select("file_name", "line")
        .union(merged.drop("record"))
    )


def _split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Annotate each line with its ``run`` (a batch's lines from one split) and its results for both run start states.

    ``open_<state>`` is whether a quoted field is open after the line. ``record_<state>`` is the 1-based record number
    within the run, negated on continuation lines.
    """
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_numpy()
            for name in ("file_name", "split")
        )
        for start, end in pairwise([0, *np.union1d(*run_ends)]):
            run = batch[start:end]
            columns = {
                name: run[name] for name in ("file_name", "split", "line_no", "line")
            }
            columns["run"] = pa.repeat(run["line_no"][0], len(run))
            open_flags = [
                run[f"open_{state}"].to_numpy(zero_copy_only=False)
                for state in _QUOTE_STATES
            ]
            for state in _QUOTE_STATES:
                in_quotes = _compute_quote_states(
                    *open_flags, at_start=state == "inside"
                )
                record_ids = np.cumsum(np.append(1, ~in_quotes[1:-1]))
                columns |= {
                    f"open_{state}": in_quotes[1:],
                    f"record_{state}": np.where(
                        in_quotes[:-1], -record_ids, record_ids
                    ),
                }
            yield pa.record_batch(columns)


def _compute_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, at_start: bool
) -> np.ndarray:
    """Return whether a quoted field is open before the first line and after each line, given per-line transitions.

    Each line preserves, toggles or resets the state, so the current state is the parity of the toggles since the
    last reset.
    """
    toggles = np.append(at_start, from_outside)
    resets = np.append(True, from_outside == from_inside)
    toggle_counts = np.cumsum(toggles)
    return (
        toggle_counts - np.maximum.accumulate((toggle_counts - toggles) * resets)
    ) % 2 == 1


def _resolve_run_start_states(run_lines: DataFrame) -> DataFrame:
    """Return each run's start state (``inside``) and record offset (``records_before``), using the same parity rule as for lines."""
    runs = run_lines.groupBy(*_RUN_KEYS).agg(
        *(
            max_by(f"open_{state}", "line_no").alias(f"open_{state}")
            for state in _QUOTE_STATES
        ),
        *(
            count_if(~col(f"open_{state}")).alias(f"ended_{state}")
            for state in _QUOTE_STATES
        ),
    )
    preceding_runs = (
        Window.partitionBy("file_name")
        .orderBy("split", "run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def aggregate_preceding(aggregate: Column) -> Column:
        return ifnull(aggregate.over(preceding_runs), lit(0))

    toggles_at_reset = F.max(
        when(col("open_outside") == col("open_inside"), col("turns"))
    )
    return (
        runs.withColumn("turns", aggregate_preceding(count_if("open_outside")))
        .withColumn(
            "inside", (col("turns") - aggregate_preceding(toggles_at_reset)) % 2 == 1
        )
        .select(
            *_RUN_KEYS,
            "inside",
            aggregate_preceding(F.sum(_select_by_quote_state("ended"))).alias(
                "records_before"
            ),
        )
    )


def _select_by_quote_state(prefix: str) -> Column:
    return when(col("inside"), col(f"{prefix}_inside")).otherwise(
        col(f"{prefix}_outside")
    )
