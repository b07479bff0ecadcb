"""Validate that every quoted field in a CSV file is closed before the file is parsed.

A record truncated inside a quoted field causes the following records to be read as part of that field. The field
count may still match, so a parser can lose them silently. This module maps each line to a state machine transition:
the end state for every possible start state. Composing transitions is associative, so all splits of a file can be
validated in parallel without knowing whether they start inside a quoted field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    expr,
    ifnull,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from bidlake.errors import MalformedFileError

# The IN_DOUBT states apply once a field has been closed by an ambiguous quote that could also have opened another.
_STATES = _OUTSIDE, _INSIDE, _OUTSIDE_IN_DOUBT, _INSIDE_IN_DOUBT, _BROKEN = range(5)

_OPEN_CELL = r'"(?:[^"]++|"")*+'
# A quote in an unquoted field, as in 19" rack, is a literal. In the IN_DOUBT states, it must not end the field.
_PLAIN_CELL = r'[^,"][^,]*+'
_UNAMBIGUOUS_PLAIN_CELL = _PLAIN_CELL + '(?<!")'
_AMBIGUOUS_QUOTE = r'"(?<![^,]")(?:"")*+(?:,|\z)'
_LINES_PER_CHUNK = 1 << 16


def check_quotes(spark: SparkSession, paths: Sequence[str], multi_line: bool) -> None:
    """Raise ``MalformedFileError`` if a quoted field is unclosed or has text after its closing quote.

    With ``multi_line``, any RFC 4180-compliant file passes. Without it, fields must not span lines.
    """
    line = col("value")
    lines = spark.read.text(list(paths)).filter(line.contains('"'))
    lines = lines.selectExpr(
        "value", "_metadata.file_path AS file", "_metadata.file_block_start AS split"
    )
    unclosed = lines.filter(~is_complete_record(line))
    malformed = unclosed.select("file", _line_prefix(line).alias("record")).first()
    if malformed and multi_line:
        malformed = _find_malformed_files(lines).first()
    if malformed:
        hint = (
            "" if multi_line else " (if cells hold line breaks, read it as multi-line)"
        )
        raise MalformedFileError(
            f"Malformed CSV record{hint} in {malformed.file}: bad quotes up to {malformed.record}"
        )


def is_complete_record(line: Column) -> Column:
    """Return whether a line contains only complete fields, assuming it starts outside a quoted field."""
    return ~line.contains('"') | line.rlike(_complete_record_pattern(_PLAIN_CELL))


def _find_malformed_files(lines: DataFrame) -> DataFrame:
    transitions = lines.withColumns(
        {"line": monotonically_increasing_id(), "move": _line_transition(col("value"))}
    )
    chunks = _compose_transitions(
        transitions.withColumn("run", expr(f"line div {_LINES_PER_CHUNK}")),
        ["file", "split", "run"],
        "line",
    )
    final_states = _compose_transitions(chunks, ["file"], "split", "run").select(
        "file", inline(F.slice("move", 1, 1))
    )
    return final_states.filter(~col("state").isin(_OUTSIDE, _OUTSIDE_IN_DOUBT))


def _line_transition(line: Column) -> Column:
    """Return an array, indexed by start state, of the line's end ``state`` and the prefix of any unclosed ``record``."""

    def get_next_state(
        text: Column,
        unquoted_pattern: str,
        closed_state: Column | int,
        open_state: Column | int,
        record: Column,
    ) -> Column:
        return (
            when(
                text.rlike(_complete_record_pattern(unquoted_pattern)),
                _state_struct(closed_state),
            )
            .when(
                text.rlike(
                    rf"\A(?:{_cell_pattern(unquoted_pattern)},)*+{_OPEN_CELL}\z"
                ),
                _state_struct(open_state, record),
            )
            .otherwise(_state_struct(_BROKEN, record))
        )

    continuation = concat(lit('"'), line)
    ambiguity_offset = when(
        line.rlike(_AMBIGUOUS_QUOTE), _OUTSIDE_IN_DOUBT - _OUTSIDE
    ).otherwise(0)
    return array(
        get_next_state(line, _PLAIN_CELL, _OUTSIDE, _INSIDE, _line_prefix(line)),
        get_next_state(
            continuation,
            _UNAMBIGUOUS_PLAIN_CELL,
            _OUTSIDE + ambiguity_offset,
            _INSIDE + ambiguity_offset,
            lit(None),
        ),
        get_next_state(
            line,
            _UNAMBIGUOUS_PLAIN_CELL,
            _OUTSIDE_IN_DOUBT,
            _INSIDE_IN_DOUBT,
            _line_prefix(line),
        ),
        get_next_state(
            continuation,
            _UNAMBIGUOUS_PLAIN_CELL,
            _OUTSIDE_IN_DOUBT,
            _INSIDE_IN_DOUBT,
            lit(None),
        ),
        _state_struct(_BROKEN),
    )


def _cell_pattern(unquoted_pattern: str) -> str:
    return f'(?:{_OPEN_CELL}"|{unquoted_pattern}|)'


def _complete_record_pattern(unquoted_pattern: str) -> str:
    return rf"\A(?:{_cell_pattern(unquoted_pattern)},)*+{_cell_pattern(unquoted_pattern)}\z"


def _line_prefix(line: Column) -> Column:
    return substring(line, 1, 200)


def _state_struct(state: Column | int, record: Column | None = None) -> Column:
    return struct(lit(state).alias("state"), lit(record).cast("string").alias("record"))


def _compose_transitions(
    transitions: DataFrame, keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Compose each group's transitions, sorted by ``order_by``, into a single equivalent transition."""

    def compose(acc: Column, transition: Column) -> Column:
        return transform(
            acc,
            lambda prev: transition[prev.state].withField(
                "record", ifnull(transition[prev.state].record, prev.record)
            ),
        )

    identity = array(*map(_state_struct, _STATES))
    sorted_transitions = sort_array(collect_list(struct(*order_by, "move")))["move"]
    return transitions.groupBy(*keys).agg(
        aggregate(sorted_transitions, identity, compose).alias("move")
    )
