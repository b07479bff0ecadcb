"""Tests for schema evolution across batches. All input lines, including malformed ones, are synthetic."""

import json
import random

import pytest

from bidlake.errors import TableNotFoundError, TooManyColumnsError
from bidlake.sources.discovery import (
    discover_columns,
    unpivot_non_null_cells,
    get_field_column_mapping,
)
from bidlake.sources.evolution import (
    BATCHES_PATH,
    add_batch,
    add_by_landing_year,
    read_batches,
    read_malformed_lines,
    schema_history,
)
from tests.support import START, to_multiset, with_row_counter, checksum_files, table
from tests.test_discovery import NAMES, make_landed_df, random_value

LANDED_LINES_SCHEMA = (
    "line_id bigint, file_name string, landed_at timestamp_ntz, line string"
)


def test_incremental_load_matches_full_load(spark, lake):
    rng, lines = random.Random(1), []
    for _ in range(3):
        names = rng.sample([*NAMES, "batch", "version"], 11)
        for _ in range(40):
            fields = (
                f"{json.dumps(name)}:{random_value(rng)[0]}"
                for name in rng.sample(names, 3)
            )
            lines.append("{" + ",".join(fields) + "}")
    all_lines_df = make_landed_df(spark, lines)
    for batch in range(3):
        add_batch(lake, all_lines_df.filter(f"line_id div 40 = {batch}"), str(batch))
    assert to_multiset(unpivot_non_null_cells(read_batches(lake))) == to_multiset(
        unpivot_non_null_cells(discover_columns(all_lines_df))
    )


def test_new_field_does_not_rename_columns_or_rewrite_files(spark, lake):
    assert add_batch(lake, make_landed_df(spark, ['{"Term":1}']), "may") == {
        "Term": "Term"
    }
    checksums_before = checksum_files(lake.root.path)
    assert add_batch(lake, make_landed_df(spark, ['{"term":2}']), "june") == {
        "term": "term~2"
    }
    assert checksums_before.items() <= checksum_files(lake.root.path).items()
    assert to_multiset(
        read_batches(lake).select("batch", "Term", "term~2")
    ) == to_multiset([("may", "1", None), ("june", None, "2")])


def test_batch_is_replaced_rejected_or_rolled_back_atomically(spark, lake):
    with pytest.raises(TableNotFoundError):
        read_batches(lake)
    add_batch(lake, make_landed_df(spark, ['{"a":1}', "{cut"]), "1")
    add_batch(lake, make_landed_df(spark, ['{"b":2}', "[]"]), "1")
    with pytest.raises(TooManyColumnsError):
        add_batch(lake, make_landed_df(spark, ['{"c":3}', "7"]), "2", most_columns=2)
    with pytest.raises(ValueError):
        add_batch(lake, make_landed_df(spark, ["{}"]), "../2")
    assert to_multiset(read_batches(lake)) == to_multiset([("1", 0, "f", None, "2")])
    assert to_multiset(read_malformed_lines(lake)) == to_multiset([("1", 1, "f", "[]")])
    lake.make_live(BATCHES_PATH, lake.pointer(BATCHES_PATH).editions[0].version)
    assert to_multiset(read_batches(lake)) == to_multiset([("1", 0, "f", "1")])
    assert to_multiset(read_malformed_lines(lake)) == to_multiset(
        [("1", 1, "f", "{cut")]
    )


def test_schema_history_tracks_added_and_removed_fields(spark, lake):
    next_year = START.replace(year=2025)
    rows = [
        (1, "f", START, '{"a":1}'),
        (2, "f", next_year, '{"a":null,"b":1}'),
        (3, "f", next_year, "{}"),
    ]
    lines_df, rows_scanned = with_row_counter(
        table(spark, LANDED_LINES_SCHEMA, [*rows, (4, None, None, '{"b":2}')])
    )
    add_by_landing_year(lake, lines_df)
    assert rows_scanned.value == 4
    assert to_multiset(schema_history(read_batches(lake))) == to_multiset(
        [
            ("2024", "a", 1, 1, "appeared"),
            ("2024", "b", 1, 0, None),
            ("2025", "a", 2, 0, "vanished"),
            ("2025", "b", 2, 1, "appeared"),
            ("undated", "a", 1, 0, None),
            ("undated", "b", 1, 1, None),
        ]
    )


def test_empty_input_creates_empty_table(spark, lake):
    add_by_landing_year(lake, table(spark, LANDED_LINES_SCHEMA, []))
    assert get_field_column_mapping(read_batches(lake)) == {}
    assert schema_history(read_batches(lake)).collect() == []
