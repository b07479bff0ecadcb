"""Tests for schema discovery from JSON records. All input lines, including malformed ones, are synthetic."""

import json
import random

import pytest

from bidlake.errors import MalformedFileError, TooManyColumnsError
from bidlake.plans import bronze
from bidlake.sources.discovery import (
    discover_columns,
    unpivot_non_null_cells,
    get_field_column_mapping,
    read_discovered,
    write_discovered,
)
from bidlake.sources.json_lines import QUARANTINE_PATH
from tests.fake_feed import FAST_PAGING, FakeFeed
from tests.support import to_multiset, with_row_counter, make_filing, table

NUMBERS = ["0", "-0", "1.50", "1e3", "-2.5E-07", "0.10", "9" * 30, "1e999"]
NAMES = [
    "a",
    "A",
    "a~2",
    "",
    " ",
    "a.b",
    "`",
    "*",
    "x y,;{}()=\n",
    "line_id",
    "LINE",
    "_metadata",
    *"éÉıİi",
]
STRINGS = [
    "",
    "1",
    " 2,",
    '"',
    "\\",
    "/",
    "é",
    "📚",
    "\n\t",
    '{"a": 1}',
    "null",
    "\\ud83d\\udcda",
]


def make_landed_df(spark, lines):
    return table(
        spark,
        "line_id bigint, file_name string, line string",
        [(n, "f", line) for n, line in enumerate(lines)],
    )


def random_value(rng, depth=2):
    """Return a random value as (non-canonical JSON, compact JSON, expected cell text)."""
    kind = rng.choice(
        ["number", "word", "string", "array", "object"][: 5 if depth else 3]
    )
    if kind == "string":
        text = rng.choice(STRINGS)
        raw_json = json.dumps(text, ensure_ascii=rng.random() < 0.5).replace(
            "/", rng.choice(["/", "\\/"])
        )
        return raw_json, json.dumps(text, ensure_ascii=False), text
    if kind in ("number", "word"):
        text = rng.choice(NUMBERS if kind == "number" else ["true", "false", "null"])
        return text, text, None if text == "null" else text
    names = [
        f'"{name}":' * (kind == "object")
        for name in rng.sample("zy1x", rng.randint(0, 3))
    ]
    values = [random_value(rng, depth - 1) for _ in names]
    opening, closing = "{}" if kind == "object" else "[]"
    raw_json = " ,\t".join(f"{name} {value[0]}" for name, value in zip(names, values))
    compact_json = (
        opening
        + ",".join(name + value[1] for name, value in zip(names, values))
        + closing
    )
    return f"{opening} {raw_json} {closing}", compact_json, compact_json


def test_round_trip_preserves_field_names_and_values(spark, lake):
    rng, lines, expected = random.Random(0), [], []
    for line_id in range(400):
        fields = {
            name: random_value(rng) for name in rng.sample(NAMES, rng.randint(0, 4))
        }
        lines.append(
            " {"
            + ",".join(
                f"{json.dumps(name)} :{value[0]}" for name, value in fields.items()
            )
            + "}\r"
        )
        non_null_cells = [
            (line_id, name, value[2])
            for name, value in fields.items()
            if value[2] is not None
        ]
        expected += non_null_cells or [(line_id, None, None)]
    stored_df = write_discovered(lake, make_landed_df(spark, lines))
    assert list(get_field_column_mapping(stored_df)) == sorted(NAMES)
    assert [
        get_field_column_mapping(stored_df)[name]
        for name in ("a", "A", "a~2", "line_id")
    ] == ["a", "A~3", "a~2", "line_id~2"]
    assert to_multiset(unpivot_non_null_cells(stored_df)) == to_multiset(expected)


def test_discovers_rare_and_all_null_fields(spark):
    lines_df, rows_scanned = with_row_counter(
        make_landed_df(
            spark, ['{"usual":"x","never":null}'] * 3000 + ['{"once":[1]}']
        ).repartition(5)
    )
    discovered_df = discover_columns(lines_df)
    assert discovered_df.dtypes[2:] == [
        ("never", "string"),
        ("once", "string"),
        ("usual", "string"),
    ]
    sparse_cells_df = unpivot_non_null_cells(discovered_df).filter(
        "column_name != 'usual'"
    )
    assert to_multiset(sparse_cells_df) == to_multiset(
        [(3000, "once", "[1]"), (None, "never", None)]
    )
    assert rows_scanned.value == 3001


def test_malformed_lines_are_quarantined_and_add_no_columns(spark, lake):
    malformed_lines = [
        None,
        "",
        "7",
        "[{}]",
        '{"b":',
        '{"b":1}{}',
        "{1:2}",
        '{"b":01}',
        '{"b":1.}',
        '{"b":+1}',
        '{"b":1 2}',
    ]
    stored_df = write_discovered(
        lake, make_landed_df(spark, [*malformed_lines, '{"a":1,"a":2}'])
    )
    assert to_multiset(stored_df) == to_multiset([(len(malformed_lines), "f", "1")])
    assert to_multiset(
        spark.read.parquet(lake.locate(QUARANTINE_PATH).path)
    ) == to_multiset(make_landed_df(spark, malformed_lines))


def test_rerun_overwrites_data_and_schema_unless_column_limit_is_exceeded(spark, lake):
    write_discovered(lake, make_landed_df(spark, ['{"old":1}']))
    with pytest.raises(TooManyColumnsError):
        write_discovered(
            lake, make_landed_df(spark, ['{"a":1,"b":2}', '{"c":3}']), most_columns=2
        )
    assert read_discovered(lake).columns == ["line_id", "file_name", "old"]
    assert to_multiset(
        unpivot_non_null_cells(write_discovered(lake, make_landed_df(spark, ["{}"])))
    ) == to_multiset([(0, None, None)])
    assert (
        unpivot_non_null_cells(
            write_discovered(lake, make_landed_df(spark, []))
        ).collect()
        == []
    )


def test_bronze_read_all_fields_includes_undeclared_fields(lake, tmp_path):
    records = [make_filing("A", term_years=3), make_filing("B", contact_zip="02134")]
    bronze.extract(lake, FakeFeed(records, tmp_path / "requests"), "2024", FAST_PAGING)
    actual_df = bronze.read_all_fields(lake, ["2024"]).select(
        "application_number", "term_years", "contact_zip"
    )
    assert to_multiset(actual_df) == to_multiset(
        [("A", "3", None), ("B", None, "02134")]
    )
    (lake.locate("bronze/2024/files/raw.json") / "part-damaged.json").write_text(
        '{"cut\n'
    )
    with pytest.raises(MalformedFileError, match="cut"):
        bronze.read_all_fields(lake, ["2024"])
