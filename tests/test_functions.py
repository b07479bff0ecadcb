import json
import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import col, transform, when
from pyspark.sql.types import ArrayType, StringType, StructType

from bidlake.functions import capacity, csv_text, dates, numbers, text
from bidlake.functions.json_text import row_json, with_parsed_json
from bidlake.functions.keys import surrogate_key
from bidlake.schema import document_url
from tests.support import evaluate, table

CASES = {
    numbers.whole_number: {
        "7": 7,
        " 3 ": 3,
        "+4": 4,
        "2.7": 2,
        "-2.9": -2,
        "5.": 5,
        ".5": 0,
        "-.5": 0,
        "0000000000000000000012": 12,
        "2.99999999999999999999": 2,
        "2147483647.9": 2147483647,
        "-2147483648.9": -2147483648,
        **dict.fromkeys(
            [
                "2147483648",
                "1e3",
                "1,000",
                "abc",
                "",
                " ",
                ".",
                "+",
                "7\n",
                "\t7",
                "٧",
                "1.2.3",
                None,
            ]
        ),
    },
    numbers.plain_decimal: {
        " 2.7 ": 2.7,
        "-.5": -0.5,
        "3000000000": 3e9,
        "1e3": None,
        "NaN": None,
        "1d": None,
    },
    dates.iso_date: {
        "2024-01-15T10:20:30.000": date(2024, 1, 15),
        "2024-02-29 anything": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-1-15 ",
                " 2024-01-15",
                "2024",
                "0000-01-01",
                "01/15/2024",
                "",
                None,
            ]
        ),
    },
    dates.iso_or_us_date: {
        "01/15/2024 10:20:30 AM": date(2024, 1, 15),
        "2024-01-15 10:20:30": date(2024, 1, 15),
        "15/01/2024": None,
        "1/15/2024 10": None,
    },
    dates.year_number: {
        "2024": 2024,
        "0021": 21,
        "FY2023": None,
        "2024 ": None,
        "2024\n": None,
        None: None,
    },
    capacity.capacity_value: {
        "100 Mbps": "100",
        "1.5 Gbps": "1.5",
        "1,000 Mbps": "1",
        "Unlimited": "",
        None: None,
    },
    capacity.capacity_unit: {
        "100 Mbps": "Mbps",
        "1.5 Gbps": ".",
        "1,000 Mbps": ",",
        "up to 20 Mbps": "up to",
        "5\u00a0Mbps": "\u00a0Mbps",
        "500": "",
        None: None,
    },
    capacity.megabits: {
        "1.5 Gbps": 1500.0,
        "1.1 gbps": 1100.0,
        "1,000 Mbps": 1000.0,
        "10Gbps": 10000.0,
        "up to 20  MBPS or so": 20.0,
        "768 Kbps": 0.768,
        **dict.fromkeys(
            ["500", "Unlimited", "2 x 10 Gbps", "5\u00a0Mbps", "5 Mb", "", None]
        ),
    },
    text.email_address: {" Ä.B@X.Example ": "Ä.b@x.example", "none": None, None: None},
    text.phone_number: {
        "(100) 555-0100": "1005550100",
        "555-0100": None,
        "+1 100 555 0100": None,
    },
    text.fold: {
        ' St. Öl\'s  "Co-op" ': "st ols coop",
        "Öl": "ol",
        "本館 2": "本館 2",
        "...": None,
    },
    text.trigrams: {"ababa": ["aba", "bab"], "a📚\nb": ["a📚\n", "📚\nb"], "ab": []},
    text.link_host: {
        "https://Docs.Example/a": "docs.example",
        "http://a.example?x/y": "a.example",
        "ftp://a": None,
    },
    text.link_extension: {
        "https://a.example/x.tar.GZ?y.z": "gz",
        "https://a.example": None,
        "https://a.example/v1.2/x": None,
        "x.pdf": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_services_requested_defaults_invalid_counts_to_one_and_does_not_overflow(spark):
    counts = [(None, None), ("n/a", "5"), ("0", "7"), ("-2", "3"), ("100000", "100000")]
    totals_df = table(spark, "quantity string, entities string", counts).select(
        numbers.services_requested()
    )
    assert [total for (total,) in totals_df.collect()] == [1, 5, 0, -6, 10_000_000_000]


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    pairs = [(5, 2), (-5, 2), (-1, 3), (4_999_999_999, 10_000_000_000), (1, 0)]
    ratio = numbers.rounded_ratio(col("total").cast("decimal(38,0)"), col("n"))
    actual = table(spark, "total bigint, n bigint", pairs).select(ratio).collect()
    assert [str(value) for (value,) in actual] == ["3.0", "-3.0", "0.0", "0.0", "None"]


def test_mean_rounds_ties_exactly_and_handles_large_values(spark):
    values = [
        (1, 1.0),
        (1, 1.01),
        (2, -0.1),
        (2, -0.35),
        (3, 1e30),
        (3, 3e30),
        (4, None),
    ]
    means_df = (
        table(spark, "k int, v double", values)
        .groupBy("k")
        .agg(numbers.rounded_mean(col("v"), 2))
    )
    assert dict(means_df.collect()) == {1: 1.01, 2: -0.23, 3: 2e30, 4: None}


def test_month_names(spark):
    months_df = table(spark, "m int", [(9,), (None,)])
    names_df = months_df.select(
        dates.month_name(col("m")), dates.month_name(col("m"), capitalised=True)
    )
    assert [tuple(row) for row in names_df.collect()] == [
        ("september", "September"),
        (None, None),
    ]


def test_surrogate_keys_differ_by_table_and_key(spark):
    natural_keys = [None, "", " ", "null", "A1"]
    keys_per_table = [
        evaluate(spark, lambda key, name=name: surrogate_key(name, key), natural_keys)
        for name in ("a", "b")
    ]
    values = [value for table_keys in keys_per_table for value in table_keys.values()]
    assert len(set(values)) == 2 * len(natural_keys)
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", value)
        for value in values
    )


def test_document_url_supports_map_columns(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (map('url', 'u')), (map('other', 'x')), (NULL) AS t(rfp_documents)"
    )
    assert [url for (url,) in df.select(document_url()).collect()] == ["u", None, None]


def test_row_json_escapes_only_required_characters(spark):
    value = 'q"b\\ \b\t\n\f\r\x01\x1f\x7f/é📚'
    (line,) = (
        table(spark, "a string, b string", [(value, None)])
        .select(row_json("a", "b"))
        .first()
    )
    assert line == '{"a":"q\\"b\\\\ \\b\\t\\n\\f\\r\\u0001\\u001F\x7f/é📚"}'
    assert json.loads(line) == {"a": value}


@pytest.mark.parametrize(
    "shape, kind",
    [(StructType().add("a", StringType()), dict), (ArrayType(StringType()), list)],
    ids=["object", "array"],
)
def test_json_validation_matches_strict_parser(spark, shape, kind):
    # Synthetic inputs, nearly all deliberately malformed.
    texts = [
        '{"a":"x"}',
        ' {"a":1}\r\n',
        "{}",
        "[]",
        ' [1,{"a":2},null] ',
        None,
        "",
        "null",
        "7",
        '"s"',
        '""',
    ]
    texts += [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1},"value":{"a":2}',
        '{"a":1}{"a":2}',
        "[1]]",
        "[1],[2]",
    ]
    texts += ["{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1,}', "[1,]", '{"a":"x\ty"}']
    texts += ['{"a":"x\\q,"b":"y"}', '{"a":1', "[1"]
    rng = random.Random(1)
    for valid_json in [
        '{"a":"x\\n\\"y","b":[1,2.5e3,{"c":null}], "d" : true}',
        '[{"a":-12},"\\u00e9",[]]',
    ] * 1500:
        pos = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:pos]
            + rng.choice(["", *'{}[]",:\\ 0-.e\n\0'])
            + valid_json[pos + rng.randrange(2) :]
        )

    def is_valid_json(value):
        try:
            return isinstance(json.loads(value, parse_constant=int), kind)
        except (TypeError, ValueError):
            return False

    parsed_df = with_parsed_json(
        table(spark, "text string", [(t,) for t in texts]), "value", col("text"), shape
    )
    assert dict(parsed_df.select("text", col("value").isNotNull()).collect()) == {
        t: is_valid_json(t) for t in texts
    }


def test_csv_field_parsing(spark):
    def parse_record(record):
        raw_fields = csv_text.split_raw_fields(record)
        return when(
            csv_text.is_complete_record(record, raw_fields),
            transform(raw_fields, lambda field: csv_text.parse_field(field)),
        )

    long_field = 'x""' * 20_000
    expected = {
        "a,, b ,": ["a", None, " b ", None],
        '"a,b","","say ""hi""","two\r\nlines",back\\': [
            "a,b",
            None,
            'say "hi"',
            "two\r\nlines",
            "back\\",
        ],
        f'"{long_field}",y': [long_field.replace('""', '"'), "y"],
        'a,"open': None,
        '"open""': None,
    }
    assert evaluate(spark, parse_record, expected) == expected
