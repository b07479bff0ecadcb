"""Generators for input tables that consist mostly of edge cases.

All names, emails, phone numbers and URLs are synthetic, and the malformed JSON and CSV is intentional.
The data is skewed: one application, applicant, pull and file each hold about a third of the rows.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet

from bidlake.dataset import SCHEMAS
from bidlake.schema import BUSINESS_FIELDS, EXPORT_HEADERS
from tests.support import arrow_table

TEXTS = [
    None,
    "",
    " ",
    "null",
    "\\N",
    " pad ",
    "02134",
    'a"b,c',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "本館",
    "📚",
    "#",
]
COUNTS = [
    None,
    "",
    "n/a",
    "2.7",
    " 3 ",
    "+4",
    "0",
    "-2.9",
    "5.",
    ".5",
    "1,000",
    "1e3",
    "7\n",
    "2147483647",
]
COUNTS += [
    "2147483648",
    "-2147483648",
    "100000",
    "1.005",
    "1",
    "2",
    "2",
    "3",
    "3",
    "12",
]
CAPACITIES = [
    None,
    "",
    "100 Mbps",
    "1.5 Gbps",
    "1,000 Mbps",
    "10Gbps",
    "up to 20 Mbps",
    "500",
    "Unlimited",
]
CAPACITIES += ["1.1 GBPS", "1100mbps", "768 Kbps", "5\u00a0Mbps", "2 x 10 Gbps"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2023-02-30T00:00:00.000",
    "01/15/2024 10:20:30 AM",
    "2024-1-5",
    "13/01/2024",
]
INVALID_TIMESTAMPS += ["0000-01-01", "02/30/2024"]
REVISION_DATES = [
    None,
    "",
    "2024-01-15",
    "2024-01-15T10:20:30.000",
    "2024-02-01",
    "2024-02-01",
    "2024-02-01",
]
# The last two sort in opposite orders by code point and by UTF-16 code unit.
REQUEST_IDS = [None, "", "1", "10", "2", "r", "R", "\uffee", "𝒓"]
TYPES = [
    None,
    "",
    "Cabling",
    "Cabling",
    "CABLING",
    "Routers",
    "Routers",
    "Switches",
    "Switches",
    "Switches ",
]
NAMES = [
    None,
    "",
    "ab",
    "Zorvath County Schools",
    " ZORVATH COUNTY SCHOOLS ",
    "Zorvath County School",
    "Öl Library",
]
URLS = [
    None,
    "",
    "see attachment",
    "https://Docs.Example/a.b/RFP.PDF?x=y.z#k",
    "http://files.example",
    "https:///x.",
]
URLS += [
    "https://files.example/a.tar.gz",
    "HTTPS://files.example/a.pdf",
    "https://files.example/v1.2/rfp",
]
# The first timestamp is just before the spring DST transition in New York.
TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 45),
    datetime(2023, 2, 1),
    datetime(2022, 1, 31, 23, 59, 59, 999999),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    filings = [_random_filing(rng, row_id) for row_id in range(1, 601)]
    # Random rows rarely share a revision, so explicitly give a few applications several active requests.
    revision = {"form_version": "Current", "last_modified_date_time": None}
    filings += [
        _random_filing(rng, 601 + n) | revision | {"application_number": f"B{n % 9}"}
        for n in range(70)
    ]
    later_filings = [
        _random_filing(rng, row_id) for row_id in range(701, 821)
    ] + rng.sample(filings, 40)
    updates = [
        {**row, "batch_no": n}
        for row in later_filings
        for n in rng.sample([1, 2, 4], rng.choice([1, 1, 2]))
    ]
    tables = {
        "filings": _add_duplicates(rng, filings),
        "filing_updates": _add_duplicates(rng, updates),
        "feed_pages": _add_duplicates(rng, _random_requests(rng)),
        "landed_lines": _random_landed_lines(rng),
        "export_rows": [{**_random_filing(rng, 0), "line_id": n} for n in range(300)],
        "export_lines": _random_export_lines(rng),
    }
    for name, rows in tables.items():
        pyarrow.parquet.write_table(
            arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )


def _random_filing(rng: random.Random, row_id: int) -> dict:
    def random_skewed_key(hot_key: str, prefix: str, cardinality: int) -> str | None:
        return rng.choices(
            [hot_key, f"{prefix}{rng.randrange(cardinality)}", None, "", " "],
            [33, 61, 3, 2, 1],
        )[0]

    def random_timestamp_string() -> str | None:
        day = datetime(2023, 12, 1) + timedelta(days=rng.randrange(100))
        return rng.choice(
            [day.isoformat() + ".000"] * 4
            + [str(day), str(day.date()), rng.choice(INVALID_TIMESTAMPS)]
        )

    return {name: rng.choice(TEXTS) for name in BUSINESS_FIELDS} | {
        "row_id": row_id,
        "application_number": random_skewed_key("statewide", "A", 70),
        "form_version": rng.choice(
            ["Current", "Original"] * 4 + ["Draft", "current", "Current ", None]
        ),
        "funding_year": rng.choice(
            ["2024"] * 5 + ["2023", "2023", "2025", "0021", "FY2023", "2024 ", "", None]
        ),
        "quantity": rng.choice(COUNTS),
        "entities": rng.choice(COUNTS),
        "minimum_capacity": rng.choice(CAPACITIES),
        "maximum_capacity": rng.choice(CAPACITIES),
        "rfp_documents": rng.choice(
            [None, {"url": rng.choice(URLS)}, {"url": rng.choice(URLS)}]
        ),
        "rfp_upload_date": random_timestamp_string(),
        "allowable_contract_date": random_timestamp_string(),
        "certified_date_time": random_timestamp_string(),
        "last_modified_date_time": rng.choice(REVISION_DATES),
        "billed_entity_name": rng.choice(NAMES),
        "billed_entity_number": random_skewed_key("17001", "", 25),
        "billed_entity_state": rng.choice(["EA", "EA", "ea", "BK", "", None]),
        "billed_entity_phone": "100-555-0100",
        "billed_entity_email": None,
        "billed_entity_city": "Quorlith",
        "billed_entity_zip": rng.choice(["02134"] * 5 + [" ", None]),
        "contact_email": rng.choice(
            [None, "none", " Ä@X.example"] + [f"P{rng.randrange(400)}@x.example "] * 3
        ),
        "contact_phone": rng.choice(
            [None, "none", "555-0100", f"(100) 555-{rng.randrange(90):04}"]
        ),
        "service_category": rng.choice(["Category 1", "Category 2", None]),
        "service_type": rng.choice(TYPES),
        "service_request_id": rng.choice(REQUEST_IDS + [f"q{rng.randrange(60)}"] * 4),
        "published_at": rng.choice(TIMESTAMPS)
        + timedelta(minutes=15 * rng.randrange(12), microseconds=rng.randrange(2)),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 10) + [rows[3]] * 40
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_record(rng: random.Random) -> dict:
    row = _random_filing(rng, 0)
    record = {
        name: row[name]
        for name in BUSINESS_FIELDS
        if row[name] is not None or rng.random() < 0.2
    }
    return record | rng.choice(
        [
            {},
            {},
            {"quantity": 12},
            {"entities": True},
            {"rfp_documents": "bare"},
            {"page": [1.5, {"a": None}]},
        ]
    )


def _random_requests(rng: random.Random) -> list[dict]:
    requests = []
    for pull_id, num_pages in enumerate(
        [40] + [rng.randrange(1, 5) for _ in range(30)]
    ):
        for page in range(1, num_pages + 1):
            attempts = (
                [1]
                if pull_id == 0
                else rng.sample([1, 2, 3, 4], rng.choice([0, 1, 2, 3, 3, 4]))
            )
            for attempt in attempts:
                num_records = (
                    0
                    if page == num_pages or (pull_id and rng.random() < 0.1)
                    else rng.randint(1, 3)
                )
                body = json.dumps(
                    [_random_record(rng) for _ in range(num_records)],
                    indent=rng.choice([None, 1]),
                )
                invalid_bodies = [
                    None,
                    "",
                    body[:-1],
                    body + "]",
                    "<html>",
                    '{"error":true}',
                    "null",
                ]
                force_success = pull_id == 0 or rng.random() < 0.7
                requests.append(
                    {
                        "pull_id": pull_id,
                        "page": page,
                        "page_limit": 3,
                        "attempt": attempt,
                        "requested_at": TIMESTAMPS[0]
                        + timedelta(minutes=5 * rng.randrange(40)),
                        "elapsed_ms": rng.randrange(1000),
                        "status": (
                            200 if force_success else rng.choice([200, 200, 503, None])
                        ),
                        "body": (
                            body
                            if force_success
                            else rng.choice(invalid_bodies + [body])
                        ),
                    }
                )
    return requests


def _random_landed_lines(rng: random.Random) -> list[dict]:
    lines = []
    for line_id in range(300):
        text = json.dumps(_random_record(rng), ensure_ascii=rng.random() < 0.5)
        edge_cases = [
            None,
            "",
            "{}",
            "null",
            "7",
            f"[{text}]",
            text[:-9],
            text + " x",
            text + text,
            f" {text}\t",
        ]
        line = rng.choice(edge_cases) if rng.random() < 0.25 else text
        lines.append(
            {
                "line_id": line_id,
                "file_name": "raw.json.gz",
                "landed_at": rng.choice(TIMESTAMPS),
                "line": line,
            }
        )
    return lines


def _random_export_lines(rng: random.Random) -> list[dict]:
    lines = []
    for file_index, num_rows in enumerate([100, 60, 60, 60, 0]):
        headers = rng.sample(list(EXPORT_HEADERS), len(EXPORT_HEADERS) - file_index)
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        header = _format_csv_line(headers, quoting)
        texts = ["\ufeff" * (file_index % 2) + header]
        for _ in range(num_rows):
            row = _random_filing(rng, 0)
            text = _format_csv_line(
                [row[EXPORT_HEADERS[name]] for name in headers], quoting
            )
            edge_cases = [
                None,
                "",
                header,
                text + ",extra",
                text + ',"open',
                "short,line",
            ]
            texts.append(rng.choice(edge_cases) if rng.random() < 0.2 else text)
        lines += [
            {"line_id": len(lines) + n, "file_name": f"{file_index}.csv", "line": t}
            for n, t in enumerate(texts)
        ]
    return rng.sample(lines, len(lines))


def _format_csv_line(fields: list[str | None], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")
