"""Input tables for tests. All names, numbers and corrupted values are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelmend.plans.schema import RAW_FIELDS, RAW_HEADERS

_RAW_SCHEMA_FIELDS = [(field, pa.string()) for field in RAW_FIELDS]
_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    "credit_records": [("row_no", pa.int64()), *_RAW_SCHEMA_FIELDS],
    "credit_feed": [
        ("feed_no", pa.int64()),
        ("sent_at", _TIMESTAMP_TYPE),
        *_RAW_SCHEMA_FIELDS,
    ],
    "credit_file_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
    "outside_scores": [
        ("score_no", pa.int64()),
        ("row_no", pa.int64()),
        ("scorer", pa.string()),
        ("scored_at", _TIMESTAMP_TYPE),
        *((name, pa.float64()) for name in ("p_good", "p_poor", "p_standard")),
    ],
    "events": [
        ("event_id", pa.int64()),
        ("ts", _TIMESTAMP_TYPE),
        ("user_id", pa.int64()),
        ("value", pa.float64()),
    ],
}

HEADER = ",".join(RAW_HEADERS.values())

BLANKS = [None, "", " ", "_"]
INVALID_NUMBERS = [
    *BLANKS,
    "NaN",
    "Infinity",
    "1e999",
    "12d",
    "0x1p3",
    "1,250",
    "1.2.3",
    "\t7",
    "7\n",
    "٣",
    "-",
    ".",
]
EDGE_CASE_NUMBERS = [
    "-0",
    "0",
    "-1",
    "+5",
    " 6 ",
    "5.",
    ".5",
    "5.5",
    "-2.5",
    "2.5e1",
    "4_",
    "__9999__",
    "100",
    "101",
    "4000",
]
EDGE_CASE_TEXTS = [
    *BLANKS,
    "_______",
    "Unknown",
    "clerk ",
    'Cook, "head"',
    "a\nb",
    "a\r\nb",
    "b\r",
    "x\n",
    "#1",
    "\\",
]
# The first two render identically; the last two sort differently by code point and by UTF-16 code unit.
UNICODE_TEXTS = ["Caf\u00e9", "Cafe\u0301", "\uff21", "\U0001f600"]

_TEXT_VALUES_BY_FIELD = {
    "month_name": "January February MARCH april May June July August December Jan Aprİl".split(),
    "full_name": ["Testa Person", 'Madeup, "Max"'],
    "ssn": ["000-00-0000"],
    "occupation": ["Clerk", "Nurse", "_______"],
    "type_of_loan": [
        None,
        "Car Loan",
        "Car Loan, and dental loan",
        "No Loan, Home Loan, and No Loan",
        ", , and ",
        "A,B, C",
        ", ".join("ABCDEFGHIJK") + ", and L",
    ],
    "credit_mix": ["Good", "Bad", "_"],
    "credit_history_age": [
        "6 Years and 2 Months",
        "about 6 Years and 14 Months, not 1 Years and 1 Months",
        "0 Years and 01 Months",
        "6 years and 2 months",
        "6 Years and  2 Months",
        "999999999999999999 Years and 1 Months",
        "1 Years and 99999999999999999999 Months",
    ],
    "payment_of_min_amount": ["Yes", "No", "NM", "yes"],
    "payment_behaviour": ["Frugal_small", "Lavish_large", "frugal_small", "~4&*2?"],
    "credit_score": ["Good", "Poor", "Standard", "Standard", "good"],
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def format_csv_line(cells: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        (cell or "").replace("\n", " ") for cell in cells
    )
    return buffer.getvalue()


def format_record_line(**fields: str) -> str:
    return format_csv_line([fields.get(field) for field in RAW_FIELDS])


def hostile_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with many ties, nulls, duplicates and malformed values, and a hot key with a third of the rows."""
    rng = random.Random(seed)
    row_nos = [*rng.sample(range(-50, 2_000), 358), -(2**62), 2**62]
    records = [{"row_no": row_no, **_random_raw_record(rng)} for row_no in row_nos]
    feed = [
        {"feed_no": 3 * i, "sent_at": _random_timestamp(rng), **_random_raw_record(rng)}
        for i in range(200)
    ]
    for message in rng.sample(feed, 15):
        message.update(
            occupation="Astronaut", type_of_loan=rng.choice([None, "Rocket Loan"])
        )
    scores = [_random_score(rng, score_no, row_nos) for score_no in range(400)]
    events = [_random_event(rng) for _ in range(240)]
    tables = {
        "credit_records": records,
        "credit_feed": feed + rng.choices(feed, k=20) + [feed[5]] * 50,
        "credit_file_lines": _random_file_lines(rng),
        "outside_scores": scores,
        "events": events
        + [{**events[0], "user_id": 0}] * 60
        + [{**events[1], "user_id": None}] * 60,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _random_raw_record(rng: random.Random) -> dict:
    customer = rng.choice([0, rng.randrange(40), rng.randrange(40)])
    record = {
        "id": rng.choice(
            [f"0x{rng.randrange(500):x}"] * 8
            + ["0x0", rng.choice([None, ""] + EDGE_CASE_TEXTS)]
        ),
        "customer_id": {1: None, 2: None, 3: "", 4: "cus_0", 5: "CUS_0 "}.get(
            customer, f"CUS_{customer}"
        ),
    }
    for field_index, field in enumerate(RAW_FIELDS[2:]):
        if field in _TEXT_VALUES_BY_FIELD:
            typical_values = _TEXT_VALUES_BY_FIELD[field]
            edge_cases = EDGE_CASE_TEXTS + UNICODE_TEXTS
        else:
            baseline = (customer * 7 + field_index) % 12 - 1
            typical_values = [
                str(baseline),
                f"{baseline}.0",
                str(baseline + rng.randrange(3)),
                str(baseline + rng.randrange(2)),
            ]
            edge_cases = (
                INVALID_NUMBERS
                + EDGE_CASE_NUMBERS
                + (["1e19", "-1e19", "9e15"] if customer == 0 else [])
            )
        is_always_missing = customer and (customer + field_index) % 17 == 0
        record[field] = rng.choice(
            [None, "_"]
            if is_always_missing
            else typical_values if rng.random() < 0.8 else edge_cases
        )
    return record


def _random_timestamp(rng: random.Random) -> datetime | None:
    timestamp = datetime(2025, 10, 25) + timedelta(
        hours=12 * rng.randrange(8), microseconds=rng.randrange(-1, 2)
    )
    return None if rng.random() < 0.1 else timestamp


def _random_score(rng: random.Random, score_no: int, row_nos: list[int]) -> dict:
    probabilities = [0.0, -0.0, 0.2, 0.2, 0.35, 0.5, 1.0] * 5 + [
        None,
        float("nan"),
        55.0,
        -0.1,
    ]
    return {
        "score_no": score_no,
        "row_no": rng.choice(
            [*row_nos[:2], *rng.sample(row_nos, 5), rng.choice([None, 9_999])]
        ),
        "scorer": rng.choice(
            ["scorecard_a", "scorecard_b"] * 20
            + ["Scorecard_A", "", " ", "007", "a/b=c%20", "é*"]
        ),
        "scored_at": _random_timestamp(rng),
        **{
            name: rng.choice(probabilities)
            for name in ("p_good", "p_poor", "p_standard")
        },
    }


def _random_event(rng: random.Random) -> dict:
    user_id = rng.choice([0, rng.randrange(15), rng.randrange(15)])
    typical_values = [float(user_id)] * 8 + [user_id + rng.random()] * (
        2 if user_id % 2 else 12
    )
    value = rng.choice(
        [*typical_values, None, float("nan"), float("-inf"), -0.0, 900.0]
    )
    return {
        "event_id": rng.randrange(100),
        "ts": _random_timestamp(rng),
        "user_id": user_id,
        "value": value,
    }


def _random_file_lines(rng: random.Random) -> list[dict]:
    def make_lines(
        n: int,
        fields=RAW_FIELDS,
        index: str | None = None,
        quoting: int = csv.QUOTE_MINIMAL,
    ) -> list[str]:
        rows = [RAW_HEADERS, *(_random_raw_record(rng) for _ in range(n))]
        index_cells = [] if index is None else [index]
        return [
            format_csv_line([*index_cells, *(row[field] for field in fields)], quoting)
            for row in rows
        ]

    shared_lines = make_lines(12)
    ragged_lines = [
        "",
        "0x1,CUS_9",
        " ",
        '"NA",n/a,"""",a"b"c,"a"b,"",na',
        ",",
        'a"b,"c,d',
    ]
    files = {
        "big.csv": make_lines(170, index=""),
        "first.csv": shared_lines,
        "second copy.csv": shared_lines,
        "50%25+[x]{y}*.csv": make_lines(
            9, rng.sample(RAW_FIELDS, len(RAW_FIELDS)), "Unnamed: 0"
        ),
        "windows é.csv": [
            f"{line}\r"
            for line in ["\ufeff", *make_lines(9, quoting=csv.QUOTE_ALL), ""]
        ],
        "ragged.csv": [f"\ufeff{HEADER}", *ragged_lines, HEADER],
        "_leading.csv": make_lines(2),
        ".dotted.csv": make_lines(2),
        "12:30.csv": make_lines(2),
        "header only.csv": [HEADER],
        "blank.csv": ["", "\r"],
        "open quote.csv": [*make_lines(3), '0x1,"CUS_9'],
        "too wide.csv": [*make_lines(3), "," * 28],
        "narrow.csv": make_lines(3, RAW_FIELDS[2:]),
        "doubled.csv": make_lines(3, ("age", *RAW_FIELDS[1:])),
        "extra.csv": make_lines(3, index="NA"),
        "upper.CSV": make_lines(3),
        "backup.csv.gz": make_lines(3),
    }
    return [
        {"file_name": name, "line_no": 5 * i - 20, "line_text": text}
        for name, lines in files.items()
        for i, text in enumerate(lines)
    ]
