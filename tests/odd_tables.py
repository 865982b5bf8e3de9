"""Small membership tables of edge-case values, skewed so one hot key covers a third of the rows.

All names, addresses, numbers and malformed strings are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc

NAN, INFINITY = float("nan"), float("inf")
HOT_ID = "000000020"

IDS = [
    None,
    "",
    "7",
    "00020",
    "00020\n",
    "00020 ",
    "１２３４５",
    "id-12",
    "9" * 24,
    "9" * 25,
] + [f"{number:09d}" for number in range(40)]
NAMES = [
    *(
        None,
        "",
        " ",
        "Ann Lee",
        " ann lee ",
        "İris Şen",
        "Zoë Ek",
        "Zoe\u0308 Ek",
        "aa",
        "$1",
    ),
    *(
        'Bo "B" (Li)',
        "a\\Eb\\Q.*",
        "Kay 🙂",
        "O'Neil, Pat",
        "x" * 3000,
        "Two\r\nLines\r",
        "\\",
    ),
]
DATES = [
    None,
    date(1900, 1, 1),
    date(1969, 12, 31),
    date(2000, 2, 29),
    date(2024, 10, 6),
]
TIMESTAMPS = [
    utc(1969, 12, 31, 23, 59, 58, 500000),
    utc(1970, 1, 1),
    utc(2024, 10, 5, 15, 29, 59, 999999),
    utc(2024, 10, 5, 15, 30),
    utc(2024, 10, 31, 23, 59, 59, 999999),
    utc(2024, 11, 1),
    utc(2024, 12, 1),
    utc(2024, 12, 31, 23, 59, 59, 250000),
]
AGES = [
    -1,
    0,
    12,
    13,
    17,
    18,
    29,
    30,
    50,
    64,
    89,
    90,
    129,
    130,
    999,
    -(2**31),
    2**31 - 1,
]
HEIGHTS = [
    NAN,
    INFINITY,
    -INFINITY,
    -0.0,
    0.0,
    -1,
    50,
    152.4,
    167.6,
    175,
    180,
    250,
    300,
]
YEARS = [None, -(2**31), -11, -10, 0, 1979, 1980, 1981, 1989]
GENDERS = [None, "f", "f", "m", "F", ""]
POSTCODES = [None, "", "9", "96001", "96002", "96102", "🙂é123"]
EMAILS = [
    None,
    "",
    "@",
    "no-at",
    " A@B.example ",
    "a@b.example",
    "É@b.example",
    "é@b.example",
] + [
    "a@b@🙂.example\n",
    "\ta@b.example",
]
PHONES = [
    None,
    "",
    "5",
    "12 34",
    "+999 123",
    "(+999) 1-2",
    "１２３４５６７",
    "1" * 25,
    "é12🙂345\n67",
]
AMOUNTS = [
    None,
    *map(Decimal, "-100000.01 -100000 -0.01 0 0.50 10 99999.99 100000".split()),
]
PAYLOADS = [
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        ' {"a" : 1.10} ',
        '{"email":"a@b.example"} x',
        "{'a':1}",
    ),
    *(
        '{"a":NaN}',
        '{"email":"a\\u0040b","Email":"kept","n":{"name":"kept"}}',
        '{"a":1,}',
    ),
    *(
        '{"\\u006eame":"Ann","email":7}',
        '{"email":null,"n":1e400,"m":{"k":1,"k":2}}',
        '{"a',
    ),
    *(
        '{"name":"one","name":"two"}',
        '{"a":"\x01"}',
        '{"a":"\x7f\u2028/🙂\\ud800"}',
        "{}{}",
    ),
]
SENTENCES = [
    *(
        "Ann Lee rang; ANN LEE and xann leey too.",
        "aaaaa",
        "a\\Eb\\Q.* and a\\eb\\q.*",
        "$1 \\",
    ),
    *("İRIS şEN, İRIS ŞEN", "KAY 🙂 \u212aay 🙂"),
    *("a@b.c_d@e.f, x@y, @z.org, a.@b..c", "+1234567 +1 2345678"),
    *(
        "+" + "1" * 40,
        "0099-1111 22223333",
        "1234.5.6.7890 1.2.3",
        f"id{HOT_ID}/{HOT_ID}0",
    ),
    *(
        "1.2.3.4",
        "00020 000000007 000000007",
        "\r\n",
        "z" * 20_000,
        "a@" + "b." * 5000 + "c",
    ),
]
TEXTS = [None, "", " ", "null", "a,b", "A,b", 'q"\\', "line\nbreak", "\x00\x1f🙂"]
DOUBLES = [NAN, INFINITY, -INFINITY, -0.0, 0.0, 1e7, 5e-324, 0.1 + 0.2]
DECIMALS = [
    None,
    Decimal(0),
    Decimal("1e-18"),
    Decimal("-" + "9" * 20 + "." + "9" * 18),
]

RAW_IMPORT_VALUES = {
    "dob": [
        "1990-05-20",
        "0001-01-01",
        "1582-10-10",
        "2023-02-29",
        "0000-01-01",
        "1990-5-20",
    ],
    "created": [
        *(
            "2024-10-06T02:15:00.500Z",
            "1969-12-31T23:59:58.500-05:30",
            "2024-01-01T00:00:00.000Z",
        ),
        *(
            "2024-01-01T24:00:00.000Z",
            "2024-02-30T00:00:60.000Z",
            "2024-01-01T00:00:00.000Z\n",
        ),
    ],
    "active": ["true", "false", "  true ", "TRUE", "1", "\ttrue"],
    "age": ["32", "-1", "000000013", "9999999999", "+3", "３２"],
    "height": ["180", "179.9", "1" + "0" * 50, "-1", "1.", "1e2"],
}


def write_edge_case_tables(output_dir: str, like: str, num_rows: int = 240) -> None:
    """Write each membership table using the schema of the same table in the `like` directory."""
    for name, rows in _generate_edge_case_rows(random.Random(7), num_rows).items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )


def _generate_edge_case_rows(
    rng: random.Random, num_rows: int
) -> dict[str, list[dict]]:
    choice = rng.choice

    def random_user_id() -> str | None:
        return HOT_ID if rng.random() < 1 / 3 else choice(IDS)

    def random_timestamp() -> datetime:
        return choice(TIMESTAMPS) + choice(
            [timedelta(), timedelta(microseconds=rng.randrange(10**10))]
        )

    def make_user() -> dict:
        return {
            "user_id": random_user_id(),
            "name": choice(NAMES),
            "dob": choice(DATES),
            "created": choice([None, *TIMESTAMPS]),
            "active": choice([None, True, False]),
            "age": choice(AGES),
            "height": choice(
                [choice(HEIGHTS), rng.uniform(140, 200), rng.uniform(140, 200)]
            ),
        }

    def make_update() -> dict:
        repeated_values = {"name": "Ann Lee", "active": None, "age": choice([30, 31])}
        op = choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
        return (
            make_user()
            | choice([{}, repeated_values])
            | {"op": op, "changed_at": random_timestamp()}
        )

    def make_import_row() -> dict:
        fields = {
            name: choice([None, "null", *4 * values[:3], *values])
            for name, values in RAW_IMPORT_VALUES.items()
        }
        return fields | {
            "file_name": choice(["a.csv", ""]),
            "user_id": random_user_id(),
            "name": choice(NAMES),
        }

    def make_profile() -> dict:
        link_id = rng.randrange(num_rows // 2)
        use_hot_values = rng.random() < 1 / 3
        street = choice([None, "", "1 Elm Row"])
        address = {"street": street, "city": None, "postcode": choice(POSTCODES)}
        card = {"card_no": choice([None, "0099 1"]), "expires": choice(DATES)}
        return {
            "user_id": random_user_id(),
            "email": (
                "x@y.invalid"
                if use_hot_values
                else choice([choice(EMAILS), f"{link_id}@c.example"])
            ),
            "phone": choice([choice(PHONES), f"+999 {link_id + choice([0, 1]):06d}"]),
            "birth_year": 1980 if use_hot_values else choice(YEARS),
            "gender": "f" if use_hot_values else choice(GENDERS),
            "address": (
                address | {"postcode": "96001"}
                if use_hot_values
                else choice([None, address])
            ),
            "other_emails": choice([None, [], [None, "a@b", "a@b"]]),
            "cards": choice([None, [], [None, card, card]]),
            "credit_grade": choice([None, "A", "B", "B", "c"]),
            "device_print": choice([None, b"", b"\xff\x00"]),
        }

    def make_activity() -> dict:
        return {
            "user_id": random_user_id(),
            "occurred_at": choice(
                [None, random_timestamp(), random_timestamp(), random_timestamp()]
            ),
            "received_at": random_timestamp(),
            "kind": choice([None, "", "view", "VIEW"]),
            "account_no": choice([None, "00", "01", choice(IDS)]),
            "amount": choice(AMOUNTS),
            "duration_ms": choice([None, 0, -1]),
            "ip_address": choice([None, "", "10.0.0.1"]),
            "payload": choice(PAYLOADS),
        }

    def make_note() -> dict:
        text = choice([None, "", *3 * [" ".join(rng.sample(SENTENCES, 5))]])
        return {
            "user_id": random_user_id(),
            "written_at": random_timestamp(),
            "note_text": text,
        }

    def make_request() -> dict:
        kind = choice(
            [None, "ERASE", "access", "access", "correct", "correct", "erase"]
        )
        requester_id = choice(IDS[:20]) if kind == "erase" else random_user_id()
        return {
            "user_id": requester_id,
            "kind": kind,
            "requested_at": random_timestamp(),
        }

    def make_contact() -> dict:
        return {
            "partner": choice(["one", "One", ""]),
            "email": choice([*EMAILS, "X@y.invalid"]),
            "birth_year": choice(YEARS),
            "gender": choice(GENDERS),
            "postcode": choice(POSTCODES),
        }

    def make_typed_record() -> dict:
        return {
            "boolean_datum": choice([True, False]),
            "date_datum": choice([*DATES, date(2023, rng.randint(1, 12), 1)]),
            "decimal_datum": choice(DECIMALS),
            "double_datum": choice(DOUBLES),
            "integer_datum": choice([None, -1, 0, 9, 10, 99_999, 100_000, -(2**31)]),
            "long_datum": choice([-(2**63), 0, 10**6, 10**18 - 1, 10**18, 2**63 - 1]),
            "string_datum": choice(TEXTS),
            "time_datum": choice(TEXTS),
            "timestamp_datum": choice([None, *TIMESTAMPS]),
        }

    def make_altered_records(row: dict) -> list[dict]:
        if row["date_datum"] not in DATES:
            return [row]
        column = choice(list(make_typed_record()))
        swapped = {"string_datum": row["time_datum"], "time_datum": row["string_datum"]}
        overrides = choice(
            [
                {},
                {column: make_typed_record()[column]},
                swapped,
                {"double_datum": -row["double_datum"]},
            ]
        )
        return [row | overrides] * choice([0, 1, 1, 1, 2])

    def make_event() -> dict:
        timestamp_ntz = choice(
            [
                None,
                datetime(2024, 10, 6, 2, 15, 0, 5),
                TIMESTAMPS[0].replace(tzinfo=None),
            ]
        )
        return {
            "ts": timestamp_ntz,
            "user_id": choice([None, 0, -5, 2**63 - 1]),
            "value": choice(DOUBLES),
        }

    def make_rows(
        key_column: str, make_row, with_duplicates: bool = False
    ) -> list[dict]:
        rows = [{key_column: 3 * i - 30, **make_row()} for i in range(num_rows)]
        if with_duplicates:
            rows += rows[: num_rows // 10] + rows[-1:] * (num_rows // 2)
        return rng.sample(rows, len(rows))

    typed_records = make_rows("record_id", make_typed_record, with_duplicates=True)
    unique_records = {row["record_id"]: row for row in typed_records}.values()
    tags = [
        ("record_id", None, None),
        ("string_datum", True, 4),
        ("long_datum", False, 9),
    ]
    return {
        "users": make_rows("row_id", make_user),
        "user_updates": make_rows("update_id", make_update, with_duplicates=True),
        "user_imports": make_rows("line_id", make_import_row),
        "user_profiles": make_rows("profile_id", make_profile),
        "user_activity": make_rows("activity_id", make_activity, with_duplicates=True),
        "support_notes": make_rows("note_id", make_note),
        "privacy_requests": make_rows("request_id", make_request),
        "partner_contacts": make_rows("contact_id", make_contact),
        "typed_records": typed_records,
        "typed_records_altered": [
            altered for row in unique_records for altered in make_altered_records(row)
        ]
        + [{"record_id": 1, **make_typed_record()}] * (num_rows // 2),
        "events": make_rows("event_id", make_event, with_duplicates=True),
        "column_tags": [
            {
                "column_path": f"typed_records.{column}",
                "is_private": is_private,
                "security_level": level,
            }
            for column, is_private, level in tags[:num_rows]
        ],
    }
