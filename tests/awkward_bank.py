"""A small synthetic banking dataset covering the edge cases that the schema allows.

IDs are unordered 64-bit values, a single hot key accounts for a third of each large table, every
foreign key includes null and orphaned references, and values fall exactly on job thresholds.
Strings and payloads are deliberately corrupted.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random
from tallyhouse.plans.warehouse import schema
from tallyhouse.plans.warehouse.feeds import FEEDS
from tallyhouse.plans.warehouse.staging import STAGED
from tallyhouse.plans.warehouse.star import Period
from tallyhouse.sources.tables import Table
from tests.builders import ABSENT, make_calendar_row, utc_timestamp, to_json, payload

TEXTS = [
    None,
    "",
    " ",
    "Ana",
    "ana",
    " Bo\t",
    " Łu ",
    'a,b="c"\\',
    "x\ny\r",
    "😀ﬁ",
    "ｚ",
]
AMOUNTS = [
    "10000.00",
    "10000.01",
    "-10000.01",
    "0.01",
    "-25.00",
    "25.00",
    "25.00",
    "700.50",
]
AMOUNT_TEXTS = [
    "12.50",
    " 7 ",
    "1e3",
    "-1.005",
    "0",
    "0.004",
    "",
    "NaN",
    "1,000",
    "1e13",
    "4d",
]
TIME_TEXTS = [
    "2023-11-30T23:30:00-05:00",
    "2023-12-01T00:30:00.123456+01:00",
    "2023-11-05 01:30:00",
    "2023-03-12T02:30:00Z",
    "2023-12-24",
    "02/03/2023",
    "2023-02-30",
    "10:00:00",
    "",
    None,
]

_BUSY_DAYS = [
    *Period(date(2023, 11, 29), date(2023, 12, 6)).days(),
    *Period(date(2023, 12, 28), date(2024, 1, 1)).days(),
    *Period(date(2023, 7, 3), date(2023, 7, 5)).days(),
    *(date(year, *day) for year in (2021, 2022, 2023) for day in ((1, 1), (10, 31))),
    date(2021, 12, 31),
    date(2022, 12, 31),
]


def _generate_ids(rng: Random, count: int) -> list[int]:
    return rng.sample(range(-(2**40), 2**61), count)


def _generate_foreign_key(rng: Random, ids: list[int]) -> int | None:
    """Return a skewed foreign key: ``ids[0]`` a third of the time, sometimes null or orphaned."""
    return rng.choices([ids[0], rng.choice(ids), None, max(ids) + 1], [33, 57, 5, 5])[0]


def _generate_star_tables(rng: Random) -> dict[Table, list[dict]]:
    days = Period(date(2021, 1, 1), date(2024, 1, 5)).days()
    date_ids = dict(zip(days, _generate_ids(rng, len(days)), strict=True))
    del date_ids[date(2023, 12, 15)]
    active_date_ids = [date_ids[day] for day in _BUSY_DAYS]
    branch_ids, type_ids, customer_ids, account_ids = (
        _generate_ids(rng, count) for count in (6, 6, 130, 220)
    )
    return {
        schema.DATES: [
            make_calendar_row(date_id, day) for day, date_id in date_ids.items()
        ],
        schema.BRANCHES: [
            {
                "branch_id": branch_id,
                "branch_code": f"B{n}",
                "branch_name": ["North", "North", "South"][n % 3],
                "city": rng.choice(TEXTS),
                "state": [None, "Upper"][n % 2],
                "region": [None, None, "East", "East", "West", None][n],
            }
            for n, branch_id in enumerate(branch_ids)
        ],
        schema.TYPES: [
            dict(zip(schema.TYPES.columns, (type_id, *attributes), strict=True))
            for type_id, attributes in zip(
                type_ids,
                [
                    ("CARD", "Card", "Debit", False),
                    ("WIRE", "Wire", "Debit", True),
                    ("TRF", "Wire", "Credit", True),
                    ("CSHIN", "Cash", "Credit", False),
                    ("ODD", "Odd", None, None),
                    ("dep", "cash", "credit", False),
                ],
                strict=True,
            )
        ],
        schema.CUSTOMERS: [
            _generate_customer(rng, n, key) for n, key in enumerate(customer_ids)
        ],
        schema.ACCOUNTS: [
            {
                "account_id": account_id,
                "account_number": f"A{n}",
                "customer_id": (
                    _generate_foreign_key(rng, customer_ids) if n else customer_ids[1]
                ),
                "account_type": rng.choice(["Checking", "Savings", "SAVINGS"]),
                "open_date": rng.choice(_BUSY_DAYS),
                "close_date": rng.choice(_BUSY_DAYS) if n % 5 == 1 else None,
                "status": rng.choice(["Active", "Closed", None]),
                "branch_id": _generate_foreign_key(rng, branch_ids),
            }
            for n, account_id in enumerate(account_ids)
        ],
        schema.TRANSACTIONS: [
            {
                "transaction_id": transaction_id,
                "transaction_date_id": _generate_foreign_key(rng, active_date_ids),
                "account_id": _generate_foreign_key(
                    rng, account_ids[: rng.choice([20, 20, 20, 200])]
                ),
                "branch_id": _generate_foreign_key(rng, branch_ids),
                "transaction_type_id": _generate_foreign_key(rng, type_ids),
                "amount": Decimal(rng.choice(AMOUNTS)),
                "balance_after": rng.choice([None, Decimal("9999999999999.99")]),
                "teller_id": rng.choice([None, 2**40]),
                "reference_number": rng.choice(
                    [None, "", " ", f"R{rng.randrange(50)}"]
                ),
                "is_suspicious": rng.choice([None, True, False, False]),
                "processed_at": rng.choice([None, datetime(2023, 3, 12, 2, 30, 0, 1)]),
            }
            for transaction_id in _generate_ids(rng, 3000)
        ],
        schema.BALANCES: _balances(
            rng, [*account_ids, None, None, 5], [*active_date_ids, None, 5]
        ),
    }


def _generate_customer(rng: Random, index: int, customer_id: int) -> dict:
    signup_dates = [
        date(2020, 2, 29),
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2025, 6, 1),
    ]
    return {
        "customer_id": customer_id,
        "customer_code": f"C{index}",
        **{
            name: rng.choice(TEXTS)
            for name in ("first_name", "last_name", "ssn_encrypted")
        },
        "email": rng.choice(TEXTS),
        "customer_since": rng.choice([None, *signup_dates]),
        "segment": rng.choice([None, "Retail", "retail", "Private"]),
        "risk_level": rng.choice([None, "Low", "High"]),
    }


def _balances(rng: Random, account_ids: list, date_ids: list) -> list[dict]:
    pairs = [
        (account_id, date_id)
        for account_id in account_ids
        for date_id in date_ids
        if rng.random() < 0.7
    ]
    return [
        {
            "snapshot_id": snapshot_id,
            "account_id": account_id,
            "date_id": date_id,
            "balance": Decimal(rng.choice([*AMOUNTS, "0", rng.randrange(-50, 500)])),
            "available_balance": rng.choice([None, *map(Decimal, AMOUNTS)]),
        }
        for snapshot_id, (account_id, date_id) in zip(
            _generate_ids(rng, len(pairs)), pairs, strict=True
        )
    ]


def _generate_staged_rows(rng: Random, facts: list[dict]) -> list[dict]:
    transaction_ids = [fact["transaction_id"] for fact in facts[:60]] + _generate_ids(
        rng, 60
    )

    def sample_value(default: str, edge_cases: list) -> str | None:
        return rng.choice(edge_cases) if rng.random() < 0.3 else default

    return [
        {
            **rng.choice(facts),
            "stage_id": stage_id,
            "staged_at": utc_timestamp(f"2023-12-{rng.randrange(29, 32)}T23:30:00"),
            "transaction_id": _generate_foreign_key(rng, transaction_ids),
            "amount": sample_value(rng.choice(AMOUNTS), [None, *AMOUNT_TEXTS]),
            "balance_after": sample_value("5", [None, " ", *AMOUNT_TEXTS]),
            "reference_number": sample_value("R1", ["é" * 50, "é" * 51, None]),
            "is_suspicious": sample_value(
                "f", [" TRUE ", "t", "1", "0", "", None, "yes"]
            ),
            "processed_at": sample_value(" 2023-12-01 08:00:00 ", TIME_TEXTS),
        }
        for stage_id in _generate_ids(rng, 600)
    ]


def _generate_change_rows(
    rng: Random, table: Table, tables: dict[Table, list[dict]]
) -> list[dict]:
    (primary_key,), natural_key = table.unique
    dates_by_id = {day["date_id"]: day["full_date"] for day in tables[schema.DATES]}
    existing_rows = [
        {**row, "balance_date": dates_by_id.get(row.get("date_id"))}
        for row in tables[table][:40]
    ]
    balance_dates = [
        date(2024, 1, 1),
        date(2024, 1, 2),
        date(2023, 12, 15),
        date(2023, 12, 16),
    ]
    new_rows = [
        {
            **rng.choice(existing_rows),
            primary_key: row_id,
            "balance_date": rng.choice(balance_dates),
        }
        | ({} if table is schema.BALANCES else {natural_key[0]: f"N{row_id}"})
        for row_id in _generate_ids(rng, 30)
    ]
    rows = []
    for change_id in _generate_ids(rng, 300):
        row = dict(
            rng.choice(
                [existing_rows[1], rng.choice(existing_rows), rng.choice(new_rows)]
            )
        )
        changed_column = rng.choice([*table.columns, "segment", "risk_level"])
        row[changed_column] = rng.choice(
            [None, rng.choice(existing_rows + new_rows).get(changed_column)]
        )
        changed_at = utc_timestamp("2023-03-12T02:30:00") + timedelta(
            microseconds=rng.randrange(-40, 40)
        )
        rows.append({**row, "change_id": change_id, "changed_at": changed_at})
    return rows


def _generate_email(rng: Random) -> str:
    address = f"user{rng.randrange(400)}@bank.example"
    return rng.choice(
        [address, address, f" {address.upper()} ", "desk@bank.example", "n/a", ""]
    )


def _generate_source_customers(rng: Random) -> list[dict]:
    rows = [
        {
            "customer_id": rng.choice(
                [7, rng.randrange(150), 2**53 + rng.randrange(100)]
            ),
            "full_name": rng.choice(TEXTS),
            "email": rng.choice([None, _generate_email(rng)]),
            "phone": rng.choice(
                [None, " 0123", "000-000-0000", f"+555 {rng.randrange(200):04}"]
            ),
            "created_at": rng.choice(
                [None, datetime(2023, 3, 12, 2, 30, 0, rng.randrange(2))]
            ),
        }
        for _ in range(400)
    ]
    return rows + rows[:20]


def _generate_uploads(rng: Random) -> list[dict]:
    headers = {
        "b.csv": ["full_name", "email", "phone", "created_at"],
        "a.csv": ["note", "created_at", '"phone"', "email", "full_name"],
        "É.csv": ["email", "full_name", "created_at", "phone"],
        "refused.csv": ["full_name", "Email", "created_at"],
    }
    names = [
        "Ana",
        " Bo ",
        '"Tan, ""Cy"""',
        '""',
        "",
        "é" * 100,
        "é" * 101,
        '"cut',
        'mid"dle',
    ]
    rows = []
    for file_name, header in headers.items():
        lines = [",".join(header)]
        for _ in range(500 if file_name == "a.csv" else 150):
            values = {
                "full_name": rng.choice(names),
                "email": _generate_email(rng),
                "phone": rng.choice(["", "0123", "007", "9" * 51]),
                "created_at": rng.choice(TIME_TEXTS) or "",
            }
            line = ",".join(values.get(name.strip('"'), '"x,y"') for name in header)
            lines.append(
                rng.choices([line, "", line + ",", lines[-1]], [17, 1, 1, 1])[0]
            )
        rows += [
            {"file_name": file_name, "line_no": 3 * n + 2, "line_text": line}
            for n, line in enumerate(lines)
        ]
    return rows


def _maybe_corrupt_json(rng: Random, text: str) -> str:
    malformed = [
        "",
        "null",
        "[]",
        f"[{text}]",
        text[:-9],
        text + text,
        text + " x",
        "{'amount': 1}",
    ]
    return rng.choice([*malformed, "{}", f"  {text} "]) if rng.random() < 0.08 else text


def _generate_documents(rng: Random) -> list[dict]:
    customer_ids = [7, "7", "007", 2**53 + 1, None, ABSENT]

    def generate_body() -> str:
        timestamp = rng.choice(TIME_TEXTS)
        values = {
            "transaction_id": rng.choice(
                ["X0", f"X{rng.randrange(200)}", 2**62, None, ABSENT]
            ),
            "customer_id": rng.choice([*customer_ids, rng.randrange(150)]),
            "amount": rng.choice(
                [1.005, -5, 2e3, 8, 9.99, rng.choice(AMOUNT_TEXTS), True, None]
            ),
            "timestamp": rng.choice(
                [timestamp, timestamp, {"$date": timestamp}, ABSENT]
            ),
            "currency": rng.choice(["EUR", "eur", None, ABSENT]),
            "branch": rng.choice(
                [{"name": "Top", "city": rng.choice(TEXTS)}, "Top", [1], None]
            ),
            "description": rng.choice(TEXTS),
            'stray "key"': rng.choice(
                [ABSENT, [1], {"amount": 1}, False, "12", "[", "true"]
            ),
        }
        return _maybe_corrupt_json(rng, to_json(values))

    insert_times = [
        "2023-10-31T23:59:59",
        "2023-11-01",
        "2023-11-20",
        "2023-12-01",
        "2023-12-30",
    ]
    return [
        {
            "doc_id": f"{abs(key):024x}",
            "inserted_at": utc_timestamp(rng.choice(insert_times)),
            "body": generate_body(),
        }
        for key in _generate_ids(rng, 900)
    ]


def _messages(rng: Random) -> list[dict]:
    rows = []
    for message_id in _generate_ids(rng, 1200):
        # Event times fall on five-minute boundaries (+/- 1 microsecond) around two midnights.
        event_time = utc_timestamp(
            rng.choice(["2023-12-30", "2023-12-31"])
        ) + timedelta(
            minutes=5 * rng.randrange(-20, 20),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        payload_text = _maybe_corrupt_json(
            rng, _generate_event_payload(rng, event_time)
        )
        if rows and rng.random() < 0.15:
            payload_text = rng.choice(rows[:20])["payload"]
        delay = timedelta(minutes=rng.choice([0, 0, -3, 15, 20, 3000]))
        rows.append(
            {
                "message_id": message_id,
                "source_file": rng.choice(
                    ["feed.json", "a b+c%41.json", "é.json", "007"]
                ),
                "arrived_at": event_time + delay,
                "payload": payload_text,
            }
        )
    return rows


def _generate_event_payload(rng: Random, event_time: datetime) -> str:
    naive_time = event_time.replace(tzinfo=None)
    timestamps = [f"{naive_time.isoformat()}Z", naive_time.isoformat()]
    timestamps.append(f"{(naive_time + timedelta(minutes=330)).isoformat()}+05:30")
    types = ["payment", "transfer", "deposit", "withdrawal"]
    statuses = ["completed", "completed", "pending", "failed", "Failed", None]

    def sample_field(edge_cases: list, default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.06 else default

    return payload(
        transaction_id=sample_field(
            [None, 12], rng.choice(["T0", f"T{rng.randrange(12)}"])
        ),
        account_id=sample_field(
            [None, "", "nobody"], rng.choice(["A0", f"A{rng.randrange(30)}"])
        ),
        transaction_type=sample_field([None, ABSENT, "WIRE out"], rng.choice(types)),
        amount=sample_field([None, True, *AMOUNT_TEXTS], float(rng.choice(AMOUNTS))),
        currency=sample_field([None], rng.choice(["EUR", "USD"])),
        transaction_date=sample_field(
            [None, "2023-12-30", "2023-12-32T10:00:00Z"], rng.choice(timestamps)
        ),
        description=sample_field([ABSENT], rng.choice(TEXTS)),
        branch=rng.choice(["North", "South", *TEXTS]),
        customer_age=rng.choice([19, "20", -1, 130, None, "n/a"]),
        account_balance=rng.choice(
            [1.5, "2.345", -7, None, "hidden", rng.randrange(1000)]
        ),
        transaction_status=rng.choice(statuses),
        merchant_id=rng.choice([None, "M0", f"M{rng.randrange(300)}"]),
        location_city=rng.choice(["Quillhaven", "quillhaven", None]),
        extra=rng.choice([ABSENT, {"amount": "x"}]),
    )
