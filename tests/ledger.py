"""A synthetic ledger small enough to calculate every report's expected output by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tallyhouse.plans.warehouse import schema
from tallyhouse.plans.warehouse.seeds import STANDARD_TYPES
from tallyhouse.plans.warehouse.star import Period
from tests.builders import make_calendar_row

AS_OF = date(2023, 12, 31)
NORTH, SOUTH = 1, 2
DEPOSIT, WITHDRAWAL, TRANSFER, PAYMENT, FEE = range(1, 6)


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


# Date keys encode 2023 dates as MMDD, so 1231 is the reporting date.
LEDGER = {
    schema.DATES: [
        make_calendar_row(d.month * 100 + d.day, d) for d in Period.years(AS_OF).days()
    ],
    schema.BRANCHES: make_rows(
        "branch_id branch_code branch_name region",
        (NORTH, "N", "North", "East"),
        (SOUTH, "S", "South", "West"),
    ),
    schema.TYPES: make_rows(
        "transaction_type_id type_code type_name category is_fraud_risk",
        *(
            (type_id, *attributes)
            for type_id, attributes in enumerate(STANDARD_TYPES[:5], start=1)
        ),
    ),
    schema.CUSTOMERS: make_rows(
        "customer_id customer_code first_name last_name segment customer_since",
        (1, "C1", "Ana", "Ruiz", "Retail", date(2020, 2, 29)),
        (2, "C2", "Bo", None, "Retail", date(2023, 6, 1)),
        (3, "C3", "Cy", "Tan", "Premium", date(2010, 1, 1)),
    ),
    schema.ACCOUNTS: make_rows(
        "account_id account_number customer_id account_type open_date close_date",
        (10, "A10", 1, "Checking", date(2021, 1, 1), None),
        (11, "A11", 1, "Savings", date(2021, 1, 1), None),
        (20, "A20", 2, "Checking", date(2023, 6, 1), None),
        (30, "A30", 3, "Savings", date(2021, 1, 1), None),
        (31, "A31", 3, "Loan", date(2021, 1, 1), date(2023, 1, 31)),
    ),
    schema.BALANCES: make_rows(
        "snapshot_id account_id date_id balance",
        (1, 10, 1231, Decimal("1000.00")),
        (2, 11, 1231, Decimal("20000.00")),
        (3, 20, 1231, Decimal("10000.00")),
        (4, 30, 1231, Decimal("10000.01")),
        (5, 31, 1231, Decimal("-50.00")),
    ),
    schema.TRANSACTIONS: make_rows(
        "transaction_id transaction_date_id account_id branch_id transaction_type_id amount",
        (1, 1231, 10, NORTH, DEPOSIT, Decimal("100.00")),
        (2, 1231, 10, NORTH, TRANSFER, Decimal("50.00")),
        (3, 1201, 10, NORTH, DEPOSIT, Decimal("10000.01")),
        (4, 1130, 10, SOUTH, TRANSFER, Decimal("25.00")),
        (5, 704, 11, SOUTH, WITHDRAWAL, Decimal("-40.00")),
        (6, 703, 20, SOUTH, PAYMENT, Decimal("10.00")),
        (7, None, None, NORTH, FEE, Decimal("5.00")),
        (8, 1215, 10, NORTH, DEPOSIT, Decimal("10000.00")),
    ),
}
