"""Definitions of the seven star schema tables. All foreign keys are nullable."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from tallyhouse.sources.tables import Table

DATES = Table(
    "dim_date",
    """date_id bigint NOT NULL, full_date date NOT NULL,
       day int NOT NULL, month int NOT NULL, quarter int NOT NULL, year int NOT NULL,
       day_of_week int NOT NULL COMMENT '0 is Sunday and 6 is Saturday',
       is_weekend boolean NOT NULL,
       is_holiday boolean NOT NULL COMMENT 'Kept by hand; false on generated days'""",
    "One row per calendar day",
    unique=[["date_id"], ["full_date"]],
)

BRANCHES = Table(
    "dim_branch",
    """branch_id bigint NOT NULL, branch_code varchar(10) NOT NULL,
       branch_name varchar(100) NOT NULL COMMENT 'Branches can share a name',
       address varchar(200), city varchar(100), state varchar(50), zip_code varchar(20),
       region varchar(50), manager_id bigint""",
    "One row per branch, with the state and region it belongs to",
    unique=[["branch_id"], ["branch_code"]],
)

TYPES = Table(
    "dim_transaction_type",
    """transaction_type_id bigint NOT NULL, type_code varchar(10) NOT NULL,
       type_name varchar(50) NOT NULL COMMENT 'Types that share a name merge in reports',
       category varchar(50) COMMENT 'Credit or Debit, the direction of the money',
       is_fraud_risk boolean""",
    "One row per kind of transaction",
    unique=[["transaction_type_id"], ["type_code"]],
)

CUSTOMERS = Table(
    "dim_customer",
    """customer_id bigint NOT NULL, customer_code varchar(20) NOT NULL,
       first_name varchar(100), last_name varchar(100), birth_date date,
       ssn_encrypted varchar(256) COMMENT 'Opaque token; analysts see it masked',
       email varchar(100), phone varchar(20), customer_since date,
       segment varchar(50), risk_level varchar(20)""",
    "One row per customer; holds personal data",
    unique=[["customer_id"], ["customer_code"]],
)

ACCOUNTS = Table(
    "dim_account",
    """account_id bigint NOT NULL, account_number varchar(20) NOT NULL, customer_id bigint,
       account_type varchar(50) NOT NULL, open_date date NOT NULL,
       close_date date COMMENT 'Null while the account is open, whatever its status says',
       status varchar(20), branch_id bigint COMMENT 'The home branch'""",
    "One row per account",
    unique=[["account_id"], ["account_number"]],
)

TRANSACTIONS = Table(
    "fact_transactions",
    """transaction_id bigint NOT NULL, transaction_date_id bigint COMMENT 'The business date',
       account_id bigint, branch_id bigint, transaction_type_id bigint,
       amount decimal(15,2) NOT NULL COMMENT 'Never zero; negative for a reversal',
       balance_after decimal(15,2), teller_id bigint, reference_number varchar(50),
       is_suspicious boolean COMMENT 'Set by fraud analysts',
       processed_at timestamp_ntz COMMENT 'UTC'""",
    "One row per posted transaction",
    unique=[["transaction_id"]],
)

BALANCES = Table(
    "fact_account_balances",
    """snapshot_id bigint NOT NULL, account_id bigint, date_id bigint,
       balance decimal(15,2) NOT NULL COMMENT 'At the close of the day',
       available_balance decimal(15,2), credit_limit decimal(15,2), status varchar(20)""",
    "At most one closing balance per account and day",
    unique=[["snapshot_id"], ["account_id", "date_id"]],
)

STAR_TABLES = (DATES, BRANCHES, TYPES, CUSTOMERS, ACCOUNTS, TRANSACTIONS, BALANCES)

# Tables required to post a transaction: the fact table and the dimensions it references.
POSTING_TABLES = (TRANSACTIONS, DATES, BRANCHES, TYPES, ACCOUNTS)

# Each fact table's foreign key to the date dimension.
DATE_KEYS = {TRANSACTIONS: "transaction_date_id", BALANCES: "date_id"}

# Default month partition for facts whose date key was null or unmatched at write time.
UNDATED_MONTH = 0


class ForeignKey(NamedTuple):
    """A column that references a dimension's primary key (its first column)."""

    table: Table
    column: str
    dimension: Table


TRANSACTION_KEYS = (
    ForeignKey(TRANSACTIONS, "transaction_date_id", DATES),
    ForeignKey(TRANSACTIONS, "account_id", ACCOUNTS),
    ForeignKey(TRANSACTIONS, "branch_id", BRANCHES),
    ForeignKey(TRANSACTIONS, "transaction_type_id", TYPES),
)

FOREIGN_KEYS = (
    ForeignKey(ACCOUNTS, "customer_id", CUSTOMERS),
    ForeignKey(BALANCES, "account_id", ACCOUNTS),
    ForeignKey(BALANCES, "date_id", DATES),
    *TRANSACTION_KEYS,
)

_BY_MONTH = {
    table: replace(
        table,
        ddl=f"{table.ddl}, month_key int COMMENT 'yyyyMM of the date key'",
        partition_by="month_key",
        sort_by=[date_key, "account_id"],
    )
    for table, date_key in DATE_KEYS.items()
}


def with_storage_layout(table: Table) -> Table:
    """Return the table definition with its warehouse partitioning and sort order.

    Fact tables are partitioned by month and sorted by date and account within each partition.
    In place of indexes, date range filters rely on partition pruning and row group skipping.
    """
    return _BY_MONTH.get(table, table)
