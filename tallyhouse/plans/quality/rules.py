"""Quality rules stored in a table: a name, a severity and a query that counts violations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.warehouse.star import Star
from tallyhouse.plans.warehouse.views import run_sql
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.store import Load, TableStore
from tallyhouse.sources.tables import Table, local_table

QUALITY_CHECKS = Table(
    "data_quality_checks",
    """check_id int NOT NULL, check_name varchar(100) NOT NULL, severity varchar(20) NOT NULL,
       check_query string NOT NULL COMMENT 'Spark SQL over the star that returns one count',
       last_run timestamp, last_result boolean COMMENT 'True if the last run counted nothing',
       violation_count bigint""",
    "The quality rules, each with the outcome of its last run",
    unique=[["check_id"]],
)


class Rule(NamedTuple):
    """A quality rule that passes when its query over the star schema counts zero violations."""

    name: str
    severity: str
    query: str


MISSING_DATES = Rule(
    "Missing Transaction Dates",
    "CRITICAL",
    "SELECT count_if(transaction_date_id IS NULL) FROM fact_transactions",
)

NEGATIVE_BALANCES = Rule(
    "Negative Balances",
    "HIGH",
    "SELECT count_if(balance < 0) FROM fact_account_balances",
)

# Pre-aggregate by account so that a hot or null key does not skew the join.
ORPHANED_ACCOUNTS = Rule(
    "Orphaned Account References",
    "HIGH",
    """SELECT coalesce(sum(postings), 0)
       FROM (SELECT account_id, count(*) AS postings FROM fact_transactions GROUP BY account_id)
       LEFT ANTI JOIN dim_account USING (account_id)""",
)

STANDARD_RULES = (MISSING_DATES, NEGATIVE_BALANCES, ORPHANED_ACCOUNTS)


def add_rules(load: Load, rules: Sequence[Rule]) -> None:
    """Insert rules whose names are not already stored, with sequential ids and no run results."""
    stored_rules = load.read(QUALITY_CHECKS).collect()
    existing_names = {row.check_name for row in stored_rules}
    last_id = max((row.check_id for row in stored_rules), default=0)
    new_rules = [rule for rule in rules if rule.name not in existing_names]
    if new_rules:
        new_rows = [
            (last_id + n, *rule, None, None, None)
            for n, rule in enumerate(new_rules, start=1)
        ]
        _write_rules(load, stored_rules + new_rows)


def run_rules(warehouse: TableStore, star: Star) -> None:
    """Run every stored rule against ``star`` and record its run timestamp and result.

    A warehouse without a rule table is first seeded with the standard rules.
    """
    with warehouse.load() as load:
        if QUALITY_CHECKS not in load:
            add_rules(load, STANDARD_RULES)
        rule_columns = ["check_id", "check_name", "severity", "check_query"]
        stored_rules = load.read(QUALITY_CHECKS).select(*rule_columns).collect()
        started_at = datetime.now(UTC)
        counts = run_concurrently(
            star.spark,
            lambda rule: run_sql(star, rule.check_query).first()[0],
            stored_rules,
        )
        _write_rules(
            load,
            [
                (*rule, started_at, n == 0, n)
                for rule, n in zip(stored_rules, counts, strict=True)
            ],
        )


def find_failing_rows(star: Star) -> DataFrame:
    """Return violations of the standard rules, one per rule and failing row.

    Orphaned account ids are first found among the distinct keys. There are normally few, in which
    case the transactions do not need to be shuffled.
    """
    undated = star.transactions.where(F.col("transaction_date_id").isNull())
    negative = star.balances.where(F.col("balance") < 0)
    account_ids = star.transactions.select("account_id").dropna().distinct()
    orphan_ids = materialize(
        account_ids.join(star.accounts, "account_id", "left_anti"), "orphans"
    )
    orphaned = lookup_join(
        star.transactions,
        orphan_ids,
        "account_id",
        row_id="transaction_id",
        how="left_semi",
    ).unionByName(star.transactions.where(F.col("account_id").isNull()))
    return union_by_name(
        [
            undated.select(
                *_violation_columns(MISSING_DATES, "transaction_id", "amount")
            ),
            negative.select(
                *_violation_columns(NEGATIVE_BALANCES, "snapshot_id", "balance")
            ),
            orphaned.select(
                *_violation_columns(ORPHANED_ACCOUNTS, "transaction_id", "amount")
            ),
        ]
    )


def _violation_columns(rule: Rule, id_column: str, amount_column: str) -> list[Column]:
    return [
        F.lit(rule.name).alias("check_name"),
        F.col(id_column).alias("row_id"),
        F.lit(rule.severity).alias("severity"),
        F.col("account_id"),
        F.col(amount_column).alias("amount"),
    ]


def _write_rules(load: Load, rules: Sequence[Sequence]) -> None:
    sorted_rules = local_table(load.spark, sorted(rules), QUALITY_CHECKS.schema)
    load.replace(QUALITY_CHECKS, sorted_rules.coalesce(1))
