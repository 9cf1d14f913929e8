"""Tests for audits, additional reports and streaming summaries against hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from tallyhouse.plans.quality import constraints, histories
from tallyhouse.plans.reports import branches, customers, volumes
from tallyhouse.plans.warehouse import schema
from tallyhouse.plans.warehouse.star import Period
from tallyhouse.sources.tables import local_table
from tallyhouse.streaming import jobs as streams
from tests.builders import publish_messages, payload, make_star, collect_tuples
from tests.ledger import AS_OF, LEDGER, NORTH, SOUTH, make_rows

YEAR = Period.years(AS_OF)


def december(day):
    return date(2023, 12, day)


@pytest.fixture(scope="module")
def star(spark):
    earlier_snapshots = make_rows(
        "snapshot_id account_id date_id balance",
        (6, 10, 1227, D(-5)),
        (7, 10, 1230, D(-9)),
        (8, 11, 1228, D(20000)),
        (9, 11, 1230, D(20000)),
        (10, 31, 1227, D(0)),
        (11, None, 1229, D(-1)),
    )
    return make_star(
        spark, {**LEDGER, schema.BALANCES: LEDGER[schema.BALANCES] + earlier_snapshots}
    )


def test_snapshot_gaps_count_only_days_with_any_account_snapshot(star):
    assert sorted(collect_tuples(histories.find_snapshot_gaps(star))) == [
        (10, december(28), december(28), 1),
        (31, december(28), december(30), 2),
    ]


def test_reconciliation_nets_credits_against_debits(star):
    assert sorted(collect_tuples(histories.reconcile_balances(star))) == [
        (10, december(30), december(27), D(-4), D(0), D(-4)),
        (10, december(31), december(30), D(1009), D(50), D(959)),
        (31, december(31), december(27), D(-50), D(0), D(-50)),
    ]


def test_negative_balance_period_spans_missing_snapshots(star):
    assert sorted(collect_tuples(histories.find_negative_balance_periods(star))) == [
        (10, december(27), december(30), 2, D(-9), december(31)),
        (31, december(31), december(31), 1, D(-50), None),
    ]


def test_duplicate_postings_exclude_reversals_and_empty_references(spark):
    postings = [(10, "R", 5)] * 3 + [(10, "R", -5), (11, "R", 5)]
    postings += [(10, "", 5), (None, "R", 5)] * 2
    rows_with_ids = [
        (n, account, reference, D(amount))
        for n, (account, reference, amount) in enumerate(postings)
    ]
    transactions = make_rows(
        "transaction_id account_id reference_number amount", *rows_with_ids
    )
    duplicates_df = histories.find_duplicate_postings(
        make_star(spark, {schema.TRANSACTIONS: transactions})
    )
    assert collect_tuples(duplicates_df) == [(10, "R", D(5), 3, 0, 2, D(10))]


def test_foreign_key_audit_allows_nulls_and_reports_orphans(spark, star):
    accounts_df = local_table(
        spark, [(1,), (None,), (8,), (8,), (9,)], "customer_id bigint"
    )
    audit_df = constraints.audit_foreign_key(
        schema.FOREIGN_KEYS[0], accounts_df, star.customers
    )
    assert collect_tuples(audit_df) == [
        ("dim_account", "customer_id", 5, 1, 3, 2, False)
    ]


def test_customer_overview_lists_open_products_but_aggregates_all_accounts(star):
    assert sorted(collect_tuples(customers.customer_overview(star, AS_OF))) == [
        (
            1,
            "Retail",
            2,
            "Checking, Savings",
            D(21000),
            6,
            D("20100.01"),
            D(35),
            0,
            AS_OF,
        ),
        (2, "Retail", 1, "Checking", D(10000), 1, D(0), D(10), 0, date(2023, 7, 3)),
        (3, "Premium", 1, "Savings", D("9950.01"), 0, D(0), D(0), 0, None),
    ]


def test_regional_subtotals_are_additive_except_distinct_account_counts(star):
    north_totals = (4, D("20150.01"), 1)
    south_totals = (3, D(-5), 3)
    assert set(collect_tuples(volumes.regional_subtotals(star, YEAR))) == {
        ("branch", "East", None, "N", *north_totals),
        ("state", "East", None, None, *north_totals),
        ("region", "East", None, None, *north_totals),
        ("branch", "West", None, "S", *south_totals),
        ("state", "West", None, None, *south_totals),
        ("region", "West", None, None, *south_totals),
        ("bank", None, None, None, 7, D("20145.01"), 3),
    }


def test_top_customer_shares_with_negative_branch_total(star):
    assert sorted(collect_tuples(branches.branch_top_customers(star, YEAR))) == [
        (NORTH, 1, "North", 1, 4, D("20150.01"), 1.0),
        (SOUTH, 1, "South", 2, 2, D(-15), 3.0),
        (SOUTH, 2, "South", 1, 1, D(10), -2.0),
    ]


def test_volume_trend_matches_between_topic_and_stored_metrics(spark, tmp_path):
    counts = [2, 2, 4, 0, 12]
    timestamps = [
        f"2023-12-30T10:{n}0:00Z"
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    data_dir = publish_messages(
        tmp_path, [payload(transaction_date=timestamp) for timestamp in timestamps]
    )
    streams.stream_volume_metrics(spark, data_dir, str(tmp_path / "metrics"))
    sqrt_two = 2**0.5
    for source_dir, metrics_dir in ((data_dir, None), ("", str(tmp_path / "metrics"))):
        trend_df = streams.volume_trend_anomalies(
            spark, source_dir, lookback=2, metrics=metrics_dir
        )
        assert [row[1:] for row in sorted(collect_tuples(trend_df))] == [
            (2, None, None, None, False),
            (2, None, None, None, False),
            (4, 2.0, 0.0, None, False),
            (0, 3.0, pytest.approx(sqrt_two), pytest.approx(-3 / sqrt_two), False),
            (12, 2.0, pytest.approx(2 * sqrt_two), pytest.approx(5 / sqrt_two), True),
        ]
