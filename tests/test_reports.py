"""The standard reports on a ledger whose results were worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from tallyhouse.plans.reports import (
    accounts,
    branches,
    customers,
    risk,
    standard,
    volumes,
)
from tallyhouse.plans.warehouse.star import Period
from tests.builders import make_star, collect_tuples
from tests.comparison import assert_same_rows, collect_spark_rows
from tests.ledger import AS_OF, LEDGER

YEAR = Period.years(AS_OF)


@pytest.fixture(scope="module")
def star(spark):
    return make_star(spark, LEDGER)


def test_daily_volume_skips_quiet_days_and_undated_rows(star):
    days = collect_tuples(volumes.daily_volume(star, YEAR))
    assert len(days) == 6
    assert days[-1] == (AS_OF, 2, D(150), 75.0)


def test_running_totals_start_with_the_period(star):
    def transfers(period):
        trend = volumes.monthly_trends(star, period).where("type_name = 'Transfer'")
        return collect_tuples(trend, "month", "running_total")

    assert transfers(YEAR) == [(11, D(25)), (12, D(75))]
    assert transfers(Period.month_of(AS_OF)) == [(12, D(50))]


def test_the_regional_average_is_per_active_day(star):
    first = collect_tuples(volumes.regional_patterns(star, YEAR))[0]
    assert first == (
        "East",
        4,
        2023,
        "Credit",
        3,
        D("20100.01"),
        pytest.approx(20100.01 / 3),
    )


def test_top_customers(star):
    assert collect_tuples(customers.top_customers(star)) == [
        (1, "Ana Ruiz", "Retail", 6, D("20135.01"), D(75)),
        (2, None, "Retail", 1, D(10), D(0)),
    ]


def test_the_portfolio_includes_closed_accounts(star):
    assert collect_tuples(customers.customer_portfolio(star, AS_OF))[2] == (
        (3, "Tan, Cy", "Premium", 2, D("9950.01"))
    )


def test_cross_sell_needs_one_open_product_and_more_than_the_limit(star):
    assert collect_tuples(customers.cross_sell(star, AS_OF)) == [
        (3, "Cy Tan", "Premium", "Savings", 1, D("10000.01"))
    ]


def test_segments_show_weighted_and_plain_balances(star):
    assert collect_tuples(customers.segment_value(star, AS_OF)) == [
        ("Retail", 2, 3.5, 10072.505, 17500.0, D(35000), D(31000)),
        ("Premium", 1, 0.0, None, 9950.01, D("9950.01"), D("9950.01")),
    ]


def test_customers_without_transactions_lead_the_lifetime_ranking(star):
    ranking = customers.lifetime_value(star, AS_OF)
    columns = ["customer_id", "years_as_customer", "annual_value", "current_balance"]
    assert collect_tuples(ranking, *columns) == [
        (3, 13, None, D("9950.01")),
        (1, 3, pytest.approx(6711.67), D(25000)),
        (2, 0, None, D(10000)),
    ]


def test_branches_show_weighted_and_plain_deposits(star):
    assert collect_tuples(branches.branch_performance(star, AS_OF)) == [
        ("North", "East", 4, D("20150.01"), 1, D(4000), D(1000)),
        ("South", "West", 3, D(-5), 2, D(31000), D(31000)),
    ]


def test_the_median_lies_between_the_middle_balances(star):
    spread = accounts.balance_distribution(star, AS_OF)
    assert collect_tuples(
        spread, "account_type", "account_count", "median_balance"
    ) == [
        ("Savings", 2, 15000.005),
        ("Checking", 2, 5500.0),
    ]


def test_exactly_180_days_is_not_dormant(star):
    dormant = accounts.dormant_accounts(star, AS_OF)
    assert collect_tuples(dormant, "account_number", "days_inactive") == [
        ("A30", None),
        ("A20", 181),
    ]


def test_account_types_count_only_same_day_transactions(star):
    assert collect_tuples(accounts.account_type_monthly(star, YEAR)) == [
        (2023, 12, "Savings", 2, 0, None, D("30000.01"), D("30000.01")),
        (2023, 12, "Checking", 2, 2, D(150), D(12000), D(11000)),
    ]


def test_suspicious_means_above_the_threshold_or_risky_within_thirty_days(star):
    assert collect_tuples(risk.suspicious_activity(star, AS_OF), "transaction_id") == [
        (3,),
        (2,),
    ]


@pytest.mark.parametrize("day", [date(2023, 12, 30), date(2024, 1, 1)])
def test_a_day_without_snapshots_has_no_balances(star, day):
    assert customers.customer_portfolio(star, day).isEmpty()


def test_a_report_run_replaces_only_its_own_date(spark, star, tmp_path):
    def run(day):
        sizes = standard.publish_reports(star, str(tmp_path), day, YEAR, YEAR)
        return dict(collect_tuples(sizes, "report_name", "row_count"))

    first = run(AS_OF)
    other_day = run(date(2023, 12, 30))
    assert (len(first), first["cross_sell"], other_day["cross_sell"]) == (12, 1, 0)
    other_files = set((tmp_path / "2023-12-30").rglob("*"))
    assert run(AS_OF) == first
    assert set((tmp_path / "2023-12-30").rglob("*")) == other_files
    by_date = [
        branches.branch_performance,
        customers.lifetime_value,
        accounts.dormant_accounts,
    ]
    by_period = [
        volumes.daily_volume,
        volumes.monthly_trends,
        volumes.regional_patterns,
    ]
    arguments = dict.fromkeys(by_date, AS_OF) | dict.fromkeys(by_period, YEAR)
    for report, argument in (arguments | {customers.top_customers: 50}).items():
        stored = spark.read.parquet(str(tmp_path / "2023-12-31" / report.__name__))
        assert_same_rows(
            collect_spark_rows(stored), collect_spark_rows(report(star, argument))
        )
    empty_report = spark.read.parquet(str(tmp_path / "2023-12-30" / "cross_sell"))
    assert "current_products" in empty_report.columns
