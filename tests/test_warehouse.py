"""Tests for warehouse setup and incremental loads."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.config import ConfigError
from tallyhouse.plans.quality import constraints, rules
from tallyhouse.plans.quality.constraints import ConstraintError
from tallyhouse.plans.reports import customers, volumes
from tallyhouse.plans.warehouse import (
    backfill,
    catalog,
    closing,
    feeds,
    history,
    jobs,
    live_ids,
    nightly,
    schema,
    setup,
    staging,
    summary,
    upsert,
)
from tallyhouse.plans.warehouse.star import Period, Star
from tallyhouse.sources.topics import MESSAGES
from tests.builders import (
    make_dataframe,
    utc_timestamp,
    make_message_rows,
    payload,
    make_star,
    collect_tuples,
    write_tables,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_spark_rows
from tests.ledger import AS_OF, DEPOSIT, FEE, LEDGER


@pytest.fixture
def warehouse(spark, store):
    with store.load() as load:
        setup.copy_tables(load, make_star(spark, LEDGER), schema.STAR_TABLES)
        summary.refresh_summary(load, Star.of(load))
    return store


def make_staged_row(stage_id, day, transaction_id, amount, **overrides):
    return {
        "stage_id": stage_id,
        "staged_at": utc_timestamp(f"2023-12-{day}T23:30:00"),
        "transaction_id": transaction_id,
        "transaction_date_id": 1231,
        "transaction_type_id": DEPOSIT,
        "amount": amount,
        **overrides,
    }


STAGED_ROWS = [
    make_staged_row(1, 29, 100, "1"),
    make_staged_row(2, 30, 100, "2"),
    make_staged_row(3, 31, 100, "0"),
    make_staged_row(4, 29, 4, "3", transaction_date_id=101, transaction_type_id=FEE),
    make_staged_row(5, 30, 7, "4"),
    make_staged_row(6, 30, 7, "5", transaction_date_id=None),
]


def make_change_row(change_id, day, row, **overrides):
    return {
        "change_id": change_id,
        "changed_at": utc_timestamp(f"2023-12-{day}"),
        **row,
        **overrides,
    }


def ledger_with_rows(table, *rows):
    return {**LEDGER, table: [*LEDGER[table], *rows]}


def test_setup_commits_nothing_on_constraint_violation(spark, store):
    source = make_star(
        spark, ledger_with_rows(schema.BRANCHES, {"branch_id": 3, "branch_code": "N"})
    )
    expected_error = (
        r"dim_branch repeats \(branch_code\); dim_branch.branch_name has nulls"
    )
    with pytest.raises(ConstraintError, match=expected_error):
        setup.set_up(store, source, AS_OF)
    assert store.snapshot().version == 0


def test_extend_calendar_is_idempotent(store):
    for _ in range(2):
        setup.extend_calendar(store, date(2024, 2, 29))
    date_rows = sorted(collect_tuples(store.read(schema.DATES)))
    assert date_rows[0] == (1, date(2019, 2, 28), 28, 2, 1, 2019, 4, False, False)
    assert date_rows[3] == (4, date(2019, 3, 3), 3, 3, 1, 2019, 0, True, False)
    assert (date_rows[-1][:2], store.snapshot().version) == (
        (1828, date(2024, 2, 29)),
        1,
    )


def test_close_day_merges_valid_changes_and_rejects_invalid_ones(spark, warehouse):
    def close_and_get_outcomes(day, changes):
        feed_dfs = {
            table: make_dataframe(spark, feed, changes.get(table, []))
            for table, feed in feeds.FEEDS.items()
        }
        closing.close_day(warehouse, feed_dfs, day)
        outcomes_df = closing.get_change_outcomes(warehouse.snapshot(), day).orderBy(
            "change_id"
        )
        return [
            reason or action
            for action, reason in collect_tuples(outcomes_df, "action", "reason")
        ]

    day = date(2024, 1, 1)
    customer = LEDGER[schema.CUSTOMERS][1]
    account = {**LEDGER[schema.ACCOUNTS][2], "account_id": 21, "account_number": "A21"}
    balance = {
        "snapshot_id": 9,
        "account_id": 21,
        "balance_date": day,
        "balance": Decimal(2),
    }
    cases = {
        schema.CUSTOMERS: [
            (make_change_row(1, 20, customer, last_name="Lee"), "updated"),
            (make_change_row(2, 19, customer, last_name="Early"), "superseded"),
            (make_change_row(3, 21, customer, customer_code=None), "missing_value"),
        ],
        schema.ACCOUNTS: [
            (make_change_row(4, 20, account), "inserted"),
            (make_change_row(5, 21, account, customer_id=99), "unknown_customer"),
            (
                make_change_row(6, 20, account, account_id=22, account_number="A10"),
                "clashes_with_stored",
            ),
            (
                make_change_row(7, 20, account, account_id=23, account_number="X"),
                "clashes_in_feed",
            ),
            (
                make_change_row(8, 20, account, account_id=24, account_number="X"),
                "clashes_in_feed",
            ),
        ],
        schema.BALANCES: [
            (make_change_row(9, 31, balance), "inserted"),
            (
                make_change_row(10, 31, balance, snapshot_id=1, account_id=10),
                "clashes_with_stored",
            ),
            (
                make_change_row(
                    11, 31, balance, snapshot_id=2, account_id=11, balance_date=AS_OF
                ),
                "updated",
            ),
            (make_change_row(12, 31, balance, account_id=23), "unknown_account"),
            (
                make_change_row(13, 31, balance, balance_date=date(2024, 1, 2)),
                "unknown_date",
            ),
        ],
    }
    changes_by_table = {
        table: [row for row, _ in table_cases] for table, table_cases in cases.items()
    }
    for _ in range(2):
        assert close_and_get_outcomes(day, changes_by_table) == [
            outcome for table_cases in cases.values() for _, outcome in table_cases
        ]
    assert warehouse.snapshot().version == 2
    assert close_and_get_outcomes(
        date(2024, 1, 2), {schema.CUSTOMERS: [make_change_row(1, 18, customer)]}
    ) == ["superseded"]

    star = Star.of(warehouse.snapshot())
    portfolio_df = customers.customer_portfolio(star, day)
    assert collect_tuples(portfolio_df, "customer_name", "total_balance") == [
        ("Lee, Bo", Decimal(2))
    ]
    assert sorted(collect_tuples(star.balances_on(AS_OF)))[:2] == [
        (10, Decimal(1000)),
        (11, Decimal(2)),
    ]


def test_nightly_run_resumes_after_failure_without_overwriting_live_facts(
    spark, tmp_path, monkeypatch
):
    staged_rows = [
        make_staged_row(i, 30, key, "7")
        for i, key in enumerate([9, live_ids.RESERVED_ABOVE + 1])
    ]
    inputs = {
        staging.STAGED: staged_rows,
        MESSAGES: make_message_rows([payload(account_id="A10")]),
    }
    data_dir = write_tables(
        tmp_path, LEDGER | dict.fromkeys(feeds.FEEDS.values(), []) | inputs
    )
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(nightly, "run_rules", None)
        jobs.warehouse_nightly_run(spark, data_dir, str(tmp_path / "target"))

    facts = collect_tuples(
        jobs.warehouse_nightly_run(spark, data_dir, str(tmp_path / "target"))
    )
    assert {row for row in facts if any(row[5:])} == {
        (2023, 12, None, 1, Decimal("12.50"), 1, 0, 0),
        (2023, 12, "Deposit", 5, Decimal("20114.01"), 0, 2, 2),
        (None, None, "Fee", 1, Decimal(5), 0, 0, 1),
    }
    assert (
        len(list((tmp_path / "target" / "reports" / "2024-01-01").glob("[a-z]*"))) == 12
    )


def test_transaction_on_version_boundary_counts_toward_new_version(spark):
    customer = LEDGER[schema.CUSTOMERS][0]
    segments = [
        (10, "Retail"),
        (11, "Overruled"),
        (11, "Private"),
        (12, "Private"),
        (13, None),
    ]
    changes = [
        make_change_row(i, day, customer, segment=segment)
        for i, (day, segment) in enumerate(segments)
    ]
    timestamps = [
        datetime(2023, 12, 10, 23, 59),
        datetime(2023, 12, 11),
        datetime(2023, 12, 12),
        None,
    ]
    facts = [
        {**row, "processed_at": ts}
        for row, ts in zip(LEDGER[schema.TRANSACTIONS], timestamps)
    ]
    star = make_star(
        spark, {**LEDGER, schema.CUSTOMERS: [customer], schema.TRANSACTIONS: facts}
    )
    feed_df = make_dataframe(spark, feeds.FEEDS[schema.CUSTOMERS], changes)
    versions_df = history.SEGMENT_HISTORY.conform(
        history.build_segment_history(star.customers, feed_df)
    )
    v2_start = utc_timestamp("2023-12-11")
    v3_start = utc_timestamp("2023-12-13")
    assert sorted(collect_tuples(history.with_turnover(versions_df, star))) == [
        (1, 1, "Retail", None, None, v2_start, 1, Decimal(100)),
        (1, 2, "Private", None, v2_start, v3_start, 2, Decimal("10050.01")),
        (1, 3, None, None, v3_start, None, 0, Decimal(0)),
    ]


def test_reports_prune_partitions_of_other_months(spark, warehouse):
    july_df = volumes.daily_volume(
        Star.open(spark, warehouse.root), Period.month_of(date(2023, 7, 1))
    )
    assert "IN (0,202307)" in get_physical_plan(july_df)
    assert collect_tuples(july_df, "transaction_count") == [(1,), (1,)]


def test_early_arriving_fact_is_reported_after_calendar_is_extended(spark, store):
    early_fact = {
        **LEDGER[schema.TRANSACTIONS][0],
        "transaction_id": 9,
        "transaction_date_id": 1232,
    }
    with store.load() as load:
        source = make_star(spark, ledger_with_rows(schema.TRANSACTIONS, early_fact))
        setup.copy_tables(
            load, source, [schema.DATES, schema.TYPES, schema.TRANSACTIONS]
        )
        summary.refresh_summary(load, Star.of(load))
    setup.extend_calendar(store, date(2029, 1, 1))
    assert store.read(summary.MONTHLY_SUMMARY).where("year = 2024").count() == 1
    report_df = volumes.daily_volume(
        Star.of(store.snapshot()), Period.years(date(2024, 1, 1))
    )
    assert collect_tuples(report_df, "full_date") == [(date(2024, 1, 1),)]


@pytest.mark.parametrize(
    "runs", [[(29, 30, 31)] * 2, [(29,), (30, 31)], [(30, 31), (29,)]]
)
def test_merge_is_idempotent_and_independent_of_batch_order(spark, warehouse, runs):
    july_files = warehouse.snapshot().read(upsert.FACTS, [202307]).inputFiles()
    for batch_days in runs:
        batch = [row for row in STAGED_ROWS if row["staged_at"].day in batch_days]
        upsert.merge_staged(warehouse, make_dataframe(spark, staging.STAGED, batch))

    snapshot = warehouse.snapshot()
    facts_df = upsert.facts_with_actions(snapshot)
    changed_df = facts_df.where("action <> 'kept'")
    assert sorted(
        collect_tuples(changed_df, "transaction_id", "account_id", "amount", "action")
    ) == [
        (4, None, Decimal(3), "updated"),
        (7, None, Decimal(5), "updated"),
        (100, None, Decimal(2), "inserted"),
    ]
    assert facts_df.count() == 9
    quarantined = collect_tuples(
        snapshot.read(staging.REJECTED_STAGED), "stage_id", "amount", "failed_rules"
    )
    assert quarantined == [(3, "0", "zero_amount")]
    assert snapshot.read(upsert.FACTS, [202307]).inputFiles() == july_files
    rebuilt_summary_df = summary.monthly_summary(Star.of(snapshot))
    assert_same_rows(
        collect_spark_rows(snapshot.read(summary.MONTHLY_SUMMARY)),
        collect_spark_rows(rebuilt_summary_df),
    )
    assert rebuilt_summary_df.where("month = 11").isEmpty()


def test_insert_only_merge_does_not_rewrite_files(spark, warehouse):
    files_before = set(warehouse.read(upsert.FACTS).inputFiles())
    upsert.merge_staged(
        warehouse, make_dataframe(spark, staging.STAGED, STAGED_ROWS[:1])
    )
    assert files_before < set(warehouse.read(upsert.FACTS).inputFiles())


def test_strict_mode_rejects_batch_if_any_row_is_invalid(spark, warehouse):
    staged_df = make_dataframe(spark, staging.STAGED, STAGED_ROWS)
    with pytest.raises(ConstraintError, match="staged row 3 fails zero_amount"):
        upsert.merge_staged(warehouse, staged_df, strict=True)
    with pytest.raises(ConstraintError):
        staging.split_staged(
            staged_df, Star.of(warehouse.snapshot()), warehouse, strict=True
        )
    assert warehouse.snapshot().version == 1


def test_merge_rolls_back_if_summary_update_fails(spark, warehouse, monkeypatch):
    def raise_os_error(*_):
        raise OSError

    monkeypatch.setattr(upsert, "add_to_summary", raise_os_error)
    with pytest.raises(OSError):
        upsert.merge_staged(
            warehouse, make_dataframe(spark, staging.STAGED, STAGED_ROWS)
        )
    assert (
        collect_tuples(upsert.facts_with_actions(warehouse.snapshot()), "action")
        == [("kept",)] * 8
    )


def test_run_rules_includes_custom_rules_and_persists_results(spark, store):
    custom_rule = rules.Rule(
        "Odd Account Numbers",
        "LOW",
        """WITH odd AS (SELECT * FROM dim_account WHERE account_number NOT RLIKE '^A[0-9]{2}$')
           SELECT count(*) FROM odd -- none are expected""",
    )
    with store.load() as load:
        rules.add_rules(load, rules.STANDARD_RULES)
        rules.add_rules(load, [rules.MISSING_DATES, custom_rule])
    session = spark.newSession()
    rules.run_rules(store, make_star(session, LEDGER))

    checks_df = store.read(rules.QUALITY_CHECKS).where("last_run IS NOT NULL")
    results = sorted(
        collect_tuples(checks_df, "check_id", "violation_count", "last_result")
    )
    assert results == [(1, 1, False), (2, 1, False), (3, 1, False), (4, 0, True)]
    assert not session.catalog.tableExists("dim_account")


def test_warehouse_query_resolves_views_and_summary_by_name(spark, warehouse):
    query = """
        SELECT type_name, count(*), max(transaction_count) FROM VW_TRANSACTION_SUMMARY
        JOIN mv_monthly_transaction_summary USING (type_name)
        WHERE month = 12 GROUP BY type_name ORDER BY type_name DESC;
    """
    rows = collect_tuples(jobs.warehouse_query(spark, warehouse.root, query))
    assert rows == [("Transfer", 2, 1), ("Deposit", 3, 3)]


def test_missing_table_raises_config_error(spark, store):
    setup.extend_calendar(store, AS_OF)
    with pytest.raises(ConfigError, match="has no dim_customer"):
        jobs.masked_customers(spark, store.root)


def test_audit_values_counts_violations_per_rule(spark):
    rows = [
        {"transaction_id": 1, "amount": Decimal(0), "reference_number": "é" * 50},
        {"transaction_id": None, "amount": Decimal(-1), "reference_number": "é" * 51},
        {"transaction_id": None, "amount": Decimal(1)},
    ]
    audit_df = constraints.audit_values(
        schema.TRANSACTIONS, make_dataframe(spark, schema.TRANSACTIONS, rows)
    )
    assert collect_tuples(
        audit_df, "column_name", "rule", "violation_count", "passed"
    ) == [
        ("transaction_id", "required", 2, False),
        ("amount", "required", 0, True),
        ("reference_number", "at most 50 characters", 1, False),
        ("amount", "not zero", 1, False),
    ]


def test_backfill_overwrites_only_the_requested_period(spark, store):
    december = Period.month_of(AS_OF)
    january = Period(date(2024, 1, 1), date(2024, 1, 2))
    backfill.store_daily_balances(store, make_star(spark, LEDGER), december)
    backfill.store_daily_balances(store, make_star(spark, LEDGER), january)
    assert store.read(backfill.DAILY_BALANCES).count() == 12

    backfill.store_daily_balances(
        store, make_star(spark, {**LEDGER, schema.BALANCES: []}), december
    )
    remaining_rows = collect_tuples(
        store.read(backfill.DAILY_BALANCES), "source_date", "is_carried"
    )
    assert remaining_rows == [(AS_OF, True)] * 8


@pytest.mark.parametrize(
    "job", [jobs.monthly_summary_refresh, jobs.document_collection_export]
)
def test_overwrite_jobs_are_idempotent(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, LEDGER)
    target_dir = str(tmp_path / "target")
    first_run_rows = collect_spark_rows(job(spark, data_dir, target_dir))
    assert_same_rows(
        collect_spark_rows(job(spark, data_dir, target_dir)), first_run_rows
    )
    if job is jobs.document_collection_export:
        assert spark.read.json(f"{target_dir}/documents").count() == len(first_run_rows)
