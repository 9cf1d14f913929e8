"""Tests for model accuracy on held-out periods, temporal data leakage and edge-case inputs."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.models import (
    forecast,
    habits,
    jobs,
    limits,
    scorecard,
    segments,
    sql,
)
from tallyhouse.plans.warehouse import schema
from tallyhouse.plans.warehouse.star import Period
from tallyhouse.sources.tables import local_table
from tallyhouse.streaming.jobs import stream_failure_scoring
from tests.builders import (
    publish_messages,
    payload,
    settings,
    make_star,
    collect_tuples,
)
from tests.comparison import (
    compute_roc_auc,
    assert_same_rows,
    collect_spark_rows,
    without,
)
from tests.ledger import AS_OF, DEPOSIT, FEE, LEDGER, NORTH, PAYMENT, SOUTH, TRANSFER

# (job, prediction column, upper bound for that column, reference SQL for all other columns)
ESTIMATING_JOBS = [
    (jobs.suspicious_transaction_model, "score", 1, sql.SCORED_TRANSACTIONS_SQL),
    (jobs.dormancy_model, "score", 1, sql.DORMANCY_OUTCOMES_SQL),
    (jobs.customer_behaviour_clusters, "cluster_id", 4, sql.CUSTOMER_BEHAVIOUR_SQL),
    (jobs.daily_volume_forecast, "forecast_count", 10**6, sql.ACTUAL_BRANCH_COUNTS_SQL),
]


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.1")


def make_ledger_star(spark, transactions, **tables):
    rows_with_ids = [{"transaction_id": n, **row} for n, row in enumerate(transactions)]
    overrides = {getattr(schema, name.upper()): rows for name, rows in tables.items()}
    return make_star(spark, {**LEDGER, schema.TRANSACTIONS: rows_with_ids, **overrides})


def test_scorecard_recovers_known_odds_and_scores_unseen_values(spark):
    features = scorecard.Features({"x": F.col("x")}, {"kind": F.col("kind")})
    rates = {(0, "a"): 500, (1, "a"): 750, (0, "b"): 100, (1, "b"): 250}
    rows = [(*case, n < rate) for case, rate in rates.items() for n in range(1000)]
    train_df = local_table(
        spark, [*rows, (9, "c", None)], "x int, kind string, label boolean"
    )
    model = scorecard.fit_scorecard(train_df, F.col("label"), features)

    assert model.slopes["x"] == pytest.approx(math.log(3), abs=0.05)
    test_df = local_table(
        spark, [*rates, (None, None), (0, "new")], "x int, kind string"
    )
    restored = scorecard.Scorecard.from_json(model.to_json())
    scores = [
        score
        for (score,) in collect_tuples(
            test_df.select(restored.probability(features).alias("p"))
        )
    ]
    assert scores[:4] == pytest.approx(
        [rate / 1000 for rate in rates.values()], abs=0.01
    )
    assert 0.1 < scores[4] == scores[5] < 0.5


def test_scorecard_learns_rarest_category_of_high_cardinality_feature(spark):
    features = scorecard.Features({}, {"kind": F.col("kind")})
    common_rows = [(f"kind {n}", False) for n in range(200)] * 40
    train_df = local_table(
        spark, common_rows + [("rare", True)] * 39, "kind string, label boolean"
    )
    model = scorecard.fit_scorecard(train_df, F.col("label"), features)
    test_df = local_table(spark, [("rare",), ("unseen",)], "kind string")
    (rare_score,), (unseen_score,) = collect_tuples(
        test_df.select(model.probability(features).alias("p"))
    )
    assert rare_score > 20 * unseen_score


def test_suspicious_transaction_model_auc_and_calibration_on_latest_year(
    spark, sample_dir
):
    rows = collect_spark_rows(jobs.suspicious_transaction_model(spark, sample_dir))
    flagged_count = sum(row["is_suspicious"] is True for row in rows)
    predicted_count = sum(
        row["score"] for row in rows if row["is_suspicious"] is not None
    )
    assert compute_roc_auc(rows, "is_suspicious") >= 0.75
    assert flagged_count / 2 <= predicted_count <= flagged_count * 2


def test_dormancy_model_auc_on_latest_half_year(spark, sample_dir):
    rows = collect_spark_rows(jobs.dormancy_model(spark, sample_dir))
    assert compute_roc_auc(rows, "went_dormant") >= 0.75


def test_clusters_are_compact_and_deterministic(spark, sample_dir):
    rows = collect_spark_rows(jobs.customer_behaviour_clusters(spark, sample_dir))
    log_scaled_cols = ("transaction_count", "avg_abs_amount", "days_inactive")
    points = np.array(
        [
            [row["risky_share"], *np.log1p([row[col] for col in log_scaled_cols])]
            for row in rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["cluster_id"] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            collect_spark_rows(jobs.customer_behaviour_clusters(spark, sample_dir)),
            rows,
        )


@pytest.mark.parametrize("distinct", [1, 5])
def test_distinct_points_get_separate_clusters_up_to_k(spark, distinct):
    amounts = [1] * 200 + [2, 3, 4, 10**9][: distinct - 1]
    star = make_ledger_star(
        spark,
        [
            {"account_id": n, "transaction_date_id": 1231, "amount": Decimal(amount)}
            for n, amount in enumerate(amounts)
        ],
        accounts=[{"account_id": n, "customer_id": n} for n in range(len(amounts))],
        customers=[{"customer_id": n} for n in range(len(amounts))],
    )
    assert (
        len(set(collect_tuples(segments.cluster_customers(star, AS_OF), "cluster_id")))
        == distinct
    )


def test_forecast_outperforms_constant_baseline(spark, sample_dir):
    actual, predicted = Counter(), Counter()
    for row in collect_spark_rows(jobs.daily_volume_forecast(spark, sample_dir)):
        actual[row["full_date"]] += row["actual_count"]
        predicted[row["full_date"]] += row["forecast_count"]
    prior_period_df = jobs.daily_volume_forecast(
        spark, sample_dir, Period.trailing(date(2023, 12, 3), 27)
    )
    baseline = (
        sum(count for (count,) in collect_tuples(prior_period_df, "actual_count")) / 28
    )
    total_abs_error = sum(abs(actual[day] - predicted[day]) for day in actual)
    assert total_abs_error <= 0.6 * sum(
        abs(count - baseline) for count in actual.values()
    )


def test_forecast_reproduces_weekly_and_month_end_seasonality():
    def seasonal_count(day):
        return (day.weekday() * 10) * (2 if Period.month_of(day).end == day else 1)

    history = {
        day: seasonal_count(day)
        for day in Period(date(2022, 1, 4), date(2023, 12, 3)).days()
    }
    horizon = Period.trailing(AS_OF, 27)
    assert forecast.forecast_bank_counts(history, horizon) == pytest.approx(
        list(map(seasonal_count, horizon.days()))
    )


def test_branch_without_history_is_forecast_at_zero_regardless_of_future_volume(spark):
    past_row = {"branch_id": NORTH, "transaction_date_id": 1201, "amount": Decimal(1)}
    future_row = {**past_row, "branch_id": SOUTH, "transaction_date_id": 1210}
    history_only, with_future = (
        collect_spark_rows(
            forecast.forecast_branch_counts(
                make_ledger_star(spark, rows), Period.trailing(AS_OF, 27)
            )
        )
        for rows in ([past_row], [past_row] + [future_row] * 50)
    )
    assert_same_rows(
        without(history_only, "actual_count"), without(with_future, "actual_count")
    )
    assert {row["branch_id"] for row in with_future if row["forecast_count"]} == {NORTH}


def test_outlier_limits_are_inclusive_at_three_standard_deviations(spark):
    max_amount = "9999999999999.99"
    amounts_by_type = {
        DEPOSIT: ["0.10"] * 9 + ["0.20"],
        TRANSFER: ["1"] * 30 + ["1000", max_amount],
        PAYMENT: [f"-{max_amount}"] * 3,
        FEE: ["1"] * 30 + [str(10**power) for power in range(1, 13)],
    }
    rows = [
        {"transaction_type_id": type_id, "amount": Decimal(amount)}
        for type_id in amounts_by_type
        for amount in amounts_by_type[type_id]
    ]
    limits_df = limits.compute_outlier_limits(make_ledger_star(spark, rows))
    assert collect_tuples(
        limits_df, "type_code", "kept_count", "removed_count", "rounds"
    ) == [
        ("DEP", 10, 0, 0),
        ("TRF", 30, 2, 2),
        ("PMT", 3, 0, 0),
        ("FEE", 32, 10, 10),
    ]
    assert collect_tuples(limits_df, "upper_limit")[:3] == [
        (pytest.approx(0.2),),
        (1.0,),
        (-float(max_amount),),
    ]


def test_per_account_anomalies_rank_first(spark):
    def make_payment(account_id, amount, branch_id, hour):
        return {
            "account_id": account_id,
            "transaction_type_id": PAYMENT,
            "amount": Decimal(amount),
            "branch_id": branch_id,
            "processed_at": datetime(2023, 12, 1, hour),
        }

    # The amount, branch and hour that are normal for account 11 are anomalous for account 10.
    anomalous_rows = [
        make_payment(10, 9000, NORTH, 13),
        make_payment(10, 20, SOUTH, 13),
        make_payment(10, 20, NORTH, 2),
    ]
    anomalous_rows.append(
        {**make_payment(10, 20, NORTH, 13), "transaction_type_id": TRANSFER}
    )
    normal_rows = [make_payment(10, 18 + n % 5, NORTH, 13) for n in range(200)]
    normal_rows += [make_payment(11, 8900 + n, SOUTH, 2) for n in range(200)]
    unknown_account_rows = [
        {"account_id": 99, "amount": Decimal(1)},
        {"amount": Decimal(1)},
    ]

    ranked_df = habits.rank_anomalous_transactions(
        make_ledger_star(spark, anomalous_rows + normal_rows + unknown_account_rows)
    )
    rows = sorted(
        collect_tuples(
            ranked_df, "review_rank", "transaction_id", "main_reason", "score"
        )
    )
    assert [row[0] for row in rows] == list(range(1, 406))
    assert dict(row[1:3] for row in rows[:4]) == {
        0: "amount",
        1: "branch",
        2: "hour",
        3: "type",
    }
    scores = [row[3] for row in rows]
    assert (
        scores == sorted(scores, reverse=True)
        and scores[3] > 3 * scores[4]
        and scores[-1] >= 0
    )


def test_failure_scores_ignore_status_and_are_stable_across_restarts(spark, tmp_path):
    target_dir = str(tmp_path / "target")
    arrival_kwargs = {"arrived": "2023-12-31"}
    publish_messages(
        tmp_path, [payload(), payload(transaction_status="failed", amount=9000)]
    )
    data_dir = publish_messages(
        tmp_path, [payload(transaction_status="failed")], first_id=3, **arrival_kwargs
    )
    stream_failure_scoring(spark, data_dir, target_dir)

    publish_messages(
        tmp_path, [payload(transaction_status="failed")] * 50, first_id=100
    )
    unseen_payload = payload(
        transaction_type=None, transaction_channel="pigeon", account_balance=None
    )
    publish_messages(
        tmp_path,
        [payload(transaction_status="pending"), unseen_payload],
        first_id=4,
        **arrival_kwargs,
    )
    failed_row, pending_row, unseen_row = sorted(
        collect_tuples(stream_failure_scoring(spark, data_dir, target_dir))
    )
    assert (failed_row[:2], pending_row[:2], unseen_row[:2]) == (
        (3, True),
        (4, None),
        (5, False),
    )
    assert failed_row[2] == pending_row[2] and 0 < unseen_row[2] < 1
