"""Unsupervised anomaly ranking of transactions against their account's usual behaviour.

Each of four features gets an anomaly score (surprisal), which is larger the less likely the value
is for the account. Baselines are leave-one-out, using only the account's other transactions, and
are smoothed toward all accounts of the same type to handle accounts with little history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.plans.warehouse.star import Star
from tallyhouse.session import materialize

# Weight of the account-type prior, expressed as a number of the account's own transactions.
PEER_PRIOR_WEIGHT = 5

HOURS_PER_BUCKET = 4

_CATEGORICAL_FEATURES = ("type", "hour", "branch")
_FEATURES = ("amount", *_CATEGORICAL_FEATURES)

# Log amounts are summed as integer hundredths, so results do not depend on row order.
_LOG_AMOUNT_SCALE = 100
# Variance floor: even an account with constant amounts can vary by about 10% without scoring high.
_MIN_VARIANCE = (0.1 * _LOG_AMOUNT_SCALE) ** 2
# Amounts are scored with a Student's t-distribution, whose heavy tails suit monetary data.
_DEGREES_OF_FREEDOM = 8


def rank_anomalous_transactions(star: Star) -> DataFrame:
    """Assign a ``review_rank`` to every transaction with an account id, most anomalous first."""
    transactions = _with_features(star)
    with_stats = lookup_join(
        transactions,
        _account_behaviour_stats(transactions, star),
        "case",
        row_id="transaction_id",
    )
    score_columns = [f"{feature}_surprise" for feature in _FEATURES]
    reasons = [
        F.struct(
            F.col(f"{feature}_surprise").alias("surprise"),
            F.lit(feature).alias("facet"),
        )
        for feature in _FEATURES
    ]
    scored = with_stats.withColumn("amount_surprise", _amount_anomaly_score()).select(
        "transaction_id",
        "case.account_id",
        "full_date",
        "type_name",
        "amount",
        *score_columns,
        F.expr(" + ".join(score_columns)).alias("score"),
        F.greatest(*reasons)["facet"].alias("main_reason"),
    )
    with_sort_key = materialize(scored, "scores").withColumn(
        "plainness", -F.col("score")
    )
    return with_row_number(
        with_sort_key, "review_rank", ["plainness", "transaction_id"]
    ).drop("plainness")


def _with_features(star: Star) -> DataFrame:
    """Return transactions with ``size`` (log amount) and ``case`` (account, type, hour, branch)."""
    dates = star.dates.select(
        F.col("date_id").alias("transaction_date_id"), "full_date"
    )
    feature_key = F.struct(
        "account_id",
        F.col("transaction_type_id").alias("type"),
        F.floor(F.hour("processed_at") / HOURS_PER_BUCKET).alias("hour"),
        F.col("branch_id").alias("branch"),
    )
    log_amount = F.rint(F.log1p(F.abs("amount")) * _LOG_AMOUNT_SCALE).cast("bigint")
    return (
        star.with_type(star.transactions.where(F.col("account_id").isNotNull()), "left")
        .join(broadcast_if_small(dates), "transaction_date_id", "left")
        .withColumns({"case": feature_key, "size": log_amount})
    )


def _account_behaviour_stats(transactions: DataFrame, star: Star) -> DataFrame:
    """Compute the categorical anomaly scores and per-type amount baseline for each ``case`` key.

    An account has at most one key per type, hour bucket and branch, which bounds the window size.
    """
    log_amount = F.col("size")
    account_aggregates = materialize(
        transactions.select("case.*", "size")
        .groupBy("account_id", *_CATEGORICAL_FEATURES)
        .agg(
            F.count("*").alias("n"),
            F.sum(log_amount).alias("sizes"),
            F.sum(log_amount**2).alias("squares"),
        )
        .join(star.accounts.select("account_id", "account_type"), "account_id", "left"),
        "habits",
    )
    peer_key = F.struct("account_type", *_CATEGORICAL_FEATURES).alias("peer_case")
    peer_aggregates = account_aggregates.groupBy(
        "account_type", *_CATEGORICAL_FEATURES
    ).agg(*(F.sum(name).alias(name) for name in ("n", "sizes", "squares")))
    peer_stats = peer_aggregates.select(peer_key, _totals("account_type").alias("peer"))
    account_stats = account_aggregates.select(
        "account_id",
        F.struct("account_id", *_CATEGORICAL_FEATURES).alias("case"),
        peer_key,
        _totals("account_id").alias("own"),
    )

    def smooth(stat: str, count_field: str) -> Column:
        return F.col(f"own.{stat}") + PEER_PRIOR_WEIGHT * F.col(f"peer.{stat}") / F.col(
            f"peer.{count_field}"
        )

    def score_feature(feature: str) -> Column:
        return F.log((smooth("all", "all") - 1) / (smooth(feature, "all") - 1))

    return lookup_join(
        account_stats,
        materialize(peer_stats, "peers"),
        "peer_case",
        row_id="account_id",
    ).select(
        "case",
        *(
            score_feature(feature).alias(f"{feature}_surprise")
            for feature in _CATEGORICAL_FEATURES
        ),
        smooth("type", "type").alias("usual_count"),
        smooth("sizes", "type").alias("usual_sizes"),
        smooth("squares", "type").alias("usual_squares"),
    )


def _totals(partition_key: str) -> Column:
    """Build partition totals: overall and per-feature counts, and per-type log-amount moments."""
    windows = {
        feature: Window.partitionBy(partition_key, feature)
        for feature in _CATEGORICAL_FEATURES
    }
    return F.struct(
        F.sum("n").over(Window.partitionBy(partition_key)).alias("all"),
        *(
            F.sum("n").over(window).alias(feature)
            for feature, window in windows.items()
        ),
        F.sum("sizes").over(windows["type"]).alias("sizes"),
        F.sum("squares").over(windows["type"]).alias("squares"),
    )


def _amount_anomaly_score() -> Column:
    log_amount = F.col("size")
    baseline_count = F.col("usual_count") - 1
    mean = (F.col("usual_sizes") - log_amount) / baseline_count
    variance = (F.col("usual_squares") - log_amount**2) / baseline_count - mean**2
    z_squared = (log_amount - mean) ** 2 / F.greatest(variance, F.lit(_MIN_VARIANCE))
    return (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z_squared / _DEGREES_OF_FREEDOM)
