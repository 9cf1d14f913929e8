"""Train a transaction failure model and score new events as they arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.models.scorecard import (
    Features,
    Scorecard,
    fit_scorecard,
    log_scale,
)
from tallyhouse.sources import files
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.consumers import FileConsumer
from tallyhouse.streaming.events import accepted_events

_MODEL_FILE = "failure_model.json"


class FailureScoring(FileConsumer):
    """Predicts the failure probability of each event that arrives at or after ``start``.

    The model is persisted alongside the scores, so a restarted job reuses the same model.
    """

    table = Table("failure_scores", "message_id bigint, failed boolean, score double")

    def __init__(self, spark: SparkSession, folder: str, start: datetime):
        super().__init__(spark, folder)
        self.start_time = start

    def train(self, history: DataFrame) -> None:
        """Train on completed or failed events received before ``start``, unless a model exists."""
        if files.exists(self.spark, f"{self.folder}/{_MODEL_FILE}"):
            return
        train_df = accepted_events(
            history.where(F.col("arrived_at") < F.lit(self.start_time))
        )
        model = fit_scorecard(train_df, _failure_label(), _build_features())
        files.publish_text(self.spark, self.folder, _MODEL_FILE, model.to_json())

    def transform(self, messages: DataFrame) -> DataFrame:
        model = Scorecard.from_json(
            files.read_text(self.spark, f"{self.folder}/{_MODEL_FILE}")
        )
        events = accepted_events(
            messages.where(F.col("arrived_at") >= F.lit(self.start_time))
        )
        return events.withColumns(
            {"failed": _failure_label(), "score": model.probability(_build_features())}
        )


def _failure_label() -> Column:
    status = F.col("transaction_status")
    return F.when(status == "failed", True).when(status == "completed", False)


def _build_features() -> Features:
    amount = F.col("amount")
    return Features(
        numeric={
            "size": log_scale(F.abs(amount)),
            "exceeds_balance": amount > F.col("account_balance"),
        },
        categorical={
            "type": F.lower("transaction_type"),
            "channel": F.lower("transaction_channel"),
            "currency": F.upper("currency"),
        },
    )
