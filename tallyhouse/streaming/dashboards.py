"""Live metrics and alerts, computed by stateful streaming aggregations and persisted to tables.

The grouping keys are time windows and low-cardinality categories, so state grows at most with
elapsed time, never with traffic. By default there is no watermark and no late event is dropped.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.config import ConfigError
from tallyhouse.functions.measures import average_amount, count_and_total
from tallyhouse.functions.numbers import approx_percentiles, safe_divide
from tallyhouse.functions.times import HOUR, TEN_MINUTES
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.session import cached, overriding
from tallyhouse.sources.store import Load
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.consumers import StoreConsumer
from tallyhouse.streaming.events import accepted_events

DEFAULT_THRESHOLDS = {
    "total_amount": 50_000.0,
    "max_amount": 10_000.0,
    "failed_share": 0.25,
}

# Events are decoded and pre-aggregated on all cores, so little data reaches the state store. Each
# state partition writes checkpoint files in every batch, so extra partitions only add overhead.
CORES_PER_STATE_PARTITION = 32
MIN_STATE_PARTITIONS = 4


def _metrics_table(name: str, ddl: str, *key_columns: str) -> Table:
    keep_latest = partial(last_per_key, keys=key_columns, order=["revision"])
    return Table(
        name, f"{ddl}, revision bigint", unique=[key_columns], merge=keep_latest
    )


class Dashboard(StoreConsumer):
    """A streaming aggregation. Each batch appends updated rows; readers see the latest revision.

    ``lateness``, such as ``"2 days"``, sets a watermark: windows that far behind the latest
    event are evicted from state, and late events for them are dropped.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, lateness: str | None = None):
        super().__init__(spark, folder)
        self.lateness = lateness

    @abstractmethod
    def aggregate(self, events: DataFrame) -> DataFrame:
        """Compute the metrics over all events received so far."""

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            num_cores // CORES_PER_STATE_PARTITION, MIN_STATE_PARTITIONS
        )
        settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
        if self.lateness:
            # Required to define a second watermark after the one that deduplicates Kafka resends.
            settings["spark.sql.streaming.statefulOperator.allowMultiple"] = "false"
        with overriding(self.spark, settings):
            return super().start(messages, interval)

    def transform(self, messages: DataFrame) -> DataFrame:
        events = accepted_events(messages)
        if self.lateness:
            events = events.withWatermark("transaction_date", self.lateness)
        metrics = self.aggregate(events)
        if "window" not in metrics.columns:
            return metrics
        window_bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return metrics.withColumns(window_bounds)

    def apply(self, load: Load, batch: DataFrame) -> None:
        load.append(self.table, batch.withColumn("revision", F.lit(load.version)))
        load.compact(self.table)

    def result(self) -> DataFrame:
        return super().result().drop("revision")


class VolumeMetrics(Dashboard):
    """Transaction count, total amount and average amount per ten-minute window."""

    table = _metrics_table(
        "volume_metrics",
        """window_start timestamp, window_end timestamp, transaction_count bigint,
           total_amount decimal(25,2), avg_amount double""",
        "window_start",
    )

    def aggregate(self, events: DataFrame) -> DataFrame:
        volume = _group_by_window(events, TEN_MINUTES).agg(*count_and_total())
        return volume.withColumn("avg_amount", average_amount())


class StatusBreakdown(Dashboard):
    """The count and share of each status per ten-minute window."""

    table = _metrics_table(
        "status_breakdown",
        "window_start timestamp, transaction_status string, event_count bigint",
        "window_start",
        "transaction_status",
    )

    def aggregate(self, events: DataFrame) -> DataFrame:
        by_status = _group_by_window(events, TEN_MINUTES, "transaction_status")
        return by_status.agg(F.count("*").alias("event_count"))

    def result(self) -> DataFrame:
        window_total = F.sum("event_count").over(Window.partitionBy("window_start"))
        share = safe_divide(F.col("event_count"), window_total)
        return super().result().withColumn("status_share", share)


class AgeDistribution(Dashboard):
    """Event count per ten-year age band. Missing or unparseable ages are grouped under null."""

    table = _metrics_table(
        "age_distribution", "age_band int, event_count bigint", "age_band"
    )

    def aggregate(self, events: DataFrame) -> DataFrame:
        age_band = F.try_subtract("customer_age", F.pmod("customer_age", 10))
        return events.groupBy(age_band.alias("age_band")).agg(
            F.count("*").alias("event_count")
        )


class Demographics(Dashboard):
    """Event count, total and average amount by the gender, country and city reported in events."""

    table = _metrics_table(
        "demographics",
        """customer_gender string, location_country string, location_city string,
           event_count bigint, total_amount decimal(25,2), avg_amount double""",
        "customer_gender",
        "location_country",
        "location_city",
    )

    def aggregate(self, events: DataFrame) -> DataFrame:
        totals = events.groupBy(*self.table.unique[0]).agg(
            *count_and_total("event_count")
        )
        return totals.withColumn("avg_amount", average_amount("event_count"))


class AmountPercentiles(Dashboard):
    """Approximate p50, p95 and p99 amounts per hour and currency, from a sketch kept in state."""

    table = _metrics_table(
        "amount_percentiles",
        """hour_start timestamp, currency string, event_count bigint,
           p50 decimal(15,2), p95 decimal(15,2), p99 decimal(15,2)""",
        "hour_start",
        "currency",
    )

    def aggregate(self, events: DataFrame) -> DataFrame:
        return (
            _group_by_window(events, HOUR, "currency")
            .agg(
                F.count("*").alias("event_count"),
                *approx_percentiles("amount", 50, 95, 99),
            )
            .withColumn("hour_start", F.col("window.start"))
        )


class HeavyMerchants(Dashboard):
    """Heavy hitters: merchants with at least one percent of the events that have a merchant ID.

    The state is a single fixed-size frequent-items sketch, regardless of merchant cardinality.
    """

    table = _metrics_table(
        "heavy_merchants",
        "leaders array<struct<item: string, count: bigint>>, total_events bigint",
    )

    SHARE = 0.01
    # Tracking this many merchants bounds each count's error to 0.04% of the total event count.
    _TRACKED = 10_000
    _ERROR = 0.0004
    _LEADERS = 200

    def aggregate(self, events: DataFrame) -> DataFrame:
        top_merchants = F.expr(
            f"approx_top_k(merchant_id, {self._LEADERS}, {self._TRACKED})"
        )
        return events.where(F.col("merchant_id").isNotNull()).agg(
            top_merchants.alias("leaders"), F.count("*").alias("total_events")
        )

    def result(self) -> DataFrame:
        counts = super().result().select(F.inline("leaders"), "total_events")
        return counts.toDF("merchant_id", "approx_count", "total_events").where(
            F.col("approx_count") >= F.col("total_events") * (self.SHARE - self._ERROR)
        )


class ThresholdAlerts(Dashboard):
    """One alert per ten-minute window and rule whose metric exceeds its threshold.

    ``thresholds`` configures some or all of the rules in `DEFAULT_THRESHOLDS`. A window is
    re-evaluated whenever it changes, so late events can trigger or clear an alert. The table
    contains only active alerts.
    """

    table = Table(
        "threshold_alerts",
        "window_start timestamp, rule_name string, metric_value double, threshold double",
        unique=[["window_start", "rule_name"]],
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Mapping[str, float] = DEFAULT_THRESHOLDS,
        lateness: str | None = None,
    ):
        if not thresholds or thresholds.keys() - DEFAULT_THRESHOLDS.keys():
            raise ConfigError(
                f"thresholds must name some of {', '.join(DEFAULT_THRESHOLDS)}"
            )
        super().__init__(spark, folder, lateness)
        self.thresholds = thresholds

    def aggregate(self, events: DataFrame) -> DataFrame:
        failed_count = F.count_if(F.col("transaction_status") == "failed")
        metrics = {
            "total_amount": F.sum("amount"),
            "max_amount": F.max("amount"),
            "failed_share": safe_divide(failed_count, F.count("*")),
        }
        rule_metrics = [
            F.struct(
                F.lit(rule).alias("rule_name"),
                metrics[rule].cast("double").alias("metric_value"),
                F.lit(float(threshold)).alias("threshold"),
            )
            for rule, threshold in self.thresholds.items()
        ]
        windows = _group_by_window(events, TEN_MINUTES).agg(
            F.array(*rule_metrics).alias("verdicts")
        )
        return windows.select("window", F.inline("verdicts"))

    def apply(self, load: Load, batch: DataFrame) -> None:
        with cached(batch.select(*self.table.columns)) as updates:
            unchanged = load.read(self.table).join(
                updates, self.table.unique[0], "left_anti"
            )
            triggered = updates.where(F.col("metric_value") > F.col("threshold"))
            load.replace(
                self.table, self.table.gather(unchanged.unionByName(triggered))
            )


def _group_by_window(
    events: DataFrame, window_size: timedelta, *keys: Column | str
) -> GroupedData:
    duration = f"{int(window_size.total_seconds())} seconds"
    return events.groupBy(F.window("transaction_date", duration), *keys)
