"""Streaming jobs that read the configured topic, falling back to the table in ``data_dir``.

By default a job processes the topic's backlog and returns its stored output; if
``stream.interval`` is set, it runs continuously. ``target`` holds the output and the checkpoint,
so rerunning with the same target resumes the job. Without a target, it starts from scratch in a
new work folder. On Kafka, continuous jobs initially start at the latest offset, and all other
jobs at the earliest.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import ConfigError, get_config_section
from tallyhouse.plans.reports.risk import LARGE_AMOUNT
from tallyhouse.plans.warehouse.schema import POSTING_TABLES
from tallyhouse.plans.warehouse.setup import open_warehouse
from tallyhouse.plans.warehouse.star import Period
from tallyhouse.session import materialize, work_folder
from tallyhouse.sources import exports
from tallyhouse.sources.store import TableStore, open_store
from tallyhouse.sources.text_files import stream_spool
from tallyhouse.sources.topics import topic_from_config
from tallyhouse.streaming import (
    accounts,
    archive,
    dashboards,
    feeds,
    points,
    tail,
    trends,
)
from tallyhouse.streaming.consumers import Consumer
from tallyhouse.streaming.delivery import AmountPointDelivery, PointDelivery
from tallyhouse.streaming.events import CITY_COUNTRIES, accepted_events
from tallyhouse.streaming.fact_load import TYPE_CODES, FactLoad
from tallyhouse.streaming.failures import FailureScoring
from tallyhouse.streaming.ingest import StreamingPipeline, SpoolForwarder
from tallyhouse.streaming.lateness import LateArrivals
from tallyhouse.streaming.outcomes import PendingOutcomes
from tallyhouse.streaming.redeliveries import DeduplicatedEvents

DEFAULT_TAIL_START = datetime(2023, 12, 30, tzinfo=UTC)
DEFAULT_SCORING_START = datetime(2023, 12, 31, tzinfo=UTC)


def forward_spool(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish every line of each new file in the spool folder ``data_dir`` to the topic."""
    forwarder = SpoolForwarder(spark, data_dir, target or work_folder(spark, "topic"))
    return _run_consumer(forwarder, stream_spool(spark, data_dir))


def live_path(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the pipeline on the spool folder ``data_dir`` and return line counts per stage."""
    pipeline = StreamingPipeline(spark, data_dir, target or work_folder(spark, "live"))
    pipeline.run(get_config_section(spark, "stream").get("interval"))
    return pipeline.line_counts()


def raw_event_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive every raw message as plain text in ten-minute partitions."""
    consumer = archive.RawArchive(spark, target or work_folder(spark, "archive"))
    return _run_consumer(consumer, _messages(spark, data_dir, decoded=False))


def replay_archive(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Rebuild the typed event history from the archive in ``data_dir``."""
    history_store = open_store(spark, target, "history")
    archive.replay(archive.RawArchive(spark, data_dir).result(), history_store, period)
    return archive.history_summary(history_store)


def parse_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Decode messages into typed events with sixteen fields."""
    return _build_and_run_consumer(feeds.ParsedEvents, spark, data_dir, target)


def rejected_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid messages, each with its rejection reason."""
    return _build_and_run_consumer(feeds.RejectedMessages, spark, data_dir, target)


def enrich_events(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cities: Mapping[str, str] = CITY_COUNTRIES,
) -> DataFrame:
    """Enrich each event with its standardized description, country and merchant."""
    return _build_and_run_consumer(
        feeds.EnrichedEvents, spark, data_dir, target, cities=cities
    )


def event_json_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append events to JSON Lines files using the producer schema."""
    return _build_and_run_consumer(feeds.EventJsonExport, spark, data_dir, target)


def capped_consumer_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: datetime = DEFAULT_TAIL_START,
    batch_size: int = tail.DEFAULT_BATCH_SIZE,
    cap: int = tail.DEFAULT_CAP,
) -> DataFrame:
    """Preview messages arriving from ``start`` onward in batches, stopping at ``cap``."""
    consumer = tail.CappedConsumer(
        spark, target or work_folder(spark, "tail"), start, batch_size, cap
    )
    # Backlog files may not be in arrival order, so read the whole backlog at once.
    return _run_consumer(consumer, _messages(spark, data_dir, paced=False))


def transaction_points_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store each event as a time-series point with five tags and eleven fields."""
    return _build_and_run_consumer(points.TransactionPoints, spark, data_dir, target)


def amount_points_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store one amount point per message, tagged by type."""
    return _build_and_run_consumer(points.AmountPoints, spark, data_dir, target)


def amount_point_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert amount points by type and timestamp, with last-write-wins semantics."""
    return _build_and_run_consumer(points.LatestAmountPoints, spark, data_dir, target)


def amount_point_downsampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample amount points to one summary row per type and hour."""
    return points.downsample_amounts_hourly(
        topic_from_config(spark, data_dir).history()
    )


def point_line_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all transaction points as line protocol and return each message's line.

    Overwrites any previous export in ``target/point_lines``.
    """
    events = accepted_events(topic_from_config(spark, data_dir).history())
    lines = materialize(
        points.with_point_line(events).select("message_id", "line"), "lines"
    )
    with exports.replacing(
        spark, target or work_folder(spark, "points"), "point_lines"
    ) as staging_dir:
        lines.select("line").write.text(staging_dir)
    return lines


def point_store_delivery(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Bulk-write points to the time-series service and return hourly counts.

    Uses the service in the ``points`` config section, falling back to an outbox folder.
    """
    return _build_and_run_consumer(PointDelivery, spark, data_dir, target)


def amount_point_store_delivery(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Bulk-write amount points to the time-series service and return hourly counts.

    Uses the service in the ``points`` config section, falling back to an outbox folder.
    """
    return _build_and_run_consumer(AmountPointDelivery, spark, data_dir, target)


def stream_volume_metrics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain transaction counts and totals per ten-minute window."""
    return _build_and_run_consumer(
        dashboards.VolumeMetrics, spark, data_dir, target, lateness=lateness
    )


def stream_status_breakdown(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain the count and share of each status per ten-minute window."""
    return _build_and_run_consumer(
        dashboards.StatusBreakdown, spark, data_dir, target, lateness=lateness
    )


def stream_age_distribution(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain transaction counts per ten-year customer age band."""
    return _build_and_run_consumer(dashboards.AgeDistribution, spark, data_dir, target)


def stream_demographics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain transaction counts and amounts by customer gender and location."""
    return _build_and_run_consumer(dashboards.Demographics, spark, data_dir, target)


def stream_amount_percentiles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain approximate amount percentiles per hour and currency."""
    return _build_and_run_consumer(
        dashboards.AmountPercentiles, spark, data_dir, target, lateness=lateness
    )


def stream_heavy_merchants(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find heavy hitters: merchants that account for at least one percent of transactions."""
    return _build_and_run_consumer(dashboards.HeavyMerchants, spark, data_dir, target)


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    thresholds: Mapping[str, float] = dashboards.DEFAULT_THRESHOLDS,
    lateness: str | None = None,
) -> DataFrame:
    """Alert on each window whose volume, maximum amount or failure rate breaches its threshold."""
    options = {"thresholds": thresholds, "lateness": lateness}
    return _build_and_run_consumer(
        dashboards.ThresholdAlerts, spark, data_dir, target, **options
    )


def stream_late_arrivals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count and separately store events that arrive over ten minutes after their window ends."""
    return _build_and_run_consumer(LateArrivals, spark, data_dir, target)


def volume_trend_anomalies(
    spark: SparkSession,
    data_dir: str,
    lookback: int = trends.DEFAULT_LOOKBACK,
    deviations: float = trends.DEFAULT_DEVIATIONS,
    metrics: str | None = None,
) -> DataFrame:
    """Compute the trend of ten-minute event counts and flag spikes and outages.

    Set ``metrics`` to the target of `stream_volume_metrics` to avoid decoding messages again.
    """
    if metrics:
        snapshot = TableStore(spark, metrics).snapshot()
        if dashboards.VolumeMetrics.table not in snapshot:
            raise ConfigError(f"{metrics} holds no volume metrics")
        volume = snapshot.read(dashboards.VolumeMetrics.table)
    else:
        volume = trends.count_events_by_window(
            accepted_events(topic_from_config(spark, data_dir).history())
        )
    return trends.detect_trend_anomalies(volume, lookback, deviations)


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate redelivered messages so that each event is stored once."""
    return _build_and_run_consumer(DeduplicatedEvents, spark, data_dir, target)


def stream_latest_balances(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest reported balance for each account."""
    return _build_and_run_consumer(accounts.LatestBalances, spark, data_dir, target)


def stream_account_velocity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    min_events: int = accounts.BURST_EVENTS,
) -> DataFrame:
    """Flag accounts with a burst of transactions within a sliding ten-minute window."""
    return _build_and_run_consumer(
        accounts.AccountBursts, spark, data_dir, target, min_events=min_events
    )


def stream_account_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each account's events and aggregate totals and failures per session."""
    return _build_and_run_consumer(accounts.AccountSessions, spark, data_dir, target)


def stream_pending_outcomes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Match each pending transaction with its outcome within an hour."""
    return _build_and_run_consumer(PendingOutcomes, spark, data_dir, target)


def stream_suspicious_activity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    threshold: Decimal = LARGE_AMOUNT,
) -> DataFrame:
    """Alert on transfers and large amounts, looking up the account holder in the warehouse."""
    options = {"warehouse": data_dir, "threshold": threshold}
    return _build_and_run_consumer(
        accounts.SuspiciousEvents, spark, data_dir, target, **options
    )


def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    type_codes: Mapping[str, str] = TYPE_CODES,
) -> DataFrame:
    """Load completed events into the warehouse at ``target`` and return the new fact rows.

    A warehouse with no facts yet is seeded with those in ``data_dir``.
    """
    warehouse = open_warehouse(spark, data_dir, target, POSTING_TABLES)
    consumer = FactLoad(spark, warehouse.root, type_codes)
    return _run_consumer(consumer, _messages(spark, data_dir))


def stream_failure_scoring(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: datetime = DEFAULT_SCORING_START,
) -> DataFrame:
    """Train a transaction failure model on events before ``start`` and score later events."""
    topic = topic_from_config(spark, data_dir)
    consumer = FailureScoring(spark, target or work_folder(spark, "failures"), start)
    consumer.train(topic.history())
    return _run_consumer(consumer, topic.stream(from_start=True))


def _build_and_run_consumer(
    kind: type[Consumer],
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    **options,
) -> DataFrame:
    consumer = kind(spark, target or work_folder(spark, kind.table.name), **options)
    return _run_consumer(consumer, _messages(spark, data_dir))


def _messages(spark: SparkSession, data_dir: str, **topic_options: bool) -> DataFrame:
    is_backlog_run = not get_config_section(spark, "stream").get("interval")
    return topic_from_config(spark, data_dir, **topic_options).stream(
        from_start=is_backlog_run
    )


def _run_consumer(consumer: Consumer, messages: DataFrame) -> DataFrame:
    stream_config = get_config_section(consumer.spark, "stream")
    consumer.run(
        messages, stream_config.get("interval"), int(stream_config.get("restarts", 0))
    )
    return consumer.result()
