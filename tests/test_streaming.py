"""Tests for restarts, late events and the end-to-end streaming pipeline.

All payloads are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from time import monotonic, sleep

import pytest

from tallyhouse.plans.warehouse import live_ids, schema, staging, summary, upsert
from tallyhouse.plans.warehouse.setup import copy_tables
from tallyhouse.plans.warehouse.star import Period, Star
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.text_files import UnreadableSpoolError
from tallyhouse.sources.topics import MESSAGES, topic_from_config
from tallyhouse.streaming import (
    accounts,
    archive,
    dashboards,
    events,
    jobs,
    lateness,
    points,
    sql,
)
from tallyhouse.streaming.hours import read_time_range
from tallyhouse.streaming.ingest import StreamingPipeline
from tallyhouse.streaming.redeliveries import DeduplicatedEvents
from tests.builders import (
    ABSENT,
    publish_messages,
    override_library_settings,
    make_dataframe,
    utc_timestamp,
    make_message_rows,
    payload,
    settings,
    make_star,
    collect_tuples,
)
from tests.comparison import assert_same_rows, collect_spark_rows, without
from tests.ledger import LEDGER


def at(clock: str, **changes) -> str:
    return payload(transaction_date=f"2023-12-30T{clock}Z", **changes)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that publishes payloads, then runs or resumes a job on the same target."""
    published = []

    def publish_and_run(job, *payloads, arrived="2023-12-30T10:00:05", **options):
        data_dir = publish_messages(
            tmp_path, payloads, first_id=len(published) + 1, arrived=arrived
        )
        published.extend(payloads)
        return job(spark, data_dir, str(tmp_path / "target"), **options)

    return publish_and_run


def wait_until(condition, timeout_seconds=90):
    deadline = monotonic() + timeout_seconds
    while not condition():
        assert monotonic() < deadline
        sleep(0.2)


def test_decode_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        payload(amount="12.5", merchant_id=None, extra=1): None,
        payload()[:-1]: "not_object",
        payload(merchant_id=ABSENT, amount=None): "missing_key",
        payload(amount="1,000", transaction_date=None): "bad_amount",
        payload(transaction_date="2023-12-30"): "bad_time",
    }
    decoded_df = events.decode(
        make_dataframe(spark, MESSAGES, make_message_rows(list(expected_reasons)))
    )
    assert dict(collect_tuples(decoded_df, "payload", "reason")) == expected_reasons


def test_unquoted_numbers_are_rounded_once(spark):
    expected_amounts = {
        "2.6749999999999998": Decimal("2.67"),
        "-2.675": Decimal("-2.68"),
        "9000000000000.065": Decimal("9000000000000.07"),
        "9999999999999.9949": Decimal("9999999999999.99"),
        "0.00499999999999999999999999": Decimal(0),
        "1e-999999999": Decimal(0),
        "1e999999999": None,
    }
    payloads = [
        payload(amount="?", account_balance="?").replace('"?"', text)
        for text in expected_amounts
    ]
    decoded_df = events.decode(
        make_dataframe(spark, MESSAGES, make_message_rows(payloads))
    )
    assert collect_tuples(decoded_df, "amount", "account_balance") == [
        (n, n) for n in expected_amounts.values()
    ]


def test_archive_preserves_leading_byte_order_mark(feed):
    payloads = ["\ufeff\ufeffa", "\ufeffb", "\ufeff", "", "c"]
    archived_rows = collect_tuples(feed(jobs.raw_event_archive, *payloads))
    assert sorted(archived_rows) == [
        (utc_timestamp("2023-12-30T10:00"), line) for line in sorted(payloads)
    ]


def test_points_stream_preserves_nulls_and_quarantines_invalid_messages(
    spark, feed, tmp_path
):
    stored_df = feed(jobs.transaction_points_stream, payload(), "not json", payload())
    assert sorted(collect_tuples(stored_df, "message_id", "merchant_id")) == [
        (1, None),
        (3, None),
    ]
    quarantine_df = points.TransactionPoints(
        spark, str(tmp_path / "target")
    ).quarantined()
    assert collect_tuples(quarantine_df, "message_id", "reason", "payload") == [
        (2, "not_object", "not json")
    ]


@pytest.mark.parametrize(
    "kind, count",
    [
        (dashboards.VolumeMetrics, "transaction_count"),
        (accounts.LatestBalances, "event_count"),
        (accounts.AccountSessions, "event_count"),
        (points.LatestAmountPoints, "write_count"),
    ],
)
def test_crash_between_publish_and_checkpoint_counts_events_exactly_once(
    spark, tmp_path, kind, count
):
    class CrashingOnce(kind):
        crashed = False

        def publish(self, batch, batch_id):
            super().publish(batch, batch_id)
            if not self.crashed:
                self.crashed = True
                raise OSError("a crash made up for the test")

    consumer = CrashingOnce(spark, str(tmp_path / "target"))
    for first_id in (1, 3):
        data_dir = publish_messages(tmp_path, [payload(), payload()], first_id=first_id)
        consumer.run(
            topic_from_config(spark, data_dir).stream(), restarts=1, pause_seconds=0
        )
    assert consumer.crashed
    assert collect_tuples(consumer.result(), count) == [(4,)]
    assert collect_tuples(
        TableStore(spark, consumer.folder).read(kind.table), count
    ) == [(4,)]


def test_publish_rejects_stale_checkpoint(spark, tmp_path):
    consumer = accounts.LatestBalances(spark, str(tmp_path))
    batch_df = consumer.transform(
        make_dataframe(spark, MESSAGES, make_message_rows([payload()]))
    )
    consumer.publish(batch_df, 5)
    with pytest.raises(RuntimeError, match="older than its tables"):
        consumer.publish(batch_df, 0)


def test_dashboard_state_partitions_do_not_scale_with_shuffle_partitions(
    spark, feed, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        assert feed(jobs.stream_age_distribution, payload()).count() == 1
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    state_partitions = list((tmp_path / "target").glob("_checkpoints/*/state/0/[0-9]*"))
    assert 0 < len(state_partitions) < 50


def test_later_events_retract_threshold_alert(spark, feed, tmp_path):
    alert_options = {"thresholds": {"failed_share": 0.5}}
    alerts_df = feed(
        jobs.stream_threshold_alerts,
        payload(transaction_status="failed"),
        **alert_options,
    )
    assert collect_tuples(alerts_df, "rule_name", "metric_value") == [
        ("failed_share", 1.0)
    ]
    assert feed(jobs.stream_threshold_alerts, payload(), **alert_options).isEmpty()
    stored_df = TableStore(spark, str(tmp_path / "target")).read(
        dashboards.ThresholdAlerts.table
    )
    assert stored_df.isEmpty()
    with pytest.raises(ValueError, match="thresholds must name"):
        feed(jobs.stream_threshold_alerts, thresholds={"unknown": 1})


def test_watermark_drops_late_events_when_configured(feed):
    feed(jobs.stream_volume_metrics, at("08:00:00"), at("12:00:00"), lateness="1 hour")
    metrics_df = feed(
        jobs.stream_volume_metrics, at("08:00:00"), at("12:00:00"), lateness="1 hour"
    )
    assert collect_tuples(metrics_df.orderBy("window_start"), "transaction_count") == [
        (1,),
        (2,),
    ]


def test_late_events_are_counted_and_stored_separately(spark, feed, tmp_path):
    feed(
        jobs.stream_late_arrivals,
        at("10:09:59", amount=1),
        arrived="2023-12-30T10:20:00",
    )
    totals_df = feed(
        jobs.stream_late_arrivals,
        at("10:00:00", amount=2),
        arrived="2023-12-30T10:20:01",
    )
    assert collect_tuples(totals_df) == [
        (utc_timestamp("2023-12-30T10:00"), 1, Decimal(1), 1, Decimal(2))
    ]
    late_events_df = TableStore(spark, str(tmp_path / "target")).read(
        lateness.LATE_EVENTS
    )
    assert collect_tuples(late_events_df, "message_id", "amount") == [(2, Decimal(2))]


def test_late_event_merges_two_sessions(feed):
    assert (
        feed(jobs.stream_account_sessions, at("10:00:00"), at("11:00:00")).count() == 2
    )
    merged_df = feed(jobs.stream_account_sessions, at("10:30:00"))
    assert collect_tuples(merged_df, "session_start", "event_count") == [
        (utc_timestamp("2023-12-30T10:00"), 3)
    ]


def test_stored_bursts_accumulate_across_batches_and_hour_boundaries(
    spark, feed, tmp_path
):
    assert feed(jobs.stream_account_velocity, *[at("10:59:59", amount=1)] * 4).isEmpty()
    feed(
        jobs.stream_account_velocity,
        at("11:00:00", amount=9),
        at("11:05:00", amount=50),
    )
    feed(jobs.stream_account_velocity, at("10:55:00", amount=2))
    stored_df = TableStore(spark, str(tmp_path / "target")).read(
        accounts.AccountBursts.table
    )
    assert sorted(collect_tuples(stored_df)) == [
        ("A1", utc_timestamp("2023-12-30T10:50"), 5, Decimal(6), Decimal(2)),
        ("A1", utc_timestamp("2023-12-30T10:55"), 6, Decimal(15), Decimal(9)),
    ]


def test_read_time_range_prunes_hour_partitions_and_filters_rows(spark, feed, tmp_path):
    feed(
        jobs.stream_drop_redeliveries,
        *map(at, ["08:30:00", "09:10:00", "09:50:00", "10:05:00"]),
    )
    snapshot = TableStore(spark, str(tmp_path / "target")).snapshot()
    batch_df = events.accepted_events(
        make_dataframe(spark, MESSAGES, make_message_rows([at("09:50:00")]))
    )
    for minutes, expected_hours, expected_count in (
        (0, {"09"}, 1),
        (15, {"09", "10"}, 2),
    ):
        in_range_df = read_time_range(
            snapshot, DeduplicatedEvents.table, batch_df, timedelta(minutes=minutes)
        )
        assert {
            Path(file).parent.name[-2:] for file in in_range_df.inputFiles()
        } == expected_hours
        assert in_range_df.count() == expected_count


def test_pending_transaction_matches_earliest_outcome_across_midnight(feed):
    def process_outcome(clock, status):
        event = payload(
            transaction_date=f"2023-12-31T{clock}Z", transaction_status=status
        )
        return collect_tuples(feed(jobs.stream_pending_outcomes, event), "outcome")

    feed(jobs.stream_pending_outcomes, at("23:30:00", transaction_status="pending"))
    assert process_outcome("00:30:00.000001", "failed") == [("unresolved",)]
    assert process_outcome("00:30:00", "completed") == [("completed",)]
    assert process_outcome("00:10:00", "failed") == [("failed",)]


@pytest.mark.parametrize(
    "job", [jobs.stream_pending_outcomes, jobs.stream_drop_redeliveries]
)
def test_job_handles_extreme_timestamps(feed, job):
    extreme_timestamps = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-01:00"]
    for amount in (1, 2):
        overrides = {"transaction_status": "pending", "amount": amount}
        result_df = feed(
            job,
            *(payload(transaction_date=ts, **overrides) for ts in extreme_timestamps),
        )
    assert result_df.count() == 4


def test_enrich_events_accepts_custom_city_lookup(feed):
    cities = {"Elsewhere": "Utopia"}
    enriched_df = feed(
        jobs.enrich_events, payload(location_city="Elsewhere"), cities=cities
    )
    (row,) = collect_tuples(enriched_df, "description", "location_country")
    assert row == ("Payment of 12.50 EUR", "Utopia")


def test_exports_are_plain_text_with_one_record_per_line(feed, tmp_path):
    def read_exported_lines(folder):
        part_files = (tmp_path / "target" / folder).rglob("part-*.txt")
        return [
            line for part in part_files for line in part.read_text("utf-8").splitlines()
        ]

    lines_df = feed(jobs.point_line_export, payload(description="two\nlines é"))
    assert read_exported_lines("point_lines") == [
        line for (line,) in collect_tuples(lines_df, "line")
    ]
    feed(jobs.event_json_export)
    (line,) = read_exported_lines("event_lines")
    assert json.loads(line) == json.loads(payload(description="two\nlines é"))


def test_capped_consumer_previews_batches_and_stops_at_cap(spark, feed, capsys):
    limits = {"start": utc_timestamp("2023-12-30"), "batch_size": 2, "cap": 3}
    feed(jobs.capped_consumer_run, payload(), arrived="2023-12-29T23:59:59", **limits)
    with override_library_settings(spark, {"stream.interval": "1 second"}):
        consumed_df = feed(
            jobs.capped_consumer_run, payload(), "", payload(), payload(), **limits
        )
    assert sorted(
        collect_tuples(consumed_df, "message_id", "batch_no", "accepted")
    ) == [
        (2, 1, True),
        (3, 1, False),
        (4, 2, True),
    ]
    previews = capsys.readouterr().err
    assert "Batch 1" in previews and "Batch 2" in previews
    assert not spark.streams.active


def test_capped_consumer_reads_earliest_messages_across_files(spark, feed, tmp_path):
    publish_messages(tmp_path, [payload()], first_id=9, arrived="2023-12-30T12:00:00")
    with override_library_settings(spark, {"topic.maxFilesPerTrigger": "1"}):
        assert collect_tuples(
            feed(jobs.capped_consumer_run, payload(), cap=1), "message_id"
        ) == [(1,)]


@pytest.mark.usefixtures("foreign_zone")
def test_replay_overwrites_dates_without_modifying_archive(spark, feed, tmp_path):
    prior_day_event = payload(transaction_date="2023-12-29T23:59:59Z")
    feed(
        jobs.raw_event_archive,
        payload(),
        "",
        prior_day_event,
        arrived="2023-12-30T10:19:59",
    )
    source_dir = tmp_path / "target"
    history_dir = str(tmp_path / "history")
    assert (source_dir / "archive" / "bucket=20231230T101000Z").is_dir()
    original_mtimes = {path: path.stat().st_mtime_ns for path in source_dir.rglob("*")}

    def run_replay(period=None):
        daily_df = jobs.replay_archive(spark, str(source_dir), history_dir, period)
        return sorted(collect_tuples(daily_df, "event_date", "event_count"))

    assert (
        run_replay()
        == run_replay()
        == [(date(2023, 12, 29), 1), (date(2023, 12, 30), 1)]
    )
    assert collect_tuples(
        TableStore(spark, history_dir).read(archive.UNREADABLE_LINES), "payload"
    ) == [("",)]
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in source_dir.rglob("*")
    }

    feed(jobs.raw_event_archive, payload(), prior_day_event)
    prior_day_period = Period.trailing(date(2023, 12, 29), 0)
    assert run_replay(prior_day_period) == [
        (date(2023, 12, 29), 2),
        (date(2023, 12, 30), 1),
    ]


def write_spool_file(spool_dir: Path, name: str, *lines: str) -> None:
    spool_dir.mkdir(exist_ok=True)
    (spool_dir / ".draft").write_text("".join(f"{line}\n" for line in lines), "utf-8")
    (spool_dir / ".draft").rename(spool_dir / name)


def test_forwarded_lines_get_unique_message_ids(spark, tmp_path):
    spool_dir = tmp_path / "spool"
    target_dir = str(tmp_path / "target")
    for name in ("a b+%.json", "c.json"):
        write_spool_file(spool_dir, name, payload(), payload(), "")
        messages_df = jobs.forward_spool(spark, str(spool_dir), target_dir)
    assert sorted(collect_tuples(messages_df.where("payload = ''"))) == [
        ("finance", "a b+%.json", ""),
        ("finance", "c.json", ""),
    ]
    assert (
        len(set(collect_tuples(jobs.parse_events(spark, target_dir), "message_id")))
        == 4
    )


def test_forward_spool_includes_old_files_and_raises_on_unreadable_files(
    spark, tmp_path
):
    spool_dir = tmp_path / "spool"
    target_dir = str(tmp_path / "target")
    write_spool_file(spool_dir, "a.json", "a")
    jobs.forward_spool(spark, str(spool_dir), target_dir)
    write_spool_file(spool_dir, "b.json", "b")
    os.utime(spool_dir / "b.json", (86_400, 86_400))
    write_spool_file(spool_dir, "_c.json", "c")
    with pytest.raises(UnreadableSpoolError, match="_c.json"):
        jobs.forward_spool(spark, str(spool_dir), target_dir)
    (spool_dir / "_c.json").rename(spool_dir / "c.json")
    messages_df = jobs.forward_spool(spark, str(spool_dir), target_dir)
    assert sorted(collect_tuples(messages_df, "payload")) == [("a",), ("b",), ("c",)]


def test_folder_topic_reads_file_with_old_modification_time(feed, tmp_path):
    feed(jobs.parse_events, payload())
    publish_messages(tmp_path, [payload()], first_id=9)
    os.utime(max((tmp_path / "stream_messages.parquet").iterdir()), (86_400, 86_400))
    assert feed(jobs.parse_events).count() == 2


def test_pipeline_stops_all_queries_and_resumes_without_data_loss(spark, tmp_path):
    spool_dir = tmp_path / "spool"
    write_spool_file(spool_dir, "first.json", payload(), "", payload())
    pipeline = StreamingPipeline(spark, str(spool_dir), str(tmp_path / "target"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(pipeline.run, "1 second")
        try:
            wait_until(
                lambda: any(Path(pipeline.points.path).glob("route=accepted/*.parquet"))
            )
        finally:
            spark.streams.active[0].stop()
        future.result(60)
    assert not spark.streams.active

    write_spool_file(spool_dir, "second.json", "{")
    assert sorted(
        collect_tuples(jobs.live_path(spark, str(spool_dir), str(tmp_path / "target")))
    ) == [
        ("first.json", 3, 3, 2, 1, Decimal(25)),
        ("second.json", 1, 1, 0, 1, Decimal(0)),
    ]


def test_streaming_fact_load_shares_warehouse_with_nightly_upsert(
    spark, feed, tmp_path
):
    warehouse = TableStore(spark, str(tmp_path / "target"))
    with warehouse.load() as load:
        copy_tables(load, make_star(spark, LEDGER), schema.POSTING_TABLES)
        summary.refresh_summary(load, Star.of(load))
    type_codes = {"payment": "PMT"}
    feed(jobs.stream_fact_load, payload(amount=1), type_codes=type_codes)
    live_id = live_ids.RESERVED_ABOVE + 1
    base_row = {"staged_at": utc_timestamp("2023-12-30"), "amount": "5"}
    staged_rows = [
        {**base_row, "stage_id": key, "transaction_id": key}
        for key in (9, live_id, live_id + 1)
    ]
    upsert.merge_staged(warehouse, make_dataframe(spark, staging.STAGED, staged_rows))

    posted_df = feed(
        jobs.stream_fact_load,
        payload(amount=1),
        payload(amount=2),
        type_codes=type_codes,
    )
    fact_rows = sorted(collect_tuples(posted_df, "transaction_id", "amount"))
    assert fact_rows == [(live_id, Decimal(1)), (live_id + 2, Decimal(2))]
    snapshot = warehouse.snapshot()
    rejected_rows = collect_tuples(
        snapshot.read(staging.REJECTED_STAGED), "transaction_id", "failed_rules"
    )
    assert rejected_rows == [(live_id, "reserved_id")]
    expected_df = summary.monthly_summary(Star.of(snapshot))
    assert_same_rows(
        collect_spark_rows(snapshot.read(summary.MONTHLY_SUMMARY)),
        collect_spark_rows(expected_df),
    )
