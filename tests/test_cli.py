"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tallyhouse import cli
from tests.builders import publish_messages, payload, write_tables
from tests.ledger import LEDGER


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, LEDGER)
    output_dir = tmp_path / "output"
    options = [
        "--period",
        "2023-07-04/2023-07-31",
        "--save",
        str(output_dir),
        "--format",
        "csv",
    ]
    cli.main(["daily_volume", data_dir, *options])
    assert "".join(
        part_file.read_text() for part_file in output_dir.glob("*.csv")
    ).splitlines() == [
        "full_date,transaction_count,total_amount,avg_amount",
        "2023-07-04,1,-40.00,-40.0",
    ]


def test_parses_mapping_options_as_json(spark, tmp_path, capsys):
    data_dir = publish_messages(tmp_path, [payload()])
    cli.main(
        ["stream_threshold_alerts", data_dir, "--thresholds", '{"max_amount": 12}']
    )
    assert "max_amount" in capsys.readouterr().out
