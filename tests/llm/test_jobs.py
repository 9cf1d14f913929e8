"""Tests for the corpus jobs' output schemas on empty tables and for their CLI."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import cli
from tallyhouse.llm import jobs
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tests.builders import write_tables

LEADING_COLUMNS = {
    "url_verdicts": "page_id bigint, host string, path string, rule string, verdict string",
    "near_duplicate_clusters": "doc_id bigint, cluster_id bigint, kept boolean",
    "trigram_scores": """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
                         train_tokens bigint, base_score double, score double""",
    "embedding_clusters": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "secret_findings": """doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint,
                          base_sha256 string, spans string""",
    "token_digests": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "balanced_shards": """doc_id bigint, size bigint, text_crc32 bigint, law string, shard int,
                          slot bigint, grown_shard int""",
    "benchmark_contamination": "doc_id bigint, item_id bigint, shared_shingles bigint",
    "language_predictions": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
}


def test_all_jobs_return_expected_schema_and_no_rows_for_empty_tables(spark, tmp_path):
    tables = (DOCUMENTS, LABELS, BENCHMARK, PAGES, EMBEDDINGS)
    data_dir = write_tables(tmp_path, dict.fromkeys(tables, []))
    jobs_by_name = cli.discover_jobs([jobs])

    def check_job(name):
        result = jobs_by_name[name](spark, data_dir)
        actual_schema = ", ".join(
            f"{column} {dtype}" for column, dtype in result.dtypes
        )
        assert actual_schema.startswith(" ".join(LEADING_COLUMNS[name].split())), name
        assert result.isEmpty(), name

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(check_job, jobs_by_name))


def test_cli_lists_and_runs_jobs(spark, data_root, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"], [jobs])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in LEADING_COLUMNS)
    options = ["--shards", "2", "--save", str(tmp_path / "plan")]
    cli.main(["balanced_shards", str(data_root / "sf0.001"), *options], [jobs])
    assert (
        spark.read.parquet(str(tmp_path / "plan")).select("shard").distinct().count()
        == 2
    )
