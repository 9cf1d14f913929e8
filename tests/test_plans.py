"""Tests for physical plan properties that determine whether a job scales to large data."""

from __future__ import annotations

import inspect
import re

import pytest

from tallyhouse.cli import discover_jobs
from tallyhouse.sources.topics import topic_from_config
from tallyhouse.streaming import (
    delivery,
    fact_load,
    feeds,
    lateness,
    points,
    redeliveries,
)
from tallyhouse.streaming.events import accepted_events
from tests.comparison import get_physical_plan

JOBS = discover_jobs()

# The JVM does not JIT-compile larger methods; it interprets them, which is much slower.
JIT_METHOD_SIZE_LIMIT = 8000

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if re.search("reports|quality", job.__module__)
    and "target" not in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def find_table_scans(plan: str, table_name: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"{table_name}.parquet" in node]


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_nested_loop_or_python_udf(spark, data_dir, name):
    plan = get_physical_plan(JOBS[name](spark, data_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name", ["top_customers", "customer_overview", "transaction_summary"]
)
def test_large_account_and_customer_tables_use_sort_merge_join(spark, data_dir, name):
    plan_nodes = get_physical_plan(JOBS[name](spark, data_dir)).split("\n\n")[1:]
    sort_merge_joins = " ".join(node for node in plan_nodes if "SortMergeJoin" in node)
    assert "[account_id#" in sort_merge_joins and "[customer_id#" in sort_merge_joins


@pytest.mark.parametrize(
    "name, table, key, columns",
    [
        ("daily_volume", "fact_transactions", "transaction_date_id", 2),
        ("monthly_trends", "fact_transactions", "transaction_date_id", 3),
        ("cross_sell", "fact_account_balances", "date_id", 3),
    ],
)
def test_scan_uses_date_predicate_pushdown_and_column_pruning(
    spark, data_dir, name, table, key, columns
):
    (scan,) = find_table_scans(get_physical_plan(JOBS[name](spark, data_dir)), table)
    assert f"GreaterThanOrEqual({key}," in scan and f"LessThanOrEqual({key}," in scan
    assert f"Output [{columns}]" in scan


def test_filters_do_not_duplicate_json_parsing(spark, data_dir):
    events_df = accepted_events(topic_from_config(spark, data_dir).history())
    plan = get_physical_plan(
        events_df.where("amount > 1 AND currency = 'EUR' AND branch IS NOT NULL")
    )
    parsed_fields = re.findall(r"(?:from_json|JsonToStructs)\(StructField\((\w+)", plan)
    # The two monetary fields are reparsed only in rows where double precision could affect rounding.
    assert len(parsed_fields) == 3 and {"amount", "account_balance"} < set(
        parsed_fields
    )


@pytest.mark.parametrize(
    "name, tables", [("branch_top_customers", 5), ("balance_distribution", 3)]
)
def test_reused_subplan_scans_each_table_once(spark, data_dir, name, tables):
    result_df = JOBS[name](spark, data_dir)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == tables


@pytest.mark.parametrize(
    "kind",
    [
        feeds.EventJsonExport,
        points.TransactionPoints,
        delivery.PointDelivery,
        lateness.LateArrivals,
        redeliveries.DeduplicatedEvents,
        fact_load.FactLoad,
    ],
)
def test_codegen_methods_stay_under_jit_size_limit(spark, data_dir, tmp_path, kind):
    unshuffled_df = topic_from_config(spark, data_dir, decoded=False).history()
    transformed_df = kind(spark, str(tmp_path)).transform(unshuffled_df)
    stages = transformed_df._jdf.queryExecution().debug().codegenToSeq()
    method_sizes = [
        stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
    ]
    assert max(method_sizes) < JIT_METHOD_SIZE_LIMIT
