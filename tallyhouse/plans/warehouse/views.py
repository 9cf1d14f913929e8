"""Analyst-facing views and ad hoc SQL queries over the warehouse."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import family_name_first, mask_identifier
from tallyhouse.plans.warehouse.schema import STAR_TABLES
from tallyhouse.plans.warehouse.star import Star
from tallyhouse.plans.warehouse.summary import MONTHLY_SUMMARY

CUSTOMER_VIEW = "vw_customer_masked"
TRANSACTION_VIEW = "vw_transaction_summary"


def masked_customers(star: Star) -> DataFrame:
    """Return customers with the SSN masked and the customer code, birth date and phone omitted.

    Names and emails are not masked. Masking is only effective if users of the view cannot
    access the customer table's underlying files.
    """
    return star.customers.select(
        "customer_id",
        "first_name",
        "last_name",
        mask_identifier(F.col("ssn_encrypted")).alias("ssn_masked"),
        "email",
        "customer_since",
        "segment",
        "risk_level",
    )


def transaction_summary(star: Star) -> DataFrame:
    """Return denormalized transactions with a matching date, type, branch, account and customer."""
    enriched = star.with_branch(
        star.with_type(star.with_holder(star.dated_transactions()))
    )
    return enriched.select(
        "full_date",
        "account_number",
        family_name_first().alias("customer_name"),
        "type_name",
        "amount",
        "balance_after",
        "branch_name",
    )


VIEWS = {CUSTOMER_VIEW: masked_customers, TRANSACTION_VIEW: transaction_summary}


def register_view(star: Star, name: str) -> DataFrame:
    """Register one of `VIEWS` as a temporary view and return it."""
    VIEWS[name](star).createOrReplaceTempView(name)
    return star.spark.table(name)


def run_sql(star: Star, query: str) -> DataFrame:
    """Run a Spark SQL query against the warehouse's tables, views and summary.

    Their names are bound as CTEs, so they are scoped to this query rather than the session.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    inputs = {
        name: build_view(star) for name, build_view in VIEWS.items() if name in tokens
    }
    for table in (*STAR_TABLES, MONTHLY_SUMMARY):
        if table.name in tokens:
            inputs[table.name] = star.table(table).select(*table.columns)
    if not inputs:
        return star.spark.sql(query)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in inputs)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return star.spark.sql(f"WITH {ctes} ({escaped_query}\n)", **inputs)
