"""Denormalize warehouse transactions into nested documents for export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import given_name_first
from tallyhouse.functions.times import from_utc_ntz
from tallyhouse.plans.warehouse.star import Star

DOCUMENT_DDL = """
    transaction_id bigint, customer_name string, email string, account_number string,
    transaction_type string, amount decimal(15,2), timestamp timestamp,
    branch struct<name: string, city: string, region: string>
"""


def build_transaction_documents(star: Star) -> DataFrame:
    """Build one document per transaction, with null dimension fields for null or unmatched keys."""
    enriched = star.with_holder(star.transactions, "left")
    return star.with_branch(star.with_type(enriched, "left"), "left").select(
        "transaction_id",
        given_name_first().alias("customer_name"),
        "email",
        "account_number",
        F.col("type_name").alias("transaction_type"),
        "amount",
        from_utc_ntz(F.col("processed_at")).alias("timestamp"),
        F.struct(F.col("branch_name").alias("name"), "city", "region").alias("branch"),
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten exported documents into rows with top-level columns."""
    branch_cols = {
        f"branch_{field}": F.col(f"branch.{field}")
        for field in ("name", "city", "region")
    }
    flat = documents.withColumnRenamed("timestamp", "transaction_time").withColumns(
        branch_cols
    )
    return flat.drop("branch")
