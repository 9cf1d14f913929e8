"""Monthly turnover per customer, computed directly from the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import count_and_total
from tallyhouse.functions.times import utc_date
from tallyhouse.plans.mart import cleaning


def aggregate_monthly_turnover(documents: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate deduplicated transactions by customer id, UTC month and currency.

    ``is_known`` is false when there is no matching customer record.
    """
    transaction_date = utc_date(F.col("transaction_time"))
    transaction_versions = cleaning.clean_transactions(documents).select(
        "transaction_id",
        "inserted_at",
        "doc_id",
        "customer_id",
        F.year(transaction_date).alias("year"),
        F.month(transaction_date).alias("month"),
        "currency",
        "amount",
    )
    group_keys = ["customer_id", "year", "month", "currency"]
    monthly_totals = (
        cleaning.first_versions(transaction_versions)
        .groupBy(*group_keys)
        .agg(*count_and_total(), F.max("amount").alias("max_amount"))
    )
    return monthly_totals.join(
        cleaning.clean_customers(customers), "customer_id", "left"
    ).select(
        *group_keys,
        F.col("full_name").isNotNull().alias("is_known"),
        "full_name",
        "transaction_count",
        "total_amount",
        "max_amount",
    )
