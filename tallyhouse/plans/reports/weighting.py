"""Weighted and unweighted balance totals for reports that join balances to transactions.

The bank's legacy metrics count a balance once per joined transaction, so high-activity accounts
carry more weight. Reports keep those metrics for continuity and add the unweighted sum next to
each in a column with the suffix ``_once``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total


def balance_totals(name: str) -> tuple[Column, Column]:
    """Return the sum of ``balance`` weighted by ``transaction_count``, and the unweighted sum.

    A balance without transactions counts once in both.
    """
    weight = F.greatest("transaction_count", F.lit(1))
    return total(F.col("balance") * weight).alias(name), total("balance").alias(
        f"{name}_once"
    )
