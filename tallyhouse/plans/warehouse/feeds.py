"""Change feed schemas and validation for master data and balances.

Each change is a full row image. Feeds do not distinguish inserts from updates and have no deletes.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, filter_by_batch_keys
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.warehouse import schema
from tallyhouse.session import materialize
from tallyhouse.sources.tables import Table

# Sort key for changes to the same row; higher values are newer.
VERSION_COLUMNS = ("changed_at", "change_id")

_CHANGE_METADATA_DDL = "change_id bigint NOT NULL, changed_at timestamp NOT NULL"

# Maps each target table to its change feed.
FEEDS = {
    schema.BRANCHES: Table(
        "branch_changes", f"{_CHANGE_METADATA_DDL}, {schema.BRANCHES.ddl}"
    ),
    schema.CUSTOMERS: Table(
        "customer_changes", f"{_CHANGE_METADATA_DDL}, {schema.CUSTOMERS.ddl}"
    ),
    schema.ACCOUNTS: Table(
        "account_changes", f"{_CHANGE_METADATA_DDL}, {schema.ACCOUNTS.ddl}"
    ),
    schema.BALANCES: Table(
        "balance_changes",
        f"{_CHANGE_METADATA_DDL}, {schema.BALANCES.ddl.replace('date_id bigint', 'balance_date date')}",
    ),
}


def validate_changes(changes: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Return ``changes`` materialized with a rejection ``reason``, which is null for valid rows.

    The mapping between an id and its natural key, such as a customer code, is immutable. In order
    of precedence, a change is rejected if it lacks a required value (``missing_value``), already
    has a ``reason``, matches a stored row on only one of the two keys (``clashes_with_stored``),
    or conflicts in the same way with another otherwise valid change (``clashes_in_feed``).
    """
    upstream_reason = F.col("reason") if "reason" in changes.columns else F.lit(None)
    reason = F.when(_any_null(table.required), "missing_value").otherwise(
        upstream_reason
    )
    flagged = changes.withColumns(
        {"reason": reason, "identity": _serialize_keys(table)}
    )

    feed_keys = materialize(
        _explode_keys(flagged.where("reason IS NULL")).distinct(), "claims"
    )
    matched = filter_by_batch_keys(
        _explode_keys(stored.withColumn("identity", _serialize_keys(table))),
        feed_keys,
        ["name"],
    )
    stored_keys = materialize(matched.withColumnRenamed("identity", "owner"), "owners")
    mismatched = lookup_join(feed_keys, stored_keys, "name", row_id="identity").where(
        "identity <> owner"
    )
    stored_conflicts = materialize(mismatched.select("identity").distinct(), "clashes")

    remaining = feed_keys.join(stored_conflicts, "identity", "left_anti")
    duplicate_keys = materialize(
        remaining.groupBy("name").count().where("count > 1"), "shared-names"
    )
    feed_conflicts = (
        lookup_join(remaining, duplicate_keys, "name", row_id="identity")
        .select("identity")
        .distinct()
    )
    conflicts = union_by_name(
        [
            stored_conflicts.withColumn("clash", F.lit("clashes_with_stored")),
            feed_conflicts.withColumn("clash", F.lit("clashes_in_feed")),
        ]
    )
    validated = lookup_join(
        flagged, conflicts, "identity", row_id="change_id", how="left"
    )
    validated = validated.withColumn("reason", F.coalesce("reason", "clash"))
    return materialize(validated.drop("identity", "clash"), "changes")


def _serialize_keys(table: Table) -> Column:
    """Serialize the id and natural key as JSON. Keys containing nulls skip uniqueness checks."""
    primary_key, natural_key = table.unique
    return F.struct(
        F.to_json(F.struct(*primary_key)).alias("id"),
        F.to_json(F.struct(*natural_key)).alias("key"),
        _any_null(natural_key).alias("is_open"),
    )


def _explode_keys(df: DataFrame) -> DataFrame:
    """Explode each ``identity`` into a ``name`` row for its id and any null-free natural key."""
    keys = F.array(
        "identity.id", F.when(~F.col("identity.is_open"), F.col("identity.key"))
    )
    return df.select("identity", F.explode(keys).alias("name")).dropna()


def _any_null(columns: list[str]) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in columns))
