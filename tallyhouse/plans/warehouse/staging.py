"""Parse and validate staged rows before they are loaded into the transaction fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_money
from tallyhouse.functions.text import is_blank, parse_flag
from tallyhouse.functions.times import parse_date_or_instant, to_utc_ntz
from tallyhouse.operators.joins import broadcast_if_small, lookup_join_batch
from tallyhouse.plans.quality.constraints import ConstraintError
from tallyhouse.plans.warehouse import schema
from tallyhouse.plans.warehouse.star import Star
from tallyhouse.session import cached
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Table

STAGED = Table(
    "staged_transactions",
    """stage_id bigint NOT NULL, staged_at timestamp NOT NULL, transaction_id bigint,
       transaction_date_id bigint, account_id bigint, branch_id bigint, transaction_type_id bigint,
       amount string, balance_after string, teller_id bigint, reference_number string,
       is_suspicious string, processed_at string""",
    "Unchecked new transactions and corrections, in nightly batches",
)

VALID_STAGED = Table(
    "valid_staged_transactions",
    f"stage_id bigint, staged_at timestamp, {schema.TRANSACTIONS.ddl}",
    "Staged rows that passed every rule, with the types of the facts",
)

REJECTED_STAGED = Table(
    "rejected_staged_transactions",
    f"{STAGED.ddl}, failed_rules string",
    "Quarantined staged rows, as they came, with the rules they failed",
)

_UNKNOWN_KEY_RULES = {
    "transaction_date_id": "unknown_date",
    "account_id": "unknown_account",
    "branch_id": "unknown_branch",
    "transaction_type_id": "unknown_type",
}


def conform(staged: DataFrame) -> DataFrame:
    """Parse the four raw string columns to fact table types; unparseable values become null."""
    return staged.withColumns(
        {
            "amount": parse_money(F.col("amount")),
            "balance_after": parse_money(F.col("balance_after")),
            "is_suspicious": parse_flag(F.col("is_suspicious")),
            "processed_at": to_utc_ntz(parse_date_or_instant(F.trim("processed_at"))),
        }
    )


def validate(
    staged: DataFrame, star: Star, is_reserved: Column | None = None
) -> DataFrame:
    """Return conformed rows with ``failed_rules``, ``is_valid`` and the original values in ``raw``.

    ``failed_rules`` is a comma-separated list of the rules a row violates. Null foreign keys,
    negative amounts and duplicate IDs (which indicate corrections) are allowed. IDs matching the
    ``is_reserved`` predicate are rejected.
    """
    df = staged.select(*STAGED.columns, F.struct(*STAGED.columns).alias("raw"))
    max_reference_length = schema.TRANSACTIONS.max_lengths["reference_number"]
    rules = {
        "missing_id": F.col("transaction_id").isNull(),
        "bad_amount": F.col("amount").isNull(),
        "zero_amount": F.col("amount") == 0,
        "bad_balance": _is_unparseable("balance_after"),
        "bad_flag": _is_unparseable("is_suspicious"),
        "bad_time": _is_unparseable("processed_at"),
        "long_reference": F.length("reference_number") > max_reference_length,
    }
    for _, column, dimension in schema.TRANSACTION_KEYS:
        match_flag = f"found_{column}"
        dimension_keys = star.table(dimension).select(
            F.col(dimension.columns[0]).alias(column), F.lit(True).alias(match_flag)
        )
        if dimension is schema.ACCOUNTS:
            df = lookup_join_batch(df, dimension_keys, column, row_id="stage_id")
        else:
            df = df.join(broadcast_if_small(dimension_keys), column, "left")
        rules[_UNKNOWN_KEY_RULES[column]] = (
            F.col(column).isNotNull() & F.col(match_flag).isNull()
        )
    if is_reserved is not None:
        rules["reserved_id"] = is_reserved

    failed_rules = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        conform(df)
        .select(*STAGED.columns, "raw", failed_rules.alias("failed_rules"))
        .withColumn("is_valid", F.col("failed_rules") == "")
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the invalid rows from `validate` in the `REJECTED_STAGED` schema."""
    return validated.where(~F.col("is_valid")).select("raw.*", "failed_rules")


def require_valid(validated: DataFrame) -> None:
    """Raise `ConstraintError` if any row is invalid, reporting one failing row."""
    invalid_row = rejected_rows(validated).select("stage_id", "failed_rules").first()
    if invalid_row:
        raise ConstraintError(
            f"staged row {invalid_row.stage_id} fails {invalid_row.failed_rules}"
        )


def split_staged(
    staged: DataFrame, star: Star, target: TableStore, strict: bool = False
) -> None:
    """Publish valid and rejected rows to separate tables.

    In ``strict`` mode a single invalid row fails the whole run and nothing is published.
    """
    with cached(validate(staged, star)) as validated, target.load() as load:
        if strict:
            require_valid(validated)
        load.replace(VALID_STAGED, validated.where("is_valid"))
        load.replace(REJECTED_STAGED, rejected_rows(validated))


def _is_unparseable(column: str) -> Column:
    return F.col(column).isNull() & ~is_blank(F.col(f"raw.{column}"))
