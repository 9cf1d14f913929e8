"""DuckDB reference queries that tests use to verify the output of the warehouse jobs."""

from tallyhouse.functions.sql import parse_timestamp_sql, parse_money_sql
from tallyhouse.streaming.sql import POSTED_EVENTS_SQL

# Transactions left-joined to every dimension. An unmatched key shows up as a null in that
# dimension's non-nullable column: full_date, type_name, branch_name, account_number or
# customer_id.
POSTINGS_SQL = """
    SELECT posting.*, full_date, year, quarter, month, type_code, type_name, category,
           is_fraud_risk, branch_code, branch_name, city, state, region, account_number,
           account.customer_id AS owner_key, holder.customer_id, first_name, last_name, email,
           segment
    FROM fact_transactions posting
    LEFT JOIN dim_date ON date_id = transaction_date_id
    LEFT JOIN dim_transaction_type USING (transaction_type_id)
    LEFT JOIN dim_branch USING (branch_id)
    LEFT JOIN dim_account account USING (account_id)
    LEFT JOIN dim_customer holder ON holder.customer_id = account.customer_id
"""

# Balance snapshots with a matching date and a non-null account_id, enriched with account and
# customer attributes.
SNAPSHOTS_SQL = """
    SELECT account_id, date_id, full_date, year, month, balance, available_balance,
           account_number, account_type, close_date, holder.customer_id, first_name, last_name,
           segment, customer_since
    FROM fact_account_balances
    JOIN dim_date USING (date_id)
    LEFT JOIN dim_account account USING (account_id)
    LEFT JOIN dim_customer holder ON holder.customer_id = account.customer_id
    WHERE account_id IS NOT NULL
"""

MASKED_CUSTOMERS_SQL = """
    SELECT customer_id, first_name, last_name, '***-**-' || ssn_encrypted[-4:] AS ssn_masked,
           email, customer_since, segment, risk_level
    FROM dim_customer
"""

TRANSACTION_SUMMARY_SQL = f"""
    SELECT full_date, account_number, last_name || ', ' || first_name AS customer_name, type_name,
           amount, balance_after, branch_name
    FROM ({POSTINGS_SQL})
    WHERE full_date NOTNULL AND type_name NOTNULL AND branch_name NOTNULL AND customer_id NOTNULL
"""

CALENDAR_EXTENSION_SQL = """
    SELECT * FROM dim_date
    UNION ALL
    SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY added),
           added, day(added), month(added), quarter(added), year(added), isodow(added) % 7,
           isodow(added) > 5, false
    FROM (SELECT DATE '2019-12-31' + range::INT AS added FROM range(1828))
    WHERE added NOT IN (SELECT full_date FROM dim_date)
"""

_CONFORMED = f"""
    SELECT * REPLACE (
               {parse_money_sql("amount")} AS amount,
               {parse_money_sql("balance_after")} AS balance_after,
               CASE WHEN lower(trim(is_suspicious)) IN ('true', 't', '1') THEN true
                    WHEN lower(trim(coalesce(is_suspicious, ''))) IN ('false', 'f', '0', '')
                    THEN false END AS is_suspicious,
               ({parse_timestamp_sql("trim(processed_at)", lenient=True)}) AT TIME ZONE 'UTC'
                   AS processed_at),
           trim(balance_after) <> '' AS has_balance, trim(processed_at) <> '' AS has_time
    FROM staged_transactions
"""

CONFORM_STAGED_TRANSACTIONS_SQL = f"""
    SELECT * EXCLUDE (staged_at, has_balance, has_time) FROM ({_CONFORMED})
"""

_VALIDATED = f"""
    SELECT * EXCLUDE (has_balance, has_time), concat_ws(',',
        if(transaction_id IS NULL, 'missing_id', NULL),
        if(amount IS NULL, 'bad_amount', NULL),
        if(amount = 0, 'zero_amount', NULL),
        if(has_balance AND balance_after IS NULL, 'bad_balance', NULL),
        if(is_suspicious IS NULL, 'bad_flag', NULL),
        if(has_time AND processed_at IS NULL, 'bad_time', NULL),
        if(length(reference_number) > 50, 'long_reference', NULL),
        if(transaction_date_id NOTNULL AND transaction_date_id NOT IN
           (SELECT date_id FROM dim_date), 'unknown_date', NULL),
        if(account_id NOTNULL AND account_id NOT IN
           (SELECT account_id FROM dim_account), 'unknown_account', NULL),
        if(branch_id NOTNULL AND branch_id NOT IN
           (SELECT branch_id FROM dim_branch), 'unknown_branch', NULL),
        if(transaction_type_id NOTNULL AND transaction_type_id NOT IN
           (SELECT transaction_type_id FROM dim_transaction_type), 'unknown_type', NULL)
    ) AS failed_rules
    FROM ({_CONFORMED})
"""

VALIDATE_STAGED_TRANSACTIONS_SQL = f"""
    SELECT stage_id, transaction_id, failed_rules = '' AS is_valid, failed_rules FROM ({_VALIDATED})
"""

FACT_TRANSACTIONS_UPSERT_SQL = f"""
    WITH winners AS (
        SELECT * EXCLUDE (stage_id, staged_at, failed_rules)
        FROM ({_VALIDATED})
        WHERE failed_rules = ''
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY staged_at DESC, stage_id DESC) = 1)
    SELECT *, 'kept' AS action FROM fact_transactions ANTI JOIN winners USING (transaction_id)
    UNION ALL
    SELECT *, 'updated' FROM winners SEMI JOIN fact_transactions USING (transaction_id)
    UNION ALL
    SELECT *, 'inserted' FROM winners ANTI JOIN fact_transactions USING (transaction_id)
"""

_SUMMARY_TEMPLATE = """
    SELECT year, month, type_name, count(*) AS transaction_count,
           sum(amount)::DECIMAL(25, 2) AS total_amount, sum(amount)::DOUBLE / count(*) AS avg_amount
    FROM {facts}
    JOIN dim_date ON date_id = transaction_date_id
    JOIN dim_transaction_type USING (transaction_type_id)
    GROUP BY ALL
"""

MONTHLY_SUMMARY_REFRESH_SQL = _SUMMARY_TEMPLATE.format(facts="fact_transactions")

MONTHLY_SUMMARY_INCREMENTAL_SQL = _SUMMARY_TEMPLATE.format(
    facts=f"({FACT_TRANSACTIONS_UPSERT_SQL})"
)

WAREHOUSE_SETUP_SQL = f"""
    SELECT * FROM (VALUES
        ('dim_date', 'table', (SELECT 1827 + count(*) FROM dim_date
                               WHERE full_date NOT BETWEEN '2018-12-31' AND '2023-12-31')),
        ('dim_transaction_type', 'table', (SELECT 6 + count(*) FROM dim_transaction_type
                               WHERE type_code NOT IN ('DEP', 'WDL', 'TRF', 'PMT', 'FEE', 'INT'))),
        ('dim_branch', 'table', (SELECT count(*) FROM dim_branch)),
        ('dim_customer', 'table', (SELECT count(*) FROM dim_customer)),
        ('dim_account', 'table', (SELECT count(*) FROM dim_account)),
        ('fact_transactions', 'table', (SELECT count(*) FROM fact_transactions)),
        ('fact_account_balances', 'table', (SELECT count(*) FROM fact_account_balances)),
        ('mv_monthly_transaction_summary', 'table',
         (SELECT count(*) FROM ({MONTHLY_SUMMARY_REFRESH_SQL}))),
        ('data_quality_checks', 'table', 3),
        ('vw_customer_masked', 'view', (SELECT count(*) FROM dim_customer)),
        ('vw_transaction_summary', 'view', (SELECT count(*) FROM ({TRANSACTION_SUMMARY_SQL})))
    ) AS objects(object_name, object_kind, row_count)
"""


def _classify_changes_sql(
    feed: str,
    target: str,
    id_column: str,
    natural_key: list[str],
    validation_clauses: str,
) -> str:
    """Build a query that adds ``row_id``, ``reason`` and ``action`` to each change feed row."""
    keys_equal = " AND ".join(f"other.{name} = own.{name}" for name in natural_key)
    keys_equal_null_safe = " AND ".join(
        f"other.{name} IS NOT DISTINCT FROM own.{name}" for name in natural_key
    )

    def build_conflict_predicate(relation: str) -> str:
        return f"""EXISTS (FROM {relation} other WHERE other.{id_column} = own.{id_column} AND NOT ({keys_equal_null_safe}))
                OR EXISTS (FROM {relation} other WHERE other.{id_column} <> own.{id_column} AND {keys_equal})"""

    return f"""
        WITH checked AS (
            SELECT *, CASE {validation_clauses}
                           WHEN {build_conflict_predicate(target)} THEN 'clashes_with_stored' END AS early
            FROM {feed} own),
        screened AS (
            SELECT *, coalesce(early, if({build_conflict_predicate("(FROM checked WHERE early IS NULL)")},
                                         'clashes_in_feed', NULL)) AS reason
            FROM checked own)
        SELECT *, {id_column} AS row_id,
               CASE WHEN reason NOTNULL THEN 'refused'
                    WHEN row_number() OVER (PARTITION BY {id_column}, reason
                                            ORDER BY changed_at DESC, change_id DESC) > 1
                    THEN 'superseded'
                    WHEN {id_column} IN (SELECT {id_column} FROM {target}) THEN 'updated'
                    ELSE 'inserted' END AS action
        FROM screened
    """


def _missing_value_clause(*columns: str) -> str:
    return f"WHEN {' OR '.join(f'{name} IS NULL' for name in columns)} THEN 'missing_value'"


_BRANCH_REASONS = _missing_value_clause("branch_id", "branch_code", "branch_name")
_CUSTOMER_REASONS = _missing_value_clause("customer_id", "customer_code")
_ACCOUNT_REASONS = f"""
    {_missing_value_clause("account_id", "account_number", "account_type", "open_date")}
    WHEN customer_id NOTNULL AND customer_id NOT IN (FROM known_customers) THEN 'unknown_customer'
"""
_BALANCE_REASONS = f"""
    {_missing_value_clause("snapshot_id", "balance")}
    WHEN account_id NOTNULL AND account_id NOT IN (SELECT account_id FROM known_accounts)
    THEN 'unknown_account'
    WHEN balance_date > '2024-01-01' OR balance_date < '2024-01-01'
         AND balance_date NOT IN (SELECT full_date FROM dim_date) THEN 'unknown_date'
"""
_STORED_BALANCES = """(
    SELECT snapshot_id, account_id,
           if(date_id NOTNULL, coalesce(full_date, '-infinity'), NULL) AS balance_date
    FROM fact_account_balances LEFT JOIN dim_date USING (date_id)
)"""

_CLASSIFIED_BRANCHES = _classify_changes_sql(
    "branch_changes", "dim_branch", "branch_id", ["branch_code"], _BRANCH_REASONS
)
_CLASSIFIED_CUSTOMERS = _classify_changes_sql(
    "customer_changes",
    "dim_customer",
    "customer_id",
    ["customer_code"],
    _CUSTOMER_REASONS,
)
_CLASSIFIED_ACCOUNTS = _classify_changes_sql(
    "account_changes", "dim_account", "account_id", ["account_number"], _ACCOUNT_REASONS
)
_CLASSIFIED_BALANCES = _classify_changes_sql(
    "balance_changes",
    _STORED_BALANCES,
    "snapshot_id",
    ["account_id", "balance_date"],
    _BALANCE_REASONS,
)

_DAY_CLOSE_CTES = f"""
    branches AS ({_CLASSIFIED_BRANCHES}),
    customers AS ({_CLASSIFIED_CUSTOMERS}),
    known_customers AS (
        SELECT customer_id FROM dim_customer
        UNION SELECT customer_id FROM customers WHERE reason IS NULL),
    accounts AS ({_CLASSIFIED_ACCOUNTS}),
    known_accounts AS (
        SELECT account_id, account_number FROM dim_account
        UNION SELECT account_id, account_number FROM accounts WHERE reason IS NULL)
"""

WAREHOUSE_DAY_CLOSE_SQL = f"""
    WITH {_DAY_CLOSE_CTES}
    SELECT 'dim_branch' AS table_name, change_id, row_id, action, reason FROM branches
    UNION ALL SELECT 'dim_customer', change_id, row_id, action, reason FROM customers
    UNION ALL SELECT 'dim_account', change_id, row_id, action, reason FROM accounts
    UNION ALL SELECT 'fact_account_balances', change_id, row_id, action, reason
    FROM ({_CLASSIFIED_BALANCES})
"""

# The inner CTEs shadow the input dimension tables so that later stages read the merged versions.
WAREHOUSE_NIGHTLY_RUN_SQL = f"""
    WITH {_DAY_CLOSE_CTES},
    known_branches AS (
        SELECT branch_id, branch_name FROM dim_branch
        UNION SELECT branch_id, branch_name FROM branches WHERE reason IS NULL),
    known_dates AS (
        SELECT date_id, full_date, year, month FROM dim_date
        UNION ALL SELECT -9223372036854775807, DATE '2024-01-01', 2024, 1
        WHERE DATE '2024-01-01' NOT IN (SELECT full_date FROM dim_date))
    FROM (
        WITH dim_date AS (FROM known_dates), dim_branch AS (FROM known_branches),
        dim_account AS (FROM known_accounts),
        facts AS (
            FROM ({FACT_TRANSACTIONS_UPSERT_SQL})
            UNION ALL BY NAME SELECT *, 'streamed' AS action FROM ({POSTED_EVENTS_SQL}))
        SELECT year, month, type_name, count(*) AS transaction_count,
               sum(amount)::DECIMAL(25, 2) AS total_amount,
               count(*) FILTER (action = 'streamed') AS streamed_count,
               count(*) FILTER (action IN ('inserted', 'updated')) AS staged_count,
               count(*) FILTER (account_number IS NULL) AS orphan_count
        FROM facts
        LEFT JOIN dim_date ON date_id = transaction_date_id
        LEFT JOIN dim_transaction_type USING (transaction_type_id)
        LEFT JOIN dim_account USING (account_id)
        GROUP BY ALL)
"""

CUSTOMER_SEGMENT_HISTORY_SQL = f"""
    WITH states AS (
        SELECT customer_id, segment, risk_level, NULL::TIMESTAMPTZ AS valid_from FROM dim_customer
        UNION ALL
        SELECT customer_id, segment, risk_level, changed_at FROM ({_CLASSIFIED_CUSTOMERS})
        WHERE reason IS NULL
        QUALIFY change_id = max(change_id) OVER (PARTITION BY customer_id, changed_at)),
    starts AS (
        FROM states
        QUALIFY [segment, risk_level] IS DISTINCT FROM lag([segment, risk_level]) OVER (
            PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)),
    versions AS (
        SELECT *, row_number() OVER own AS version_no, lead(valid_from) OVER own AS valid_to
        FROM starts WINDOW own AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)),
    postings AS (
        SELECT customer_id AS holder, amount, processed_at AT TIME ZONE 'UTC' AS processed
        FROM fact_transactions JOIN dim_account USING (account_id))
    SELECT customer_id, version_no, segment, risk_level, valid_from, valid_to,
           count(amount) AS transaction_count,
           coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount
    FROM versions
    LEFT JOIN postings ON holder = customer_id AND processed >= coalesce(valid_from, '-infinity')
                      AND processed < coalesce(valid_to, 'infinity')
    GROUP BY ALL
"""

DAILY_SNAPSHOT_BACKFILL_SQL = f"""
    WITH account_days AS (
        SELECT account_id, close_date, DATE '2023-12-01' + unnest(range(31))::INT AS day
        FROM dim_account)
    SELECT wanted.account_id, day AS full_date, balance, known.full_date AS source_date,
           known.full_date < day AS is_carried
    FROM account_days wanted
    ASOF JOIN ({SNAPSHOTS_SQL}) known
        ON wanted.account_id = known.account_id AND day >= known.full_date
    WHERE wanted.close_date IS NULL OR wanted.close_date >= day
"""

DOCUMENT_COLLECTION_EXPORT_SQL = f"""
    SELECT transaction_id, first_name || ' ' || last_name AS customer_name, email, account_number,
           type_name AS transaction_type, amount,
           processed_at AT TIME ZONE 'UTC' AS transaction_time,
           branch_name, city AS branch_city, region AS branch_region
    FROM ({POSTINGS_SQL})
"""
