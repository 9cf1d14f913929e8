"""DuckDB reference queries that give the expected results of the data quality jobs in tests."""

from tallyhouse.plans.warehouse.sql import POSTINGS_SQL, SNAPSHOTS_SQL

QUALITY_FAILING_ROWS_SQL = f"""
    SELECT 'Missing Transaction Dates' AS check_name, transaction_id AS row_id,
           'CRITICAL' AS severity, account_id, amount
    FROM fact_transactions WHERE transaction_date_id IS NULL
    UNION ALL
    SELECT 'Negative Balances', snapshot_id, 'HIGH', account_id, balance
    FROM fact_account_balances WHERE balance < 0
    UNION ALL
    SELECT 'Orphaned Account References', transaction_id, 'HIGH', account_id, amount
    FROM ({POSTINGS_SQL}) WHERE account_number IS NULL
"""

QUALITY_CHECK_RUN_SQL = f"""
    SELECT check_id, check_name, rules.severity, count(row_id) AS violation_count,
           count(row_id) = 0 AS last_result
    FROM (VALUES (1, 'Missing Transaction Dates', 'CRITICAL'), (2, 'Negative Balances', 'HIGH'),
                 (3, 'Orphaned Account References', 'HIGH')) rules(check_id, check_name, severity)
    LEFT JOIN ({QUALITY_FAILING_ROWS_SQL}) USING (check_name)
    GROUP BY ALL
"""

_KEYS = {
    "dim_date": ["date_id", "full_date"],
    "dim_branch": ["branch_id", "branch_code"],
    "dim_transaction_type": ["transaction_type_id", "type_code"],
    "dim_customer": ["customer_id", "customer_code"],
    "dim_account": ["account_id", "account_number"],
    "fact_transactions": ["transaction_id"],
    "fact_account_balances": ["snapshot_id", "account_id,date_id"],
    "staged_transactions": ["transaction_id"],
    "source_customers": ["customer_id"],
}

DUPLICATE_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_columns, count(*) AS checked_rows,
               count(*) FILTER (nth = 2) AS duplicate_keys,
               count(*) FILTER (nth > 1) AS surplus_rows
        FROM (SELECT row_number() OVER (PARTITION BY {key}) AS nth
              FROM {table} WHERE {key.replace(",", " NOTNULL AND ")} NOTNULL)"""
    for table, keys in _KEYS.items()
    for key in keys
)

_REFERENCED_KEY_QUERIES = {
    "customer_id": "SELECT customer_id FROM dim_customer",
    "account_id": "SELECT account_id FROM dim_account",
    "date_id": "SELECT date_id FROM dim_date",
    "transaction_date_id": "SELECT date_id FROM dim_date",
    "branch_id": "SELECT branch_id FROM dim_branch",
    "transaction_type_id": "SELECT transaction_type_id FROM dim_transaction_type",
}
_POSTING_KEYS = [
    "transaction_date_id",
    "account_id",
    "branch_id",
    "transaction_type_id",
]
_FOREIGN_KEYS = {
    "dim_account": ["customer_id"],
    "fact_account_balances": ["account_id", "date_id"],
    "fact_transactions": _POSTING_KEYS,
    "staged_transactions": _POSTING_KEYS,
}

FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_rows, count(orphan) AS orphan_rows,
               count(DISTINCT orphan) AS orphan_keys, count(orphan) = 0 AS passed
        FROM (SELECT {column}, if({column} IN ({_REFERENCED_KEY_QUERIES[column]}), NULL, {column}) AS orphan
              FROM {table})"""
    for table, columns in _FOREIGN_KEYS.items()
    for column in columns
)

DOCUMENT_FIELD_PROFILE_SQL = """
    WITH objects AS (
        FROM transaction_docs WHERE if(json_valid(body), json_type(body) = 'OBJECT', false)),
    entries AS (
        SELECT inserted_at, entry.key, entry.type FROM objects, json_each(body) entry
        QUALIFY entry.id = max(entry.id) OVER (PARTITION BY doc_id, entry.key))
    SELECT key AS field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           count(*) AS doc_count, count(*) / (SELECT count(*) FROM transaction_docs) AS doc_share,
           min(inserted_at) AS first_seen, max(inserted_at) AS last_seen
    FROM entries GROUP BY 1, 2
"""

SNAPSHOT_GAPS_SQL = f"""
    WITH snapshots AS ({SNAPSHOTS_SQL}), steps AS (
        SELECT account_id, full_date,
               lag(full_date) OVER (PARTITION BY account_id ORDER BY full_date) AS previous_date
        FROM snapshots)
    SELECT account_id, min(day) AS first_missing, max(day) AS last_missing,
           count(*)::INT AS missing_dates
    FROM steps
    JOIN (SELECT DISTINCT full_date AS day FROM snapshots)
        ON day > previous_date AND day < full_date
    GROUP BY account_id, full_date
"""

BALANCE_RECONCILIATION_SQL = f"""
    WITH steps AS (
        SELECT account_id, full_date, lag(full_date) OVER history AS previous_date,
               (balance - lag(balance) OVER history)::DECIMAL(25, 2) AS balance_change
        FROM ({SNAPSHOTS_SQL}) WINDOW history AS (PARTITION BY account_id ORDER BY full_date)),
    explained AS (
        SELECT steps.*,
               coalesce(sum(CASE category WHEN 'Credit' THEN amount WHEN 'Debit' THEN -amount END),
                        0)::DECIMAL(25, 2) AS net_amount
        FROM steps
        LEFT JOIN ({POSTINGS_SQL}) posting ON posting.account_id = steps.account_id
            AND posting.full_date > previous_date AND posting.full_date <= steps.full_date
        GROUP BY ALL)
    SELECT *, (balance_change - net_amount)::DECIMAL(25, 2) AS difference
    FROM explained WHERE balance_change <> net_amount
"""

NEGATIVE_BALANCE_SPELLS_SQL = f"""
    SELECT account_id, min(full_date) AS start_date, max(full_date) AS end_date,
           count(*) AS snapshot_count, min(balance) AS lowest_balance,
           last(next_date ORDER BY full_date) AS recovered_on
    FROM (SELECT *, lead(full_date) OVER history AS next_date,
                 count(*) FILTER (balance >= 0) OVER history AS spell
          FROM ({SNAPSHOTS_SQL}) WINDOW history AS (PARTITION BY account_id ORDER BY full_date))
    WHERE balance < 0 GROUP BY account_id, spell
"""

DUPLICATE_POSTINGS_SQL = """
    SELECT account_id, reference_number, amount, count(*) AS posting_count,
           min(transaction_id) AS first_transaction_id, max(transaction_id) AS last_transaction_id,
           (sum(amount) - amount)::DECIMAL(25, 2) AS surplus_amount
    FROM fact_transactions WHERE account_id NOTNULL AND reference_number <> ''
    GROUP BY account_id, reference_number, amount HAVING count(*) > 1
"""
