"""DuckDB reference queries for testing the exactly computable parts of the model jobs' results."""

from tallyhouse.plans.warehouse.sql import POSTINGS_SQL

_TRIMMING_PASSES = ", ".join(f"""after_{iteration} AS MATERIALIZED (
            FROM after_{iteration - 1} WINDOW kind AS (PARTITION BY transaction_type_id)
            QUALIFY abs(amount - avg(amount) OVER kind) <= 3 * stddev_pop(amount) OVER kind + 1e-9)
    """ for iteration in range(1, 11))

_COUNTS_PER_PASS = " UNION ".join(
    f"SELECT transaction_type_id, count(*) AS size FROM after_{iteration} GROUP BY ALL"
    for iteration in range(11)
)

AMOUNT_OUTLIER_LIMITS_SQL = f"""
    WITH after_0 AS (
        SELECT transaction_type_id, type_code, amount
        FROM fact_transactions JOIN dim_transaction_type USING (transaction_type_id)),
    {_TRIMMING_PASSES},
    history AS (
        SELECT transaction_type_id, max(size) AS first_size, count(*) - 1 AS shrinkings
        FROM ({_COUNTS_PER_PASS}) GROUP BY ALL)
    SELECT transaction_type_id, type_code, count(*) AS kept_count,
           first_size - count(*) AS removed_count, shrinkings::INT AS rounds,
           avg(amount) AS mean_amount, stddev_pop(amount) AS stddev_amount,
           avg(amount) + 3 * stddev_pop(amount) AS upper_limit
    FROM after_10 JOIN history USING (transaction_type_id)
    GROUP BY transaction_type_id, type_code, first_size, shrinkings
"""

CUSTOMER_BEHAVIOUR_SQL = f"""
    SELECT customer_id, count(*) AS transaction_count, avg(abs(amount)) AS avg_abs_amount,
           count(*) FILTER (is_fraud_risk) / count(*) AS risky_share,
           greatest(DATE '2023-12-31' - max(full_date), 0)::INT AS days_inactive
    FROM ({POSTINGS_SQL}) WHERE full_date NOTNULL AND customer_id NOTNULL GROUP BY ALL
"""

SCORED_TRANSACTIONS_SQL = f"""
    SELECT transaction_id, full_date, is_suspicious
    FROM ({POSTINGS_SQL}) WHERE full_date >= '2023-01-01'
"""

DORMANCY_OUTCOMES_SQL = f"""
    SELECT account_id, NOT EXISTS (
               FROM ({POSTINGS_SQL}) posting
               WHERE posting.account_id = dim_account.account_id
                 AND full_date BETWEEN '2023-07-05' AND '2023-12-31') AS went_dormant
    FROM dim_account
    WHERE open_date <= '2023-07-04' AND coalesce(close_date > '2023-07-04', true)
"""

ACTUAL_BRANCH_COUNTS_SQL = f"""
    SELECT branch_id, full_date, count(amount) AS actual_count
    FROM (SELECT branch_id, DATE '2023-12-04' + unnest(range(28))::INT AS full_date FROM dim_branch)
    LEFT JOIN ({POSTINGS_SQL}) USING (branch_id, full_date)
    GROUP BY ALL
"""
