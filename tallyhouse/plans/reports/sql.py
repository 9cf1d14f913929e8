"""What the reports return, as plain DuckDB SQL that the tests compare them with.

These join everything first and group last, the opposite of what the jobs do.
"""

from tallyhouse.plans.warehouse.sql import POSTINGS_SQL, SNAPSHOTS_SQL

_BASE_CTES = f"""
    postings AS ({POSTINGS_SQL}),
    snapshots AS ({SNAPSHOTS_SQL}),
    holdings AS (FROM snapshots WHERE full_date = '2023-12-31' AND account_number NOTNULL)
"""

_VOLUME_AGGREGATES = (
    "count(amount) AS transaction_count, sum(amount)::DECIMAL(25, 2) AS total_amount"
)
_CUSTOMER_NAME = "first_name || ' ' || last_name AS customer_name"

DAILY_VOLUME_SQL = f"""
    WITH {_BASE_CTES}
    SELECT full_date, {_VOLUME_AGGREGATES}, sum(amount)::DOUBLE / count(*) AS avg_amount
    FROM postings WHERE year(full_date) = 2023 GROUP BY ALL ORDER BY full_date
"""

DAILY_VOLUME_BY_TYPE_SQL = f"""
    WITH {_BASE_CTES}
    SELECT full_date, type_name, {_VOLUME_AGGREGATES}
    FROM postings WHERE full_date NOTNULL AND type_name NOTNULL
    GROUP BY ALL ORDER BY full_date, total_amount DESC, type_name
"""

MONTHLY_TRENDS_SQL = f"""
    WITH {_BASE_CTES}, months AS (
        SELECT year, month, type_name, {_VOLUME_AGGREGATES}
        FROM postings WHERE year(full_date) IN (2022, 2023) AND type_name NOTNULL GROUP BY ALL)
    SELECT *, (SELECT sum(total_amount) FROM months earlier
               WHERE earlier.type_name = this.type_name
                 AND earlier.year * 12 + earlier.month <= this.year * 12 + this.month
              )::DECIMAL(25, 2) AS running_total
    FROM months this ORDER BY year, month, total_amount DESC, type_name
"""

REGIONAL_PATTERNS_SQL = f"""
    WITH {_BASE_CTES}
    SELECT region, quarter, year, category, {_VOLUME_AGGREGATES},
           sum(amount)::DOUBLE / count(DISTINCT full_date) AS avg_daily_amount
    FROM postings
    WHERE year(full_date) IN (2022, 2023) AND type_name NOTNULL AND branch_name NOTNULL
    GROUP BY ALL ORDER BY region NULLS LAST, year, quarter, total_amount DESC, category NULLS FIRST
"""

REGIONAL_SUBTOTALS_SQL = f"""
    WITH {_BASE_CTES}
    SELECT ['branch', 'state', 'region', 'bank']
               [1 + bit_count(grouping(region, state, branch_code))] AS grain,
           region, state, branch_code, {_VOLUME_AGGREGATES}, count(DISTINCT account_id) AS account_count
    FROM postings WHERE year(full_date) = 2023 AND branch_name NOTNULL
    GROUP BY ROLLUP (region, state, branch_code) HAVING count(*) > 0
"""

TOP_CUSTOMERS_SQL = f"""
    WITH {_BASE_CTES}
    SELECT customer_id, {_CUSTOMER_NAME}, segment, {_VOLUME_AGGREGATES},
           coalesce(sum(amount) FILTER (is_fraud_risk), 0)::DECIMAL(25, 2) AS risky_amount
    FROM postings WHERE customer_id NOTNULL AND type_name NOTNULL
    GROUP BY ALL ORDER BY total_amount DESC, customer_id LIMIT 50
"""

CUSTOMER_PORTFOLIO_SQL = f"""
    WITH {_BASE_CTES}
    SELECT customer_id, last_name || ', ' || first_name AS customer_name, segment,
           count(*) AS account_count, sum(balance)::DECIMAL(25, 2) AS total_balance
    FROM holdings WHERE customer_id NOTNULL
    GROUP BY ALL ORDER BY total_balance DESC, customer_id LIMIT 100
"""

CROSS_SELL_SQL = f"""
    WITH {_BASE_CTES}, per_product AS (
        SELECT customer_id, {_CUSTOMER_NAME}, segment, account_type AS current_products,
               count(*) AS account_count, sum(balance)::DECIMAL(25, 2) AS total_balance
        FROM holdings WHERE customer_id NOTNULL AND close_date IS NULL GROUP BY ALL)
    FROM per_product
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1 AND total_balance > 10000
    ORDER BY total_balance DESC, customer_id
"""

# A balance appears beside each of its account's transactions; is_first marks one appearance.
_PER_CUSTOMER = f"""
    per_customer AS (
        SELECT customer_id, {_CUSTOMER_NAME}, segment, customer_since, {_VOLUME_AGGREGATES},
               sum(balance)::DECIMAL(25, 2) AS current_balance,
               (sum(balance) FILTER (is_first))::DECIMAL(25, 2) AS current_balance_once
        FROM (SELECT *, row_number() OVER (PARTITION BY account_id) = 1 AS is_first
              FROM holdings LEFT JOIN fact_transactions USING (account_id))
        WHERE customer_id NOTNULL GROUP BY ALL)
"""

SEGMENT_VALUE_SQL = f"""
    WITH {_BASE_CTES}, {_PER_CUSTOMER}
    SELECT segment, count(*) AS customer_count, avg(transaction_count) AS avg_transactions,
           sum(total_amount)::DOUBLE / count(total_amount) AS avg_amount,
           sum(current_balance)::DOUBLE / count(*) AS avg_balance,
           sum(current_balance)::DECIMAL(25, 2) AS total_balance,
           sum(current_balance_once)::DECIMAL(25, 2) AS total_balance_once
    FROM per_customer GROUP BY ALL ORDER BY total_balance DESC, segment NULLS FIRST
"""

LIFETIME_VALUE_SQL = f"""
    WITH {_BASE_CTES}, {_PER_CUSTOMER}
    SELECT customer_id, customer_name, customer_since, transaction_count AS lifetime_transactions,
           total_amount AS lifetime_value, current_balance, current_balance_once,
           year(age(TIMESTAMP '2023-12-31', customer_since::TIMESTAMP))::INT AS years_as_customer,
           if(years_as_customer <> 0, total_amount::DOUBLE / years_as_customer, NULL)
               AS annual_value
    FROM per_customer ORDER BY lifetime_value DESC NULLS FIRST, customer_id LIMIT 100
"""

CUSTOMER_OVERVIEW_SQL = f"""
    WITH {_BASE_CTES}, open_accounts AS (FROM dim_account WHERE close_date IS NULL)
    SELECT holder.customer_id, holder.segment,
           (SELECT count(*) FROM open_accounts WHERE customer_id = holder.customer_id)
               AS open_accounts,
           (SELECT string_agg(DISTINCT account_type, ', ' ORDER BY account_type)
            FROM open_accounts WHERE customer_id = holder.customer_id) AS products,
           (SELECT coalesce(sum(balance), 0) FROM holdings WHERE customer_id = holder.customer_id
           )::DECIMAL(25, 2) AS total_balance,
           count(amount) AS transaction_count,
           coalesce(sum(amount) FILTER (category = 'Credit'), 0)::DECIMAL(25, 2) AS credit_amount,
           coalesce(sum(amount) FILTER (category = 'Debit'), 0)::DECIMAL(25, 2) AS debit_amount,
           count(*) FILTER (is_suspicious) AS flagged_count,
           max(full_date) AS last_transaction_date
    FROM dim_customer holder LEFT JOIN postings ON postings.customer_id = holder.customer_id
    GROUP BY holder.customer_id, holder.segment
"""

BRANCH_PERFORMANCE_SQL = f"""
    WITH {_BASE_CTES}
    SELECT branch_name, region, {_VOLUME_AGGREGATES}, count(DISTINCT owner_key) AS customer_count,
           sum(balance)::DECIMAL(25, 2) AS total_deposits,
           (sum(balance) FILTER (is_first))::DECIMAL(25, 2) AS total_deposits_once
    FROM (SELECT postings.*, balance,
                 row_number() OVER (PARTITION BY branch_name, region, account_id) = 1 AS is_first
          FROM postings JOIN holdings USING (account_id) WHERE branch_name NOTNULL)
    GROUP BY ALL ORDER BY total_amount DESC, branch_name, region NULLS FIRST
"""

BRANCH_TOP_CUSTOMERS_SQL = f"""
    WITH {_BASE_CTES}, business AS (
        SELECT branch_id, customer_id, branch_name, {_VOLUME_AGGREGATES}
        FROM postings WHERE year(full_date) = 2023 AND branch_name NOTNULL AND customer_id NOTNULL
        GROUP BY ALL)
    SELECT branch_id, customer_id, branch_name,
           row_number() OVER (branch ORDER BY total_amount DESC, customer_id)::INT AS customer_rank,
           transaction_count, total_amount,
           total_amount::DOUBLE / nullif(sum(total_amount) OVER branch, 0)::DOUBLE AS branch_share
    FROM business WINDOW branch AS (PARTITION BY branch_id) QUALIFY customer_rank <= 10
"""

BALANCE_DISTRIBUTION_SQL = f"""
    WITH {_BASE_CTES}
    SELECT account_type, count(*) AS account_count, sum(balance)::DOUBLE / count(*) AS avg_balance,
           median(balance::DECIMAL(18, 3))::DOUBLE AS median_balance,
           min(balance) AS min_balance, max(balance) AS max_balance
    FROM holdings WHERE close_date IS NULL GROUP BY ALL ORDER BY avg_balance DESC, account_type
"""

DORMANT_ACCOUNTS_SQL = f"""
    WITH {_BASE_CTES}, candidates AS (
        SELECT account_number, account_type, {_CUSTOMER_NAME}, balance AS current_balance,
               (SELECT max(full_date) FROM postings WHERE account_id = holdings.account_id)
                   AS last_transaction_date
        FROM holdings WHERE close_date IS NULL AND customer_id NOTNULL)
    SELECT account_number, account_type, customer_name, last_transaction_date,
           (DATE '2023-12-31' - last_transaction_date)::INT AS days_inactive, current_balance
    FROM candidates WHERE coalesce(days_inactive > 180, true)
    ORDER BY current_balance DESC, account_number
"""

ACCOUNT_TYPE_MONTHLY_SQL = f"""
    WITH {_BASE_CTES}
    SELECT year, month, account_type, count(DISTINCT account_id) AS active_accounts, {_VOLUME_AGGREGATES},
           sum(balance)::DECIMAL(25, 2) AS total_balance,
           (sum(balance) FILTER (is_first))::DECIMAL(25, 2) AS total_balance_once
    FROM (SELECT snapshots.*, amount,
                 row_number() OVER (PARTITION BY account_id, full_date) = 1 AS is_first
          FROM snapshots LEFT JOIN postings USING (account_id, full_date))
    WHERE year(full_date) = 2023 AND account_number NOTNULL AND close_date IS NULL
    GROUP BY ALL ORDER BY year, month, total_amount DESC NULLS FIRST, account_type
"""

ACCOUNT_STATEMENT_SQL = f"""
    WITH {_BASE_CTES}, lines AS (
        SELECT *, (amount * CASE category WHEN 'Credit' THEN 1 WHEN 'Debit' THEN -1 ELSE 0 END
                  )::DECIMAL(15, 2) AS signed_amount
        FROM postings WHERE account_id NOTNULL AND full_date NOTNULL)
    SELECT transaction_id, account_id, full_date, row_number() OVER statement AS line_no,
           signed_amount, (sum(signed_amount) OVER statement)::DECIMAL(25, 2) AS running_net,
           (full_date - lag(full_date) OVER statement)::INT AS days_since_previous
    FROM lines WINDOW statement AS (PARTITION BY account_id ORDER BY full_date, transaction_id)
"""

SUSPICIOUS_ACTIVITY_SQL = f"""
    WITH {_BASE_CTES}
    SELECT transaction_id, full_date, account_number, {_CUSTOMER_NAME}, type_name, amount, balance_after,
           branch_name
    FROM postings
    WHERE type_name NOTNULL AND branch_name NOTNULL AND customer_id NOTNULL
      AND full_date BETWEEN '2023-12-01' AND '2023-12-31' AND (is_fraud_risk OR amount > 10000)
    ORDER BY amount DESC, transaction_id
"""

DEBITS_OVER_AVAILABLE_BALANCE_SQL = f"""
    WITH {_BASE_CTES}
    SELECT transaction_id, debit.account_id, debit.full_date, amount,
           known.full_date AS snapshot_date, available_balance,
           (amount - available_balance)::DECIMAL(25, 2) AS shortfall
    FROM (FROM postings WHERE category = 'Debit' AND amount > 0) debit
    ASOF JOIN (FROM snapshots WHERE available_balance NOTNULL) known
        ON debit.account_id = known.account_id AND debit.full_date > known.full_date
    WHERE amount > available_balance
"""

_STANDARD_REPORTS = {
    "daily_volume": DAILY_VOLUME_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "balance_distribution": BALANCE_DISTRIBUTION_SQL,
    "branch_performance": BRANCH_PERFORMANCE_SQL,
    "suspicious_activity": SUSPICIOUS_ACTIVITY_SQL,
    "segment_value": SEGMENT_VALUE_SQL,
    "monthly_trends": MONTHLY_TRENDS_SQL,
    "lifetime_value": LIFETIME_VALUE_SQL,
    "dormant_accounts": DORMANT_ACCOUNTS_SQL,
    "account_type_monthly": ACCOUNT_TYPE_MONTHLY_SQL,
    "regional_patterns": REGIONAL_PATTERNS_SQL,
    "cross_sell": CROSS_SELL_SQL,
}

WAREHOUSE_REPORT_RUN_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS report_name, DATE '2023-12-31' AS as_of, count(*) AS row_count
        FROM ({sql})"""
    for name, sql in _STANDARD_REPORTS.items()
)

# The three below give the exact values that the estimating reports must stay close to.

EXACT_BALANCES_SQL = f"""
    WITH {_BASE_CTES}
    SELECT full_date, account_type, list(balance ORDER BY balance) AS sorted_values
    FROM snapshots WHERE account_number NOTNULL AND close_date IS NULL GROUP BY ALL
"""

EXACT_BRANCH_CUSTOMERS_SQL = f"""
    WITH {_BASE_CTES}
    SELECT branch_id, year, quarter, count(*) AS transaction_count,
           count(DISTINCT account_id) AS approx_accounts,
           count(DISTINCT owner_key) AS approx_customers
    FROM postings WHERE full_date NOTNULL AND branch_name NOTNULL AND account_number NOTNULL
    GROUP BY ALL
"""

EXACT_ACTIVE_ACCOUNTS_SQL = f"""
    WITH {_BASE_CTES}, recent AS (
        SELECT day.full_date, account_id, day.full_date - postings.full_date AS age
        FROM dim_date day
        LEFT JOIN postings ON postings.full_date BETWEEN day.full_date - 29 AND day.full_date)
    SELECT full_date, count(account_id) FILTER (age = 0) AS transaction_count,
           count(DISTINCT account_id) FILTER (age = 0) AS active_1d,
           count(DISTINCT account_id) FILTER (age < 7) AS active_7d,
           count(DISTINCT account_id) AS active_30d
    FROM recent GROUP BY ALL
"""
