"""DuckDB reference queries that the tests use to verify the output of the mart jobs."""

from tallyhouse.functions.sql import email_key_sql, parse_timestamp_sql, parse_money_sql

_DECODED_DOCUMENTS_SQL = f"""
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(body)
                       THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END AS doc
        FROM transaction_docs),
    texts AS (
        SELECT *, doc ->> 'amount' AS amount_text,
               coalesce(doc ->> '$.timestamp."$date"', doc ->> 'timestamp') AS time_text
        FROM objects)
    SELECT *, {parse_money_sql("amount_text")} AS amount,
           {parse_timestamp_sql("time_text", lenient=True, month_first=True)} AS transaction_time
    FROM texts
"""

CLEAN_DOCUMENTS_SQL = f"""
    SELECT doc_id, inserted_at, coalesce(doc ->> 'transaction_id', doc_id) AS transaction_id,
           coalesce(doc ->> 'customer_id', '') AS customer_id, amount,
           if(md5('0:' || transaction_id) < '8', 'credit', 'debit') AS transaction_type,
           transaction_time, doc ->> 'currency' AS currency, doc ->> 'account_type' AS account_type,
           doc ->> '$.branch.name' AS branch_name, doc ->> '$.branch.city' AS branch_city,
           doc ->> '$.branch.country' AS branch_country, doc ->> 'description' AS description
    FROM ({_DECODED_DOCUMENTS_SQL}) WHERE amount NOTNULL AND transaction_time NOTNULL
"""

CLEAN_TRANSACTIONS_SQL = f"SELECT * EXCLUDE (inserted_at) FROM ({CLEAN_DOCUMENTS_SQL})"

DROPPED_DOCUMENTS_SQL = f"""
    SELECT doc_id, inserted_at,
           CASE WHEN doc IS NULL THEN 'not_object'
                WHEN amount_text IS NULL THEN 'missing_amount'
                WHEN time_text IS NULL THEN 'missing_timestamp'
                WHEN transaction_time IS NULL THEN 'bad_timestamp'
                ELSE 'bad_amount' END AS reason,
           body
    FROM ({_DECODED_DOCUMENTS_SQL}) WHERE amount IS NULL OR transaction_time IS NULL
"""

_TRIM_PATTERN = r"'^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$'"

EARLIEST_RECORDS_SQL = """
    SELECT DISTINCT ON (customer_id) * FROM source_customers
    ORDER BY customer_id, created_at NULLS LAST, full_name NULLS LAST, email NULLS LAST,
             phone NULLS LAST
"""

CLEAN_CUSTOMERS_SQL = f"""
    SELECT customer_id::VARCHAR AS customer_id,
           regexp_replace(coalesce(full_name, 'Unknown'), {_TRIM_PATTERN}, '', 'g') AS full_name,
           regexp_replace(coalesce(email, 'Unknown'), {_TRIM_PATTERN}, '', 'g') AS email,
           coalesce(phone, '0000000000') AS phone, created_at
    FROM ({EARLIEST_RECORDS_SQL})
"""

_FIRST_VERSIONS_SQL = f"""
    FROM ({CLEAN_DOCUMENTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY inserted_at, doc_id) = 1
"""


def _enrich_transactions_sql(transactions_sql: str) -> str:
    return f"""
        SELECT transaction_id, customer_id, strftime(date, '%Y%m%d')::INT AS date_id, amount,
               transaction_type, date, year(date)::INT AS year, month(date)::INT AS month,
               day(date)::INT AS day, full_name, email, phone
        FROM (SELECT *, (transaction_time AT TIME ZONE 'UTC')::DATE AS date FROM ({transactions_sql}))
        LEFT JOIN ({CLEAN_CUSTOMERS_SQL}) USING (customer_id)
    """


MART_FULL_LOAD_SQL = _enrich_transactions_sql(CLEAN_DOCUMENTS_SQL)

MART_UPDATE_SQL = _enrich_transactions_sql(_FIRST_VERSIONS_SQL)

MART_CUSTOMER_MONTHLY_SQL = f"""
    SELECT customer_id, year(transaction_time AT TIME ZONE 'UTC')::INT AS year,
           month(transaction_time AT TIME ZONE 'UTC')::INT AS month, currency,
           phone NOTNULL AS is_known, full_name, count(*) AS transaction_count,
           sum(amount)::DECIMAL(25, 2) AS total_amount, max(amount) AS max_amount
    FROM ({_FIRST_VERSIONS_SQL}) LEFT JOIN ({CLEAN_CUSTOMERS_SQL}) USING (customer_id)
    GROUP BY ALL
"""

# A line is well formed if its matched fields, each with its comma, concatenate to the full line.
CUSTOMER_CSV_LOAD_SQL = f"""
    WITH pieces AS (
        SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') AS found
        FROM customer_csv_lines),
    lines AS (
        SELECT file_name, line_no,
               if(array_to_string(found, '') = line_text || ',',
                  [nullif(if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]), '')
                   FOR piece IN found], NULL) AS fields
        FROM pieces),
    headed AS (
        SELECT *, first_value(fields) OVER file AS header FROM lines
        WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
        QUALIFY row_number() OVER file > 1),
    named AS (
        SELECT file_name, line_no, fields[list_position(header, 'full_name')] AS full_name,
               fields[list_position(header, 'email')] AS email,
               fields[list_position(header, 'phone')] AS phone,
               fields[list_position(header, 'created_at')] AS created
        FROM headed
        WHERE list_has_all(header, ['full_name', 'email', 'phone', 'created_at'])
          AND len(fields) = len(header))
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS customer_id, full_name, email, phone,
           ({parse_timestamp_sql("created", lenient=True, month_first=True)}) AT TIME ZONE 'UTC'
               AS created_at
    FROM named
    WHERE NOT coalesce(length(full_name) > 100 OR length(email) > 150 OR length(phone) > 50, false)
"""

CUSTOMER_CSV_UPSERT_SQL = f"""
    WITH stored AS (SELECT *, {email_key_sql("email")} AS address FROM ({EARLIEST_RECORDS_SQL})),
    winners AS (
        SELECT DISTINCT ON (address) *, {email_key_sql("email")} AS address
        FROM ({CUSTOMER_CSV_LOAD_SQL}) WHERE address NOTNULL ORDER BY address, customer_id DESC)
    SELECT stored.customer_id, coalesce(winners.full_name, stored.full_name) AS full_name,
           stored.email, coalesce(winners.phone, stored.phone) AS phone, stored.created_at,
           if(winners.customer_id IS NULL, 'kept', 'updated') AS action
    FROM stored LEFT JOIN winners USING (address)
    UNION ALL
    SELECT (SELECT coalesce(max(customer_id), 0) FROM stored)
               + row_number() OVER (ORDER BY customer_id),
           full_name, email, phone, created_at, 'inserted'
    FROM winners ANTI JOIN stored USING (address)
"""

CUSTOMER_DATABASE_TRANSFER_SQL = "FROM source_customers"

CUSTOMER_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE digits AS (
        SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS number FROM source_customers),
    contacts AS (
        SELECT customer_id, {email_key_sql("email")} AS contact FROM source_customers
        UNION
        SELECT customer_id, number FROM digits WHERE len(number) >= 7 AND trim(number, '0') <> ''),
    reachable(customer_id, other_id) AS (
        SELECT customer_id, customer_id FROM source_customers
        UNION
        SELECT reachable.customer_id, far.customer_id
        FROM reachable
        JOIN contacts near ON near.customer_id = other_id
        JOIN contacts far ON far.contact = near.contact)
    SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size
    FROM reachable GROUP BY ALL
"""
