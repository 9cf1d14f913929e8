"""DuckDB reference queries that tests use to validate the final output of the streaming jobs."""

from tallyhouse.functions.sql import (
    floor_time_sql,
    parse_timestamp_sql,
    parse_money_sql,
)
from tallyhouse.streaming.events import EVENT_FIELDS

_FIELDS = ", ".join(EVENT_FIELDS)
_JSON_TEXT_COLUMNS = ", ".join(
    f"object ->> '{name}' AS {name}" for name in EVENT_FIELDS
)
_WINDOW = floor_time_sql("transaction_date", 10)
_HOUR = floor_time_sql("transaction_date", 60)
_TOTAL = "sum(amount)::DECIMAL(25, 2) AS total_amount"
_AVERAGE = "sum(amount)::DOUBLE / count(*) AS avg_amount"

DECODED_MESSAGES_SQL = rf"""
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(payload)
                       THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS object
        FROM stream_messages),
    typed AS (
        SELECT * REPLACE (
                   {parse_money_sql("amount")} AS amount,
                   {parse_money_sql("account_balance")} AS account_balance,
                   {parse_timestamp_sql("transaction_date")} AS transaction_date,
                   if(regexp_full_match(customer_age, ' *[+-]?\d+ *'),
                      try_cast(customer_age AS INT), NULL) AS customer_age),
               transaction_date AS time_text
        FROM (SELECT *, json_keys(object) AS keys, {_JSON_TEXT_COLUMNS} FROM objects))
    SELECT *, CASE WHEN object IS NULL THEN 'not_object'
                   WHEN NOT list_has_all(keys, {list(EVENT_FIELDS)}) THEN 'missing_key'
                   WHEN amount IS NULL THEN 'bad_amount'
                   WHEN transaction_date IS NULL THEN 'bad_time' END AS reason
    FROM typed
"""

EVENTS_SQL = (
    f"SELECT * EXCLUDE (reason) FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL"
)

PARSE_EVENTS_SQL = f"SELECT message_id, arrived_at, {_FIELDS} FROM ({EVENTS_SQL})"

REJECTED_MESSAGES_SQL = f"""
    SELECT message_id, source_file, arrived_at, reason, payload
    FROM ({DECODED_MESSAGES_SQL}) WHERE reason NOTNULL
"""

RAW_EVENT_ARCHIVE_SQL = f"""
    SELECT {floor_time_sql("arrived_at", 10)} AS bucket_start, payload FROM stream_messages
"""

ENRICH_EVENTS_SQL = f"""
    SELECT message_id, transaction_id,
           upper(transaction_type[1]) || lower(transaction_type[2:]) || ' of ' || amount || ' '
               || currency AS description,
           if(transaction_type IN ('payment', 'transfer'), merchant_id, NULL) AS merchant_id,
           location_city,
           CASE location_city WHEN 'Port Velmar' THEN 'Ostrevia' WHEN 'Quillhaven' THEN 'Ostrevia'
                WHEN 'Drunmoor' THEN 'Kelmark' WHEN 'Tessavik' THEN 'Norvane'
                WHEN 'Ilmarosa' THEN 'Zandoria' ELSE location_country END AS location_country
    FROM ({EVENTS_SQL})
"""

EVENT_JSON_EXPORT_SQL = f"""
    SELECT * REPLACE (
               replace(strftime(transaction_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
                       '.000000', '') AS transaction_date),
           16 AS key_count
    FROM (SELECT {_FIELDS} FROM ({EVENTS_SQL}))
"""

CAPPED_CONSUMER_RUN_SQL = f"""
    SELECT message_id, row_number() OVER (ORDER BY arrived_at, message_id)::INT AS sequence_no,
           (sequence_no + 19) // 20 AS batch_no, reason IS NULL AS accepted,
           if(accepted, transaction_id, NULL) AS transaction_id,
           if(accepted, amount, NULL) AS amount
    FROM ({DECODED_MESSAGES_SQL}) WHERE arrived_at >= TIMESTAMPTZ '2023-12-30 00:00:00+00'
    QUALIFY sequence_no <= 500
"""

TRANSACTION_POINTS_STREAM_SQL = f"""
    SELECT message_id, 'finance_transaction_data' AS measurement, transaction_date AS point_time,
           transaction_id AS tag_transaction_id, account_id AS tag_account_id,
           transaction_type AS tag_transaction_type, currency AS tag_currency, branch AS tag_branch,
           amount::DOUBLE AS amount, time_text AS transaction_date, description, customer_age,
           customer_gender, account_balance::DOUBLE AS account_balance, transaction_channel,
           transaction_status, merchant_id, location_city, location_country
    FROM ({EVENTS_SQL})
"""

_AMOUNT_POINTS = f"""
    SELECT *, transaction_type AS tag_type, transaction_date AS point_time
    FROM ({DECODED_MESSAGES_SQL})
    WHERE 'transaction_type' IN keys AND amount NOTNULL AND transaction_date NOTNULL
"""

AMOUNT_POINTS_STREAM_SQL = f"""
    SELECT message_id, 'transactions' AS measurement, tag_type, amount::DOUBLE AS amount, point_time
    FROM ({_AMOUNT_POINTS})
"""

AMOUNT_POINT_UPSERT_SQL = f"""
    SELECT tag_type, point_time, last(amount ORDER BY arrived_at, message_id) AS amount,
           last(message_id ORDER BY arrived_at, message_id) AS message_id, count(*) AS write_count
    FROM ({_AMOUNT_POINTS}) GROUP BY tag_type, point_time
"""

AMOUNT_POINT_DOWNSAMPLING_SQL = f"""
    SELECT tag_type, {_HOUR} AS hour_start, count(*) AS point_count, min(amount) AS min_amount,
           max(amount) AS max_amount, {_AVERAGE},
           first(amount ORDER BY point_time, message_id) AS first_amount,
           last(amount ORDER BY point_time, message_id) AS last_amount
    FROM ({_AMOUNT_POINTS}) GROUP BY ALL
"""


def _tag_sql(name: str) -> str:
    return rf"'{name}=' || regexp_replace(nullif({name}, ''), '[, =]', '\\\0', 'g')"


def _string_field_sql(name: str, value: str = "") -> str:
    return rf"""'{name}="' || regexp_replace({value or name}, '["\\]', '\\\0', 'g') || '"'"""


AMOUNT_POINT_LINES_SQL = rf"""
    SELECT 'finance' AS bucket, replace(replace(
        concat_ws(',', 'transactions', {_tag_sql("type")}) || ' amount=' || amount || ' '
            || epoch_us(point_time)::HUGEINT * 1000,
        chr(10), '\n'), chr(13), '\r') AS line
    FROM (SELECT *, tag_type AS type FROM ({_AMOUNT_POINTS}))
"""

POINT_LINE_EXPORT_SQL = rf"""
    SELECT message_id, replace(replace(
        concat_ws(',', 'finance_transaction_data', {_tag_sql("account_id")}, {_tag_sql("branch")},
                  {_tag_sql("currency")}, {_tag_sql("transaction_id")}, {_tag_sql("transaction_type")})
        || ' ' ||
        concat_ws(',', 'account_balance=' || account_balance, 'amount=' || amount,
                  'customer_age=' || customer_age || 'i', {_string_field_sql("customer_gender")},
                  {_string_field_sql("description")}, {_string_field_sql("location_city")},
                  {_string_field_sql("location_country")}, {_string_field_sql("merchant_id")},
                  {_string_field_sql("transaction_channel")}, {_string_field_sql("transaction_date", "time_text")},
                  {_string_field_sql("transaction_status")})
        || ' ' || epoch_us(transaction_date)::HUGEINT * 1000,
        chr(10), '\n'), chr(13), '\r') AS line
    FROM ({EVENTS_SQL})
"""

POINT_STORE_DELIVERY_SQL = f"""
    SELECT {_HOUR} AS hour_start, count(*) AS delivered_points, 0::BIGINT AS refused_points
    FROM ({EVENTS_SQL}) GROUP BY ALL
"""

STREAM_VOLUME_METRICS_SQL = f"""
    SELECT {_WINDOW} AS window_start, {_WINDOW} + INTERVAL 10 MINUTES AS window_end,
           count(*) AS transaction_count, {_TOTAL}, {_AVERAGE}
    FROM ({EVENTS_SQL}) GROUP BY ALL
"""

STREAM_STATUS_BREAKDOWN_SQL = f"""
    SELECT *, event_count / sum(event_count) OVER (PARTITION BY window_start) AS status_share
    FROM (SELECT {_WINDOW} AS window_start, transaction_status, count(*) AS event_count
          FROM ({EVENTS_SQL}) GROUP BY ALL)
"""

STREAM_AGE_DISTRIBUTION_SQL = f"""
    SELECT (floor(customer_age / 10) * 10)::INT AS age_band, count(*) AS event_count
    FROM ({EVENTS_SQL}) GROUP BY ALL
"""

STREAM_DEMOGRAPHICS_SQL = f"""
    SELECT customer_gender, location_country, location_city, count(*) AS event_count,
           {_TOTAL}, {_AVERAGE}
    FROM ({EVENTS_SQL}) GROUP BY ALL
"""

STREAM_THRESHOLD_ALERTS_SQL = f"""
    WITH windows AS (
        SELECT {_WINDOW} AS window_start, sum(amount) AS total, max(amount) AS largest,
               count(*) FILTER (transaction_status = 'failed') / count(*) AS failing
        FROM ({EVENTS_SQL}) GROUP BY ALL)
    FROM (SELECT window_start, 'total_amount' AS rule_name, total::DOUBLE AS metric_value,
                 50000::DOUBLE AS threshold FROM windows
          UNION ALL SELECT window_start, 'max_amount', largest, 10000 FROM windows
          UNION ALL SELECT window_start, 'failed_share', failing, 0.25 FROM windows)
    WHERE metric_value > threshold
"""

STREAM_LATE_ARRIVALS_SQL = f"""
    SELECT window_start, count(*) FILTER (NOT late) AS on_time_count,
           sum(if(late, 0, amount))::DECIMAL(25, 2) AS on_time_amount,
           count(*) FILTER (late) AS late_count,
           sum(if(late, amount, 0))::DECIMAL(25, 2) AS late_amount
    FROM (SELECT amount, {_WINDOW} AS window_start,
                 arrived_at > window_start + INTERVAL 20 MINUTES AS late
          FROM ({EVENTS_SQL}))
    GROUP BY ALL
"""

VOLUME_TREND_ANOMALIES_SQL = f"""
    WITH counts AS ({STREAM_VOLUME_METRICS_SQL}), series AS (
        SELECT window_start, coalesce(transaction_count, 0) AS transaction_count
        FROM (SELECT unnest(generate_series(min(window_start), max(window_start),
                                            INTERVAL 10 MINUTES)) AS window_start FROM counts)
        LEFT JOIN counts USING (window_start)),
    trend AS (
        SELECT *, if(count(*) OVER earlier = 12, avg(transaction_count) OVER earlier, NULL)
                      AS trend_mean,
               if(count(*) OVER earlier = 12, stddev_samp(transaction_count) OVER earlier, NULL)
                   AS trend_stddev
        FROM series
        WINDOW earlier AS (ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
    SELECT *, (transaction_count - trend_mean) / nullif(trend_stddev, 0) AS z_score,
           coalesce(abs(z_score) > 3, false) AS is_anomaly
    FROM trend
"""

STREAM_DROP_REDELIVERIES_SQL = (
    f"SELECT DISTINCT ON (payload) {_FIELDS} FROM ({EVENTS_SQL})"
)

STREAM_LATEST_BALANCES_SQL = f"""
    SELECT account_id, account_balance, transaction_date AS balance_time, message_id,
           count(*) OVER account AS event_count
    FROM ({EVENTS_SQL}) WHERE account_id NOTNULL AND account_balance NOTNULL
    WINDOW account AS (PARTITION BY account_id)
    QUALIFY row_number() OVER (account ORDER BY transaction_date DESC, message_id DESC) = 1
"""

STREAM_ACCOUNT_VELOCITY_SQL = f"""
    SELECT account_id, window_start, count(*) AS event_count, {_TOTAL}, max(amount) AS max_amount
    FROM (SELECT *, {floor_time_sql("transaction_date", 5)} - to_minutes(unnest([0, 5]))
                        AS window_start
          FROM ({EVENTS_SQL}))
    WHERE account_id NOTNULL GROUP BY ALL HAVING count(*) >= 5
"""

STREAM_ACCOUNT_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, transaction_date > lag(transaction_date) OVER timeline + INTERVAL 30 MINUTES
                      AS after_gap
        FROM ({EVENTS_SQL}) WHERE account_id NOTNULL
        WINDOW timeline AS (PARTITION BY account_id ORDER BY transaction_date))
    SELECT account_id, min(transaction_date) AS session_start,
           max(transaction_date) AS last_event_time, count(*) AS event_count, {_TOTAL},
           count(*) FILTER (transaction_status = 'failed') AS failed_count
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (
                        PARTITION BY account_id ORDER BY transaction_date) AS session
          FROM marked)
    GROUP BY account_id, session
"""

STREAM_PENDING_OUTCOMES_SQL = f"""
    WITH events AS ({EVENTS_SQL})
    SELECT DISTINCT ON (pending.message_id)
           pending.message_id, pending.transaction_id, pending.account_id,
           pending.transaction_date AS pending_time,
           coalesce(final.transaction_status, 'unresolved') AS outcome,
           final.transaction_date AS outcome_time
    FROM events pending
    LEFT JOIN events final
        ON final.transaction_id = pending.transaction_id AND final.account_id = pending.account_id
        AND final.transaction_status IN ('completed', 'failed')
        AND final.transaction_date
            BETWEEN pending.transaction_date AND pending.transaction_date + INTERVAL 1 HOUR
    WHERE pending.transaction_status = 'pending'
    ORDER BY pending.message_id, outcome_time, outcome
"""

STREAM_SUSPICIOUS_ACTIVITY_SQL = f"""
    SELECT message_id, transaction_id, transaction_date, event.account_id AS account_number, amount,
           CASE WHEN amount <= 10000 THEN 'risky_type'
                WHEN transaction_type = 'transfer' THEN 'both' ELSE 'large_amount' END AS reason,
           customer_id, first_name || ' ' || last_name AS customer_name, risk_level
    FROM ({EVENTS_SQL}) event
    LEFT JOIN (FROM dim_account JOIN dim_customer USING (customer_id)) holder
        ON holder.account_number = event.account_id
    WHERE transaction_type = 'transfer' OR amount > 10000
"""

# Fact rows appended by the streaming load, excluding their generated IDs.
POSTED_EVENTS_SQL = f"""
    SELECT (SELECT date_id FROM dim_date
            WHERE full_date = (transaction_date AT TIME ZONE 'UTC')::DATE) AS transaction_date_id,
           (SELECT account.account_id FROM dim_account account
            WHERE account_number = event.account_id) AS account_id,
           (SELECT min(branch_id) FROM dim_branch WHERE branch_name = branch) AS branch_id,
           (SELECT transaction_type_id FROM dim_transaction_type
            WHERE type_code = CASE transaction_type WHEN 'deposit' THEN 'CSHIN'
                WHEN 'withdrawal' THEN 'CSHOUT' WHEN 'transfer' THEN 'WIRE'
                WHEN 'payment' THEN 'CARD' END) AS transaction_type_id,
           amount, account_balance AS balance_after, NULL::BIGINT AS teller_id,
           transaction_id AS reference_number, false AS is_suspicious,
           transaction_date AT TIME ZONE 'UTC' AS processed_at
    FROM ({STREAM_DROP_REDELIVERIES_SQL}) event
    WHERE transaction_status = 'completed' AND amount <> 0
"""

# The next two queries provide exact baselines for the dashboards' approximate aggregations.

EXACT_AMOUNTS_SQL = f"""
    SELECT {_HOUR} AS hour_start, currency, list(amount ORDER BY amount) AS sorted_values
    FROM ({EVENTS_SQL}) GROUP BY ALL
"""

EXACT_MERCHANT_COUNTS_SQL = f"""
    SELECT merchant_id, count(*) AS events
    FROM ({EVENTS_SQL}) WHERE merchant_id NOTNULL GROUP BY ALL
"""
