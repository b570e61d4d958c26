"""DuckDB reference queries for each stream's expected final output, which tests compare with the Spark results."""

from walletlake.plans.sql import ACTIVITY_BACKFILL
from walletlake.records.sql import VOUCHER_VALID_DATES
from walletlake.sources.sql import PARSED_ROWS

STREAM_LANDING = f"""
SELECT feed, batch_date, count(*) AS landed_rows, count(DISTINCT user_id) AS users,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM ({PARSED_ROWS}) GROUP BY ALL
"""

STREAM_DEMOGRAPHIC_UPSERT = """
WITH best AS (
    SELECT user_id, (year(batch_date) - year(birthdate))::INT AS age, profile_level, gender_name AS gender,
           updated_time
    FROM user_updates u JOIN genders USING (gender)
    WHERE user_id IS NOT NULL AND updated_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY updated_time DESC, batch_date DESC, u.gender DESC, profile_level DESC, birthdate DESC) = 1
), written AS (
    SELECT * FROM best b
    WHERE NOT EXISTS (FROM stored_demographic s WHERE s.user_id = b.user_id AND s.updated_time >= b.updated_time)
)
SELECT * FROM written UNION ALL SELECT * FROM stored_demographic ANTI JOIN written USING (user_id)
"""

STREAM_ACTIVITY_UPSERT = ACTIVITY_BACKFILL

STREAM_PROMOTION_UPSERT = f"""
WITH best AS (
    SELECT voucher_code, valid_date, campaign_id, customer_id, status
    FROM ({VOUCHER_VALID_DATES})
    WHERE voucher_code IS NOT NULL AND event_time IS NOT NULL AND status IN ('GIVEN', 'USED')
    QUALIFY row_number() OVER (
        PARTITION BY voucher_code ORDER BY status DESC, event_time, campaign_id, customer_id NULLS FIRST) = 1
), written AS (
    SELECT b.* FROM best b LEFT JOIN stored_promotion s USING (voucher_code)
    WHERE s.voucher_code IS NULL OR (s.status = 'GIVEN' AND b.status = 'USED')
)
SELECT * FROM written UNION ALL SELECT * FROM stored_promotion ANTI JOIN written USING (voucher_code)
"""

STREAM_HOURLY_PAYMENTS = """
SELECT date_trunc('hour', transaction_time) AS hour_start, app_id, count(*) AS attempts,
       count(*) FILTER (trans_status = 1) AS payments,
       coalesce(sum(amount) FILTER (trans_status = 1), 0)::BIGINT AS amount
FROM wallet_transactions JOIN trans_types USING (trans_type)
WHERE type_name = 'Payment' AND transaction_time IS NOT NULL
GROUP BY hour_start, app_id
"""

STREAM_DROP_REPEATS = "SELECT DISTINCT * EXCLUDE (batch_date) FROM wallet_transactions"

STREAM_VOUCHER_REDEMPTIONS = """
SELECT DISTINCT voucher_code, customer_id, g.event_time AS given_time, u.event_time AS used_time,
       (epoch_us(u.event_time) - epoch_us(g.event_time)) // 1000000 AS wait_seconds
FROM voucher_events g JOIN voucher_events u USING (voucher_code, customer_id)
WHERE g.status = 'GIVEN' AND u.status = 'USED'
  AND u.event_time BETWEEN g.event_time AND g.event_time + INTERVAL 720 HOUR
"""

STREAM_USER_SESSIONS = """
WITH marked AS (
    SELECT *, transaction_time > lag(transaction_time) OVER (PARTITION BY user_id ORDER BY transaction_time)
                                 + INTERVAL 30 MINUTE AS opens
    FROM wallet_transactions WHERE user_id IS NOT NULL AND transaction_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY transaction_time) AS session_no
    FROM marked
)
SELECT user_id, min(transaction_time) AS session_start, max(transaction_time) AS session_end,
       count(*) AS attempts, count(*) FILTER (trans_status = 1) AS successes
FROM numbered GROUP BY user_id, session_no
"""
