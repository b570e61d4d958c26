"""DuckDB reference queries for the exact reports, used by the tests to verify the Spark results.

The queries favor simplicity, using range joins and full-table sorts, so they are only suitable for small datasets.
"""

from walletlake.records.sql import (
    COUNTED_ROWS,
    DEADLINE,
    DEMOGRAPHIC_DAY,
    DISTINCT_PAYMENTS,
    PAYMENTS,
    PROMOTION_DAY,
)

_TODAY = "(SELECT max(batch_date) FROM wallet_transactions)"
_ALL_DATES = (
    "unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE"
)
_IS_LIVE = "status = 'GIVEN' AND valid_date >= TIMESTAMP '2021-11-01'"

FETCH_DAY_RECORDS = " UNION ALL BY NAME ".join(
    f"""
    SELECT '{store}' AS store, {key}::VARCHAR AS record_key, * EXCLUDE ({key}) FROM stored_{store}
    WHERE {key} IN (SELECT {key} FROM ({daily_query}) WHERE batch_date = DATE '2021-11-01')
    """
    for store, key, daily_query in (
        ("demographic", "user_id", DEMOGRAPHIC_DAY),
        ("activity", "user_id", COUNTED_ROWS),
        ("promotion", "voucher_code", PROMOTION_DAY),
    )
)

LOOKUP_STORED_USERS = """
SELECT * FROM stored_activity WHERE user_id IN (SELECT user_id FROM wallet_transactions WHERE trans_status = 1)
"""

LOOKUP_STORED_VOUCHERS = """
SELECT DISTINCT e.batch_date, s.* FROM stored_promotion s JOIN voucher_events e USING (voucher_code)
"""

BATCHED_KEY_LOOKUP = """
SELECT user_id, key_no, (key_no + 999) // 1000 AS batch_no, age, profile_level, gender, updated_time
FROM (
    SELECT DISTINCT user_id, dense_rank() OVER (ORDER BY user_id) AS key_no
    FROM user_updates WHERE user_id IS NOT NULL
) JOIN stored_demographic USING (user_id)
"""

KEY_BATCH_LISTS = """
SELECT batch_date, (key_no + 999) // 1000 AS batch_no, count(*) AS key_count, min(user_id) AS first_key,
       max(user_id) AS last_key, string_agg(user_id::VARCHAR, ',' ORDER BY user_id) AS key_list
FROM (
    SELECT DISTINCT batch_date, user_id, dense_rank() OVER (PARTITION BY batch_date ORDER BY user_id) AS key_no
    FROM wallet_transactions WHERE user_id IS NOT NULL AND trans_status = 1
)
GROUP BY ALL
"""

PROFILE_HISTORY = """
WITH states AS (
    SELECT * FROM user_updates WHERE user_id IS NOT NULL AND updated_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, updated_time ORDER BY gender DESC, profile_level DESC, birthdate DESC) = 1
), starts AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY user_id ORDER BY updated_time)
    QUALIFY row_number() OVER w = 1 OR birthdate IS DISTINCT FROM lag(birthdate) OVER w
         OR profile_level IS DISTINCT FROM lag(profile_level) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w
)
SELECT user_id, (row_number() OVER v)::INT AS version_no, updated_time AS valid_from,
       lead(updated_time) OVER v AS valid_to, birthdate, profile_level, gender
FROM starts
WINDOW v AS (PARTITION BY user_id ORDER BY updated_time)
"""

PROFILE_LEVEL_MOVES = """
SELECT date_trunc('month', updated_time)::DATE AS move_month, from_level, to_level, f.level_name AS from_name,
       t.level_name AS to_name, count(*) AS moves, count(DISTINCT user_id) AS users
FROM (
    SELECT user_id, updated_time, max(profile_level) AS to_level,
           lag(max(profile_level)) OVER (PARTITION BY user_id ORDER BY updated_time) AS from_level
    FROM user_updates JOIN profile_levels USING (profile_level)
    WHERE user_id IS NOT NULL AND updated_time IS NOT NULL
    GROUP BY user_id, updated_time
)
JOIN profile_levels f ON f.profile_level = from_level
JOIN profile_levels t ON t.profile_level = to_level
WHERE from_level <> to_level
GROUP BY ALL
"""

PAYMENTS_BY_LEVEL_AT_TIME = f"""
SELECT transaction_time::DATE AS pay_date, profile_level, count(*) AS payments,
       count(DISTINCT p.user_id) AS payers, coalesce(sum(amount), 0)::BIGINT AS amount
FROM (SELECT * FROM ({DISTINCT_PAYMENTS}) WHERE transaction_time IS NOT NULL) p
ASOF LEFT JOIN (
    SELECT user_id, updated_time, max(profile_level) AS profile_level
    FROM user_updates WHERE updated_time IS NOT NULL GROUP BY ALL
) u ON u.user_id = p.user_id AND u.updated_time <= p.transaction_time
GROUP BY ALL
"""

CUSTOMER_OVERVIEW = f"""
SELECT user_id, age, gender, level_name, last_active_date, last_pay_date, type_name AS last_type_name,
       app_name AS last_pay_app_name, coalesce(list_unique(app_ids), 0)::INT AS app_count,
       (SELECT count(*) FROM stored_promotion WHERE customer_id = user_id AND status = 'USED') AS used_vouchers,
       (SELECT count(*) FROM stored_promotion WHERE customer_id = user_id AND {_IS_LIVE}) AS live_vouchers
FROM (
    SELECT user_id FROM stored_demographic UNION SELECT user_id FROM stored_activity
    UNION SELECT customer_id FROM stored_promotion WHERE customer_id IS NOT NULL
)
LEFT JOIN stored_demographic USING (user_id)
LEFT JOIN stored_activity USING (user_id)
LEFT JOIN profile_levels USING (profile_level)
LEFT JOIN trans_types ON trans_type = last_trans_type
LEFT JOIN apps ON app_id = last_pay_app_id
"""

AUDIENCE_SIZES = """
SELECT grouping(gender, age_band, profile_level)::INT AS rolled_up, gender, age_band, profile_level,
       count(*) AS users, count(last_pay_date) AS payers, count(last_pay_date) / count(*) AS payer_share
FROM (SELECT *, CASE WHEN age BETWEEN 0 AND 119 THEN age // 10 * 10 END AS age_band FROM stored_demographic)
LEFT JOIN stored_activity USING (user_id)
GROUP BY CUBE (gender, age_band, profile_level)
HAVING count(*) > 0
"""

WIN_BACK_AUDIENCE = f"""
SELECT user_id, (DATE '2021-11-01' - last_pay_date)::INT AS days_since_pay, age, gender, last_pay_app_id
FROM stored_demographic JOIN stored_activity USING (user_id)
WHERE age >= 18 AND days_since_pay BETWEEN 30 AND 180
  AND NOT EXISTS (FROM stored_promotion WHERE customer_id = user_id AND {_IS_LIVE})
"""

EXPIRING_VOUCHERS = f"""
SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS vouchers, valid_date AS next_deadline,
       voucher_code AS next_voucher_code, campaign_id AS next_campaign_id
FROM stored_promotion
WHERE customer_id IS NOT NULL AND {_IS_LIVE} AND valid_date < TIMESTAMP '2021-11-08'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_date, voucher_code) = 1
"""

LIFECYCLE_SEGMENTS = f"""
SELECT *, CASE WHEN idle_days >= 90 THEN 'dormant' WHEN idle_days >= 30 THEN 'lapsing'
               WHEN {_TODAY} - first_seen < 30 THEN 'new' ELSE 'active' END AS segment
FROM (
    SELECT user_id, min(seen) AS first_seen, max(seen) AS last_seen, ({_TODAY} - max(seen))::INT AS idle_days
    FROM (
        SELECT user_id, batch_date AS seen FROM ({COUNTED_ROWS})
        UNION ALL SELECT user_id, first_active_date FROM stored_activity
        UNION ALL SELECT user_id, last_active_date FROM stored_activity
    )
    WHERE seen IS NOT NULL
    GROUP BY user_id
)
"""

COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', batch_date)::DATE AS week,
           date_trunc('week', min(batch_date) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM ({COUNTED_ROWS}) ANTI JOIN stored_activity USING (user_id)
), grid AS (
    SELECT cohort_week, unnest(generate_series(0, ({_TODAY} - cohort_week) // 7))::INT AS week_no,
           count(DISTINCT user_id) AS cohort_size
    FROM weeks GROUP BY cohort_week
)
SELECT g.*, count(user_id) AS active_users, count(user_id) / cohort_size AS retention
FROM grid g LEFT JOIN weeks w ON w.cohort_week = g.cohort_week AND w.week = g.cohort_week + 7 * week_no
GROUP BY g.cohort_week, week_no, cohort_size
"""

GROWTH_ACCOUNTING = f"""
WITH remembered AS (
    SELECT user_id, unnest([first_active_date, first_pay_date, last_active_date, last_pay_date]) AS seen
    FROM stored_activity
), users AS (
    SELECT user_id, list(DISTINCT date_trunc('week', seen)::DATE) AS weeks
    FROM (FROM remembered WHERE seen IS NOT NULL UNION ALL SELECT user_id, batch_date FROM ({COUNTED_ROWS}))
    GROUP BY user_id
), calendar AS (
    SELECT DISTINCT date_trunc('week', day)::DATE AS week FROM (SELECT {_ALL_DATES} AS day FROM wallet_transactions)
), grid AS (
    SELECT week, list_contains(weeks, week) AS now, list_contains(weeks, week - 7) AS before,
           list_min(weeks) < week AS known,
           known AND NOT before AND week = (SELECT min(week) FROM calendar) AND (
               last_active_date IS NULL
               OR greatest(first_active_date, first_pay_date, last_active_date, last_pay_date) >= week) AS unsure
    FROM users LEFT JOIN stored_activity USING (user_id), calendar
)
SELECT week, count(*) FILTER (now AND NOT known) AS new,
       CASE WHEN NOT bool_or(now AND unsure) THEN count(*) FILTER (now AND before) END AS retained,
       CASE WHEN NOT bool_or(now AND unsure) THEN count(*) FILTER (now AND known AND NOT before) END AS returned,
       CASE WHEN NOT bool_or(unsure AND NOT now) THEN count(*) FILTER (before AND NOT now) END AS lost,
       count(*) FILTER (now) AS active_users
FROM grid WHERE now OR before OR unsure
GROUP BY week
"""

ACTIVE_USERS_ROLLING = f"""
SELECT as_of, count(DISTINCT user_id) FILTER (batch_date = as_of) AS users_1d,
       count(DISTINCT user_id) FILTER (batch_date > as_of - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d, count(DISTINCT user_id) FILTER (is_payment) AS payers_30d
FROM (SELECT {_ALL_DATES} AS as_of FROM wallet_transactions)
LEFT JOIN ({COUNTED_ROWS}) ON batch_date BETWEEN as_of - 29 AND as_of
GROUP BY as_of
"""

FIRST_PAYMENT_CONVERSION = """
SELECT date_trunc('month', first_active_date)::DATE AS cohort_month, count(*) AS users, count(delay) AS payers,
       count(*) FILTER (delay = 0) AS paid_same_day, count(*) FILTER (delay <= 7) AS paid_in_week,
       count(delay) / count(*) AS conversion, median(delay)::DOUBLE AS median_delay
FROM (
    SELECT *, CASE WHEN first_pay_date IS NOT NULL THEN greatest(first_pay_date - first_active_date, 0) END AS delay
    FROM stored_activity WHERE first_active_date IS NOT NULL
)
GROUP BY cohort_month
"""

ACTIVITY_STREAKS = f"""
WITH days AS (
    SELECT DISTINCT user_id, batch_date,
           batch_date - (dense_rank() OVER (PARTITION BY user_id ORDER BY batch_date))::INT AS island
    FROM ({COUNTED_ROWS})
), streaks AS (
    SELECT user_id, min(batch_date) AS first_day, max(batch_date) AS last_day, count(*) AS days,
           min(batch_date) - lag(max(batch_date)) OVER (PARTITION BY user_id ORDER BY island) - 1 AS pause
    FROM days GROUP BY user_id, island
)
SELECT user_id, sum(days)::INT AS active_days, max(days)::INT AS longest_streak,
       first(first_day ORDER BY days DESC, first_day) AS streak_start,
       max(CASE WHEN last_day = {_TODAY} THEN days ELSE 0 END)::INT AS current_streak,
       coalesce(max(pause), 0)::INT AS longest_break
FROM streaks GROUP BY user_id
"""

RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT user_id, ({_TODAY} - max(batch_date))::INT AS recency_days, count(*) AS payments,
           coalesce(sum(amount), 0)::BIGINT AS spend
    FROM ({DISTINCT_PAYMENTS}) GROUP BY user_id
)
"""

APP_PAYMENT_SUMMARY = """
WITH attempts AS (
    SELECT * EXCLUDE (batch_date), date_trunc('month', min(batch_date))::DATE AS pay_month
    FROM wallet_transactions
    WHERE trans_type IN (SELECT trans_type FROM trans_types WHERE type_name = 'Payment')
    GROUP BY ALL
), months AS (
    SELECT pay_month, app_id, app_name, count(*) AS attempts, count(*) FILTER (trans_status = 1) AS payments,
           count(*) FILTER (trans_status = 1) / count(*) AS success_rate,
           count(DISTINCT user_id) FILTER (trans_status = 1) AS payers,
           coalesce(sum(amount) FILTER (trans_status = 1), 0)::BIGINT AS amount
    FROM attempts LEFT JOIN apps USING (app_id)
    GROUP BY pay_month, app_id, app_name
)
SELECT m.*, m.amount - p.amount AS amount_change
FROM months m
LEFT JOIN months p ON p.app_id IS NOT DISTINCT FROM m.app_id AND p.pay_month + INTERVAL 1 MONTH = m.pay_month
"""

TOP_PAYERS_PER_APP = f"""
SELECT app_id, (row_number() OVER (app ORDER BY spend DESC, user_id))::INT AS place, user_id, payments, spend,
       CASE WHEN sum(spend) OVER app > 0 THEN spend / sum(spend) OVER app END AS spend_share
FROM (
    SELECT app_id, user_id, count(*) AS payments, coalesce(sum(amount), 0)::BIGINT AS spend
    FROM ({DISTINCT_PAYMENTS}) WHERE app_id IS NOT NULL GROUP BY ALL
)
WINDOW app AS (PARTITION BY app_id)
QUALIFY place <= 10
"""

PREFERRED_PAYMENT_CHANNEL = f"""
SELECT user_id, first(pmc_id ORDER BY n DESC, pmc_id) AS main_pmc_id, max(n) / sum(n) AS main_share,
       sum(n)::BIGINT AS payments, count(*)::INT AS channels
FROM (SELECT user_id, pmc_id, count(*) AS n FROM ({DISTINCT_PAYMENTS}) WHERE pmc_id IS NOT NULL GROUP BY ALL)
GROUP BY user_id
"""

APP_AFFINITY = f"""
WITH payers AS (
    SELECT user_id, app_id, count(*) OVER (PARTITION BY app_id) AS n
    FROM (SELECT DISTINCT user_id, app_id FROM ({PAYMENTS}) WHERE app_id IS NOT NULL)
)
SELECT a.app_id AS app_a, b.app_id AS app_b, a.n AS payers_a, b.n AS payers_b, count(*) AS both_payers,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT user_id) FROM payers) / (a.n * b.n) AS lift
FROM payers a JOIN payers b ON a.user_id = b.user_id AND a.app_id < b.app_id
GROUP BY a.app_id, b.app_id, a.n, b.n
"""

FREQUENT_APP_SETS = """
WITH RECURSIVE held AS (
    SELECT user_id, unnest(list_distinct(app_ids)) AS app_id FROM stored_activity
), total AS (
    SELECT count(DISTINCT user_id) AS n FROM held
), members AS (
    SELECT user_id, [app_id] AS app_ids FROM held
    UNION ALL
    SELECT user_id, list_append(app_ids, app_id)
    FROM members JOIN held USING (user_id), total
    WHERE app_id > app_ids[-1] AND len(app_ids) < 4
    QUALIFY 100 * count(*) OVER (PARTITION BY app_ids, app_id) >= greatest(1000, n)
)
SELECT app_ids, len(app_ids)::INT AS set_size, count(*) AS users, count(*) / (FROM total) AS support
FROM members WHERE len(app_ids) > 1 GROUP BY app_ids
"""

_VOUCHER_LIVES = f"""
SELECT campaign_id, event_time AS given_at, used_at, {DEADLINE} AS deadline
FROM (
    SELECT campaign_id, min(event_time) FILTER (status = 'GIVEN') AS event_time,
           min(event_time) FILTER (status = 'USED') AS used_at
    FROM voucher_events WHERE voucher_code IS NOT NULL GROUP BY campaign_id, voucher_code
) JOIN campaigns USING (campaign_id)
"""

CAMPAIGN_FUNNEL = f"""
SELECT campaign_id, count(given_at) AS given, count(given_at) FILTER (used_at IS NOT NULL) AS used,
       count(given_at) FILTER (used_at IS NULL AND deadline::DATE <= (SELECT max(batch_date) FROM voucher_events))
           AS expired,
       count(given_at) FILTER (
           used_at IS NULL AND coalesce(deadline::DATE > (SELECT max(batch_date) FROM voucher_events), true)
       ) AS still_open,
       count(used_at) FILTER (given_at IS NULL) AS used_without_grant, used / nullif(given, 0) AS use_rate
FROM campaigns LEFT JOIN ({_VOUCHER_LIVES}) USING (campaign_id)
GROUP BY campaign_id
"""

OPEN_VOUCHERS_DAILY = f"""
SELECT campaign_id, as_of,
       count(*) FILTER (given_at <= as_of AND coalesce(used_at > as_of, true) AND coalesce(deadline >= as_of, true))
           AS open_vouchers
FROM (SELECT campaign_id, as_of FROM campaigns, (SELECT {_ALL_DATES} AS as_of FROM voucher_events))
LEFT JOIN ({_VOUCHER_LIVES}) USING (campaign_id)
GROUP BY campaign_id, as_of
"""

VOUCHER_PAYMENT_ATTRIBUTION = f"""
SELECT u.*, transaction_time AS payment_time, amount, app_id
FROM (
    SELECT voucher_code, customer_id, event_time, max(campaign_id) AS campaign_id
    FROM voucher_events
    WHERE status = 'USED' AND voucher_code IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
) u
LEFT JOIN ({PAYMENTS})
       ON user_id = customer_id AND transaction_time BETWEEN event_time - INTERVAL 10 MINUTE AND event_time
QUALIFY row_number() OVER (
    PARTITION BY voucher_code, customer_id, event_time ORDER BY transaction_time DESC, amount DESC, app_id DESC) = 1
"""

CAMPAIGN_BEFORE_AFTER = f"""
SELECT campaign_id, count(DISTINCT customer_id) AS recipients,
       count(DISTINCT user_id) FILTER (batch_date < granted) AS payers_before,
       count(DISTINCT user_id) FILTER (batch_date >= granted) AS payers_after,
       coalesce(sum(amount) FILTER (batch_date < granted), 0)::BIGINT AS spend_before,
       coalesce(sum(amount) FILTER (batch_date >= granted), 0)::BIGINT AS spend_after
FROM (
    SELECT campaign_id, customer_id, min(batch_date) AS granted
    FROM voucher_events WHERE status = 'GIVEN' AND campaign_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN ({DISTINCT_PAYMENTS}) ON user_id = customer_id AND batch_date BETWEEN granted - 14 AND granted + 13
WHERE granted - 14 >= (SELECT min(batch_date) FROM wallet_transactions) AND granted + 13 <= {_TODAY}
GROUP BY campaign_id
"""

VOUCHER_MISUSE = """
WITH holders AS (
    SELECT voucher_code, list_distinct(list(customer_id)) AS customers
    FROM (
        SELECT voucher_code, customer_id FROM voucher_events WHERE status = 'GIVEN'
        UNION ALL SELECT voucher_code, customer_id FROM stored_promotion
    )
    GROUP BY voucher_code
)
SELECT voucher_code, count(DISTINCT (customer_id, event_time)) AS uses, uses > 1 AS used_twice,
       bool_and(customers IS NULL) AS no_grant,
       coalesce(bool_or(len(customers) > 0 AND NOT list_contains(customers, customer_id)), false) AS other_customer,
       coalesce(bool_or(event_time > expire_date), false) AS after_expiry
FROM voucher_events LEFT JOIN holders USING (voucher_code) LEFT JOIN campaigns USING (campaign_id)
WHERE status = 'USED' AND voucher_code IS NOT NULL
GROUP BY voucher_code
HAVING used_twice OR no_grant OR other_customer OR after_expiry
"""

VOUCHER_SHARING_RINGS = """
WITH RECURSIVE handlers AS (
    SELECT * FROM (
        SELECT DISTINCT voucher_code, customer_id FROM voucher_events
        WHERE voucher_code IS NOT NULL AND customer_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY voucher_code) BETWEEN 2 AND 20
), reach AS (
    SELECT customer_id, customer_id AS other FROM handlers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r JOIN handlers a ON a.customer_id = r.other JOIN handlers b ON b.voucher_code = a.voucher_code
)
SELECT r.customer_id, min(other) AS ring_id, count(DISTINCT other) AS ring_size,
       count(DISTINCT voucher_code) AS ring_codes
FROM reach r JOIN handlers h ON h.customer_id = r.other
GROUP BY r.customer_id
"""

APPROX_HEAVY_USERS = """
SELECT user_id, count(*) AS rows_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM wallet_transactions WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY 200 * rows_estimate >= total_rows
"""
