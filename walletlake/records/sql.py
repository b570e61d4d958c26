"""DuckDB SQL reference implementations of the record rules, which the tests compare with the Spark results.

The `_REPLAY` queries use recursive CTEs to apply batch dates sequentially. They verify that the single-pass
Spark aggregations produce the same state as incremental daily loads.
"""

COUNTED_ROWS = """
SELECT t.*, coalesce(k.type_name = 'Payment', false) AS is_payment
FROM wallet_transactions t JOIN trans_types k USING (trans_type)
WHERE t.trans_status = 1 AND t.user_id IS NOT NULL
"""

PAYMENTS = f"SELECT * EXCLUDE (is_payment) FROM ({COUNTED_ROWS}) WHERE is_payment"

DISTINCT_PAYMENTS = f"SELECT * EXCLUDE (batch_date), min(batch_date) AS batch_date FROM ({PAYMENTS}) GROUP BY ALL"

DECODED_TRANSACTIONS = """
SELECT t.*, type_name, app_name
FROM wallet_transactions t JOIN trans_types USING (trans_type) LEFT JOIN apps USING (app_id)
WHERE trans_status = 1
"""

DEDUP_TRANSACTIONS = """
SELECT *, count(*) OVER id AS copies, min(batch_date) OVER id AS first_batch_date
FROM wallet_transactions
WHERE trans_id IS NOT NULL
WINDOW id AS (PARTITION BY trans_id)
QUALIFY row_number() OVER (
    PARTITION BY trans_id
    ORDER BY coalesce(trans_status = 1, false) DESC, batch_date DESC, transaction_time DESC, amount DESC,
             trans_status DESC, user_id DESC, app_id DESC, trans_type DESC, pmc_id DESC) = 1
"""

DEMOGRAPHIC_DAY = """
SELECT user_id, batch_date, (year(batch_date) - year(birthdate))::INT AS age, profile_level,
       gender_name AS gender, updated_time
FROM (
    SELECT * FROM user_updates WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, batch_date
        ORDER BY updated_time DESC, gender DESC, profile_level DESC, birthdate DESC) = 1
) JOIN genders USING (gender)
"""

DEMOGRAPHIC_REPLAY = f"""
WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch_date) AS step FROM ({DEMOGRAPHIC_DAY})
), state AS (
    SELECT d.user_id, d.step, s.user_id IS NULL AS is_new, s.updated_time AS stored_time
    FROM days d LEFT JOIN stored_demographic s ON s.user_id = d.user_id
    WHERE d.step = 1
    UNION ALL
    SELECT user_id, step + 1, false,
           CASE WHEN stored_time IS NULL OR stored_time < updated_time THEN updated_time ELSE stored_time END
    FROM state JOIN days USING (user_id, step)
)
SELECT * FROM days JOIN state USING (user_id, step)
"""

DEMOGRAPHIC_CHANGE_LOG = f"""
SELECT user_id, batch_date, is_new, stored_time AS previous_updated_time, age, profile_level, gender, updated_time
FROM ({DEMOGRAPHIC_REPLAY})
WHERE stored_time IS NULL OR stored_time < updated_time
"""

_NEWEST_FIRST = "ORDER BY transaction_time DESC, trans_type DESC, app_id DESC"

DAILY_ACTIVITY = f"""
SELECT user_id, batch_date, max(batch_date) FILTER (is_payment) AS pay_date,
       first(trans_type {_NEWEST_FIRST}) AS last_trans_type,
       first(app_id {_NEWEST_FIRST}) FILTER (is_payment) AS last_pay_app_id,
       list_sort(list_distinct(list(CASE WHEN is_payment THEN pmc_id END))) AS pmc_ids,
       list_sort(list_distinct(list(app_id))) AS app_ids
FROM ({COUNTED_ROWS})
GROUP BY user_id, batch_date
"""

# Each user's state after each of their batch dates; step 0 is the initial state.
ACTIVITY_REPLAY = f"""
WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch_date) AS step FROM ({DAILY_ACTIVITY})
), state AS (
    SELECT user_id, 0::BIGINT AS step, NULL::DATE AS batch_date, s.user_id IS NOT NULL AS is_stored,
           first_active_date, first_pay_date, last_active_date, last_pay_date, last_trans_type, last_pay_app_id,
           list_sort(list_distinct(coalesce(pmc_ids, []))) AS pmc_ids,
           list_sort(list_distinct(coalesce(app_ids, []))) AS app_ids
    FROM stored_activity s FULL JOIN (SELECT DISTINCT user_id FROM days) USING (user_id)
    UNION ALL
    SELECT d.user_id, d.step, d.batch_date, true,
           least(s.first_active_date, d.batch_date), least(s.first_pay_date, d.pay_date),
           greatest(s.last_active_date, d.batch_date), greatest(s.last_pay_date, d.pay_date),
           CASE WHEN s.last_active_date > d.batch_date THEN s.last_trans_type ELSE d.last_trans_type END,
           CASE WHEN d.pay_date IS NULL OR s.last_pay_date > d.pay_date
                THEN s.last_pay_app_id ELSE d.last_pay_app_id END,
           list_sort(list_distinct(s.pmc_ids || d.pmc_ids)), list_sort(list_distinct(s.app_ids || d.app_ids))
    FROM state s JOIN days d ON d.user_id = s.user_id AND d.step = s.step + 1
)
SELECT * FROM state
"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN later.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
    for name in (
        "app_ids",
        "first_active_date",
        "first_pay_date",
        "last_active_date",
        "last_pay_app_id",
        "last_pay_date",
        "last_trans_type",
        "pmc_ids",
    )
)

ACTIVITY_CHANGE_LOG = f"""
WITH replay AS ({ACTIVITY_REPLAY})
SELECT later.user_id, later.batch_date, NOT earlier.is_stored AS is_new, concat_ws(',', {_CHANGED_FIELDS}) AS changed
FROM replay later JOIN replay earlier ON earlier.user_id = later.user_id AND earlier.step = later.step - 1
WHERE changed <> ''
"""

LAST_PAY_APP_GAPS = f"""
SELECT user_id, batch_date,
       first(app_id {_NEWEST_FIRST}) FILTER (is_payment) AS last_pay_app_id,
       max(transaction_time) FILTER (is_payment) AS last_pay_time,
       first(trans_type {_NEWEST_FIRST}) AS newest_type,
       first(app_id {_NEWEST_FIRST}) AS newest_app_id
FROM ({COUNTED_ROWS})
GROUP BY user_id, batch_date
HAVING bool_or(is_payment) AND NOT first(is_payment {_NEWEST_FIRST})
"""

_DURATION_END = "date_trunc('second', event_time) + to_seconds(expire_time)"

DEADLINE = f"CASE WHEN campaign_type = 1 OR expire_date < {_DURATION_END} THEN expire_date ELSE {_DURATION_END} END"

VOUCHER_VALID_DATES = f"""
SELECT e.*, CASE WHEN status = 'USED' THEN event_time ELSE {DEADLINE} END AS valid_date,
       CASE WHEN status = 'USED' THEN 'use_time'
            WHEN campaign_type = 1 OR expire_date < {_DURATION_END} THEN 'expire_date'
            ELSE 'duration' END AS basis
FROM voucher_events e JOIN campaigns USING (campaign_id)
"""

PROMOTION_DAY = f"""
SELECT voucher_code, batch_date, valid_date, campaign_id, customer_id, status
FROM ({VOUCHER_VALID_DATES})
WHERE voucher_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY voucher_code, batch_date
    ORDER BY event_time DESC, status DESC, campaign_id DESC, customer_id DESC) = 1
"""


def _promotion_writes_sql(stored_table: str, sort_direction: str) -> str:
    return f"""
WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY voucher_code ORDER BY batch_date {sort_direction}) AS step
    FROM ({PROMOTION_DAY})
), state AS (
    SELECT d.voucher_code, d.step, s.voucher_code IS NULL AS is_new, s.status AS stored_status
    FROM days d LEFT JOIN {stored_table} s ON s.voucher_code = d.voucher_code
    WHERE d.step = 1
    UNION ALL
    SELECT voucher_code, step + 1, false,
           CASE WHEN is_new OR (stored_status = 'GIVEN' AND status = 'USED') THEN status ELSE stored_status END
    FROM state JOIN days USING (voucher_code, step)
)
SELECT voucher_code, batch_date, is_new, valid_date, campaign_id, customer_id, status
FROM days JOIN state USING (voucher_code, step)
WHERE is_new OR (stored_status = 'GIVEN' AND status = 'USED')
"""


PROMOTION_CHANGE_LOG = _promotion_writes_sql("stored_promotion", "ASC")

_NO_VOUCHERS = "(SELECT '' AS voucher_code, '' AS status WHERE false)"

PROMOTION_ORDER_CONFLICTS = f"""
SELECT * FROM (
    SELECT voucher_code, max(batch_date) AS forward_date, first(status ORDER BY batch_date DESC) AS forward_status
    FROM ({_promotion_writes_sql(_NO_VOUCHERS, "ASC")}) GROUP BY voucher_code
) JOIN (
    SELECT voucher_code, min(batch_date) AS reverse_date, first(status ORDER BY batch_date) AS reverse_status
    FROM ({_promotion_writes_sql(_NO_VOUCHERS, "DESC")}) GROUP BY voucher_code
) USING (voucher_code)
WHERE forward_date <> reverse_date
"""
