"""DuckDB SQL reference queries for the quality checks. Tests compare their output with the Spark results."""

from walletlake.schemas import FEEDS, LOOKUPS
from walletlake.sources.sql import DATA_LINES, FEED_ROWS, cell_value_sql, parsed

_UNREADABLE_CELLS = " ".join(
    f"WHEN feed = '{feed.label}' AND cell[{position}] <> '' AND ({cell_value_sql(position, dtype)}) IS NULL THEN {position}"
    for feed in FEEDS
    for position, dtype in enumerate(feed.cells.values(), 1)
)

QUARANTINE_BAD_LINES = f"""
SELECT feed, batch_date, file_name, line_no, line, cells,
       CASE WHEN cells < expected THEN 'too_few_cells' WHEN cells > expected THEN 'too_many_cells'
            ELSE 'unreadable_cell' END AS problem,
       first_bad_cell
FROM (
    SELECT *, len(cell)::INT AS cells, CASE WHEN feed = 'transactions' THEN 8 ELSE 5 END AS expected,
           CASE {_UNREADABLE_CELLS} END AS first_bad_cell
    FROM ({DATA_LINES})
)
WHERE cells <> expected OR first_bad_cell IS NOT NULL
"""

REJECTED_ROWS = """
SELECT feed, batch_date, reason, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY feed, batch_date) AS share
FROM (
    SELECT 'users' AS feed, batch_date,
           CASE WHEN user_id IS NULL THEN 'null_key'
                WHEN gender IN (SELECT gender FROM genders) THEN 'accepted' ELSE 'unknown_gender' END AS reason
    FROM user_updates
    UNION ALL
    SELECT 'transactions', batch_date,
           CASE WHEN user_id IS NULL THEN 'null_key' WHEN trans_status IS DISTINCT FROM 1 THEN 'not_successful'
                WHEN trans_type IN (SELECT trans_type FROM trans_types) THEN 'accepted' ELSE 'unknown_type' END
    FROM wallet_transactions
    UNION ALL
    SELECT 'promotions', batch_date,
           CASE WHEN voucher_code IS NULL THEN 'null_key'
                WHEN campaign_id IN (SELECT campaign_id FROM campaigns) THEN 'accepted' ELSE 'unknown_campaign' END
    FROM voucher_events
)
GROUP BY feed, batch_date, reason
"""

FEED_CALENDAR = f"""
WITH feed_rows AS ({FEED_ROWS}), dates AS (
    SELECT unnest(generate_series(DATE '2021-11-01', max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
    FROM feed_rows
), counts AS (
    SELECT feed, batch_date, count(r.feed) AS row_count
    FROM (SELECT unnest(['users', 'transactions', 'promotions']) AS feed, batch_date FROM dates)
    LEFT JOIN feed_rows r USING (feed, batch_date)
    GROUP BY ALL
)
SELECT *,
       avg(row_count) OVER (PARTITION BY feed ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
           AS week_before_mean,
       min(row_count) OVER (PARTITION BY batch_date) > 0 AS date_complete
FROM counts
"""

FEED_LATENESS = f"""
WITH lags AS (
    SELECT feed, (batch_date - event_time::DATE)::INT AS lag_days, count(*) AS row_count
    FROM ({FEED_ROWS}) GROUP BY ALL
)
SELECT *, (SELECT sum(row_count) FILTER (o.lag_days <= l.lag_days) / sum(row_count)
           FROM lags o WHERE o.feed = l.feed AND o.lag_days IS NOT NULL) AS cumulative_share
FROM lags l
"""

FEED_COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{feed.label}' AS feed, batch_date, '{name}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({name} IS NULL) AS null_count, count(DISTINCT {name}) AS distinct_count
FROM {feed.name} GROUP BY batch_date
""" for feed in FEEDS for name in feed.cells)

UNKNOWN_CODES = " UNION ALL ".join(
    f"""
SELECT '{feed.label}' AS feed, '{name}' AS column_name, {name} AS code, count(*) AS row_count,
       min(batch_date) AS first_date, max(batch_date) AS last_date
FROM {feed.name} ANTI JOIN {lookup.name} USING ({name}) WHERE {name} IS NOT NULL GROUP BY {name}
"""
    for feed in FEEDS
    for lookup in LOOKUPS
    for name in lookup.key
    if name in feed.columns
)

REDELIVERY_PREVIEW = " UNION ALL ".join(f"""(
WITH new AS ({parsed(feed)}), old AS (
    SELECT * FROM {feed.name} WHERE batch_date IN (SELECT batch_date FROM feed_lines WHERE feed = '{feed.label}')
)
SELECT '{feed.label}' AS feed, batch_date, count(*) FILTER (fate = 'kept') AS rows_kept,
       count(*) FILTER (fate = 'dropped') AS rows_dropped, count(*) FILTER (fate = 'added') AS rows_added
FROM (
    SELECT batch_date, 'kept' AS fate FROM (FROM old INTERSECT ALL FROM new)
    UNION ALL SELECT batch_date, 'dropped' FROM (FROM old EXCEPT ALL FROM new)
    UNION ALL SELECT batch_date, 'added' FROM (FROM new EXCEPT ALL FROM old)
)
GROUP BY batch_date
)""" for feed in FEEDS)

STORE_INTEGRITY_AUDIT = """
SELECT 'demographic' AS store, user_id::VARCHAR AS record_key, 'unknown_level' AS issue
FROM stored_demographic ANTI JOIN profile_levels USING (profile_level)
UNION ALL
SELECT 'activity', user_id::VARCHAR, 'no_profile' FROM stored_activity ANTI JOIN stored_demographic USING (user_id)
UNION ALL
SELECT 'activity', user_id::VARCHAR, 'half_pair' FROM stored_activity
WHERE (first_active_date IS NULL) <> (last_active_date IS NULL) OR (first_pay_date IS NULL) <> (last_pay_date IS NULL)
UNION ALL
SELECT 'activity', user_id::VARCHAR, 'dates_out_of_order' FROM stored_activity
WHERE first_active_date > least(first_pay_date, last_pay_date, last_active_date)
   OR first_pay_date > least(last_pay_date, last_active_date) OR last_pay_date > last_active_date
UNION ALL
SELECT 'activity', user_id::VARCHAR, 'pay_app_not_listed' FROM stored_activity
WHERE last_pay_app_id IS NOT NULL AND NOT coalesce(list_contains(app_ids, last_pay_app_id), false)
UNION ALL
SELECT 'promotion', voucher_code, 'no_profile'
FROM stored_promotion ANTI JOIN stored_demographic ON user_id = customer_id
UNION ALL
SELECT 'promotion', voucher_code, 'unknown_campaign' FROM stored_promotion ANTI JOIN campaigns USING (campaign_id)
UNION ALL
SELECT 'promotion', voucher_code, 'odd_status' FROM stored_promotion
WHERE status IS NULL OR status NOT IN ('GIVEN', 'USED')
"""
