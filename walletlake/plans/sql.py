"""DuckDB reference queries for the batch jobs, used by the tests to verify the Spark results.

Queries over a feed subset or parsed text reuse the base query by shadowing the feed table with a CTE of the same name.
"""

from walletlake.records.sql import (
    ACTIVITY_CHANGE_LOG,
    ACTIVITY_REPLAY,
    DAILY_ACTIVITY,
    DEMOGRAPHIC_CHANGE_LOG,
    DEMOGRAPHIC_DAY,
    PROMOTION_CHANGE_LOG,
    PROMOTION_DAY,
)
from walletlake.reports.sql import CUSTOMER_OVERVIEW
from walletlake.schemas import ACTIVITY, DEMOGRAPHIC, FEEDS, PROMOTION, Table
from walletlake.sources.sql import (
    DATA_LINES,
    FEED_ROWS,
    PARSED_PROMOTIONS,
    PARSED_ROWS,
    PARSED_TRANSACTIONS,
    PARSED_USERS,
    parsed,
)

LAND_USERS = PARSED_USERS
LAND_TRANSACTIONS = PARSED_TRANSACTIONS
LAND_PROMOTIONS = PARSED_PROMOTIONS

RELAND_DATES = f"""
WITH old AS (
    SELECT feed, batch_date, count(*) AS n, count(DISTINCT user_id) AS users FROM ({FEED_ROWS}) GROUP BY ALL
), new AS (
    SELECT feed, batch_date, count(p.feed) AS n, count(DISTINCT user_id) AS users
    FROM (SELECT DISTINCT feed, batch_date FROM feed_lines WHERE feed IN ('users', 'transactions', 'promotions'))
    LEFT JOIN ({PARSED_ROWS}) p USING (feed, batch_date)
    GROUP BY ALL
)
SELECT feed, batch_date,
       CASE WHEN old.n IS NULL THEN 'added' WHEN new.n IS NULL THEN 'kept' ELSE 'replaced' END AS outcome,
       coalesce(old.n, 0) AS rows_before, coalesce(new.n, old.n) AS rows_after,
       coalesce(new.users, old.users) AS users_after
FROM old FULL JOIN new USING (feed, batch_date)
"""


def _latest_records_sql(
    stored_table: str, change_log_sql: str, key: str, value_cols: str
) -> str:
    return f"""
SELECT {key}, {value_cols} FROM (SELECT * FROM {stored_table} UNION ALL BY NAME SELECT * FROM ({change_log_sql}))
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_date DESC NULLS LAST) = 1
"""


DEMOGRAPHIC_BACKFILL = _latest_records_sql(
    "stored_demographic",
    DEMOGRAPHIC_CHANGE_LOG,
    "user_id",
    "age, profile_level, gender, updated_time",
)
PROMOTION_BACKFILL = _latest_records_sql(
    "stored_promotion",
    PROMOTION_CHANGE_LOG,
    "voucher_code",
    "valid_date, campaign_id, customer_id, status",
)
ACTIVITY_BACKFILL = f"""
SELECT * EXCLUDE (step, batch_date, is_stored) FROM ({ACTIVITY_REPLAY})
QUALIFY step = max(step) OVER (PARTITION BY user_id)
"""

ACTIVITY_REBUILD_ANY_ORDER = f"""
WITH stored_activity AS (SELECT * FROM stored_activity WHERE false) SELECT * FROM ({ACTIVITY_BACKFILL})
"""

_ON_RUN_DATE = "WHERE batch_date = DATE '2021-11-01'"


def _daily_load_sql(feed: str, store: str, change_log_sql: str, key: str) -> str:
    return f"""
WITH {feed} AS (SELECT * FROM {feed} {_ON_RUN_DATE})
SELECT store.*, CASE WHEN is_new THEN 'inserted' WHEN NOT is_new THEN 'updated' ELSE 'kept' END AS outcome
FROM ({store}) store LEFT JOIN ({change_log_sql}) USING ({key})
"""


DEMOGRAPHIC_DAILY_LOAD = _daily_load_sql(
    "user_updates", DEMOGRAPHIC_BACKFILL, DEMOGRAPHIC_CHANGE_LOG, "user_id"
)
ACTIVITY_DAILY_LOAD = _daily_load_sql(
    "wallet_transactions", ACTIVITY_BACKFILL, ACTIVITY_CHANGE_LOG, "user_id"
)
PROMOTION_DAILY_LOAD = _daily_load_sql(
    "voucher_events", PROMOTION_BACKFILL, PROMOTION_CHANGE_LOG, "voucher_code"
)

PARTIAL_UPSERT_AGES = """
WITH ages AS (
    SELECT user_id, ((SELECT year(max(batch_date)) FROM user_updates)
                     - year(first(birthdate ORDER BY updated_time DESC, birthdate DESC)))::INT AS age
    FROM user_updates WHERE user_id IS NOT NULL AND birthdate IS NOT NULL GROUP BY user_id
)
SELECT user_id, coalesce(a.age, s.age) AS age, profile_level, gender, updated_time,
       CASE WHEN s.user_id IS NULL THEN 'inserted'
            WHEN a.age IS NOT NULL AND a.age IS DISTINCT FROM s.age THEN 'updated' ELSE 'kept' END AS outcome
FROM stored_demographic s FULL JOIN ages a USING (user_id)
"""

RESUME_LOAD = """
SELECT 'demographic' AS store, batch_date FROM user_updates
UNION SELECT 'activity', batch_date FROM wallet_transactions
UNION SELECT 'promotion', batch_date FROM voucher_events
"""

RESUME_AFTER_STOP = f"""
SELECT 'demographic' AS store, user_id::VARCHAR AS record_key, updated_time FROM ({DEMOGRAPHIC_BACKFILL})
UNION ALL BY NAME
SELECT 'activity' AS store, user_id::VARCHAR AS record_key, last_active_date FROM ({ACTIVITY_BACKFILL})
UNION ALL BY NAME
SELECT 'promotion' AS store, voucher_code AS record_key, status FROM ({PROMOTION_BACKFILL})
"""


def _parsed_feeds_sql(where_clause: str) -> str:
    return f"""
user_updates AS (SELECT * FROM ({PARSED_USERS}) {where_clause}),
wallet_transactions AS (SELECT * FROM ({PARSED_TRANSACTIONS}) {where_clause}),
voucher_events AS (SELECT * FROM ({PARSED_PROMOTIONS}) {where_clause})
"""


def _store_report_sql(
    store: str, feed: str, daily_sql: str, key: str, advanced: str
) -> str:
    return f"""
SELECT '{store}' AS store, (SELECT count(*) FROM {feed}) AS landed_rows, count(*) AS day_keys,
       count(*) FILTER (s.{key} IS NULL) AS inserted,
       count(*) FILTER (s.{key} IS NOT NULL AND ({advanced})) AS advanced,
       count(*) FILTER (s.{key} IS NULL) + (SELECT count(*) FROM stored_{store}) AS stored_rows
FROM ({daily_sql}) d LEFT JOIN stored_{store} s ON s.{key} = d.{key}
"""


_NEWER_PROFILE = "s.updated_time IS NULL OR s.updated_time < d.updated_time"
_LATER_ACTIVITY = "s.last_active_date IS NULL OR s.last_active_date < d.batch_date"
_NOW_USED = "s.status = 'GIVEN' AND d.status = 'USED'"

DAILY_RUN = f"""
WITH {_parsed_feeds_sql(_ON_RUN_DATE)}
{_store_report_sql("demographic", "user_updates", DEMOGRAPHIC_DAY, "user_id", _NEWER_PROFILE)}
UNION ALL {_store_report_sql("activity", "wallet_transactions", DAILY_ACTIVITY, "user_id", _LATER_ACTIVITY)}
UNION ALL {_store_report_sql("promotion", "voucher_events", PROMOTION_DAY, "voucher_code", _NOW_USED)}
"""


def _new_key_count_sql(store: str, daily_sql: str, key: str) -> str:
    return f"""(
    SELECT count(*) FROM (
        SELECT min(batch_date) AS first_date FROM ({daily_sql}) ANTI JOIN stored_{store} USING ({key}) GROUP BY {key}
    ) WHERE first_date = run_date
) AS new_{store}"""


CATCH_UP_RUN = f"""
WITH done AS (
    SELECT batch_date FROM feed_lines WHERE feed IN ('users', 'transactions', 'promotions')
    GROUP BY batch_date HAVING count(DISTINCT feed) = 3 AND batch_date >= DATE '2021-11-01'
), {_parsed_feeds_sql("WHERE batch_date IN (FROM done)")}, due AS (
    SELECT unnest(generate_series(DATE '2021-11-01', max(batch_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM feed_lines
)
SELECT run_date, CASE WHEN run_date IN (FROM done) THEN 'done' ELSE 'missing_feed' END AS status,
       (SELECT count(*) FROM ({DATA_LINES}) JOIN done USING (batch_date) WHERE batch_date = run_date) AS landed_rows,
       {_new_key_count_sql("demographic", DEMOGRAPHIC_DAY, "user_id")},
       {_new_key_count_sql("activity", DAILY_ACTIVITY, "user_id")},
       {_new_key_count_sql("promotion", PROMOTION_DAY, "voucher_code")}
FROM due
"""


def _pending_changes_sql(
    store: str, backfill_sql: str, stored_sql: str, key: str
) -> str:
    return f"""
SELECT '{store}' AS store, {key}::VARCHAR AS record_key,
       CASE WHEN {key} IN (SELECT {key} FROM stored_{store}) THEN 'updated' ELSE 'inserted' END AS outcome
FROM (({backfill_sql}) EXCEPT ({stored_sql}))
"""


_TIDY_ACTIVITY = f"SELECT * EXCLUDE (step, batch_date, is_stored) FROM ({ACTIVITY_REPLAY}) WHERE step = 0 AND is_stored"

PENDING_CHANGES = f"""
{_pending_changes_sql("demographic", DEMOGRAPHIC_BACKFILL, "FROM stored_demographic", "user_id")}
UNION ALL {_pending_changes_sql("activity", ACTIVITY_BACKFILL, _TIDY_ACTIVITY, "user_id")}
UNION ALL {_pending_changes_sql("promotion", PROMOTION_BACKFILL, "FROM stored_promotion", "voucher_code")}
"""

# Models the initial refresh, where every membership is reported as 'entered'.
REFRESH_SEGMENTS = f"""
SELECT user_id, segment, 'entered' AS change
FROM (
    SELECT user_id,
           age BETWEEN 18 AND 24 AND last_pay_date > DATE '2021-10-02' AS young_payers,
           last_active_date > DATE '2021-10-02' AND last_pay_date IS NULL AS active_non_payers,
           last_pay_date BETWEEN DATE '2021-05-05' AND DATE '2021-10-02' AS lapsed_payers,
           app_count >= 5 AS explorers,
           used_vouchers >= 2 AS voucher_regulars,
           live_vouchers > 0 AND last_active_date <= DATE '2021-10-02' AS idle_voucher_holders
    FROM ({CUSTOMER_OVERVIEW})
) UNPIVOT (belongs FOR segment IN (COLUMNS(* EXCLUDE (user_id))))
WHERE belongs
"""


def _compaction_report_sql(
    store: str, daily_sql: str, change_log_sql: str, key: str, advanced: str
) -> str:
    return f"""
SELECT '{store}' AS store,
       (SELECT count(*) FROM (SELECT {key} FROM stored_{store} UNION SELECT {key} FROM ({daily_sql}))) AS records,
       (SELECT count(DISTINCT {key}) FROM ({daily_sql}) d JOIN stored_{store} s USING ({key}) WHERE {advanced}) AS advanced,
       (SELECT count(*) FROM stored_{store})
           + (SELECT count(DISTINCT ({key}, date_trunc('month', batch_date))) FROM ({change_log_sql})) AS rows_before
"""


_DATED_AND_NEWER = f"d.updated_time IS NOT NULL AND ({_NEWER_PROFILE})"

COMPACT_STORES = f"""
SELECT *, records AS rows_after FROM (
    {_compaction_report_sql("demographic", DEMOGRAPHIC_DAY, DEMOGRAPHIC_CHANGE_LOG, "user_id", _DATED_AND_NEWER)}
    UNION ALL {_compaction_report_sql("activity", DAILY_ACTIVITY, ACTIVITY_CHANGE_LOG, "user_id", _LATER_ACTIVITY)}
    UNION ALL {_compaction_report_sql("promotion", PROMOTION_DAY, PROMOTION_CHANGE_LOG, "voucher_code", _NOW_USED)}
)
"""


def _erasure_report_sql(table: str, user_col: str, is_feed: bool) -> str:
    return f"""
SELECT '{table}' AS table_name, {"batch_date" if is_feed else "NULL::DATE"} AS batch_date, count(*) AS rows_before,
       count(*) FILTER (asked) AS rows_erased, count(*) FILTER (NOT asked) AS rows_after,
       count(DISTINCT {user_col}) FILTER (asked) AS customers_erased,
       count(DISTINCT {user_col}) FILTER (NOT asked) AS customers_after
FROM (SELECT *, EXISTS (FROM erasure_requests r WHERE r.user_id = t.{user_col}) AS asked FROM {table} t)
{"GROUP BY batch_date" if is_feed else ""}
"""


ERASE_CUSTOMERS = " UNION ALL ".join(
    [
        *(
            _erasure_report_sql(feed.name, feed.user_column, is_feed=True)
            for feed in FEEDS
        ),
        _erasure_report_sql("stored_demographic", "user_id", is_feed=False),
        _erasure_report_sql("stored_activity", "user_id", is_feed=False),
        _erasure_report_sql("stored_promotion", "customer_id", is_feed=False),
    ]
)

_RELANDED_FEEDS = ", ".join(f"""{feed.name} AS (
    FROM {feed.name} WHERE batch_date NOT IN (SELECT batch_date FROM feed_lines WHERE feed = '{feed.label}')
    UNION ALL {parsed(feed)})""" for feed in FEEDS)


def _repair_report_sql(store: str, table: Table, backfill_sql: str) -> str:
    [key] = table.key
    diff_exprs = (
        f"CASE WHEN old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
        for name in sorted(table.values)
    )
    return f"""
SELECT '{store}' AS store, {key}::VARCHAR AS record_key,
       CASE WHEN old.{key} IS NULL THEN 'inserted' WHEN new.{key} IS NULL THEN 'deleted' ELSE 'updated' END AS outcome,
       CASE WHEN outcome = 'updated' THEN concat_ws(',', {", ".join(diff_exprs)}) END AS changed
FROM ({backfill_sql}) old FULL JOIN (WITH {_RELANDED_FEEDS} SELECT * FROM ({backfill_sql})) new USING ({key})
WHERE changed IS DISTINCT FROM ''
"""


REPAIR_AFTER_REDELIVERY = f"""
{_repair_report_sql("demographic", DEMOGRAPHIC, DEMOGRAPHIC_BACKFILL)}
UNION ALL {_repair_report_sql("activity", ACTIVITY, ACTIVITY_BACKFILL)}
UNION ALL {_repair_report_sql("promotion", PROMOTION, PROMOTION_BACKFILL)}
"""
