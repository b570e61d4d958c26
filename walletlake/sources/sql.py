"""DuckDB SQL reference implementation of inbox parsing, which the tests compare with the Spark results."""

from walletlake.schemas import FEEDS, Feed

DATA_LINES = """
SELECT *, string_split(line, chr(9)) AS cell
FROM feed_lines
WHERE line_no > 1 AND trim(line, ' ' || chr(9)) <> '' AND feed IN ('users', 'transactions', 'promotions')
"""

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_FORMATS = {
    "int": ("INT", r"[+-]?\d+"),
    "bigint": ("BIGINT", r"[+-]?\d+"),
    "date": ("DATE", _DATE_PATTERN),
    "timestamp_ntz": (
        "TIMESTAMP",
        _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    ),
}


def cell_value_sql(position: int, dtype: str) -> str:
    """Build a SQL expression that parses the cell at the 1-based `position` as `dtype`."""
    cell = f"cell[{position}]"
    if dtype == "string":
        return f"nullif({cell}, '')"
    sql_type, pattern = _FORMATS[dtype]
    is_valid = (
        f"regexp_full_match({cell}, '{pattern}') AND NOT starts_with({cell}, '0000-')"
    )
    return f"CASE WHEN {is_valid} THEN try_cast({cell} AS {sql_type}) END"


def parsed(feed: Feed) -> str:
    """Build a query that parses the feed's data lines into typed rows."""
    select_exprs = (
        f"{cell_value_sql(index, dtype)} AS {name}"
        for index, (name, dtype) in enumerate(feed.cells.items(), 1)
    )
    return f"SELECT {', '.join(select_exprs)}, batch_date FROM ({DATA_LINES}) WHERE feed = '{feed.label}'"


def _union_feeds_sql(get_source_sql) -> str:
    return " UNION ALL ".join(
        f"SELECT '{feed.label}' AS feed, batch_date, {feed.user_column} AS user_id, {feed.time_column} AS event_time"
        f" FROM {get_source_sql(feed)}"
        for feed in FEEDS
    )


PARSED_USERS, PARSED_TRANSACTIONS, PARSED_PROMOTIONS = map(parsed, FEEDS)

# Feed, batch date, user ID and event time of every row, from the inbox and the three feed tables respectively.
PARSED_ROWS = _union_feeds_sql(lambda feed: f"({parsed(feed)})")
FEED_ROWS = _union_feeds_sql(lambda feed: feed.name)
