"""Strict parsing of text cells.

Spark's casts are lenient: they trim whitespace, accept a bare year as a date and drop time zone offsets. A feed
whose format drifts would be ingested with plausible but wrong values, so each cell is validated against a
regex first. The cast still rejects out-of-range values and nonexistent dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The only accepted format for each SQL type.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}


def parse_cell(cell: Column, data_type: str) -> Column:
    """Parse the cell as SQL type `data_type`, returning null if it is missing, empty or malformed."""
    if data_type == "string":
        return F.when(cell != "", cell)
    return F.when(
        cell.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), cell.try_cast(data_type)
    )


def is_malformed(cell: Column, data_type: str) -> Column:
    """Return whether the cell has a non-empty value that `parse_cell` cannot parse."""
    return cell.isNotNull() & (cell != "") & parse_cell(cell, data_type).isNull()
