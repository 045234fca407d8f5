"""Creation times: wall clocks with the offset cut off, and their text forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# The search API's bound format, with its fixed offset label.
SEARCH_OFFSET = "-04:00"
REPORT_DATE_FORMAT = "dd/MM/yyyy"

# A local date-time: date, 'T' or space, hours, minutes, seconds of one or two digits and
# an optional fraction of up to six digits.
LOCAL_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{1,2}(\.[0-9]{1,6})?\z"


def cut_offset(text: Column) -> Column:
    """Drop the last six characters (the UTC offset); NULL when six or fewer remain."""
    return F.when(F.length(text) > 6, F.left(text, F.length(text) - 6))


def local_timestamp(created_text: Column) -> Column:
    """Read offset-free creation text as a wall clock, without any zone conversion."""
    return F.when(created_text.rlike(LOCAL_DATETIME_PATTERN), created_text.try_cast("timestamp_ntz"))


def wall_clock(moment: dt.datetime | dt.date) -> Column:
    """A literal of a time without a zone; neither the driver's nor the session's zone shifts it."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def search_bound_text(ts: Column, offset: str = SEARCH_OFFSET) -> Column:
    """A wall clock as the search bound text: milliseconds (cut, not rounded) and an offset.

    Built from the clock's own fields, so hours that a session's zone skips stay as they are.
    """
    text = ts.cast("string")
    millis = F.rpad(F.substring(text, 21, 3), 3, "0")
    return F.concat(F.translate(F.substring(text, 1, 19), " ", "T"), F.lit("."), millis, F.lit(offset))


def report_date_text(ts: Column) -> Column:
    """The date of a wall clock as day/month/year."""
    return F.date_format(ts, REPORT_DATE_FORMAT)


# Reference SQL (DuckDB) over staging.
SEARCH_BOUND_TEXT_SQL = """
SELECT batch_id, row_id, strftime(created_at, '%Y-%m-%dT%H:%M:%S.%g') || '-04:00' AS bound FROM staging"""

REPORT_DATE_TEXT_SQL = "SELECT batch_id, row_id, strftime(created_at, '%d/%m/%Y') AS date_text FROM staging"
