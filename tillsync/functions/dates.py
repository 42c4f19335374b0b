"""Date and time expressions for the text dates the source system sends.

Bill dates arrive as zoneless text, mostly ``yyyy-MM-dd HH:mm:ss`` and
sometimes with a trailing ``.0``, a bare date or junk.  Two readings are
used throughout:

* the *bill time*: the first 19 characters parsed strictly as
  ``yyyy-MM-dd HH:mm:ss`` in UTC (null when they are not a valid time);
* the *bill day*: the calendar date written ``yyyy-MM-dd`` at the start of
  the text after removing surrounding white space, when followed by nothing
  or by a space or ``T`` and anything (null otherwise).

Everything is expressed with built-in functions so that it stays inside
whole-stage code generation and is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading date of a bill date text, after surrounding white space is removed.
_BILL_DAY_PATTERN = r"(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$"
_EDGE_SPACE = r"^\s+|\s+$"
# A dataset cursor such as 20-Dec-24.
_CURSOR_PATTERN = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bill_time(text: Column | str) -> Column:
    """Timestamp of the first 19 characters read as yyyy-MM-dd HH:mm:ss UTC."""
    head = F.substring(_col(text), 1, 19)
    # The explicit offset makes the reading independent of the session zone.
    return F.try_to_timestamp(
        F.concat(head, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ")
    )


def bill_day(text: Column | str) -> Column:
    """Calendar date written yyyy-MM-dd at the start of the trimmed text."""
    trimmed = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    head = F.regexp_extract(trimmed, _BILL_DAY_PATTERN, 1)
    return F.try_to_date(head, "yyyy-MM-dd")


def day_text(ts: Column | str) -> Column:
    """yyyy-MM-dd text of a timestamp, read in UTC."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyy-MM-dd")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def cursor_date(text: Column | str) -> Column:
    """Read a dataset cursor written dd-MMM-yy, two-digit years in 2000-2099."""
    t = F.trim(_col(text))
    day = F.regexp_extract(t, _CURSOR_PATTERN, 1)
    mon = F.regexp_extract(t, _CURSOR_PATTERN, 2)
    yy = F.regexp_extract(t, _CURSOR_PATTERN, 3)
    return F.try_to_date(
        F.concat_ws("-", day, F.initcap(mon), F.concat(F.lit("20"), yy)), "d-MMM-yyyy"
    )


def cursor_text(day: Column | str) -> Column:
    """Write a date the way dataset cursors hold it (dd-MMM-yy)."""
    return F.date_format(_col(day), "dd-MMM-yy")
