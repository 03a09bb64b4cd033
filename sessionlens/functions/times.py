"""Column expressions for the log's date and time text.

Action times are wall-clock text without a zone, such as ``2025-05-01 0:05:07``:
month, day, hour, minute and second may have one or two digits, and a
fractional part may follow the seconds.  Parsing is strict about the calendar
(30 February and hour 27 give NULL) and never raises, so one bad row cannot
fail a job.  Times are read in the session time zone, which should be UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTION_TIME_FORMAT = "yyyy-M-d H:m:s"
LOG_DATE_FORMAT = "yyyy-MM-dd"

_FRACTION = r"[.][0-9]+$"
_ACTION_TIME_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
_LOG_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_action_time(c: Column | str) -> Column:
    """Action time text to a whole-second timestamp; bad text gives NULL.

    A fractional part is dropped, not rounded.
    """
    text = F.regexp_replace(_col(c), _FRACTION, "")
    return F.when(text.rlike(_ACTION_TIME_TEXT), F.try_to_timestamp(text, F.lit(ACTION_TIME_FORMAT)))


def parse_log_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a real calendar day to a date, else NULL."""
    text = _col(c)
    return F.when(text.rlike(_LOG_DATE_TEXT), F.try_to_date(text, LOG_DATE_FORMAT))


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL; any other text is kept byte for byte."""
    return F.nullif(_col(c), F.lit(""))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds on the clock, NULL when either is NULL.

    Both are read as wall-clock times, so a change to summer time in the
    session's zone adds or takes no hour.
    """
    zone = F.current_timezone()
    return F.unix_seconds(F.from_utc_timestamp(end, zone)) - F.unix_seconds(F.from_utc_timestamp(start, zone))
