"""Time expressions for the text forms the feed stores and shows.

Stored ``created_at`` strings look like ``Thu Mar 14 18:30:29 +05:30 2024``
(weekday not checked against the date), sometimes with a ``+0530`` offset, or
ISO 8601.  Rendering always uses UTC, so sessions must run with a UTC session
time zone (``flockstat.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English abbreviations accepted in the stored text form.
WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Java regular expressions; \z anchors at the very end (no final newline).
TEXT_FORM = (rf"^(?:{WEEKDAYS}) (?:{MONTHS}) [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} "
             r"[+-][0-9]{2}:?[0-9]{2} [0-9]{4}\z")
ISO_FORM = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
            r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(s: Column | str) -> Column:
    """Parse a stored ``created_at`` text into a timestamp; null when unreadable.

    Impossible dates or times, other text, empty and null give null.  The
    weekday is checked to be an English abbreviation but not against the date.
    """
    s = _col(s)
    rest = F.substring(s, 5, 64)
    with_colon = F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss XXX yyyy"))
    without_colon = F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss XX yyyy"))
    return (F.when(s.rlike(TEXT_FORM), F.coalesce(with_colon, without_colon))
            .when(s.rlike(ISO_FORM), s.try_cast("timestamp")))


def format_created_at(ts: Column | str) -> Column:
    """Render a time as ``Sun Nov 02 15:04:05 +00:00 2014`` (UTC, to the second)."""
    return F.date_format(_col(ts), "EEE MMM dd HH:mm:ss '+00:00' yyyy")


def display_time(ts: Column | str) -> Column:
    """Render a time as ``Sun Nov 02 2014 15:04:05 GMT+0000 (UTC)``, or ``Invalid Date``."""
    shown = F.date_format(_col(ts), "EEE MMM dd yyyy HH:mm:ss 'GMT+0000 (UTC)'")
    return F.coalesce(shown, F.lit("Invalid Date"))


def ordinal_suffix(day: Column) -> Column:
    """English ordinal suffix of a day of month: 1st, 2nd, 3rd, 4th, 11th, 21st, ..."""
    return (F.when((day % 100).between(11, 13), F.lit("th"))
            .when(day % 10 == 1, F.lit("st"))
            .when(day % 10 == 2, F.lit("nd"))
            .when(day % 10 == 3, F.lit("rd"))
            .otherwise(F.lit("th")))


def signup_date_text(ts: Column | str) -> Column:
    """Render a time as ``November 2nd 2014, 3:04:05 pm`` (UTC, 12-hour clock)."""
    ts = _col(ts)
    day = F.dayofmonth(ts)
    return F.concat(
        F.date_format(ts, "MMMM "), day.cast("string"), ordinal_suffix(day),
        F.date_format(ts, " yyyy, h:mm:ss "), F.lower(F.date_format(ts, "a")))
