"""Date and time expressions.

Sale days arrive as free text; only a strict ``yyyy-MM-dd`` (after trimming
white space) naming a real calendar day is accepted.  Time windows are
half-open ``[start, end)`` pairs of zone-free timestamps holding UTC.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.spaces import strip_white

# Exactly four, two and two ASCII digits, matched after trimming white space;
# year 0000 is not a calendar year.
ISO_DAY_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def sale_day(text: Column | str) -> Column:
    """Parse sale-day text into a DATE, or NULL when it is not a real day.

    The text is trimmed of white space and must then be exactly ``yyyy-MM-dd``
    naming a real calendar day of years 1 to 9999 (``2024-02-30``,
    ``2024-13-45`` and ``0000-01-01`` give NULL).  The trimmed text appears
    only twice in the expression, which matters where Spark evaluates it
    without eliminating common subexpressions, as in filters pushed below an
    aggregate or inferred from a join.
    """
    trimmed = strip_white(text)
    shaped = trimmed.rlike(ISO_DAY_PATTERN)
    return F.when(shaped, F.try_to_date(trimmed, "yyyy-MM-dd"))


def day_start(ts: Column | str) -> Column:
    """Midnight starting the UTC day of ``ts`` as a zone-free timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts).cast("timestamp_ntz")


def previous_day_bounds(ts: Column | str) -> tuple[Column, Column]:
    """The previous full UTC day before ``ts`` as ``(window_start, window_end)``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    end_day = F.to_date(ts)
    return F.date_sub(end_day, 1).cast("timestamp_ntz"), end_day.cast("timestamp_ntz")


def window_for(as_of: datetime | date) -> tuple[datetime, datetime]:
    """Driver-side bounds for one run: literals let Spark push them to the scan."""
    day = as_of.date() if isinstance(as_of, datetime) else as_of
    end = datetime(day.year, day.month, day.day)
    return end - timedelta(days=1), end


def iso_timestamp_text(ts: Column | str) -> Column:
    """ISO 8601 text: seconds always, a six-digit fraction only when non-zero."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    # The value's own text, unlike a date format, does not pass through the session's time zone.
    text = F.translate(ts.cast("string"), " ", "T")
    whole, fraction = F.substring_index(text, ".", 1), F.substring_index(text, ".", -1)
    return F.when(text == whole, text).otherwise(F.concat(whole, F.lit("."), F.rpad(fraction, 6, "0")))


def day_text(day: Column | str) -> Column:
    """A DATE (or the day of a timestamp) written ``yyyy-MM-dd``."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_format(day, "yyyy-MM-dd")


def month_text(day: Column | str) -> Column:
    """Calendar month of a DATE written ``yyyy-MM``."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_format(day, "yyyy-MM")
