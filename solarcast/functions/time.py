"""Time-grid expressions on zone-free (``timestamp_ntz``) columns.

Everything here avoids the session time zone: dates are taken by casting,
hours by rebuilding the timestamp, and literals are built from text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict 'yyyy-MM-dd HH:mm:ss' text: no surrounding white space, no 'T'.
HOUR_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date_value(day) -> _dt.date:
    """Accept a ``date``, ``datetime`` or ISO text and return a ``date``."""
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day)[:10])


def shift_day(day, days: int) -> _dt.date:
    """The date ``days`` days after ``day``."""
    return to_date_value(day) + _dt.timedelta(days=days)


def days_between(first_day, last_day) -> list[_dt.date]:
    """Every date from ``first_day`` to ``last_day``, both included."""
    first = to_date_value(first_day)
    return [first + _dt.timedelta(days=i) for i in range((to_date_value(last_day) - first).days + 1)]


def day_lit(day) -> Column:
    """A DATE literal (a DATE column is returned as it is)."""
    if isinstance(day, Column):
        return day
    return F.lit(to_date_value(day).isoformat()).cast("date")


def midnight(day, days: int = 0) -> Column:
    """00:00 of ``day`` plus ``days`` days, zone-free.

    ``day`` is a date value (giving a literal) or a DATE column.
    """
    if isinstance(day, Column):
        return F.date_add(day, days).cast("timestamp_ntz")
    d = to_date_value(day) + _dt.timedelta(days=days)
    return F.lit(d.isoformat() + " 00:00:00").cast("timestamp_ntz")


def ts_lit(moment) -> Column:
    """A zone-free timestamp literal from text or ``datetime``."""
    text = moment.isoformat(sep=" ") if isinstance(moment, _dt.datetime) else str(moment)
    return F.lit(text).cast("timestamp_ntz")


def day_of(ts) -> Column:
    """Calendar date of a zone-free timestamp."""
    return _col(ts).cast("date")


def hour_start(ts) -> Column:
    """The timestamp truncated to its clock hour, staying zone-free."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def seconds_of_day(ts) -> Column:
    """Seconds since midnight, with fractions."""
    c = _col(ts)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), c)


def on_quarter_grid(ts) -> Column:
    """True when ``ts`` is at minute 0, 15, 30 or 45 with zero seconds and fractions."""
    c = _col(ts)
    return (F.minute(c) % 15 == 0) & (F.extract(F.lit("SECOND"), c) == 0)


def in_day(ts, day) -> Column:
    """Half-open test ``midnight(day) <= ts < midnight(day + 1)`` on bare ``ts``."""
    c = _col(ts)
    return (c >= midnight(day)) & (c < midnight(day, 1))


def clock_window(ts, start_s: int = 0, end_s: int = 23 * 3600 + 59 * 60) -> Column:
    """Clock time in ``[start_s, end_s)`` seconds after midnight."""
    s = seconds_of_day(ts)
    return (s >= start_s) & (s < end_s)


def parse_hour_text(text) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' into a zone-free timestamp.

    NULL, empty, padded or otherwise malformed text, and impossible dates or
    times, give NULL instead of failing.
    """
    c = _col(text)
    well_formed = (F.length(c) == 19) & c.rlike(HOUR_TEXT_PATTERN)
    return F.when(well_formed, c.try_cast("timestamp_ntz"))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return F.floor(micros / F.lit(1_000_000.0)).cast("long")


def on_day_rows(df, ts: str, day):
    """Rows of ``df`` whose ``ts`` falls on ``day``.

    When ``df`` also carries a ``day`` partition column (as written feature
    tables do) the same condition is stated on it, so the scan reads only
    that day's files.
    """
    cond = in_day(ts, day)
    if "day" in df.columns:
        cond = cond & (F.col("day") == day_lit(day))
    return df.filter(cond)


def before_day_rows(df, ts: str, day):
    """Rows of ``df`` with ``ts`` before 00:00 of ``day``, pruning ``day`` partitions too."""
    cond = F.col(ts) < midnight(day)
    if "day" in df.columns:
        cond = cond & (F.col("day") < day_lit(day))
    return df.filter(cond)
