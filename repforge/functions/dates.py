"""Date expressions: report-date parsing, epoch-day keys and weekly cut-offs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month and day at the start of the text, separated by '-' or '/'.
_DATE_PREFIX = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})"

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_date(c) -> Column:
    """Text beginning with ``Y-m-d`` or ``Y/m/d`` (1- or 2-digit month and day) as a date.

    Anything after the day is ignored, so ``'2024-01-05 00:00:00'`` works.
    Other text, impossible dates and NULL give NULL.  Date and timestamp
    inputs are converted directly.
    """
    s = _col(c).cast("string")
    prefix = F.nullif(F.regexp_extract(s, _DATE_PREFIX, 0), F.lit(""))
    return F.try_to_date(F.translate(prefix, "/", "-"), "y-M-d")


def epoch_day_key(c) -> Column:
    """Days since 1970-01-01 of a date or timestamp, as decimal text."""
    return F.unix_date(F.to_date(_col(c))).cast("string")


def cutoff_weekday(control_day, lag: int) -> int:
    """Weekday (Monday = 0) of the cut-off: the control day minus the lag, modulo 7."""
    if isinstance(control_day, str):
        name = control_day.strip().lower()
        if name not in WEEKDAYS:
            raise ValueError(f"unknown weekday {control_day!r}")
        control = WEEKDAYS.index(name)
    else:
        control = int(control_day)
        if not 0 <= control <= 6:
            raise ValueError("weekday number must be 0 (Monday) to 6 (Sunday)")
    return (control - int(lag)) % 7


def _as_date(d) -> _dt.date:
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def cutoff_date(day, control_day="thursday", lag: int = 2, start=None, end=None) -> Column:
    """Weekly reporting cut-off of a date column.

    The cut-off weekday is ``control_day - lag``.  A day maps to the first
    cut-off weekday on or after it; days after the last cut-off in
    ``[start, end]`` take that last one.  Days outside the range, and ranges
    with no cut-off at all, give NULL.  This closed form replaces a sort and
    forward fill over a calendar spine, so it needs no window or join.
    """
    a = cutoff_weekday(control_day, lag)
    d = _col(day)
    nxt = F.date_add(d, F.pmod(F.lit(a) - F.weekday(d), F.lit(7)))
    if start is None or end is None:
        return nxt
    s, e = _as_date(start), _as_date(end)
    if s > e:
        raise ValueError("start must not be after end")
    last = e - _dt.timedelta(days=(e.weekday() - a) % 7)
    if last < s:
        return F.lit(None).cast("date")
    in_range = (d >= F.lit(s)) & (d <= F.lit(e))
    return F.when(in_range, F.least(nxt, F.lit(last)))
