"""Column expressions for event times, ages and trailing windows.

Event times arrive as day-first text, ``dd/MM/yyyy HH:mm``.  A value is
accepted only when it has exactly that shape (two-digit day, month, hour and
minute, four-digit year, ASCII digits, nothing before or after) and names a
real calendar date and clock time.  Anything else parses to NULL.  Times are
wall-clock times without a zone, so results never depend on the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm"
# The exact text shape of a day-first event time; \A and \z anchor the whole
# value so that a trailing newline or space does not slip through.
DAY_FIRST_SHAPE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"
# A day-first reference date such as 12/10/2019.
DAY_FIRST_DATE_FORMAT = "dd/MM/yyyy"
DAY_FIRST_DATE_SHAPE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def _day_first_fields(text: Column) -> tuple[Column, Column, Column]:
    """(valid shape and clock time, ISO date text, ISO time text) of a
    day-first value; the ISO parts are meaningful only when valid."""
    hour, minute = F.substring(text, 12, 2), F.substring(text, 15, 2)
    valid = text.rlike(DAY_FIRST_SHAPE) & (hour <= F.lit("23")) & (minute <= F.lit("59"))
    iso_day = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
                       F.substring(text, 1, 2))
    iso_time = F.concat(hour, F.lit(":"), minute, F.lit(":00"))
    return valid, iso_day, iso_time


def parse_event_day(text: Column | str, fmt: str = DAY_FIRST_FORMAT,
                    shape: str | None = DAY_FIRST_SHAPE) -> Column:
    """Event day of a day-first time text, NULL when the text is not valid.

    For the standard ``dd/MM/yyyy HH:mm`` shape the fields are checked by
    position and the date is rebuilt in ISO order and cast, which rejects
    impossible days such as 31/02 and is cheaper than a pattern-driven parse.
    Other formats go through ``try_to_date``.
    """
    text = _col(text)
    if fmt == DAY_FIRST_FORMAT and shape == DAY_FIRST_SHAPE:
        valid, iso_day, _ = _day_first_fields(text)
        return F.when(valid, iso_day.try_cast("date"))
    day = F.try_to_date(text, fmt)
    return F.when(text.rlike(shape), day) if shape else day


def parse_event_time(text: Column | str, fmt: str = DAY_FIRST_FORMAT,
                     shape: str | None = DAY_FIRST_SHAPE) -> Column:
    """Event time (``timestamp_ntz``, seconds zero) of a day-first time text.

    NULL when the text is not valid.  The value is a wall-clock time; no time
    zone is involved.
    """
    text = _col(text)
    if fmt == DAY_FIRST_FORMAT and shape == DAY_FIRST_SHAPE:
        valid, iso_day, iso_time = _day_first_fields(text)
        day = iso_day.try_cast("date")
        return F.when(valid & day.isNotNull(),
                      F.concat(iso_day, F.lit(" "), iso_time).try_cast("timestamp_ntz"))
    day = parse_event_day(text, fmt, shape)
    return F.when(day.isNotNull(),
                  F.to_timestamp_ntz(F.date_format(F.try_to_timestamp(text, F.lit(fmt)),
                                                   "yyyy-MM-dd HH:mm:ss")))


def parse_reference_date(text: Column | str) -> Column:
    """A strict ``dd/MM/yyyy`` date, NULL unless the text is exactly that and real."""
    text = _col(text)
    return F.when(text.rlike(DAY_FIRST_DATE_SHAPE),
                  F.try_to_date(text, DAY_FIRST_DATE_FORMAT))


def event_age_days(day: Column | str, reference_date: dt.date | str) -> Column:
    """Whole calendar days from an event day to the reference date (int).

    The day before the reference date is 1, the same day 0, later days
    negative.
    """
    return F.datediff(F.lit(as_date(reference_date)), _col(day))


def window_start(reference_date: dt.date, window_days: int) -> Column:
    """Views strictly after this day have ``age < window_days``.

    Windows longer than the calendar start or end at its first or last day.
    """
    day = reference_date.toordinal() - window_days
    day = dt.date.fromordinal(min(max(day, dt.date.min.toordinal()), dt.date.max.toordinal()))
    return F.lit(day.isoformat()).cast("date")


def in_trailing_window(day: Column | str, window_days: int,
                       reference_date: dt.date | str) -> Column:
    """True when ``1 <= age < window_days``: the view lies in the trailing window.

    A window of ``w`` days therefore holds ages 1 to ``w - 1``; views on or
    after the reference date are in no window.  NULL days give false.
    """
    ref = as_date(reference_date)
    day = _col(day)
    inside = (day < F.lit(ref)) & (day > window_start(ref, window_days))
    return F.coalesce(inside, F.lit(False))


def case_page_type(type_col: Column | str, page_type: str, value: Column,
                   condition: Column | None = None,
                   otherwise: Column | None = None) -> Column:
    """``value`` where the type equals ``page_type`` exactly (and ``condition``
    holds), else ``otherwise`` (NULL by default)."""
    test = _col(type_col) == F.lit(page_type)
    if condition is not None:
        test = test & condition
    expr = F.when(test, value)
    return expr.otherwise(otherwise) if otherwise is not None else expr
