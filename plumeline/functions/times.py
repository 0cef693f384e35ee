"""Column expressions for reading times out of feed text.

The feeds write times in three layouts: an ordinal day (``2005-068T09:08:02``),
a date with a space (``2005-03-09 09:08:02``) and a date with a ``T``
(``2005-03-09T09:08:02``), each with an optional fraction of up to six digits.
Plan start times may also carry ``Z`` or an offset such as ``-05:00``.

Parsing goes through ``try_make_timestamp_ntz`` on fields cut at fixed
positions once a regex has checked the layout, so it
never depends on the session time zone and never raises: text outside the
layouts, or with impossible fields, gives NULL. Callers decide whether a NULL
from non-NULL text is an error (see :mod:`plumeline.functions.strict`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordinal day layout: year, day of year, 'T', clock time, optional fraction.
ORDINAL_PATTERN = r"^\d{4}-\d{3}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
# Calendar layout: year-month-day, a space or 'T', clock time, optional fraction.
CALENDAR_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
# Zone suffix an instant may carry: Z, or an offset such as -05:00, +0530 or +05.
ZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"

MICROS_PER_SECOND = 1_000_000


def _digits(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _seconds(text: Column, pos: int, zone: Column | None) -> Column:
    """Seconds with their fraction, from ``pos`` up to the zone suffix."""
    tail = F.length(text) - pos + 1
    if zone is not None:
        tail = tail - F.length(zone)
    return F.substring(text, F.lit(pos), tail).try_cast("decimal(8,6)")


def _make_ntz(year, month, day, hour, minute, second) -> Column:
    return F.call_function(
        "try_make_timestamp_ntz", year, month, day, hour, minute, second
    )


def _wallclock_parts(text: Column, zone: Column | None) -> Column:
    """Wall-clock time of text in either layout, ignoring a zone suffix already split off.

    Fields sit at fixed positions once the layout regex has matched, so
    they are cut with ``substring``; only the layout check is a regex.
    """
    suffix = rf"{ZONE_PATTERN}?\z" if zone is not None else r"\z"
    year = _digits(text, 1, 4)

    day_of_year = _digits(text, 6, 3)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_year = F.when(leap, F.lit(366)).otherwise(F.lit(365))
    day = F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day_of_year - 1)
    ordinal = F.when(
        text.rlike(ORDINAL_PATTERN + suffix) & (year >= 1)
        & day_of_year.between(F.lit(1), days_in_year),
        _make_ntz(F.year(day), F.month(day), F.dayofmonth(day), _digits(text, 10, 2),
                  _digits(text, 13, 2), _seconds(text, 16, zone)),
    )
    calendar = F.when(
        text.rlike(CALENDAR_PATTERN + suffix),
        _make_ntz(year, _digits(text, 6, 2), _digits(text, 9, 2), _digits(text, 12, 2),
                  _digits(text, 15, 2), _seconds(text, 18, zone)),
    )
    return F.when(F.substring(text, 9, 1) == "T", ordinal).otherwise(calendar)


def wallclock(text: Column) -> Column:
    """Text in one of the three layouts as a wall-clock ``timestamp_ntz``.

    A zone suffix is not part of these layouts, so text with one gives NULL.
    """
    return _wallclock_parts(text, None)


def _offset_seconds(zone: Column) -> Column:
    """Seconds east of UTC of a zone suffix; 0 for none or ``Z``, NULL beyond 15:59."""
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    hours = F.substring(digits, 1, 2).try_cast("int")
    minutes = F.coalesce(F.nullif(F.substring(digits, 3, 2), F.lit("")).try_cast("int"), F.lit(0))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when((zone == "") | (zone == "Z"), F.lit(0)).when(
        (hours <= 15) & (minutes <= 59), sign * (hours * 3600 + minutes * 60))


MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def ntz_micros(ts: Column) -> Column:
    """Microseconds from the epoch of a wall-clock time, read as UTC.

    Built from the date and clock fields, so no session zone is involved.
    """
    seconds_of_day = F.hour(ts) * 3600 + F.minute(ts) * 60
    fraction = (F.date_part(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("long")
    return (F.unix_date(F.to_date(ts)).cast("long") * MICROS_PER_DAY
            + seconds_of_day.cast("long") * MICROS_PER_SECOND + fraction)


def seconds_between(time: Column, other: Column) -> Column:
    """Seconds from ``other`` to ``time``, exact to the microsecond."""
    micros = (ntz_micros(time) - ntz_micros(other)).cast("decimal(18,0)")
    return (micros / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")


def add_micros(ts: Column, micros: Column) -> Column:
    """A wall-clock time moved by a number of microseconds, without any zone."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def ntz_from_micros(micros: Column) -> Column:
    """The wall-clock time ``micros`` after the epoch."""
    days = F.floor(micros / MICROS_PER_DAY).cast("int")
    midnight = F.date_from_unix_date(days).cast("timestamp_ntz")
    return add_micros(midnight, micros - days.cast("long") * MICROS_PER_DAY)


def instant(text: Column) -> Column:
    """Text in one of the three layouts as an instant (``timestamp``).

    A written ``Z`` or offset is honoured; text without one is UTC.
    """
    zone = F.regexp_extract(text, ZONE_PATTERN + r"\z", 1)
    local = _wallclock_parts(text, zone)
    micros = ntz_micros(local) - _offset_seconds(zone).cast("long") * MICROS_PER_SECOND
    return F.timestamp_micros(micros)


def utc_wallclock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``."""
    return ntz_from_micros(F.unix_micros(ts))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(utc_wallclock(ts))


def calendar_year(ts: Column) -> Column:
    return F.year(ts)


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(ts)


def iso_week_year(ts: Column) -> Column:
    """ISO-8601 week-based year (the year of the week's Thursday)."""
    return F.extract(F.lit("YEAROFWEEK"), ts)


def midpoint(first: Column, last: Column) -> Column:
    """``first + (last - first) / 2`` to the microsecond, an odd half rounded to even.

    For wall-clock (``timestamp_ntz``) times with ``first <= last``.
    """
    span = ntz_micros(last) - ntz_micros(first)
    half = F.shiftright(span, 1)
    odd_half = (span.bitwiseAND(F.lit(1)) == 1) & (half.bitwiseAND(F.lit(1)) == 1)
    rounded = half + F.when(odd_half, F.lit(1)).otherwise(F.lit(0))
    return add_micros(first, rounded)
