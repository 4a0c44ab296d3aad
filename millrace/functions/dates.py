"""Helpers for source-system date encodings and Sunday-to-Saturday weeks."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.expressions import Expression, as_column
from millrace.functions.numbers import clamp
from millrace.model import HORIZON_WEEKS

# Date serials count days from this epoch; values outside 1 to MAX_DATE_SERIAL mean "no date".
SERIAL_EPOCH = date(1900, 12, 31)
MAX_DATE_SERIAL = 99999

# The planners interpret the same serial as one day later than the reports do.
PLANNER_EPOCH = date(1901, 1, 1)

# Two-digit years below the pivot map to 20yy, the rest to 19yy.
CENTURY_PIVOT = 30

SECONDS_PER_DAY = 86400


def date_to_serial(day: date) -> int:
    """Convert a date to its serial number."""
    return (day - SERIAL_EPOCH).days


def serial_to_date(serial: Expression, epoch: date = SERIAL_EPOCH) -> Column:
    """Convert a date serial to a date, or null if it is out of range."""
    serial = as_column(serial)
    return F.when(serial.between(1, MAX_DATE_SERIAL), F.date_add(F.lit(epoch), serial))


def planner_serial_to_date(serial: Expression) -> Column:
    """Convert a date serial to a date using the planner epoch."""
    return serial_to_date(serial, PLANNER_EPOCH)


def serial_between(
    serial: str, first: date | None = None, last: date | None = None
) -> Column:
    """Check that a serial is a valid date within the optional, inclusive ``first`` and ``last``.

    Converting the bounds rather than the column allows predicate pushdown to the file scan.
    """
    low = max(date_to_serial(first), 1) if first else 1
    high = min(date_to_serial(last), MAX_DATE_SERIAL) if last else MAX_DATE_SERIAL
    return F.col(serial).between(low, high)


def get_week_start_date(day: date) -> date:
    """Return the Sunday on or before a Python date."""
    return day - timedelta(days=day.isoweekday() % 7)


def week_start(day: Expression) -> Column:
    """Return the Sunday on or before each date."""
    day = as_column(day)
    return F.date_sub(day, F.dayofweek(day) - 1)


def week_end(day: Expression) -> Column:
    """Return the Saturday on or after each date."""
    return F.date_add(week_start(day), 6)


def week_offset(day: Expression, today: date) -> Column:
    """Return a date's offset in weeks from the current week; negative for past weeks."""
    return F.floor(
        F.datediff(as_column(day), F.lit(get_week_start_date(today))) / 7
    ).cast("int")


def weeks_until_due(day: Expression, today: date) -> Column:
    """Return the weeks until a due date. Overdue, null, this week and next week all map to 1."""
    return F.greatest(week_offset(day, today), F.lit(1))


def plan_week(day: Expression, today: date) -> Column:
    """Return a date's planning week, clamped to the horizon. This week and null map to 1."""
    return clamp(week_offset(day, today) + 1, 1, HORIZON_WEEKS)


def plan_week_start(week: Expression, today: date) -> Column:
    """Return the Sunday that starts the given week of the planning horizon."""
    return F.date_add(F.lit(get_week_start_date(today)), (as_column(week) - 1) * 7)


def week_of_year(day: Expression) -> Column:
    """Return the week of the calendar year; week 1 runs from 1 January to the first Saturday."""
    day = as_column(day)
    elapsed_days = F.datediff(day, week_start(F.trunc(day, "year")))
    return (F.floor(elapsed_days / 7) + 1).cast("int")


def parse_yyyymmdd(text: Expression) -> Column:
    """Parse an eight-digit YYYYMMDD date; return null if it is invalid or before 1900."""
    digits = F.regexp_substr(as_column(text), F.lit(r"^(19|[2-9][0-9])[0-9]{6}\z"))
    return F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def parse_mmddyy(text: Expression) -> Column:
    """Parse an MMDDYY date whose leading zero may be missing; return null if it is invalid."""
    digits = F.lpad(F.regexp_substr(as_column(text), F.lit(r"^[0-9]{1,6}\z")), 6, "0")
    century = F.when(
        F.substring(digits, 5, 2).cast("int") < CENTURY_PIVOT, "20"
    ).otherwise("19")
    return F.concat(
        century, F.regexp_replace(digits, "(..)(..)(..)", "$3-$1-$2")
    ).try_cast("date")


def serial_to_seconds(serial: Expression, hhmmss: Expression) -> Column:
    """Convert a date serial and an HHMMSS time to seconds since the serial epoch.

    Returns null unless both are valid. Plain seconds sort and subtract independently of time zone.
    """
    serial = as_column(serial)
    hhmmss = as_column(hhmmss)
    hours = F.floor(hhmmss / 10000)
    minutes = F.floor(hhmmss / 100) % 100
    seconds = hhmmss % 100
    in_range = serial.between(1, MAX_DATE_SERIAL) & hhmmss.between(0, 235959)
    return F.when(
        in_range & (minutes < 60) & (seconds < 60),
        serial.cast("bigint") * SECONDS_PER_DAY + hours * 3600 + minutes * 60 + seconds,
    )


def seconds_to_timestamp(seconds: Expression) -> Column:
    """Convert the output of :func:`serial_to_seconds` to a timestamp without time zone."""
    return start_of_day(SERIAL_EPOCH) + as_column(seconds).cast("interval second")


def start_of_day(day: date) -> Column:
    """Return the start of a day as a timestamp without time zone."""
    return F.lit(day).cast("timestamp_ntz")
