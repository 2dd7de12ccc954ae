"""Built-in column expressions for the school's conventions.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlytics.schema import STATES

US_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
DAY_US = SECONDS_PER_DAY * US_PER_SECOND
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def is_label(state: Column) -> Column:
    """True when the state is exactly one of the three labels; never NULL."""
    return F.coalesce(state.isin(*STATES), F.lit(False))


def starts_with(text: Column, prefix: str) -> Column:
    """Raw prefix test (``_`` and ``%`` are ordinary characters); NULL text is false."""
    return F.coalesce(text.startswith(F.lit(prefix)), F.lit(False))


def int_div(a: Column, b: Column) -> Column:
    """Truncating integer division (SQL ``div``); NULL when b is NULL."""
    return F.call_function("div", a, b)


def truncated_percent(part: Column, whole: Column) -> Column:
    """``floor(100 * part / whole)`` for non-negative counts, as int; NULL when whole is 0."""
    return int_div(part.cast("long") * 100, F.nullif(whole.cast("long"), F.lit(0))).cast("int")


def time_seconds(time_text: Column) -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` string."""
    parts = F.split(time_text, ":")
    return (
        parts.getItem(0).cast("long") * 3600
        + parts.getItem(1).cast("long") * 60
        + parts.getItem(2).cast("long")
    )


def moment_us(date: Column, time_text: Column) -> Column:
    """A zone-free moment (date plus time of day) as microseconds since 1970-01-01."""
    return (F.unix_date(date).cast("long") * SECONDS_PER_DAY + time_seconds(time_text)) * US_PER_SECOND


def moment(date: Column, time_text: Column) -> Column:
    """Date plus an ``HH:MM:SS`` time of day as a timestamp without zone."""
    return F.to_timestamp_ntz(F.concat_ws(" ", date.cast("string"), time_text))


def time_of_day(ts: Column) -> Column:
    """The ``HH:mm:ss`` part of a timestamp without zone."""
    return F.date_format(ts, "HH:mm:ss")


def month_name(month: Column) -> Column:
    """English month name, capitalised and right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM"), 9, " ")


def valid_time_of_day(time_text: Column) -> Column:
    """True for a well-formed 24-hour ``HH:MM:SS`` string."""
    return F.coalesce(time_text.rlike(TIME_PATTERN), F.lit(False))
