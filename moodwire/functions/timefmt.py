"""Message time conversion.

Message times arrive as epoch seconds with a fraction. The result table stores
them as ``yyyy-MM-dd HH:mm:ss`` text in UTC: the seconds are multiplied by 1000
as a double and truncated toward zero to whole milliseconds, then the
milliseconds are dropped by rounding down to the second. The text is built
with integer arithmetic so it never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Millisecond bounds of years 1 to 9999 (0001-01-01T00:00:00Z .. 9999-12-31T23:59:59.999Z).
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300799999


def epoch_millis(ts_seconds: Column) -> Column:
    """Truncated epoch milliseconds, null when NaN, infinite or outside years 1-9999."""
    scaled = ts_seconds * F.lit(1000.0)
    in_range = (~F.isnan(ts_seconds)) & (scaled >= F.lit(float(MIN_MILLIS) - 1000.0)) & (
        scaled <= F.lit(float(MAX_MILLIS) + 1000.0))
    millis = F.when(in_range, scaled.cast("long"))
    return F.when((millis >= F.lit(MIN_MILLIS)) & (millis <= F.lit(MAX_MILLIS)), millis)


def utc_second_text(ts_seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, or null for an unusable time."""
    millis = epoch_millis(ts_seconds)
    seconds = (millis - F.pmod(millis, F.lit(1000))) / F.lit(1000)
    seconds = seconds.cast("long")
    second_of_day = F.pmod(seconds, F.lit(86400))
    day = ((seconds - second_of_day) / F.lit(86400)).cast("int")
    text = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(day).cast("string"),
        (second_of_day / 3600).cast("int"),
        (F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    )
    return F.when(millis.isNotNull(), text)


def result_day(timestamp_text: Column) -> Column:
    """The date of a result-table timestamp text (its first ten characters)."""
    return F.try_to_date(F.substring(timestamp_text, 1, 10), "yyyy-MM-dd")


def week_monday(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)).cast("int"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    seconds = F.unix_micros(ts)
    day = F.floor(seconds / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(day)


def utc_hour(ts: Column) -> Column:
    """The TIMESTAMP truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_month_of_seconds(ts_seconds: Column) -> Column:
    """``yyyy-MM`` of an epoch-seconds value in UTC."""
    return F.substring(utc_second_text(ts_seconds), 1, 7)
