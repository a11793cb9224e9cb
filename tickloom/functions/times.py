"""UTC timestamp utilities, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def period_start(ts: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period of length `seconds` that contains `ts`."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def period_end(ts: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned period of length `seconds` that contains `ts`."""
    return add_seconds(period_start(ts, seconds), seconds)


def add_seconds(ts: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def sliding_window_ends(ts: Column | str, length: int, slide: int) -> Column:
    """Return an array of the end timestamps of all sliding windows that contain `ts`.

    Unlike `F.window`, exploding this array preserves the DataFrame's partitioning.
    """
    num_windows, remainder = divmod(length, slide)
    if remainder or num_windows < 1:
        raise ValueError("the window length must be a positive multiple of the slide")
    start = period_start(ts, slide)
    return array(
        *(add_seconds(start, slide * (step + 1)) for step in range(num_windows))
    )


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date((unix_seconds(period_start(ts, DAY)) / DAY).cast("int"))


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the UTC week that contains `ts`."""
    day = utc_date(ts)
    return date_sub(day, weekday(day))


def format_clock_time(epoch_seconds: Column) -> Column:
    """Format epoch seconds, rounded down, as a 24-hour UTC time such as 13:05:09."""
    second_of_day = pmod(floor(epoch_seconds % DAY), lit(DAY))
    parts = (
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
    digits = [lpad(part.cast("string"), 2, "0") for part in parts]
    return concat(digits[0], lit(":"), digits[1], lit(":"), digits[2])


def format_minute(ts: Column | str) -> Column:
    """Format `ts` in UTC with minute precision, such as 2019-05-02T13:30Z."""
    hour_minute = substring(format_clock_time(unix_seconds(ts)), 1, len("HH:mm"))
    return concat(utc_date(ts).cast("string"), lit("T"), hour_minute, lit("Z"))


def parse_minute(text: Column) -> Column:
    """Parse the output of `format_minute`. Return null for other formats and invalid timestamps."""
    well_formed = text.rlike(r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}Z\z")
    return when(well_formed, try_to_timestamp(text, lit("yyyy-MM-dd'T'HH:mmX")))
