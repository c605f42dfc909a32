"""Date, local time and time-of-day expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_sub,
    get_json_object,
    lit,
    lpad,
    next_day,
    pmod,
    struct,
    timestamp_add,
    to_json,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column

NO_OFFSET = "NA"
DATE_FORMAT = "yyyy-MM-dd"
DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 86_400

# Inclusive bounds of years 1 to 9999, in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity. The divisor must be positive."""
    dividend = as_column(dividend)
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def local_seconds(
    epoch_ms: ColumnOrName, offset_minutes: ColumnOrName | None = None
) -> Column:
    """Return the local time as whole seconds since 1970-01-01.

    The offset is in minutes west of UTC. UTC is used if the offset is null, omitted or passed as the string `NA`.
    """
    seconds = floor_div(epoch_ms, 1000)
    if offset_minutes is None or (
        isinstance(offset_minutes, str) and offset_minutes == NO_OFFSET
    ):
        return seconds
    return seconds - coalesce(offset_minutes, lit(0)).cast("bigint") * 60


def local_day(
    epoch_ms: ColumnOrName, offset_minutes: ColumnOrName | None = None
) -> Column:
    """Return the local date as days since 1970-01-01. Safe for out-of-range timestamps."""
    return floor_div(local_seconds(epoch_ms, offset_minutes), SECONDS_PER_DAY)


def local_weekday(
    epoch_ms: ColumnOrName, offset_minutes: ColumnOrName | None = None
) -> Column:
    """Return the local ISO weekday (1 = Monday, 7 = Sunday). Epoch day 0 was a Thursday."""
    return (pmod(local_day(epoch_ms, offset_minutes) + 3, 7) + 1).cast("int")


def local_hour(
    epoch_ms: ColumnOrName, offset_minutes: ColumnOrName | None = None
) -> Column:
    """Return the local hour, from 0 to 23."""
    return (pmod(local_seconds(epoch_ms, offset_minutes), SECONDS_PER_DAY) / 3600).cast(
        "int"
    )


def epoch_to_local(
    epoch_ms: ColumnOrName,
    pattern: str = DATE_FORMAT,
    offset_minutes: ColumnOrName | None = None,
) -> Column:
    """Format epoch milliseconds as local time with second precision. Return null outside years 1 to 9999.

    `date_format` would shift times that fall in a DST gap of the session time zone, so patterns other than
    the two ISO formats use `to_json`, which formats without a time zone.
    """
    seconds = local_seconds(epoch_ms, offset_minutes)
    valid_seconds = when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds)
    local_ts = timestamp_add(
        "SECOND", valid_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    if pattern == DATE_FORMAT:
        return local_ts.cast("date").cast("string")
    if pattern == DATE_TIME_FORMAT:
        return local_ts.cast("string")
    json_str = to_json(struct(local_ts.alias("time")), {"timestampNTZFormat": pattern})
    return get_json_object(json_str, "$.time")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for malformed input or invalid dates."""
    text = as_column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def week_start(day: ColumnOrName, first_weekday: str) -> Column:
    """Return the most recent `first_weekday`, such as `Friday`, on or before `day`."""
    return next_day(date_sub(day, 7), first_weekday)


def is_clock_time(text: ColumnOrName) -> Column:
    """Check whether a string is a strict HH:MM time from 00:00 to 24:00. Valid strings sort chronologically."""
    return as_column(text).rlike(r"\A(?:(?:[01][0-9]|2[0-3]):[0-5][0-9]|24:00)\z")


def minute_of_day(text: ColumnOrName) -> Column:
    """Parse an HH:MM string into minutes since midnight, returning null for invalid input."""
    text = as_column(text)
    return when(
        is_clock_time(text),
        text.substr(1, 2).cast("int") * 60 + text.substr(4, 2).cast("int"),
    )


def format_clock_time(minutes: ColumnOrName) -> Column:
    """Format minutes since midnight as HH:MM."""
    minutes = as_column(minutes)
    hour, minute = (
        lpad(part.cast("int").cast("string"), 2, "0")
        for part in (minutes / 60, minutes % 60)
    )
    return concat(hour, lit(":"), minute)
