"""Timestamp expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofweek,
    floor,
    lit,
    month,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from feederlake.functions.basics import bucket_by_upper_bound
from feederlake.policy import DAY_PERIODS

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_BASIC_TIMESTAMP_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"
_FULL_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_LENIENT_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN}(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))(?:Z|([+-]\d\d(?::?\d\d)?))?\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, defaulting to UTC. Invalid input returns null.

    The patterns reject other inputs that Spark's cast accepts, such as a year alone or a time
    without a date (which Spark assigns to today). Week dates and ordinal dates are not supported.
    """
    extended = regexp_replace(
        translate(text, ",", "."), _BASIC_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6"
    )
    local_time = (
        regexp_extract(extended, _LENIENT_TIMESTAMP_PATTERN, 1)
        .try_cast("timestamp_ntz")
        .cast("string")
    )
    zoned_time = concat(
        local_time, lit("UTC"), regexp_extract(extended, _LENIENT_TIMESTAMP_PATTERN, 2)
    )
    return (
        when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .otherwise(zoned_time)
        .try_cast("timestamp")
    )


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket containing `timestamp`."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def slot_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a time bucket."""
    return timestamp_seconds(bucket_index * bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(time_bucket_index(timestamp, HOUR_SECONDS), lit(24)).cast("int")


def year_and_month(timestamp: Column) -> dict[str, Column]:
    """Return the year (`ano`) and month (`mes`) columns for `timestamp`."""
    date = utc_date(timestamp)
    return {"ano": year(date), "mes": month(date)}


def day_period(timestamp: Column) -> Column:
    """Return the period of the day. A null timestamp is classified as night."""
    return bucket_by_upper_bound(utc_hour(timestamp), DAY_PERIODS)


def calendar_features(timestamp: Column, hour_col: str) -> dict[str, Column]:
    """Return columns for the hour, day of week (Sunday is 1) and period of the day."""
    return {
        hour_col: utc_hour(timestamp),
        "dia_semana": dayofweek(utc_date(timestamp)),
        "periodo_dia": day_period(timestamp),
    }


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, after truncating both to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Return `seconds_between` in minutes, rounded to one decimal place."""
    return F.round(seconds_between(start, end) / 60, 1)


def is_at_most_after(later: Column, earlier: Column, seconds: int) -> Column:
    """Return whether `later` is at most `seconds` after `earlier`, with microsecond precision."""
    return unix_micros(later) - unix_micros(earlier) <= seconds * MICROS_PER_SECOND
