"""UTC time arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH_SECONDS_PATTERN = r"\A(?!0+\z)\d{1,10}\z"
_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """A duration as the text that windows, watermarks and triggers take."""
    return f"{to_microseconds(duration)} microseconds"


def floor_time(time: Column | str, step: timedelta) -> Column:
    """The start of the epoch-aligned period of length ``step`` that holds ``time``."""
    instant = F.unix_micros(time)
    return F.timestamp_micros(instant - F.pmod(instant, to_microseconds(step)))


def to_utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def format_utc_timestamp(time: Column | str) -> Column:
    """A time in whole seconds as 'yyyy-MM-dd HH:mm:ss'."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")


def parse_utc_timestamp(text: Column) -> Column:
    """The reverse of ``utc_text``; null for any other text."""
    return F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_created_at(text: Column) -> Column:
    """When a post was written: epoch seconds other than zero, or ISO 8601 with a zone."""
    return F.when(
        text.rlike(_EPOCH_SECONDS_PATTERN), F.timestamp_seconds(text.try_cast("bigint"))
    ).when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in seconds, with fraction and sign."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
