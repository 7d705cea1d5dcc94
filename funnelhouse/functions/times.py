"""Epoch conversion, timestamp parsing and time zone handling.

Every conversion between instants and wall-clock values uses an explicit time zone, so results do
not depend on `spark.sql.session.timeZone`. Parsers return null for invalid input; the loader
decides whether that is an error.
"""

from datetime import UTC, datetime, timedelta
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.numbers import extract_full_match
from funnelhouse.settings import DEFAULT_TIMEZONE

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Minimum and maximum epoch seconds for years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_OFFSET_PATTERN = "Z|[+-][0-9]{2}:[0-9]{2}"
_ANY_TEXT_PATTERN = "(?s:.*)"
# Time zone database entries that Spark does not support.
_UNSUPPORTED_ZONES = {"Factory", "ROC", "localtime", "posixrules"}


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(as_utc(moment))


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside years 1 to 9999, e.g. for epoch millis."""
    return F.when(seconds.between(*_EPOCH_RANGE), F.timestamp_seconds(seconds))


def format_utc(moment: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, returning '' for null."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(moment), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.coalesce(utc_ntz.cast("string"), F.lit(""))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time between two timestamps in fractional units, unaffected by DST changes."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def elapsed_whole_units(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Return `elapsed` in whole units, using integer division to avoid floating-point error."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(to_micros(unit))
    )


def floor_to(moment: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of the interval, aligned to the epoch."""
    seconds = F.unix_seconds(moment)
    return F.timestamp_seconds(seconds - F.pmod(seconds, int(interval.total_seconds())))


def local_date(moment: Column | str, zone: Column | str = DEFAULT_TIMEZONE) -> Column:
    """Return a timestamp's local date in a time zone, given as a zone name or a column."""
    return F.date_from_unix_date(
        F.floor(_local_seconds(moment, zone) / 86_400).cast("int")
    )


def local_hour(moment: Column | str, zone: Column | str) -> Column:
    """Return a timestamp's local hour (0 to 23) in a time zone."""
    return (F.pmod(_local_seconds(moment, zone), 86_400) / 3600).cast("int")


def _local_seconds(moment: Column | str, zone: Column | str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(moment, zone))


def zone_or_default(zone: Column) -> Column:
    """Return the time zone if it exactly matches a supported IANA name, else the default."""
    valid_zones = F.split(F.lit(_zone_names()), " ")
    return F.when(F.array_contains(valid_zones, zone), zone).otherwise(DEFAULT_TIMEZONE)


@cache
def _zone_names() -> str:
    return " ".join(sorted(available_timezones() - _UNSUPPORTED_ZONES))


def parse_lead_time(text: Column | str) -> Column:
    """Parse a lead file timestamp (date, space or 'T', time), ignoring any trailing UTC offset."""
    return _parse_as_utc(
        extract_full_match(
            text, f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}", "Z|[+-][0-9]{2}(?::?[0-9]{2})?"
        )
    )


def parse_status_time(text: Column | str) -> Column:
    """Parse a status file timestamp (date, space or 'T', time), ignoring everything from a '+'."""
    return _parse_as_utc(
        extract_full_match(
            F.substring_index(text, "+", 1), f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}"
        )
    )


def parse_reason_time(text: Column | str) -> Column:
    """A loss-reason file's time: 'yyyy-MM-dd HH:mm:ss', or '5.1.2024 8:07' from a spreadsheet."""
    field_pattern = "([0-9]{1,2})"
    dotted_pattern = rf"{field_pattern}\.{field_pattern}\.(?!0000)([0-9]{{4}}) {field_pattern}:{field_pattern}"
    matched = F.regexp_substr(
        text, F.lit(rf"\A(?:{_DATE_PATTERN} {_TIME_PATTERN}|{dotted_pattern})\z")
    )
    return _parse_as_utc(F.regexp_replace(matched, dotted_pattern, "$3-$2-$1 $4:$5:00"))


def parse_leading_time(text: Column | str) -> Column:
    """Parse a leading 'yyyy-MM-dd HH:mm:ss' as UTC, ignoring any trailing text."""
    return _parse_as_utc(
        extract_full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", _ANY_TEXT_PATTERN)
    )


def parse_since(text: Column) -> Column:
    """Parse a user-entered lower bound: epoch seconds, plain UTC time, or ISO 8601 with offset."""
    return F.coalesce(
        from_epoch(extract_full_match(text, "[0-9]++").try_cast("bigint")),
        F.when(~text.contains("T"), parse_leading_time(text)),
        _parse_iso(text),
    )


def _parse_iso(text: Column) -> Column:
    seconds_pattern = r":[0-9]{2}(?:\.[0-9]{1,6})?"
    matched = extract_full_match(
        text,
        f"{_DATE_PATTERN}(?:[ T][0-9]{{2}}:[0-9]{{2}}(?:{seconds_pattern})?(?:{_OFFSET_PATTERN})?)?",
    )
    with_time = F.regexp_replace(matched, r"\A.{10}\z", "$0T00:00")
    with_seconds = F.regexp_replace(with_time, r"\A.{16}(?!:)", "$0:00")
    with_offset = F.regexp_replace(with_seconds, r"\A.{19}[.0-9]*+\z", "$0Z")
    timestamp = with_offset.try_cast("timestamp")
    return F.when(F.unix_seconds(timestamp).between(*_EPOCH_RANGE), timestamp)


def _parse_as_utc(timestamp_text: Column) -> Column:
    return F.concat(timestamp_text, F.lit("Z")).try_cast("timestamp")
