"""Time functions for timezone-naive reading times and timezone-aware arrival timestamps.

Nothing here depends on the session time zone. Several Spark functions (``date_trunc``,
``date_format``, ``timestampdiff``) convert a ``timestamp_ntz`` through that zone and shift it across
daylight-saving gaps, so wall-clock arithmetic is done in integer microseconds instead.
"""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    find_in_set,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    replace,
    rint,
    split_part,
    substring,
    substring_index,
    timestamp_micros,
    translate,
    try_make_timestamp_ntz,
    unix_micros,
    upper,
    when,
)

from fleettrail.functions.numbers import floor_to

SERVICE_ZONE = "America/Los_Angeles"

SECOND = 1_000_000
MINUTE = 60 * SECOND
DAY = 24 * 60 * MINUTE

# Fast path: most service dates have the exact format 01MAY2025:00:00:00, which is cheaper to parse.
_CANONICAL_SERVICE_DATE_PATTERN = r"\A\d\d[A-Z]{3}20\d\d:00:00:00\z"
_SERVICE_DATE_PATTERN = r"\A\d\d?[A-Za-z]{3}\d{4}:\d\d?:\d\d?:[0-5]?\d\z"
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
# Limit years and offsets to the range of the nanosecond timestamps used by downstream tools.
_YEARS = ("1678", "2261")
_MAX_OFFSET_SECONDS = 9e9

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_service_date(text: Column) -> Column:
    """Parse a service date as ``timestamp_ntz``; null for malformed text and invalid dates."""
    padded_date = lpad(substring_index(text, ":", 1), 9, "0")
    time_parts = [
        split_part(text, lit(":"), lit(part)).cast("int") for part in (2, 3, 4)
    ]
    is_parseable = text.rlike(_SERVICE_DATE_PATTERN) & substring(
        padded_date, 6, 4
    ).between(*_YEARS)
    return when(
        text.rlike(_CANONICAL_SERVICE_DATE_PATTERN),
        _build_timestamp(text, [lit(0)] * 3),
    ).when(is_parseable, _build_timestamp(padded_date, time_parts))


def add_seconds(wall_time: Column, seconds: Column) -> Column:
    """Add fractional seconds to a wall-clock time, rounding to the nearest microsecond."""
    whole_seconds = floor(seconds)
    micros = whole_seconds * SECOND + rint((seconds - whole_seconds) * SECOND).cast(
        "bigint"
    )
    return when(
        F.abs(seconds) <= _MAX_OFFSET_SECONDS, wall_time + micros * expr(_MICROSECOND)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference ``end - start`` in integer microseconds."""
    return call_function("div", end - start, expr(_MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference ``end - start`` in fractional seconds."""
    return micros_between(start, end) / SECOND


def to_micros(wall_time: Column) -> Column:
    """Convert a wall-clock time to microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), wall_time)


def from_micros(micros: Column) -> Column:
    """Inverse of :func:`to_micros`."""
    return expr(_EPOCH) + micros * expr(_MICROSECOND)


def local_time(instant: Column, zone: str = SERVICE_ZONE) -> Column:
    """Convert an instant to wall-clock time in ``zone``."""
    return from_micros(unix_micros(from_utc_timestamp(instant, zone)))


def local_date(instant: Column, zone: str = SERVICE_ZONE) -> Column:
    """Return the calendar date of an instant in ``zone``."""
    return local_time(instant, zone).cast("date")


def end_of_day(day: date, zone: str = SERVICE_ZONE) -> Column:
    """Return the exclusive end of a local day, as a literal to allow predicate pushdown."""
    return lit(datetime.combine(day + timedelta(days=1), time.min, ZoneInfo(zone)))


def day_key(instant: Column, zone: str = SERVICE_ZONE) -> Column:
    """Format the local date as ``YYYYMMDD``, the date key for archives and snapshots."""
    return replace(local_date(instant, zone).cast("string"), lit("-"))


def second_key(instant: Column, zone: str = SERVICE_ZONE) -> Column:
    """Format the local time as ``YYYYMMDD_HHMMSS``, truncating fractional seconds."""
    return translate(
        substring(local_time(instant, zone).cast("string"), 1, 19), " -:", "_"
    )


def floor_instant(instant: Column, minutes: int) -> Column:
    """Round an instant down to a multiple of ``minutes`` in UTC."""
    return timestamp_micros(floor_to(unix_micros(instant), minutes * MINUTE))


def _build_timestamp(text: Column, time_parts: list[Column]) -> Column:
    """Build a ``timestamp_ntz`` from a date prefix like ``01MAY2025`` and hour, minute and second."""
    day = substring(text, 1, 2).cast("int")
    year = substring(text, 6, 4).cast("int")
    month = find_in_set(upper(substring(text, 3, 3)), lit(_MONTHS))
    return try_make_timestamp_ntz(year, month, day, *time_parts)
