"""UTC date and timestamp helpers. All results are independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

from rillworks.functions.binding import let

SECOND = 1
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_AND_MINUTE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}"
_ZONED_TIME = rf"\A{_DATE_AND_MINUTE}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})\z"
_ISO_TIME = rf"\A{_DATE_AND_MINUTE}(:\d{{2}}(\.\d+)?)?(Z|[+-]\d{{2}}(:?\d{{2}})?)?\z"

# Normalize the ISO 8601 basic format to the extended format, and a decimal comma to a decimal point.
_ISO_REWRITES = (
    (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6"),
    (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(?!:)", "$1-$2-$3T$4:$5"),
    (",", "."),
)

# Maps strftime directives to Spark datetime patterns.
_PERCENT_CODES = {
    "%Y": "yyyy",
    "%y": "yy",
    "%m": "MM",
    "%b": "MMM",
    "%B": "MMMM",
    "%d": "dd",
    "%j": "DDD",
    "%a": "EEE",
    "%A": "EEEE",
    "%F": "yyyy-MM-dd",
    "%H": "HH",
    "%I": "hh",
    "%p": "a",
    "%M": "mm",
    "%S": "ss",
}


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), timezone.utc)


def floor_time(instant: Column | str, seconds: int) -> Column:
    """Round ``instant`` down to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(seconds * 1_000_000)))


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(instant) / DAY).cast("int"))


def format_utc(instant: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC with a Spark datetime pattern.

    Uses ``to_csv`` because, unlike ``date_format``, it accepts a time zone.
    """
    return to_csv(
        struct(instant), {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"}
    )


def format_percent(instant: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC with a strftime pattern such as %Y/%m/%d, treating other characters as literals."""
    parts = (
        (
            format_utc(instant, _PERCENT_CODES[part])
            if part in _PERCENT_CODES
            else lit(part.replace("%%", "%"))
        )
        for part in split_strftime_pattern(pattern)
    )
    return concat(*parts)


def split_strftime_pattern(pattern: str) -> list[str]:
    """Split a strftime pattern into directives and literal text, raising ValueError for unsupported directives."""
    parts = re.findall("%.?|[^%]+", pattern, re.DOTALL)
    for part in parts:
        if part.startswith("%") and part not in (*_PERCENT_CODES, "%%"):
            raise ValueError(
                f"the code {part} is not supported; use {' '.join(_PERCENT_CODES)}, or %% for a % sign"
            )
    return parts


def zoned_time(text: Column) -> Column:
    """Parse a timestamp with an explicit UTC offset, returning null if invalid.

    The format is yyyy-MM-ddTHH:mm:ss with up to six fractional digits, followed by Z or an offset such as +05:30.
    """
    return when(text.rlike(_ZONED_TIME), text.try_cast("timestamp"))


def iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    for pattern, replacement in _ISO_REWRITES:
        text = regexp_replace(text, pattern, replacement)
    return let(text, _parse_extended_iso_time)


def _parse_extended_iso_time(text: Column) -> Column:
    with_seconds = regexp_replace(text, rf"\A({_DATE_AND_MINUTE})(?!:)", "$1:00")
    zone_suffix = when(text.rlike(r"T[^Z+-]*\z"), "Z").otherwise("")
    return when(
        text.rlike(_ISO_TIME), concat(with_seconds, zone_suffix).try_cast("timestamp")
    )
