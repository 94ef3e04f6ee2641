"""Parsing and formatting for tracker timestamps, UTC strings and sync cursors.

Instants are `timestamp_ntz` values in UTC. Nothing here depends on the session time zone.
`date_format` and `date_trunc` are avoided because both convert through that zone and shift
timestamps that fall in its daylight-saving gap.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    date_part,
    expr,
    lit,
    make_dt_interval,
    overlay,
    regexp_like,
    substring,
    timestamp_add,
    translate,
    unix_micros,
    when,
)

# Tracker defaults, overridable per job: the UTC offset of its timestamps and the time zone of its searches.
TRACKER_OFFSET = "+1100"
TRACKER_ZONE = "Pacific/Noumea"

# These patterns match only valid dates and times, and behave identically in Java, Python and RE2.
_YEAR = "(?:[1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_MONTH_AND_DAY = "(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_DATE = f"(?:{_YEAR}-{_MONTH_AND_DAY}|{_LEAP_YEAR}-02-29)"
_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ANY_OFFSET = "(?:Z|[+-](?:(?:0[0-9]|1[0-7]):?[0-5][0-9]|18:?00))"

UTC_TEXT_PATTERN = f"{_DATE} {_TIME_OF_DAY}[.][0-9]{{6}}"

# Casting a timestamp to string drops trailing zeros. Overlaying it on this template restores them.
_PADDED_TIME = "0000-00-00 00:00:00.000000"


def tracker_time_pattern(offset: str | None = None) -> str:
    """Matches times like 2024-03-01T10:59:59.5+1100 that end in `offset`, or in any offset."""
    return f"{_DATE}T{_TIME_OF_DAY}[.][0-9]{{1,6}}{_ANY_OFFSET if offset is None else re.escape(offset)}"


def to_utc_ntz(instant: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("timestamp_ntz'1970-01-01'")
    )


def parse_tracker_time(text: Column, offset: str | None = None) -> Column:
    """Parse `text` to a UTC instant. Return null unless the entire string is a tracker timestamp."""
    is_timestamp = regexp_like(text, lit(rf"\A{tracker_time_pattern(offset)}\z"))
    return when(is_timestamp, to_utc_ntz(text.try_cast("timestamp_ltz")))


def utc_text(instant: Column) -> Column:
    """Format `instant` as `yyyy-MM-dd HH:mm:ss.SSSSSS`, always with six fractional digits."""
    return overlay(lit(_PADDED_TIME), instant.cast("string"), 1)


def utc_text_sql(instant: str) -> str:
    """Return the SQL equivalent of `utc_text` for the expression `instant`."""
    return f"overlay('{_PADDED_TIME}', string({instant}), 1)"


def to_utc_text(text: Column, offset: str | None = None) -> Column:
    """Convert a tracker timestamp to a UTC string, leaving other strings unchanged."""
    return coalesce(utc_text(parse_tracker_time(text, offset)), text)


def floor_to_minute(instant: Column) -> Column:
    return instant - make_dt_interval(secs=date_part(lit("SECOND"), instant))


def to_local_time(instant: Column, zone: str = TRACKER_ZONE) -> Column:
    return convert_timezone(lit("UTC"), lit(zone), instant)


def cursor_text(instant: Column, zone: str = TRACKER_ZONE) -> Column:
    """Format `instant` as `yyyy/MM/dd HH:mm` in `zone` for tracker searches. Seconds are truncated."""
    return translate(
        substring(to_local_time(instant, zone).cast("string"), 1, 16), "-", "/"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal with scale 6."""
    return (end - start).cast("decimal(19,6)")
