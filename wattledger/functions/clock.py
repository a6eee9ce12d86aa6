"""Timestamp helpers for meter wall-clock times (``timestamp_ntz``) and market feed instants.

All functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column

# Meter timestamps are day-first, such as 31.01.2024 07:00 or 1.2.2024 7:00. The last alternative
# matches any other string and leaves the capture groups empty.
_METER_TIME_PATTERN = (
    r"(?s)\A(?:(\d{1,2})\.(\d{1,2})\.(?!0000)(\d{4}) (\d{1,2}:\d{1,2})\z|.*)"
)
_PADDED_METER_TIME_PATTERN = r"\A\d\d\.\d\d\.(?!0000)\d\d\d\d \d\d:\d\d\z"
_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d(:\d\d)?)\z"
)

_EPOCH = "1970-01-01 00:00:00"


def wall_clock(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO 8601 string."""
    return F.lit(datetime.fromisoformat(text).isoformat()).cast("timestamp_ntz")


def instant(text: str) -> Column:
    """Create a ``timestamp`` literal from an ISO 8601 string, which must include a UTC offset."""
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        raise ValueError(f"{text!r} needs an offset, as in 2024-02-11 15:00:00+00:00")
    return F.lit(parsed.isoformat()).cast("timestamp")


def resolve_now(as_of: str) -> str:
    """Resolve ``now`` to the current UTC time in ISO 8601; return other strings unchanged."""
    return datetime.now(UTC).isoformat(timespec="seconds") if as_of == "now" else as_of


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a UTC offset; return null for other input."""
    return F.when(text.rlike(_INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_meter_time(text: ColumnOrName) -> Column:
    """Parse a day-first meter time as ``timestamp_ntz``; null unless the whole string is valid."""
    # Fast path: most values are zero-padded, and slicing at fixed byte offsets is twice as fast
    # as the regex.
    substr = as_column(text).cast("binary").substr
    dash = F.lit(b"-")
    iso_bytes = F.concat(
        substr(7, 4), dash, substr(4, 2), dash, substr(1, 2), substr(11, 6)
    )
    return (
        F.when(
            as_column(text).rlike(_PADDED_METER_TIME_PATTERN), iso_bytes.cast("string")
        )
        .otherwise(F.regexp_replace(text, _METER_TIME_PATTERN, "$3-$2-$1 $4"))
        .try_cast("timestamp_ntz")
    )


def hour_of_day(local_ts: ColumnOrName) -> Column:
    return F.hour(local_ts).cast("long")


def make_hour_timestamp(day: Column, hour: ColumnOrName) -> Column:
    """Build the ``timestamp_ntz`` for the start of ``hour`` on ``day``."""
    return F.timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def truncate_to_hour(local_ts: ColumnOrName) -> Column:
    """Truncate a wall-clock timestamp to the hour."""
    return make_hour_timestamp(F.to_date(local_ts), F.hour(local_ts))


def delivery_hour(local_ts: ColumnOrName) -> Column:
    """Return the start of a reading's delivery hour: a reading at 08:00 maps to 07:00."""
    return truncate_to_hour(F.timestamp_add("MINUTE", F.lit(-1), local_ts))


def to_epoch_minutes(local_ts: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to whole minutes since 1970-01-01."""
    return (
        (as_column(local_ts) - wall_clock(_EPOCH)).cast("interval minute").cast("long")
    )


def from_epoch_minutes(minutes: ColumnOrName) -> Column:
    """Convert epoch minutes to a wall-clock timestamp; the inverse of :func:`to_epoch_minutes`."""
    return F.timestamp_add("MINUTE", minutes, wall_clock(_EPOCH))


def to_utc_time(ts: ColumnOrName) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), wall_clock(_EPOCH))


def to_utc_date(ts: ColumnOrName) -> Column:
    return F.to_date(to_utc_time(ts))


def truncate_to_utc_hour(ts: ColumnOrName) -> Column:
    """Truncate an instant to the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def local_time(ts: ColumnOrName, zone: str) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in the given time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), to_utc_time(ts))


def to_local_date(ts: ColumnOrName, zone: str) -> Column:
    return F.to_date(local_time(ts, zone))


def format_local_time(ts: ColumnOrName, zone: str) -> Column:
    """Format an instant as local time with a UTC offset, such as ``2024-02-05 14:00:00+01:00``."""
    local_ts = local_time(ts, zone)
    offset = (local_ts - to_utc_time(ts)).cast("long")
    offset_as_ts = F.timestamp_add("SECOND", F.abs(offset), wall_clock(_EPOCH)).cast(
        "string"
    )
    # Only historical offsets that predate standard time have a seconds component.
    offset_text = F.substring(
        offset_as_ts, 12, F.when(offset % 60 == 0, 5).otherwise(8)
    )
    return F.concat(
        local_ts.cast("string"), F.when(offset < 0, "-").otherwise("+"), offset_text
    )
