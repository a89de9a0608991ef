"""Timestamp expressions that are independent of the session time zone.

`ingest_ts` is an instant (TIMESTAMP) and `record_time` is a local time without a zone (TIMESTAMP_NTZ).
Spark's casts between the two, `date_trunc`, and even timestamp subtraction depend on the session
time zone and its daylight saving rules. These expressions avoid that dependency.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the record times published by both portals.
PORTAL_ZONE = "Europe/Berlin"

MICROS_PER_DAY = 86_400_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DAYS_IN_400_YEARS = 146_097


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_epoch_day(epoch_day: int) -> str:
    """Format days since 1970-01-01 as a Spark date string, including years outside Python's `date` range."""
    cycles, day_in_cycle = divmod(epoch_day, _DAYS_IN_400_YEARS)
    equivalent_date = date(1970, 1, 1) + timedelta(days=day_in_cycle)
    year = equivalent_date.year + 400 * cycles
    return (
        f"{year:04d}-{equivalent_date:%m-%d}"
        if 0 <= year <= 9999
        else f"{year:+05d}-{equivalent_date:%m-%d}"
    )


def ntz_from_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + micros * F.expr("INTERVAL 1 MICROSECOND")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert `timestamp` to a TIMESTAMP_NTZ in UTC."""
    return ntz_from_micros(F.unix_micros(timestamp))


def to_local_ntz(timestamp: Column | str, zone: str) -> Column:
    """Convert `timestamp` to a TIMESTAMP_NTZ in the local time of `zone`."""
    return to_utc_ntz(
        timestamp if zone == "UTC" else F.from_utc_timestamp(timestamp, zone)
    )


def to_utc_date(timestamp: Column | str) -> Column:
    return to_utc_ntz(timestamp).cast("date")


def utc_midnight(day: date) -> Column:
    """Return the timestamp of the start of `day` in UTC."""
    return F.lit(f"{day.isoformat()} 00:00:00Z").cast("timestamp")


def ntz_to_micros(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since 1970-01-01 00:00, with no time zone adjustment."""
    day = timestamp_ntz.cast("date")
    # Casting an interval truncates to whole seconds, so scale by a million first to keep the microseconds.
    micros_of_day = ((timestamp_ntz - day.cast("timestamp_ntz")) * 1_000_000).cast(
        "long"
    )
    return F.unix_date(day) * to_micros(timedelta(days=1)) + micros_of_day


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from `start` to `end`, both TIMESTAMP_NTZ."""
    return (ntz_to_micros(end) - ntz_to_micros(start)) / 1_000_000


def to_epoch_hour(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole hours since 1970-01-01 00:00."""
    return F.unix_date(timestamp_ntz.cast("date")) * 24 + F.hour(timestamp_ntz)


def from_epoch_hour(epoch_hour: Column) -> Column:
    return ntz_from_micros(epoch_hour * to_micros(timedelta(hours=1)))


def hour_start(timestamp_ntz: Column) -> Column:
    return from_epoch_hour(to_epoch_hour(timestamp_ntz))
