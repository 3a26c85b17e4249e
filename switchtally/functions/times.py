"""Timestamp truncation, arithmetic and formatting.

Instants are stored as Spark timestamps. Dates, hours and times without an offset are interpreted
in the *warehouse time zone*. Nothing here depends on ``spark.sql.session.timeZone``.
"""

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TIMEZONE_CONF_KEY = "spark.switchtally.zone"
DEFAULT_TIMEZONE = "Europe/Moscow"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DatetimeLike = datetime | str


def get_warehouse_timezone() -> str:
    """Return the time zone set in ``spark.switchtally.zone``, defaulting to Europe/Moscow."""
    return ZoneInfo(
        SparkSession.active().conf.get(TIMEZONE_CONF_KEY, DEFAULT_TIMEZONE)
    ).key


def as_datetime(value: DatetimeLike) -> datetime:
    """Convert a job parameter to a timezone-aware datetime, treating naive values as warehouse time."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt if dt.tzinfo else dt.replace(tzinfo=ZoneInfo(get_warehouse_timezone()))


def instant(value: DatetimeLike) -> Column:
    """Convert a job parameter to a timestamp literal."""
    return F.lit(as_datetime(value).isoformat()).cast("timestamp")


def local_time_strings(value: DatetimeLike) -> set[str]:
    """Format a job parameter in warehouse time, using both UTC offsets near a transition such as DST."""
    utc_time = as_datetime(value).astimezone(timezone.utc)
    tz = ZoneInfo(get_warehouse_timezone())
    offsets = {
        (utc_time + timedelta(days)).astimezone(tz).utcoffset() for days in (-1, 1)
    }
    return {str((utc_time + offset).replace(tzinfo=None)) for offset in offsets}


def _local_seconds(time: Column | str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(time, get_warehouse_timezone()))


def local_date(time: Column | str) -> Column:
    """Return a timestamp's date in the warehouse time zone."""
    return F.date_from_unix_date(F.floor(_local_seconds(time) / DAY).cast("int"))


def local_hour(time: Column | str) -> Column:
    """Return a timestamp's hour (0 to 23) in the warehouse time zone."""
    return (F.pmod(_local_seconds(time), F.lit(DAY)) / HOUR).cast("int")


def format_local_seconds(seconds: Column) -> Column:
    """Format seconds since 1970-01-01 local time as ``yyyy-MM-dd HH:mm:ss``."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'") + seconds.cast("interval second")
    ).cast("string")


def local_text(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in the warehouse time zone."""
    return format_local_seconds(_local_seconds(time))


def day_key(time: Column | str) -> Column:
    """Return a timestamp's date in the warehouse time zone as an integer yyyyMMdd partition key."""
    date = local_date(time)
    return F.year(date) * 10_000 + F.month(date) * 100 + F.day(date)


def floor_timestamp(time: Column | str, window_seconds: int) -> Column:
    """Floor a timestamp to the start of its ``window_seconds`` window, aligned to warehouse time."""
    seconds_into_window = F.pmod(_local_seconds(time), F.lit(window_seconds))
    return F.timestamp_seconds(F.unix_seconds(time) - seconds_into_window)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of DST transitions."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("bigint") * 1_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time floored to whole seconds; negative if ``end`` is before ``start``."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))
