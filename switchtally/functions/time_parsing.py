"""Parse report and log timestamps at second precision.

Spark's cast also accepts date-only, time-only and padded strings, and uses the session time zone for
strings without an offset. The format is therefore checked first, and the cast only validates the
date and time values. Each function takes a column name or other SQL expression.
"""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchtally.functions.times import format_local_seconds, get_warehouse_timezone

ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK = r"\d\d:\d\d:\d\d"
_ISO_TIME = rf"\A{ISO_DATE}[T ]{CLOCK}(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
_DAY_FIRST_TIME = r"(\d\d?)[-./](\d\d?)[-./]((?!0000)\d{4}) (\d\d?:\d\d:\d\d)"
_EPOCH_SECONDS = r"\A\d{10}\z"


def _parse_local_seconds(expr: str) -> str:
    """Build SQL that parses a year-first local time to seconds since 1970-01-01 local time; null if invalid."""
    return f"to_unix_timestamp(try_cast({expr} AS timestamp_ntz))"


def _parse_local_to_utc(expr: str, tz_expr: str | None = None) -> str:
    tz_expr = tz_expr or f"'{get_warehouse_timezone()}'"
    return (
        f"to_utc_timestamp(timestamp_seconds({_parse_local_seconds(expr)}), {tz_expr})"
    )


def _to_year_first(expr: str) -> str:
    # Other formats match the catch-all branch, leaving all capture groups empty and the result unparseable.
    return (
        rf"regexp_replace({expr}, r'(?s)\A(?:{_DAY_FIRST_TIME}|.*)\z', '$3-$2-$1 $4')"
    )


def _current_utc_offset() -> tuple[str, int]:
    """Return the warehouse time zone's current UTC offset, as an ISO string and in seconds."""
    now = datetime.now(ZoneInfo(get_warehouse_timezone()))
    return now.isoformat()[-6:], int(now.utcoffset().total_seconds())


def _iso_fast_path(expr: str) -> str:
    """Build a CASE branch for ISO timestamps with the warehouse's current offset, as in nearly all reports.

    It returns the same result as the general branch in a third of the time by skipping the date-time
    regex: if a 19-character string starts with a four-digit year and casts successfully with a
    fraction appended, every other field must have two digits.
    """
    suffix, offset = _current_utc_offset()
    seconds = _parse_local_seconds(f"concat(substring({expr}, 1, 19), '.0')")
    return rf"""
        WHEN endswith({expr}, '{suffix}') AND {expr} >= '1'
            AND substring({expr}, 5, 1) = '-'
            AND (octet_length({expr}) = 25 OR substring({expr}, 20) RLIKE r'\A\.\d+.{{6}}\z')
        THEN timestamp_seconds({seconds} - ({offset}))"""


def parse_day_first(expr: str, tz_expr: str | None = None) -> Column:
    """Parse ``d-M-yyyy H:mm:ss``, also allowing dots or slashes in the date; null for anything else.

    ``tz_expr`` is an SQL expression for the input's time zone, which defaults to the warehouse's.
    """
    return F.expr(_parse_local_to_utc(_to_year_first(expr), tz_expr))


def parse_report_time(expr: str) -> Column:
    """Parse an ISO timestamp, a day-first timestamp or ten-digit epoch seconds, defaulting to warehouse time.

    Fractional seconds are truncated. Any other input, including padded strings and invalid dates, gives null.
    """
    return F.expr(f"""CASE
        WHEN {expr} IS NULL THEN NULL
        {_iso_fast_path(expr)}
        WHEN {expr} RLIKE r'{_ISO_TIME}' THEN if(
            endswith({expr}, 'Z') OR substring({expr}, -6, 1) IN ('+', '-'),
            timestamp_seconds(unix_seconds(try_cast({expr} AS timestamp_ltz))),
            {_parse_local_to_utc(f"substring({expr}, 1, 19)")})
        WHEN {expr} RLIKE r'{_EPOCH_SECONDS}' THEN timestamp_seconds(try_cast({expr} AS bigint))
        ELSE {_parse_local_to_utc(_to_year_first(expr))} END""")


def format_report_time(time: str) -> Column:
    """Format a timestamp in the standard report format, which round-trips through ``parse_report_time``."""
    suffix, offset = _current_utc_offset()
    return F.concat(
        F.overlay(format_local_seconds(F.unix_seconds(time) + offset), F.lit("T"), 11),
        F.lit(suffix),
    )
