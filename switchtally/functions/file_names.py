"""Parse metadata from log file names of the form ``psx_<code>_<yyyy-MM-dd HH:mm:ss>.<txt|csv>``."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchtally.feeds import SLOT_SECONDS, Feed, get_feeds
from switchtally.functions.columns import as_column
from switchtally.functions.time_parsing import CLOCK, ISO_DATE
from switchtally.functions.times import day_key, floor_timestamp, get_warehouse_timezone

_LOG_NAME_PATTERN = rf"(?s)\Apsx_.{{4}}_{ISO_DATE} {CLOCK}\.(?:txt|csv)\z"


def base_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def decode_uri(uri: Column | str) -> Column:
    """Decode a percent-encoded path from Spark's file metadata, treating '+' as a literal."""
    return F.url_decode(F.replace(as_column(uri), F.lit("+"), F.lit("%2B")))


def file_code(file_name: Column | str) -> Column:
    """Extract the switch code from a log file name."""
    return F.substring(file_name, 5, 4)


def parse_file_time(file_name: Column | str) -> Column:
    """Parse the timestamp in a log file name, returning null if the name is invalid."""
    file_name = as_column(file_name)
    local_seconds = F.to_unix_timestamp(
        F.substring(file_name, 10, 19).try_cast("timestamp_ntz")
    )
    timestamp = F.to_utc_timestamp(
        F.timestamp_seconds(local_seconds), get_warehouse_timezone()
    )
    return F.when(file_name.rlike(_LOG_NAME_PATTERN), timestamp)


def parse_file_slot(file_name: Column | str) -> Column:
    """Parse the timestamp in a log file name and floor it to its ten-minute slot."""
    return floor_timestamp(parse_file_time(file_name), SLOT_SECONDS)


def file_day(file_name: Column | str) -> Column:
    """Return the date in a log file name as yyyyMMdd, or 0 if the name is invalid."""
    return F.zeroifnull(day_key(parse_file_time(file_name)))


def lookup_feed_property(
    file_name: Column | str, getter: Callable[[Feed], str]
) -> Column:
    """Look up a feed property by a file's switch code and extension; null if no feed matches both."""
    lookup_json = json.dumps(
        {feed.code + feed.extension: getter(feed) for feed in get_feeds()}
    )
    lookup_map = F.from_json(F.lit(lookup_json), "map<string, string>")
    return F.try_element_at(
        lookup_map,
        F.concat(file_code(file_name), F.substring_index(file_name, ".", -1)),
    )
