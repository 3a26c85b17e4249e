"""Parse and validate switch log lines.

Collectors reorder, add and misspell columns from file to file, so a fixed-schema CSV reader would
silently misalign them. Instead, each file's header is parsed into a small *layout* of column
positions, which is joined to the file's lines. No task needs to hold a whole file.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchtally.feeds import get_feeds
from switchtally.functions.columns import first_matching_label, with_computed
from switchtally.functions.file_names import (
    base_name,
    lookup_feed_property,
    file_code,
    parse_file_time,
)
from switchtally.functions.time_parsing import parse_day_first
from switchtally.functions.times import (
    DatetimeLike,
    instant,
    add_seconds,
    seconds_between,
)
from switchtally.runtime import materialize, spread
from switchtally.schemas import INTEGER_FIELDS, REPORT_FIELDS, SOURCE_FIELD_NAMES

LOG_FIELDS = tuple(name for name in REPORT_FIELDS if name != "source_file")

# How most switches spell the Duration column.
_MISSPELLED_DURATION = "Duartion"

_SIX_INTEGERS = r"\A-?\d+(?:;-?\d+){5}\z"


def parse_feed_slot(file_name: Column) -> Column:
    """Parse the slot from a feed file's base name; return null for any other file."""
    return F.when(
        lookup_feed_property(file_name, lambda feed: feed.code).isNotNull(),
        parse_file_time(file_name),
    )


def parse_file_metadata(headers: DataFrame) -> DataFrame:
    """Derive parsing metadata once per file from its ``file_path`` and ``header``.

    ``layout`` holds the position of each log field and ``width`` the number of columns. The
    layout is null unless the header names every field exactly once. Non-feed files are dropped.
    """
    file_name = base_name("file_path")
    feed_files = with_computed(
        headers.drop("slot"),
        source_file=file_name,
        slot=parse_feed_slot(file_name),
        separator=lookup_feed_property(
            file_name, lambda feed: re.escape(feed.delimiter)
        ),
        switch_zone=lookup_feed_property(file_name, lambda feed: feed.zone),
    ).dropna(subset="slot")

    def normalize_column_name(name: Column) -> Column:
        return F.when(
            name == _MISSPELLED_DURATION, SOURCE_FIELD_NAMES["duration"]
        ).otherwise(name)

    header_names = F.col("titles")
    required_names = F.lit([SOURCE_FIELD_NAMES[field] for field in LOG_FIELDS])
    matched_names = F.filter(
        header_names, lambda name: F.array_contains(required_names, name)
    )
    positions = F.transform(
        required_names,
        lambda name: F.array_position(header_names, name).cast("int") - 1,
    )
    return (
        feed_files.withColumn(
            "titles",
            F.transform(F.split("header", F.col("separator")), normalize_column_name),
        )
        .withColumn(
            "layout",
            F.when(
                F.sort_array(matched_names) == F.sort_array(required_names), positions
            ),
        )
        .withColumn("width", F.size(header_names))
        .drop("header", "titles")
    )


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Join file metadata to ``file_path``, ``line_no``, ``line_text`` rows for ``validate_lines``."""
    first_lines = lines.filter(F.col("line_no") == 1).select(
        "file_path", F.col("line_text").alias("header")
    )
    headers = (
        lines.select("file_path").distinct().join(first_lines, "file_path", "left")
    )
    # Materialize the metadata so Spark knows its size and can broadcast it, avoiding a shuffle join.
    file_metadata = materialize(parse_file_metadata(headers))
    return spread(lines.filter(F.col("line_no") > 1), "file_path", "line_no").join(
        file_metadata, "file_path"
    )


def validate_lines(
    lines_with_metadata: DataFrame, in_switch_zones: bool = False
) -> DataFrame:
    """Parse each line into typed report fields, adding a rejection ``reason`` if it is invalid.

    Log timestamps have no UTC offset. They are parsed in the warehouse time zone or, with
    ``in_switch_zones``, in each switch's local time zone.
    """
    split_lines = with_computed(
        lines_with_metadata, cells=F.split("line_text", F.col("separator"))
    )
    field_sql = {
        field: f"get(cells, layout[{index}])" for index, field in enumerate(LOG_FIELDS)
    }
    raw_integers = {field: F.expr(field_sql[field]) for field in INTEGER_FIELDS}
    zone_column = "switch_zone" if in_switch_zones else None
    has_end = F.expr(field_sql["end_session"]) != ""
    typed = with_computed(
        split_lines,
        plain_digits=F.concat_ws(";", *raw_integers.values()).rlike(_SIX_INTEGERS),
        start_session=parse_day_first(field_sql["start_session"], zone_column),
        end_session=F.when(
            has_end, parse_day_first(field_sql["end_session"], zone_column)
        ),
        **{
            field: raw_integers[field].try_cast(data_type)
            for field, data_type in INTEGER_FIELDS.items()
        },
    )
    cast_failed = reduce(or_, (F.col(field).isNull() for field in INTEGER_FIELDS))
    rejection_rules = {
        "bad_header": F.col("layout").isNull(),
        "field_count": F.size("cells") != F.col("width"),
        "bad_integer": ~F.col("plain_digits") | cast_failed,
        "bad_start": F.col("start_session").isNull(),
        "bad_end": has_end & F.col("end_session").isNull(),
    }
    validated = typed.withColumn("reason", first_matching_label(rejection_rules))
    return validated.drop(
        "cells", "plain_digits", "separator", "switch_zone", "layout", "width"
    )


def select_valid_reports(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Select reports and ``extra_columns`` from valid lines. Counters stay in the switch's unit."""
    return validated.filter(F.col("reason").isNull()).select(
        *REPORT_FIELDS, "slot", *extra_columns
    )


def select_invalid_lines(validated: DataFrame) -> DataFrame:
    """Return non-empty invalid lines verbatim, with their file path, line number and reason."""
    rejected = validated.filter(
        F.col("reason").isNotNull() & (F.col("line_text") != "")
    )
    return rejected.select("file_path", "line_no", "reason", "line_text")


def summarize_feed_files(lines: DataFrame) -> DataFrame:
    """Return one row per feed file with its code, slot and count of non-empty data lines."""
    is_data = (F.col("line_no") > 1) & (F.col("line_text") != "")
    file_name = base_name("file_path")
    return (
        lines.groupBy("file_path")
        .agg(F.count_if(is_data).alias("data_lines"))
        .transform(
            with_computed, code=file_code(file_name), slot=parse_feed_slot(file_name)
        )
        .filter(F.col("slot").isNotNull())
    )


def align_slots(files: DataFrame) -> DataFrame:
    """Group feed files by slot and list the switches missing from each slot.

    Files are matched by timestamp, so a missing file does not affect other slots.
    """
    missing_codes = F.array_except(
        F.lit(sorted(feed.code for feed in get_feeds())), "codes"
    )
    return (
        files.groupBy("slot")
        .agg(
            F.count("*").alias("files"),
            F.collect_set("code").alias("codes"),
            F.sum("data_lines").alias("data_lines"),
        )
        .select(
            "slot",
            "files",
            F.size("codes").alias("switches"),
            F.array_join(missing_codes, ",").alias("missing_codes"),
            (F.size(missing_codes) == 0).alias("is_complete"),
            "data_lines",
        )
    )


def rebase_times(
    reports: DataFrame, files: DataFrame, anchor: DatetimeLike
) -> DataFrame:
    """Shift session and slot timestamps by the offset from the earliest slot in ``files`` to ``anchor``."""
    offset_seconds = files.agg(seconds_between(F.min("slot"), instant(anchor))).scalar()
    shifted_columns = {
        name: add_seconds(name, F.col("shift"))
        for name in ("start_session", "end_session", "slot")
    }
    return (
        reports.withColumn("shift", offset_seconds)
        .withColumns(shifted_columns)
        .drop("shift")
    )
