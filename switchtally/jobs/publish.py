"""Jobs that publish switch log files to the report topic."""

import re
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.feeds import SLOT_SECONDS
from switchtally.functions.file_names import base_name, parse_file_time
from switchtally.functions.times import DatetimeLike, as_datetime, add_seconds
from switchtally.jobs.log_intake import process_new_files
from switchtally.operators.log_lines import (
    select_invalid_lines,
    rebase_times,
    select_valid_reports,
)
from switchtally.operators.messages import encode_reports, file_header
from switchtally.runtime import run_concurrently
from switchtally.sources.switch_logs import LogFolder
from switchtally.sources.topics import Topic
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.tables import QUARANTINED_LINES_TABLE


def send_lines(
    load: Load,
    checked: DataFrame,
    topic: Topic,
    adjust: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Publish the valid lines in ``checked`` as reports and quarantine the invalid ones."""
    reports_df = select_valid_reports(checked, "seq", "file_path")
    run_concurrently(
        load.warehouse.spark,
        lambda: topic.publish(
            encode_reports(adjust(reports_df) if adjust else reports_df), load.name
        ),
        lambda: load.write({QUARANTINED_LINES_TABLE: select_invalid_lines(checked)}),
    )


def _publish(
    warehouse: Warehouse,
    logs: LogFolder,
    topic: Topic,
    anchor: DatetimeLike | None = None,
) -> None:
    def rebase_to_anchor(reports_df: DataFrame) -> DataFrame:
        return rebase_times(reports_df, logs.files(), anchor)

    replay_suffix = f" as of {as_datetime(anchor).isoformat()}" if anchor else ""
    publish_lines = partial(
        send_lines, topic=topic, adjust=rebase_to_anchor if anchor else None
    )
    process_new_files(
        warehouse, logs, f"publish to {topic.address}{replay_suffix}", publish_lines
    )


def publish_logs(
    warehouse: Warehouse,
    log_folder: str,
    topic: Topic,
    anchor: DatetimeLike | None = None,
    **read_options: Any,
) -> None:
    """Publish each valid log line as a message and quarantine invalid lines in the warehouse.

    With an ``anchor``, historical logs are replayed with timestamps shifted so the first slot falls
    at that time. Files already published to this topic with the same anchor are skipped.
    ``read_options`` are passed to ``LogFolder``.
    """
    _publish(
        warehouse, LogFolder(warehouse.spark, log_folder, **read_options), topic, anchor
    )


class Bookmark:
    """Checkpoint storing the next slot to publish for the publisher identified by ``name``."""

    def __init__(self, warehouse: Warehouse, name: str = "logs"):
        if not re.fullmatch(r"[a-z0-9_]+", name):
            raise ValueError(
                "a bookmark name consists of lower-case letters, digits and '_'"
            )
        self._folder = warehouse.folder
        self._file = f"_bookmarks/{name}.json"

    def _saved(self, field: str) -> datetime | None:
        value = (self._folder.read_json(self._file) or {}).get(field)
        return as_datetime(value) if value else None

    def load(self) -> datetime | None:
        return self._saved("next_slot")

    def step_end(self) -> datetime | None:
        """Return the planned end of the interrupted step, if any."""
        return self._saved("step_end")

    def save(
        self, next_slot: DatetimeLike | None, step_end: DatetimeLike | None = None
    ) -> None:
        timestamps = {"next_slot": next_slot, "step_end": step_end}
        state = {
            field: as_datetime(timestamp).isoformat()
            for field, timestamp in timestamps.items()
            if timestamp
        }
        self._folder.write_json(self._file, state)


def _get_step_end(pending_logs: LogFolder, num_slots: int) -> datetime | None:
    earliest_slots = pending_logs.earliest_slots(num_slots + 1)
    if not earliest_slots:
        return None
    # Don't advance the bookmark past an unpublished file that isn't aligned to a ten-minute boundary.
    return min(
        [
            earliest_slots[:num_slots][-1] + timedelta(seconds=SLOT_SECONDS),
            *earliest_slots[num_slots:],
        ]
    )


def publish_from_bookmark(
    warehouse: Warehouse,
    log_folder: str,
    topic: Topic,
    bookmark: Bookmark | None = None,
    slots_per_step: int = 144,
    max_steps: int | None = None,
) -> int:
    """Publish slots starting at the bookmark, oldest first, and return the number of steps.

    Each step publishes its slots as one batch and then advances the bookmark. Without a saved
    bookmark, publishing starts at the first slot. Late-arriving files older than the bookmark
    are skipped; use ``streaming.logs.publish_watched_logs`` if files can arrive late.
    """
    bookmark = bookmark or Bookmark(warehouse)
    logs = LogFolder(warehouse.spark, log_folder)
    steps = 0
    while max_steps is None or steps < max_steps:
        since = bookmark.load()
        until = bookmark.step_end() or _get_step_end(
            logs.between(since), slots_per_step
        )
        if until is None:
            break
        # Save the range first so an interrupted step retries the same slots and resumes the same batch.
        bookmark.save(since, step_end=until)
        _publish(warehouse, logs.between(since, until), topic)
        bookmark.save(until)
        steps += 1
    return steps


def summarize_published_slots(logs: LogFolder, topic: Topic) -> DataFrame:
    """Return the file count, published message count and next bookmark for each slot in ``logs``."""
    message_counts_df = (
        topic.read()
        .groupBy(file_header().alias("file_path"))
        .count()
        .groupBy(parse_file_time(base_name("file_path")).alias("slot"))
        .agg(F.sum("count").alias("messages"))
    )
    return (
        logs.files()
        .groupBy("slot")
        .agg(F.count("*").alias("files"))
        .join(message_counts_df, "slot", "left")
        .fillna({"messages": 0})
        .withColumn("next_bookmark", add_seconds("slot", SLOT_SECONDS))
    )
