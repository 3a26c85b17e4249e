"""Reader for the directory tree where collectors land switch log files.

Files are read as splittable text, so a large log is processed in parallel with one task per block.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchtally.feeds import get_feeds
from switchtally.files import Folder, escape_glob
from switchtally.functions.columns import with_computed
from switchtally.functions.file_names import base_name, decode_uri
from switchtally.functions.times import DatetimeLike, local_time_strings, instant
from switchtally.operators import log_lines
from switchtally.operators.running import RunningAggregate, with_running_aggregates
from switchtally.runtime import materialize, materialized
from switchtally.schemas import SOURCE_FIELD_NAMES

# Log file names contain colons, which the default local file system rejects in checksum file paths.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Timestamp format of log file names, URL-encoded as in Spark's file metadata.
_ESCAPED_TIME_FORMAT = "yyyy-MM-dd%20HH:mm:ss"

# Matches hidden names and names without the log file suffix (a colon, seconds and an extension).
_NON_LOG_GLOB = "{[_.]*,*[!:]??????,?,??,???,????,?????,??????}"

_PARSED_COLUMNS = (
    "file_path",
    "reason",
    "line_text",
    *log_lines.LOG_FIELDS,
    "source_file",
    "slot",
)


class LogFolder:
    """Reads feed files recursively under ``path``, regardless of directory names.

    Files are pruned by name using switch ``codes`` and the slot range ``since`` (inclusive) to
    ``until`` (exclusive); no other file is opened. Timestamps are parsed in the warehouse time zone
    or, with ``in_switch_zones``, in each switch's local time zone. With ``strict``, any invalid line
    fails the load instead of being quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        codes: Sequence[str] | None = None,
        since: DatetimeLike | None = None,
        until: DatetimeLike | None = None,
        in_switch_zones: bool = False,
        strict: bool = False,
    ):
        self.spark = spark
        self.root = Folder(spark, path).root
        self.since = since
        self.until = until
        self.in_switch_zones = in_switch_zones
        self.strict = strict
        self._visible = [self.root]
        self._options = {
            **_NO_CHECKSUM_OPTIONS,
            "recursiveFileLookup": "true",
            "lineSep": "\n",
            "pathGlobFilter": "{"
            + ",".join(feed.file_pattern for feed in get_feeds(codes))
            + "}",
        }

    def between(
        self, since: DatetimeLike | None, until: DatetimeLike | None = None
    ) -> "LogFolder":
        """Return a copy of this reader with a different slot range."""
        clone = copy(self)
        clone.since, clone.until = since, until
        return clone

    def hidden_part(self) -> "LogFolder | None":
        """Return a reader for the hidden directories that ``stream_lines`` skips, or None if there are none."""
        clone = copy(self)
        clone._visible = []
        return clone if clone._roots() else None

    def _roots(self) -> list[str]:
        """Return the input paths. Spark skips hidden directories such as ``_resend`` unless listed explicitly."""
        hidden_dirs = Folder(self.spark, self.root).hidden_folders(_NON_LOG_GLOB)
        return [escape_glob(root) for root in (*self._visible, *hidden_dirs)]

    def _pruned(self, scan_df: DataFrame) -> DataFrame:
        """Prune files whose names are clearly outside the slot range, and add a ``uri`` column.

        A file name predicate prunes the listing, but Spark also evaluates it on every line. This one
        therefore only compares strings; ``_in_range`` applies the exact filter once per file.
        """
        file_timestamp = F.substring(
            "_metadata.file_name",
            -len(f"{_ESCAPED_TIME_FORMAT}.txt"),
            len(_ESCAPED_TIME_FORMAT),
        )
        if self.since is not None:
            scan_df = scan_df.filter(
                file_timestamp >= quote(min(local_time_strings(self.since)), safe=":")
            )
        if self.until is not None:
            scan_df = scan_df.filter(
                file_timestamp < quote(max(local_time_strings(self.until)), safe=":")
            )
        return scan_df.withColumn("uri", F.col("_metadata.file_path"))

    def _in_range(self, files: DataFrame) -> DataFrame:
        """Filter to feed files in the slot range, adding their relative ``file_path`` and ``slot``."""
        relative_path = F.substr(decode_uri("uri"), F.lit(len(self.root) + 2))
        files = with_computed(
            files,
            file_path=relative_path,
            slot=log_lines.parse_feed_slot(base_name(relative_path)),
        )
        if self.since is not None:
            files = files.filter(F.col("slot") >= instant(self.since))
        if self.until is not None:
            files = files.filter(F.col("slot") < instant(self.until))
        return files.dropna(subset="slot")

    def files(self) -> DataFrame:
        """Return each file's ``uri``, ``file_path``, ``length``, ``modified`` and ``slot`` from the listing."""
        listing = (
            self.spark.read.format("binaryFile")
            .options(**self._options)
            .load(self._roots())
        )
        modified = F.col("modificationTime").alias("modified")
        return self._in_range(self._pruned(listing)).select(
            "uri", "file_path", "length", modified, "slot"
        )

    def earliest_slots(self, limit: int) -> list[datetime]:
        """Return the first ``limit`` slots that have at least one file."""
        slots = self.files().select(F.unix_seconds("slot").alias("slot")).distinct()
        earliest = slots.orderBy("slot").take(limit)
        return [datetime.fromtimestamp(row.slot, timezone.utc) for row in earliest]

    def _as_lines(self, scan_df: DataFrame) -> DataFrame:
        """Select ``uri``, ``block`` and ``line_text`` from a text scan. Only LF and CRLF terminate a line."""
        return self._pruned(scan_df).select(
            "uri",
            F.col("_metadata.file_block_start").alias("block"),
            F.expr(
                "if(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line_text"
            ),
        )

    def lines(self) -> DataFrame:
        """Read every line, with its file's ``uri`` and the start offset of its ``block``."""
        return self._as_lines(
            self.spark.read.options(**self._options).text(self._roots())
        )

    def stream_lines(self, max_files: int | None = None) -> DataFrame:
        """Stream ``lines`` from new files, excluding ``hidden_part``. Files must be complete when they appear."""
        # By default, the file source skips files modified more than a week before the newest one.
        reader = self.spark.readStream.options(**self._options, maxFileAge="36500d")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return self._as_lines(reader.text(escape_glob(self.root)))

    def _describe_files(
        self, lines: DataFrame, only: DataFrame | None = None
    ) -> DataFrame:
        headers = (
            _extract_headers(lines)
            if only is None
            else _extract_headers(lines).join(only, "uri", "left_semi")
        )
        return log_lines.parse_file_metadata(self._in_range(headers))

    def reports(self) -> DataFrame:
        """Return the valid reports from all files. Use ``checked`` to include invalid lines."""
        lines = self.lines()
        file_metadata = materialize(self._describe_files(lines))
        # Header rows fail validation, so they are dropped without computing line numbers.
        validated = log_lines.validate_lines(
            lines.join(file_metadata, "uri"), self.in_switch_zones
        )
        return log_lines.select_valid_reports(validated)

    @contextmanager
    def checked(
        self, lines: DataFrame | None = None, only: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Validate all lines, or one micro-batch of ``stream_lines``, for use inside a ``with`` block.

        Each line gets a ``line_no`` and a global ``seq`` ordered by slot, file path and line
        number. Both are derived from per-block line counts, which avoids sorting the lines. Parsed
        lines are materialized to a scratch table so that counting and numbering see the same
        blocks, even if executors fail in between. ``only`` restricts the result to a subset of
        ``files``.
        """
        lines = self.lines() if lines is None else lines
        with (
            materialized(self._describe_files(lines, only)) as file_metadata,
            materialized(
                self._parse(_with_position(lines).join(file_metadata, "uri"))
            ) as parsed,
            materialized(_compute_block_offsets(parsed)) as block_offsets,
        ):
            line_in_block = F.col("position") - F.col("first_position") + 1
            validated = (
                parsed.join(block_offsets, ["file_path", "block"])
                .withColumn("line_no", F.col("earlier_in_file") + line_in_block)
                .withColumn("seq", F.col("earlier_in_all") + line_in_block)
                .filter(F.col("line_no") > 1)
                .select("seq", "line_no", *_PARSED_COLUMNS)
            )
            if self.strict:
                _raise_if_invalid(validated)
            yield validated

    def _parse(self, lines_with_metadata: DataFrame) -> DataFrame:
        """Parse and validate lines, keeping the raw text only for invalid ones."""
        return (
            log_lines.validate_lines(lines_with_metadata, self.in_switch_zones)
            .withColumn(
                "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
            )
            .select("block", "position", *_PARSED_COLUMNS)
        )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's ``first_position`` and its line offsets within its file and across all files."""
    file_window = Window.partitionBy("file_path").orderBy("block")
    blocks = (
        lines.groupBy("slot", "file_path", "block")
        .agg(F.count("*").alias("lines"), F.min("position").alias("first_position"))
        .withColumn(
            "earlier_in_file", F.sum("lines").over(file_window) - F.col("lines")
        )
    )
    return (
        with_running_aggregates(
            blocks,
            [],
            ["file_path", "block"],
            F.col("slot"),
            upto=RunningAggregate(F.sum, "lines"),
        )
        .withColumn("earlier_in_all", F.col("upto") - F.col("lines"))
        .drop("slot", "lines", "upto")
    )


def _raise_if_invalid(validated: DataFrame) -> None:
    invalid_line = log_lines.select_invalid_lines(validated).first()
    if invalid_line:
        raise ValueError(
            f"{invalid_line.file_path}, line {invalid_line.line_no}: {invalid_line.reason}"
        )


def _with_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` that is consecutive within each block, since a task reads a block sequentially."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``uri``, with its first line as ``header`` if it looks like one.

    Aggregating strings forces a sort-based aggregation, so a hash aggregation first reduces each
    file to its header candidates plus one row for all other lines.
    """
    line_text = F.col("line_text")
    candidate = F.when(
        line_text.contains(SOURCE_FIELD_NAMES["id_subscriber"]), line_text
    ).alias("candidate")
    return (
        _with_position(lines.filter(F.col("block") == 0))
        .groupBy("uri", candidate)
        .agg(F.min("position").alias("position"))
        .groupBy("uri")
        .agg(F.min_by("candidate", "position").alias("header"))
    )
