"""Incremental log ingestion that processes each line once across repeated runs on the same folder.

Files with unchanged size and modification time are not opened. For other files, a digest shows
whether the previously processed lines are unchanged. If so, only appended lines are processed;
otherwise the file is treated as corrected and reprocessed in full.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchtally.operators.log_lines import LOG_FIELDS
from switchtally.runtime import materialized, run_concurrently
from switchtally.sources.switch_logs import LogFolder
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.tables import Table

# The last line has its own digest because it may be truncated if the file was still being written.
PROCESSED_FILES = Table(
    "state",
    "log_files",
    """purpose string, uri string, length bigint, modified timestamp, last_line bigint, digest bigint,
    last_digest bigint, load string, taken_at timestamp""",
)


def _line_digest() -> Column:
    return F.xxhash64("line_no", "line_text", *LOG_FIELDS)


def _with_last_checkpoint(
    warehouse: Warehouse, files: DataFrame, purpose: str
) -> DataFrame:
    checkpoints_df = PROCESSED_FILES.conform(warehouse.read(PROCESSED_FILES)).filter(
        F.col("purpose") == purpose
    )
    return files.join(
        checkpoints_df.groupBy("uri").agg(
            F.max_by(F.struct("*"), "taken_at").alias("taken")
        ),
        "uri",
        "left",
    )


def _build_file_checkpoints(
    load: Load, files: DataFrame, checked: DataFrame, purpose: str
) -> DataFrame:
    digests_df = checked.groupBy("file_path").agg(
        F.max("line_no").alias("last_line"),
        F.bit_xor(_line_digest()).alias("digest"),
        F.max_by(_line_digest(), "line_no").alias("last_digest"),
    )
    audit_columns = {
        "purpose": F.lit(purpose),
        "load": F.lit(load.name),
        "taken_at": F.current_timestamp(),
    }
    return files.join(digests_df, "file_path", "left").withColumns(audit_columns)


@contextmanager
def _unprocessed_lines(checked: DataFrame, files: DataFrame) -> Iterator[DataFrame]:
    line_no = F.col("line_no")
    last_line = F.col("taken.last_line")
    prefix_digest = F.zeroifnull(F.bit_xor(F.when(line_no < last_line, _line_digest())))
    prefix_matches = prefix_digest == F.col("taken.digest").bitwiseXOR(
        F.col("taken.last_digest")
    )
    last_line_matches = F.bool_or(
        (line_no == last_line) & (_line_digest() == F.col("taken.last_digest"))
    )
    progress_df = (
        checked.join(files.select("file_path", "taken"), "file_path")
        .groupBy("file_path", "taken")
        .agg(
            F.when(prefix_matches, last_line - 1 + last_line_matches.cast("int"))
            .otherwise(0)
            .alias("done")
        )
    )
    with materialized(progress_df.drop("taken")) as offsets_df:
        yield checked.join(offsets_df, "file_path").filter(
            line_no > F.col("done")
        ).drop("done")


def process_new_files(
    warehouse: Warehouse,
    logs: LogFolder,
    purpose: str,
    process_lines: Callable[[Load, DataFrame], None],
) -> dict:
    """Pass the checked lines not yet processed for ``purpose`` to ``process_lines`` in a single load.

    Returns this load's ledger record. If no file is new or changed, returns the record of the last
    load that processed any of the files, or an empty dict if there are no files.
    """
    is_pending = ~(
        F.col("length").eqNullSafe(F.col("taken.length"))
        & (F.col("modified") == F.col("taken.modified"))
    )
    file_fingerprint = F.xxhash64(
        F.lit(purpose), "uri", "length", "modified", "taken.load"
    )
    with materialized(
        _with_last_checkpoint(warehouse, logs.files(), purpose)
    ) as files_df:
        digest, first_slot, any_changed, last_load = files_df.agg(
            F.lower(F.hex(F.bit_xor(F.when(is_pending, file_fingerprint)))),
            F.min(F.when(is_pending, F.unix_seconds("slot"))),
            F.bool_or(is_pending & F.col("taken").isNotNull()),
            F.max_by("taken.load", "taken.taken_at"),
        ).first()
        if digest is None:
            return warehouse.ledger.record(last_load) if last_load else {}

        def process_and_checkpoint(load: Load) -> None:
            pending_files_df = files_df.filter(is_pending)
            recent_logs = logs.between(
                datetime.fromtimestamp(first_slot, timezone.utc), logs.until
            )
            with (
                recent_logs.checked(only=pending_files_df) as checked,
                (
                    _unprocessed_lines(checked, pending_files_df)
                    if any_changed
                    else nullcontext(checked)
                ) as unprocessed_df,
            ):
                checkpoints = {
                    PROCESSED_FILES: _build_file_checkpoints(
                        load, pending_files_df, checked, purpose
                    )
                }
                run_concurrently(
                    warehouse.spark,
                    lambda: process_lines(load, unprocessed_df),
                    lambda: load.write(checkpoints),
                )

        # The load name is derived from its files, so the next run resumes an interrupted load.
        return Load.once(warehouse, f"logs-{digest}", process_and_checkpoint)
