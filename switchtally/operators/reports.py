"""Clean staged reports: parse timestamps, convert counters to bytes and deduplicate.

Deduplication uses aggregation rather than ranking, so a report that is redelivered millions of
times is combined map-side before the shuffle. Rows already partitioned for storage are
aggregated within their partitions, holding one row per report in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.columns import first_matching_label, with_computed
from switchtally.functions.file_names import parse_file_slot
from switchtally.functions.numbers import counter_to_bytes
from switchtally.functions.time_parsing import parse_report_time
from switchtally.functions.times import day_key
from switchtally.schemas import (
    COUNTERS,
    REPORT_KEY,
    STAGED_COLUMNS,
    TOTALS,
    TYPED_COLUMNS,
)

# Columns that may differ between duplicates of the same report.
REPORT_VALUE_COLUMNS = ("end_session", *TOTALS, "created_at")


def validate_timestamps(staged: DataFrame) -> DataFrame:
    """Add parsed ``start_time`` and ``end_time``, and a rejection ``reason`` where parsing fails.

    Only a null end marks a session as open; an unparseable end rejects the row.
    """
    parsed = with_computed(
        staged,
        start_time=parse_report_time("start_session"),
        end_time=parse_report_time("end_session"),
    )
    rejection_rules = {
        "bad_start": F.col("start_time").isNull(),
        "bad_end": F.col("end_session").isNotNull() & F.col("end_time").isNull(),
    }
    return parsed.withColumn("reason", first_matching_label(rejection_rules))


def with_typed_values(validated: DataFrame) -> DataFrame:
    """Replace raw timestamps with those from ``validate_timestamps`` and convert counters to bytes."""
    return validated.withColumns(
        {
            "start_session": F.col("start_time"),
            "end_session": F.col("end_time"),
            **{counter: counter_to_bytes(counter) for counter in COUNTERS},
        }
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed ``validate_timestamps``, with their staged values and reason."""
    return validated.filter(F.col("reason").isNotNull()).select(
        *STAGED_COLUMNS, "reason"
    )


def select_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate_timestamps``, with typed values.

    ``seq`` is a report's arrival sequence number. ``last_seq`` is the sequence number of the
    duplicate that supplied its values; the two differ only after deduplication.
    """
    return with_typed_values(validated.filter(F.col("reason").isNull())).select(
        *STAGED_COLUMNS,
        day_key("start_session").alias("start_day"),
        F.col("seq").alias("last_seq"),
    )


def get_rejected_reports(staged: DataFrame) -> DataFrame:
    """Return the staged rows that ``parse_reports`` drops, unchanged and with the reason."""
    return rejected_rows(validate_timestamps(staged))


def parse_reports(staged: DataFrame) -> DataFrame:
    """Parse staged rows with valid timestamps into typed reports, keeping duplicates."""
    return select_valid_rows(validate_timestamps(staged))


def latest_copies(typed: DataFrame, *within: str) -> DataFrame:
    """Deduplicate reports, keeping the latest values and the earliest ``seq``.

    Keeping the earliest ``seq`` stops a redelivered old report from superseding newer reports
    of its session. The result can be merged with further duplicates in the same way.
    ``within`` names columns derived from the report key by which the rows are already partitioned.
    """
    return (
        typed.groupBy(*dict.fromkeys((*within, *REPORT_KEY)))
        .agg(
            F.min("seq").alias("seq"),
            F.max("last_seq").alias("last_seq"),
            *(F.max_by(name, "last_seq").alias(name) for name in REPORT_VALUE_COLUMNS),
        )
        .withColumn("start_day", day_key("start_session"))
        .select(*TYPED_COLUMNS, "last_seq")
    )


def first_copies(typed: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the first record and ignoring later corrections."""
    return (
        typed.groupBy(*REPORT_KEY)
        .agg(
            F.min("seq").alias("seq"),
            *(F.min_by(name, "seq").alias(name) for name in REPORT_VALUE_COLUMNS),
        )
        .withColumn("start_day", day_key("start_session"))
        .select(*TYPED_COLUMNS)
    )


def clean_reports(staged: DataFrame) -> DataFrame:
    """Parse and deduplicate staged reports, dropping those with invalid timestamps."""
    return latest_copies(parse_reports(staged))


def with_slot(reports: DataFrame) -> DataFrame:
    """Add the ten-minute ``slot`` parsed from ``source_file``, dropping reports without one."""
    return with_computed(reports, slot=parse_file_slot("source_file")).filter(
        F.col("slot").isNotNull()
    )
