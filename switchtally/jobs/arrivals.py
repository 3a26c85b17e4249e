"""A global arrival sequence for reports from all sources.

Topics, log folders and imported history number their rows independently, but the deduplication and
session-end rules require each load to be ordered after all previous loads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.warehouse import Load
from switchtally.warehouse.tables import (
    EXPIRED_REPORTS_TABLE,
    PARTIAL_AGGREGATES_TABLE,
    REPORTS_TABLE,
    Table,
)

# Load metadata keys for the range of arrival sequence numbers that a load wrote.
FIRST_SEQ = "first_seq"
LAST_SEQ = "last_seq"


def _get_seq_upper_bounds(load: Load, table: Table, column: str) -> list[int]:
    """Return upper bounds on a table's sequence numbers, scanning only partitions with no recorded bound."""
    warehouse = load.warehouse
    recorded_bounds = {
        part: warehouse.ledger.record(part.load_name).get(LAST_SEQ)
        for part in load.found(table)
    }
    bounds = list(recorded_bounds.values())
    partitions_to_scan = [
        partition for partition, bound in recorded_bounds.items() if bound is None
    ]
    if partitions_to_scan:
        bounds.append(
            warehouse.read(table, partitions_to_scan).agg(F.max(column)).first()[0]
        )
    return [bound for bound in bounds if bound is not None]


def _get_seq_high_watermark(load: Load) -> int | None:
    """Return an upper bound on all stored and expired sequence numbers, or None if there are none."""
    report_bounds = _get_seq_upper_bounds(
        load, REPORTS_TABLE, "last_seq"
    ) + _get_seq_upper_bounds(load, EXPIRED_REPORTS_TABLE, "last_seq")
    return max(
        report_bounds
        or _get_seq_upper_bounds(load, PARTIAL_AGGREGATES_TABLE, "end_seq"),
        default=None,
    )


def assign_arrival_seq(
    load: Load,
    typed_df: DataFrame,
    first_seq: int | None,
    last_seq: int | None,
    as_latest: bool,
) -> DataFrame:
    """Record the reports' sequence range on the load, first shifting it above the high watermark if ``as_latest``."""
    if first_seq is None:
        return typed_df
    high_watermark = _get_seq_high_watermark(load) if as_latest else None
    offset = 0 if high_watermark is None else max(0, high_watermark + 1 - first_seq)
    load.notes.update({FIRST_SEQ: first_seq + offset, LAST_SEQ: last_seq + offset})
    return (
        typed_df.withColumns(
            {name: F.col(name) + offset for name in ("seq", "last_seq")}
        )
        if offset
        else typed_df
    )
