"""Idempotent loads: warehouse changes that apply exactly once, even when interrupted and retried.

Aggregates must not count a batch twice, and plain Parquet tables have no transactions. A load
therefore writes a new folder in each table, saves its commit record in the ledger, and only then
adds the folder's partitions with ``ALTER TABLE``. If interrupted before the commit, it leaves no
changes visible to readers. If interrupted after, it is completed when the table is next opened.

Writes never overwrite data and list only their own folder, so their cost does not grow with the
table's history and they work with any output committer.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import nullcontext
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter

from switchtally.runtime import (
    COMPRESSED_PARQUET_OPTIONS,
    NO_SUCCESS_FILE_OPTIONS,
    run_concurrently,
)
from switchtally.warehouse.catalog import Warehouse
from switchtally.warehouse.tables import LOAD_ID, Partition, Table

LoadHandler = Callable[["Load"], None]


class Load:
    """A single attempt at a named load. Metadata in ``notes`` is saved with its commit record."""

    def __init__(self, warehouse: Warehouse, name: str):
        if not re.fullmatch(r"[a-z0-9_-]+", name):
            raise ValueError(
                "a load name consists of lower-case letters, digits, '_' and '-'"
            )
        self.warehouse = warehouse
        self.name = name
        self.notes: dict[str, Any] = {}
        self._id = f"{name}.{uuid.uuid4().hex[:8]}"
        self._written: dict[Table, list[Partition]] = {}
        self._replaced: dict[Table, list[Partition]] = {}
        self._found: dict[Table, list[Partition]] = {}

    @classmethod
    def once(
        cls, warehouse: Warehouse, name: str, handler: LoadHandler, guard: bool = True
    ) -> dict:
        """Run ``handler`` unless a load with this name has already committed; return the commit record.

        With ``guard``, a read lock stops other threads from replacing the handler's input. A long-running
        handler whose input no other thread replaces can disable it to avoid blocking them.
        """
        load = cls(warehouse, name)
        if warehouse.ledger.record(name) is None:
            with warehouse.reading() if guard else nullcontext():
                handler(load)
            warehouse.commit(load._id, load.notes, load._written, load._replaced)
        return warehouse.ledger.record(name)

    @classmethod
    def anew(
        cls, warehouse: Warehouse, label: str, handler: LoadHandler, guard: bool = True
    ) -> dict:
        """Run ``handler`` under a unique load name, for changes that are safe to repeat."""
        return cls.once(warehouse, f"{label}-{uuid.uuid4().hex[:12]}", handler, guard)

    def found(self, table: Table) -> list[Partition]:
        """Return a table's partitions, cached from this load's first catalog lookup."""
        if table not in self._found:
            self._found[table] = (
                self.warehouse.partitions(table) if self.warehouse.has(table) else []
            )
        return self._found[table]

    def write(self, outputs: Mapping[Table, DataFrame], arranged: bool = False) -> None:
        """Write to several tables concurrently. A load may write to each table only once.

        Set ``arranged`` to skip the shuffle when each task already holds few of the table's partitions.
        """
        already_written = [table.name for table in outputs if table in self._written]
        if already_written:
            raise ValueError(
                f"load {self.name} has already written to {', '.join(already_written)}"
            )
        writes = (
            partial(self._write, table, rows, arranged)
            for table, rows in outputs.items()
        )
        run_concurrently(self.warehouse.spark, *writes)

    def replace(
        self, table: Table, partitions: Iterable[Partition] | None = None
    ) -> None:
        """Retire the given partitions, or all of the table's current ones, when this load commits."""
        to_retire = (
            self.warehouse.partitions(table) if partitions is None else list(partitions)
        )
        if to_retire:
            self._replaced.setdefault(table, []).extend(to_retire)

    def written(self, table: Table) -> DataFrame:
        """Read back the uncommitted rows that this load has written to a table."""
        if not self._written[table]:
            return self.warehouse.read(table, []).drop(LOAD_ID)
        return self._read(table)

    def _id_in(self, table: Table) -> str:
        # Streams pick up files as soon as they appear, so all attempts share one folder in a streamed table.
        return self.name if table.streamed_by else self._id

    def _read(self, table: Table) -> DataFrame:
        path = self.warehouse.folder.path(table.load_folder(self._id_in(table)))
        return self.warehouse.spark.read.schema(
            self.warehouse.layout(table).columns
        ).parquet(path)

    def _write(self, table: Table, rows: DataFrame, arranged: bool) -> None:
        self.warehouse.name(table)
        root = self.warehouse.folder
        load_id = self._id_in(table)
        load_dir = table.load_folder(load_id)
        layout = self.warehouse.layout(table)
        if table.streamed_by and root.exists(load_dir):
            missing_rows = rows.join(self._read(table), table.streamed_by, "left_anti")
            _writer(layout, missing_rows, arranged).parquet(
                root.path(load_dir), mode="append"
            )
        else:
            with (
                root.appearing_whole(load_dir)
                if table.streamed_by
                else nullcontext(root.path(load_dir))
            ) as path:
                _writer(layout, rows, arranged).parquet(path)
            self.warehouse.note_created(table, load_id)
        self._written[table] = self.warehouse.folders(table, load_id)
        if not self._written[table] and not table.streamed_by:
            root.remove(load_dir)


def _writer(table: Table, rows: DataFrame, arranged: bool) -> DataFrameWriter:
    """Build a writer for ``rows`` using the table's schema, partitioning and sort order."""
    rows = table.conform(rows)
    if table.rebalance and not arranged:
        # Rebalancing writes one file per small partition and splits a large partition across tasks.
        rows = rows.hint("rebalance", *table.partition_by)
    if table.order:
        rows = rows.sortWithinPartitions(table.order)
    return rows.write.partitionBy(*table.partition_by).options(
        **NO_SUCCESS_FILE_OPTIONS, **COMPRESSED_PARQUET_OPTIONS
    )
