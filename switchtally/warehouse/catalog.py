"""A warehouse folder and its tables in the Spark catalog."""

import re
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from switchtally.files import Folder
from switchtally.functions.columns import is_among, quoted
from switchtally.runtime import create_scratch_dir
from switchtally.warehouse.ledger import Ledger
from switchtally.warehouse.locks import ReadWriteLock
from switchtally.warehouse.tables import LOAD_ID, Partition, Table

_MARKER_FILE = "_warehouse.json"

Partitions = Mapping[Table, Collection[Partition]]


class Warehouse:
    """The tables stored under ``location``, each in ``<layer>/<name>``.

    Tables are registered in the catalog on first use, so a warehouse works with either a metastore
    or Spark's in-memory catalog. A namespace ``prefix`` lets several warehouses share one catalog;
    the prefix given at creation is persisted. Only one application may write to a table at a time,
    and concurrent applications must share a metastore.

    With ``shards``, the three fact layers are also partitioned by ``id_subscriber`` modulo ``shards``.
    The shard count is fixed when the warehouse is created.

    A replaced or expired partition is dropped from its table immediately. Its files are deleted only
    if this instance wrote them. Files from earlier runs need manual cleanup: see ``leftovers``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prefix: str | None = None,
        shards: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.ledger = Ledger(self.folder)
        self._opened: set[str] = set()
        self._own_loads: set[tuple[Table, str]] = set()
        self._turns: dict[str, AbstractContextManager] = {}
        self._partitions_in_use = ReadWriteLock()

        marker = self.folder.read_json(_MARKER_FILE)
        self.prefix: str = (
            (marker or {}).get("prefix", "") if prefix is None else prefix
        )
        if not re.fullmatch(r"[a-z0-9_]*", self.prefix):
            raise ValueError(
                "a prefix consists of lower-case letters, digits and underscores"
            )
        self.shards: int = marker.get("shards", 0) if marker else shards or 0
        if self.shards < 0 or shards not in (None, self.shards):
            raise ValueError(f"the warehouse cannot have {shards} shards")
        if marker is None:
            if self.folder.glob("[^_.]*"):
                raise ValueError(f"{location} holds other files and is not a warehouse")
            self.folder.write_json(
                _MARKER_FILE, {"prefix": self.prefix, "shards": self.shards}
            )

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        return Folder(spark, location).exists(_MARKER_FILE)

    @classmethod
    def scratch(cls, spark: SparkSession, shards: int = 0) -> "Warehouse":
        """Create an empty, temporary warehouse on shared storage that lasts until the application exits."""
        return cls(
            spark,
            create_scratch_dir(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
            shards,
        )

    def namespace(self, layer: str) -> str:
        """Return a layer's catalog namespace, creating it if needed."""
        name = self.prefix + layer
        with self.turn(f"open {name}"):
            if layer not in self._opened:
                layer_path = self.folder.path(layer)
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quoted(layer_path)}"
                )
                registered_path = unquote(
                    self.spark.catalog.getDatabase(name).locationUri
                )
                if Folder(self.spark, registered_path).root != layer_path:
                    raise ValueError(
                        f"the namespace {name} is already in use; choose a prefix"
                    )
                self._opened.add(layer)
        return name

    def layout(self, table: Table) -> Table:
        """Return the table definition with this warehouse's sharding applied."""
        return table.in_shards(self.shards)

    def name(self, table: Table) -> str:
        """Return a table's qualified catalog name, creating the table if needed."""
        name = f"{self.namespace(table.layer)}.{table.name}"
        with self.turn(f"open {name}"):
            if table.folder not in self._opened:
                self._open(self.layout(table), name)
                self._opened.add(table.folder)
        return name

    def location(self, table: Table) -> str:
        return self.folder.path(table.folder)

    def has(self, table: Table) -> bool:
        """Return whether a table has ever been used in this warehouse."""
        return self.folder.exists(_table_definition_file(table))

    def tables(self) -> list[Table]:
        """Return the saved definition of every table ever used in this warehouse."""
        definitions = (
            self.folder.read_json(path).items()
            for path in self.folder.glob("_tables/*.json")
        )
        return [
            Table(**{k: tuple(v) if isinstance(v, list) else v for k, v in fields})
            for fields in definitions
        ]

    def open_all(self) -> None:
        """Register all tables in the catalog so they can be queried with SQL."""
        for table in self.tables():
            self.name(table)

    def query(self, table: Table) -> str:
        """Return a subquery that selects all rows of a table.

        The always-true predicate makes Spark estimate the table's size from the files of its
        registered partitions. Otherwise it would assume that a table without statistics is huge.
        """
        return f"(SELECT * FROM {self.name(table)} WHERE {LOAD_ID} IS NOT NULL)"

    def read(
        self, table: Table, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read a table's committed rows, optionally restricted to the given partitions."""
        df = self.spark.sql(self.query(table))
        if partitions is None:
            return df
        load_id_by_path = {
            partition.path: partition.load_id for partition in partitions
        }
        if not load_id_by_path:
            return df.limit(0)
        # The first predicate can be pushed down to the metastore, leaving few partitions for the second.
        pruned = df.filter(is_among(LOAD_ID, set(load_id_by_path.values())))
        return pruned.filter(
            self.layout(table).partition_of_row().isin(list(load_id_by_path))
        )

    def partitions(self, table: Table) -> list[Partition]:
        """List the partitions that are visible to readers of the table."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}")
        return [Partition(row.partition) for row in partitions_df.collect()]

    def folders(self, table: Table, load_id: str = "*") -> list[Partition]:
        """List the partitions in storage, whether or not they are visible to readers."""
        partition_globs = (f"{name}=*" for name in self.layout(table).partition_by)
        paths = self.folder.glob(
            "/".join([table.load_folder(load_id), *partition_globs])
        )
        return [Partition(path.split("/", 2)[2]) for path in paths]

    def live_size(self, table: Table) -> int:
        """Return the total size in bytes of the files that are visible to readers of the table."""
        return sum(
            self.folder.size(table.folder, partition.path)
            for partition in self.partitions(table)
        )

    def leftovers(self, tables: Iterable[Table] | None = None) -> dict[str, int]:
        """Return the orphaned folders that are safe to delete, mapped to their sizes in bytes.

        These hold retired partitions, or failed attempts at loads that have since committed.
        """
        orphan_sizes = {}
        for table in self.tables() if tables is None else tables:
            retired = self.ledger.retired(table)
            for partition in self.folders(table):
                load_committed = self.ledger.record(partition.load_name) is not None
                if partition in retired or (
                    load_committed and not self.ledger.counts(partition.load_id)
                ):
                    path_parts = table.folder, partition.path
                    orphan_sizes[self.folder.path(*path_parts)] = self.folder.size(
                        *path_parts
                    )
        return orphan_sizes

    def note_created(self, table: Table, load_id: str) -> None:
        """Mark a new load folder as owned by this instance, so its files are deleted when replaced."""
        self._own_loads.add((table, load_id))

    def reading(self) -> AbstractContextManager:
        """Return a read lock that stops this application from dropping partitions, for queries during maintenance."""
        return self._partitions_in_use.shared()

    def turn(self, lock_name: str) -> AbstractContextManager:
        """Return the reentrant lock that serializes the named operation across threads."""
        return self._turns.setdefault(lock_name, threading.RLock())

    def commit(
        self, load_id: str, metadata: dict, added: Partitions, replaced: Partitions
    ) -> None:
        """Commit a load to the ledger and publish its partitions."""
        for table, partitions in replaced.items():
            retired_load_ids = {
                partition.load_id for partition in self.ledger.retired(table)
            }
            stored = [
                part
                for retired_id in retired_load_ids
                for part in self.folders(table, retired_id)
            ]
            self.ledger.retire(table, load_id, partitions, stored)
        try:
            self.ledger.finish(load_id, metadata)
            self.publish(added, replaced)
        except BaseException:
            # Force the tables to reopen on next use, which reconciles the catalog with the ledger.
            self._opened.difference_update(
                table.folder for table in (*added, *replaced)
            )
            raise

    def publish(self, added: Partitions, replaced: Partitions) -> None:
        """Make a committed load's partitions visible to readers and drop the ones it replaces."""
        names = {table: self.name(table) for table in (*added, *replaced)}
        with self._partitions_in_use.exclusive() if replaced else nullcontext():
            for table, name in names.items():
                self._alter(name, added.get(table, ()), replaced.get(table, ()))
            for table, partitions in replaced.items():
                self._delete_own(table, set(partitions))

    def _delete_own(self, table: Table, retired: set[Partition]) -> None:
        """Delete the retired partitions that this instance wrote, and any of its folders left empty."""
        for load_id in {partition.load_id for partition in retired}:
            if (table, load_id) not in self._own_loads:
                continue
            stored = set(self.folders(table, load_id))
            in_use = {
                path for partition in stored - retired for path in partition.folders
            }
            unused_roots = {
                next(path for path in partition.folders if path not in in_use)
                for partition in stored & retired
            }
            for path in unused_roots:
                self.folder.remove(table.folder, path)
            if not in_use:
                self._own_loads.discard((table, load_id))

    def _open(self, table: Table, name: str) -> None:
        """Register a table in the catalog and reconcile its partitions with the ledger."""
        if not self.has(table):
            self.folder.create(table.folder)
            self.folder.write_json(_table_definition_file(table), asdict(table))
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({table.stored_columns}) USING parquet
            PARTITIONED BY ({", ".join(table.partition_columns)})
            LOCATION {quoted(self.location(table))}"""
        )
        committed = {
            part for part in self.folders(table) if self.ledger.counts(part.load_id)
        }
        self._alter(name, committed - self.ledger.retired(table), ())
        # Re-read the ledger in case another application has retired one of these partitions in the meantime.
        self._alter(name, (), self.ledger.retired(table))

    def _alter(
        self, name: str, to_add: Collection[Partition], to_drop: Collection[Partition]
    ) -> None:
        if to_add:
            clauses = " ".join(partition.clause for partition in to_add)
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")
        if to_drop:
            clauses = ", ".join(partition.clause for partition in to_drop)
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {clauses}")


def _table_definition_file(table: Table) -> str:
    return f"_tables/{table.layer}.{table.name}.json"
