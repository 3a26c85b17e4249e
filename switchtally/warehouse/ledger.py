"""The commit log, which records committed loads and the partitions they have retired."""

from collections.abc import Iterable
from typing import Any

from switchtally.files import Folder
from switchtally.warehouse.tables import Partition, Table

_CACHED_RECORDS = 20_000


class Ledger:
    """A commit log of small JSON files, stored with the data so that any catalog can be rebuilt from it.

    Each load has a name, and each attempt has an ID of the form ``<name>.<attempt>``. Writing the
    load's record is the single step that commits an attempt.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._known: dict[str, dict[str, Any]] = {}

    def record(self, name: str) -> dict[str, Any] | None:
        """Return a load's commit record, or None if it has not committed."""
        record = self._known.get(name) or self._folder.read_json(f"_loads/{name}.json")
        if record is not None:
            if len(self._known) >= _CACHED_RECORDS:
                self._known.clear()
            self._known[name] = record
        return record

    def counts(self, load_id: str) -> bool:
        """Return whether the rows written under this ID are committed."""
        name = load_id.partition(".")[0]
        record = self.record(name)
        return record is not None and load_id in (name, record["load_id"])

    def finish(self, load_id: str, metadata: dict[str, Any]) -> None:
        name = load_id.partition(".")[0]
        self._folder.write_json(f"_loads/{name}.json", {**metadata, "load_id": load_id})

    def retire(
        self,
        table: Table,
        load_id: str,
        partitions: Iterable[Partition],
        stored: Iterable[Partition],
    ) -> None:
        """Mark ``partitions`` as retired once the load commits, and prune older entries not in ``stored``."""
        already_retired = self.retired(table).intersection(stored)
        paths = {
            "earlier": sorted(p.path for p in already_retired),
            "latest": [p.path for p in partitions],
        }
        self._folder.write_json(_retired_file(table), {"load_id": load_id, **paths})

    def retired(self, table: Table) -> set[Partition]:
        """Return the partitions that committed loads have replaced and that may still be in storage."""
        record = self._folder.read_json(_retired_file(table))
        if record is None:
            return set()
        latest = record["latest"] if self.counts(record["load_id"]) else []
        return set(map(Partition, record["earlier"] + latest))


def _retired_file(table: Table) -> str:
    return f"_retired/{table.layer}.{table.name}.json"
