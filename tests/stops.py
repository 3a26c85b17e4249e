"""Fault injection helpers that simulate a job crash at a given step."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from switchtally.warehouse import Warehouse
from switchtally.warehouse.ledger import Ledger
from switchtally.warehouse.tables import Table

# Fail immediately before or after a load is committed to the ledger.
FAILURE_POINTS = {
    "before_record": (Ledger, "finish"),
    "after_record": (Warehouse, "publish"),
}


@contextmanager
def stopped_at(owner: type, method: str) -> Iterator[None]:
    with mock.patch.object(
        owner, method, side_effect=RuntimeError("stopped for the test")
    ):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def list_data_files(warehouse: Warehouse, table: Table) -> set[str]:
    """Return the table's Parquet file paths, relative to its root directory."""
    root = to_local_path(warehouse.location(table))
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def force_last_batch_replay(warehouse: Warehouse, job: str) -> None:
    """Make Spark replay the last micro-batch, simulating a crash just before its checkpoint commit."""
    commits_dir = to_local_path(warehouse.folder.path("_checkpoints", job, "commits"))
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
