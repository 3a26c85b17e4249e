import threading
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from switchtally.files import Folder
from switchtally.runtime import get_checkpoint_dir
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.tables import Partition, Table
from tests.rows import values
from tests.stops import FAILURE_POINTS, list_data_files, to_local_path, stopped_at

NUMBERS_TABLE = Table(
    "ods", "numbers", "n bigint, day int", partition_by=("day",), sort_by=("n",)
)
STREAMING_TABLE = Table(
    "stg", "numbers", "n bigint, day int", partition_by=("day",), streamed_by="n"
)


def store(warehouse, name, rows, table=NUMBERS_TABLE, replace=False):
    def write_rows(load):
        load.write({table: warehouse.spark.createDataFrame(rows, table.columns)})
        if replace:
            load.replace(table)

    Load.once(warehouse, name, write_rows)


def stored(warehouse, table=NUMBERS_TABLE):
    return values(warehouse.read(table), "n", "day")


def test_load_is_idempotent_across_applications(warehouse, reopen):
    store(warehouse, "first", [(1, 1)])
    reopened = reopen()
    store(reopened, "first", [(1, 1)])
    store(reopened, "second", [(2, 1)])
    assert stored(reopened) == [(1, 1), (2, 1)]


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_interrupted_overwrite_is_atomic(warehouse, reopen, stop):
    old_rows = [(1, 1), (2, 2)]
    new_rows = [(3, 2), (4, 3)]
    store(warehouse, "old", old_rows)
    with stopped_at(*FAILURE_POINTS[stop]):
        store(warehouse, "new", new_rows, replace=True)
    reopened = reopen()
    assert stored(reopened) == (old_rows if stop == "before_record" else new_rows)
    store(reopened, "new", new_rows, replace=True)
    assert stored(reopened) == stored(reopen()) == new_rows


def test_recovers_from_post_commit_catalog_failure_without_restart(warehouse):
    store(warehouse, "old", [(1, 1)])
    with stopped_at(*FAILURE_POINTS["after_record"]):
        store(warehouse, "new", [(2, 2)], replace=True)
    assert stored(warehouse) == [(2, 2)]


def test_uncommitted_rows_stay_hidden_when_retry_writes_another_partition(
    warehouse, reopen
):
    with stopped_at(*FAILURE_POINTS["before_record"]):
        store(warehouse, "batch", [(1, 1)])
    store(warehouse, "batch", [(1, 2)])
    assert stored(reopen()) == [(1, 2)]
    assert [path.split("/")[-1] for path in warehouse.leftovers()] == ["day=1"]


def test_retry_does_not_duplicate_streamed_rows(warehouse):
    with stopped_at(*FAILURE_POINTS["before_record"]):
        store(warehouse, "batch", [(1, 1)], STREAMING_TABLE)
    first_attempt_files = list_data_files(warehouse, STREAMING_TABLE)
    store(warehouse, "batch", [(1, 2), (2, 2)], STREAMING_TABLE)
    assert stored(warehouse, STREAMING_TABLE) == [(1, 1), (2, 2)]
    assert first_attempt_files < list_data_files(warehouse, STREAMING_TABLE)


def test_empty_load_leaves_no_directory(warehouse):
    store(warehouse, "batch", [])
    assert warehouse.folder.glob(f"{NUMBERS_TABLE.folder}/*") == stored(warehouse) == []


def test_overwrite_deletes_only_files_written_by_current_application(warehouse, reopen):
    store(warehouse, "first", [(1, 1)])
    reopened = reopen()
    store(reopened, "second", [(2, 1), (3, 2)])
    store(reopened, "third", [(4, 1)], replace=True)
    folders = reopened.folder.glob(f"{NUMBERS_TABLE.folder}/*")
    assert [Partition(path.split("/")[-1]).load_name for path in folders] == [
        "first",
        "third",
    ]
    assert stored(reopened) == [(4, 1)] and len(reopened.leftovers()) == 1


def test_atomic_directory_write_is_hidden_until_commit_and_never_overwrites(
    spark, tmp_path
):
    folder = Folder(spark, tmp_path)
    reader = spark.read.schema("id bigint").option("recursiveFileLookup", True)
    with folder.appearing_whole("batch") as staging_path:
        spark.range(1).write.parquet(staging_path)
        assert reader.parquet(folder.root).isEmpty()
    with pytest.raises(OSError, match="cannot create"), folder.appearing_whole(
        "batch"
    ) as staging_path:
        spark.range(5).write.parquet(staging_path)
    assert values(reader.parquet(folder.root)) == [(0,)] and folder.glob("*") == [
        "batch"
    ]


def test_each_small_partition_is_one_sorted_file(warehouse):
    store(warehouse, "batch", [(n * 7919 % 1000, n % 2) for n in range(1000)])
    files = sorted(list_data_files(warehouse, NUMBERS_TABLE))
    assert [path.split("/")[1] for path in files] == ["day=0", "day=1"]
    for path in files:
        numbers = pq.read_table(
            to_local_path(warehouse.location(NUMBERS_TABLE)) / path
        )["n"].to_pylist()
        assert numbers == sorted(numbers)


def test_partition_swap_waits_for_active_reader(warehouse):
    store(warehouse, "old", [(1, 1)])
    writer_thread = threading.Thread(
        target=store, args=(warehouse, "new", [(2, 1)], NUMBERS_TABLE, True)
    )
    with warehouse.reading():
        writer_thread.start()
        while writer_thread.is_alive() and warehouse.ledger.record("new") is None:
            writer_thread.join(0.05)
        writer_thread.join(0.5)
        assert writer_thread.is_alive() and stored(warehouse) == [(1, 1)]
    writer_thread.join()
    assert stored(warehouse) == [(2, 1)]


def test_reopened_warehouse_registers_all_tables_for_sql(spark, warehouse, reopen):
    store(warehouse, "batch", [(1, 1)])
    reopened = reopen()
    reopened.open_all()
    assert values(spark.sql(f"SELECT n FROM {reopened.prefix}ods.numbers")) == [(1,)]


def test_rejects_non_warehouse_directories_and_namespace_conflicts(
    spark, warehouse, tmp_path
):
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "notes.txt").write_text("not ours")
    with pytest.raises(ValueError, match="not a warehouse"):
        Warehouse(spark, str(tmp_path / "other"))
    warehouse.namespace("ods")
    with pytest.raises(ValueError, match="already in use"):
        Warehouse(spark, str(tmp_path / "second"), warehouse.prefix).name(NUMBERS_TABLE)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_dir(session) == "hdfs:///shared"
