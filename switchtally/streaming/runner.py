"""Run each micro-batch of a stream as one warehouse load."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from switchtally.warehouse import Load, Warehouse

BatchHandler = Callable[[Load, DataFrame], None]


def start_streaming_load(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    handler: BatchHandler,
    every: str | None = None,
    lock_name: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch of ``stream`` to ``handler``, with exactly-once semantics.

    Spark may replay a batch after a restart; its load either has committed and is skipped, or left
    no visible changes. The checkpoint is stored in the warehouse under the name ``job``, and the
    batch ID is available as ``load.notes["batch"]``.
    """
    checkpoint_dir = f"_checkpoints/{job}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint; include its ID so new batches are not mistaken for replays.
        checkpoint_id = warehouse.folder.read_json(f"{checkpoint_dir}/metadata")["id"][
            :8
        ]
        load_name = f"{job}-{checkpoint_id}-{batch_id:08d}"

        def run_handler(load: Load) -> None:
            load.notes["batch"] = batch_id
            handler(load, batch)

        with warehouse.turn(lock_name or job):
            Load.once(warehouse, load_name, run_handler)

    return (
        stream.writeStream.foreachBatch(process_batch)
        .queryName(warehouse.prefix + job)
        .option("checkpointLocation", warehouse.folder.path(checkpoint_dir))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
