"""SCD Type 2 client history built from full account exports, and traffic per client version.

A version is valid from ``valid_from`` (inclusive, null for the first export) to ``valid_to``
(exclusive, null while current). Each merge rewrites the current versions and appends those it closes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.columns import sum_columns
from switchtally.functions.times import DatetimeLike, as_datetime, instant
from switchtally.operators.dimensions import SUBSCRIBER_COLUMNS, deduplicate_by_key
from switchtally.runtime import materialized
from switchtally.schemas import COUNTERS, UNKNOWN_CLIENT_ID
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.tables import Table

CLIENT_VERSIONS = Table(
    "dds",
    "client_versions",
    """id_client string, version_no int, valid_from timestamp, valid_to timestamp, contract string,
    documents string, email string, id_plan bigint, is_current int""",
    partition_by=("is_current",),
    sort_by=("id_client",),
)

_TRACKED_COLUMNS = ("contract", "documents", "email", "id_plan")
_EFFECTIVE = "effective"


def _join_latest_with_export(history_df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Return each client's ``latest`` version, if any, and ``exported`` values, taking the max of duplicates."""
    versions_df = history_df.select(
        "id_client",
        F.struct("version_no", "valid_from", "valid_to", *_TRACKED_COLUMNS).alias(
            "latest"
        ),
    )
    incoming_df = export_df.select(
        F.lower("id").alias("id_client"), F.struct(*_TRACKED_COLUMNS).alias("exported")
    )
    combined_df = versions_df.unionByName(incoming_df, allowMissingColumns=True)
    return combined_df.groupBy("id_client").agg(
        F.max("latest").alias("latest"), F.max("exported").alias("exported")
    )


def merge_export(
    warehouse: Warehouse, export_df: DataFrame, effective_at: DatetimeLike | None = None
) -> None:
    """Merge a full account export as of ``effective_at``, or as the initial snapshot if it is None.

    Versions are closed for changed and missing clients, and opened for changed and new clients. Exports
    must be merged in chronological order. Merging the latest export again is a no-op.
    """
    effective_epoch = (
        None if effective_at is None else as_datetime(effective_at).timestamp()
    )
    effective_ts = (
        F.lit(None).cast("timestamp") if effective_at is None else instant(effective_at)
    )

    def merge_versions(load: Load) -> None:
        partitions = warehouse.partitions(CLIENT_VERSIONS)
        previous_epochs = {
            warehouse.ledger.record(part.load_name)[_EFFECTIVE] for part in partitions
        } - {None}
        if previous_epochs and (
            effective_epoch is None or effective_epoch < max(previous_epochs)
        ):
            raise ValueError(
                "an export that takes effect later has already been merged"
            )
        load.notes[_EFFECTIVE] = effective_epoch
        # An initial snapshot has no start time, so it fully replaces any previous initial snapshot.
        history_df = warehouse.read(CLIENT_VERSIONS, None if effective_at else [])
        with materialized(
            _join_latest_with_export(history_df, export_df)
        ) as clients_df:
            is_open = F.col("latest").isNotNull() & F.col("latest.valid_to").isNull()
            is_unchanged = is_open & F.col("exported").eqNullSafe(
                F.struct(*(f"latest.{name}" for name in _TRACKED_COLUMNS))
            )
            existing_versions_df = (
                clients_df.filter(is_open)
                .select(
                    "id_client",
                    "latest.*",
                    is_unchanged.cast("int").alias("is_current"),
                )
                .withColumn("valid_to", F.when(F.col("is_current") == 0, effective_ts))
            )
            new_versions_df = clients_df.filter(
                F.col("exported").isNotNull() & ~is_unchanged
            ).select(
                "id_client",
                (F.zeroifnull("latest.version_no") + 1).alias("version_no"),
                effective_ts.alias("valid_from"),
                "exported.*",
                F.lit(1).alias("is_current"),
            )
            load.write(
                {
                    CLIENT_VERSIONS: existing_versions_df.unionByName(
                        new_versions_df, allowMissingColumns=True
                    )
                }
            )
        load.replace(
            CLIENT_VERSIONS,
            [part for part in partitions if part.place == "is_current=1"],
        )

    with warehouse.turn(CLIENT_VERSIONS.name):
        Load.anew(warehouse, "accounts", merge_versions)


def traffic_by_version(
    warehouse: Warehouse, sessions_df: DataFrame, subscribers_df: DataFrame
) -> DataFrame:
    """Return each client version with the count and byte totals of sessions started during its validity period."""
    version_key = ["id_client", "version_no"]
    session_start = F.col("start_session")
    versions_df = warehouse.read(CLIENT_VERSIONS).select(
        *version_key, "valid_from", "valid_to", "contract", "email", "id_plan"
    )
    unique_subscribers_df = deduplicate_by_key(subscribers_df, SUBSCRIBER_COLUMNS)
    is_out_of_range = F.coalesce(
        (session_start < F.col("valid_from")) | (session_start >= F.col("valid_to")),
        F.lit(False),
    )
    traffic_df = (
        sessions_df.join(
            unique_subscribers_df, F.col("id_subscriber") == F.col("id_on_psx"), "left"
        )
        .fillna({"id_client": UNKNOWN_CLIENT_ID})
        .join(versions_df, "id_client")
        .filter(~is_out_of_range)
        .groupBy(version_key)
        .agg(F.count("*").alias("sessions"), *sum_columns(COUNTERS))
    )
    return versions_df.join(traffic_df, version_key, "left").fillna(
        0, ["sessions", *COUNTERS]
    )
