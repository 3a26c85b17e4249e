"""Table definitions for the five warehouse layers and the quarantine.

    dict  customer, plan and switch dimensions, fully refreshed by each export
    stg   raw reports, retained for three days
    ods   typed reports, retained for three days
    dds   partial session aggregates, retained indefinitely
    dm    the session view and derived tables for dashboards

Internal job state, such as the records of expired reports, is stored in ``state``.
"""

import re
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from switchtally.schemas import REPORT_KEY, SESSION_KEY

LAYERS = ("dict", "stg", "ods", "dds", "dm")

# The first partition column of every table: the load that wrote the rows.
LOAD_ID = "load_id"


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    ``partition_by`` names integer columns. ``rebalance`` shuffles rows into well-sized files on
    write; it is disabled where the input is already suitably partitioned. ``streamed_by`` is set for a
    table whose directory is read as a stream, and names the column that identifies a row in a load.
    Tables with ``by_subscriber`` set are split into ``shards`` if the warehouse is sharded.
    """

    layer: str
    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    rebalance: bool = True
    streamed_by: str | None = None
    by_subscriber: bool = False
    shards: int = 0

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z0-9_]+\.[a-z0-9_]+", f"{self.layer}.{self.name}"):
            raise ValueError(
                "layer and table names consist of lower-case letters, digits and '_'"
            )

    @property
    def stored_columns(self) -> str:
        return f"{self.columns}, {LOAD_ID} string"

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return (LOAD_ID, *self.partition_by)

    @property
    def order(self) -> list[str]:
        """The storage sort order: partition columns, then sort columns."""
        return list(dict.fromkeys((*self.partition_by, *self.sort_by)))

    @property
    def folder(self) -> str:
        """The table's path relative to the warehouse root."""
        return f"{self.layer}/{self.name}"

    def load_folder(self, load_id: str) -> str:
        """Return the warehouse-relative path of the data that one load wrote to this table."""
        return f"{self.folder}/{LOAD_ID}={load_id}"

    def in_shards(self, num_shards: int) -> "Table":
        """Return the table definition with ``shard`` as the last partition column, if sharding applies."""
        if self.shards or not (num_shards and self.by_subscriber):
            return self
        partition_by = (*self.partition_by, "shard")
        return replace(
            self,
            columns=f"{self.columns}, shard int",
            partition_by=partition_by,
            shards=num_shards,
        )

    def with_shard(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("shard", F.pmod("id_subscriber", F.lit(self.shards)))
            if self.shards
            else df
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` by the table's ``order``, spreading large table partitions across tasks.

        Grouping by these columns and writing the result then require no further shuffle.
        """
        return self.with_shard(df).repartitionByRange(*self.order)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` and cast them to their declared types."""
        schema = StructType.fromDDL(self.columns)
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema
        )
        return self.with_shard(df).selectExpr(*cast_exprs).toDF(*schema.names)

    def partition_of_row(self) -> Column:
        """Return an expression for a stored row's ``Partition.path``."""
        return _as_path(self.partition_columns)

    def place_of_row(self) -> Column:
        """Return an expression for a row's partition path without the load ID (``Partition.place``)."""
        return _as_path(self.partition_by)


def _as_path(columns: tuple[str, ...]) -> Column:
    return F.format_string("/".join(f"{name}=%s" for name in columns), *columns)


class Partition(NamedTuple):
    """A partition, identified by its table-relative path: ``load_id=x/start_day=20240301/id_psx=2``."""

    path: str

    @property
    def values(self) -> dict[str, str]:
        return dict(segment.split("=", 1) for segment in self.path.split("/"))

    @property
    def load_id(self) -> str:
        return self.values[LOAD_ID]

    @property
    def load_name(self) -> str:
        return self.load_id.partition(".")[0]

    @property
    def place(self) -> str:
        """The partition path without the load ID, shared by all loads for the same day and switch."""
        return self.path.partition("/")[2]

    @property
    def folders(self) -> list[str]:
        """The table-relative path of each directory level, from the load directory down to this partition."""
        return list(
            accumulate(self.path.split("/"), lambda parent, name: f"{parent}/{name}")
        )

    @property
    def clause(self) -> str:
        partition_spec = ", ".join(
            f"{name} = '{value}'" for name, value in self.values.items()
        )
        return f"PARTITION ({partition_spec})"


def _dimension_table(name: str, columns: str) -> Table:
    key = columns.split()[0]
    return Table(
        "dict", name, f"{columns}, loaded_at timestamp", sort_by=(key,), rebalance=False
    )


_CLIENT_SCHEMA = (
    "user_id string, contract string, documents string, email string, id_plan bigint"
)

DIMENSIONS = {
    table.name: table
    for table in (
        _dimension_table(
            "subscribers", "id_on_psx bigint, id_client string, status string"
        ),
        _dimension_table("accounts", _CLIENT_SCHEMA),
        _dimension_table(
            "persons",
            f"{_CLIENT_SCHEMA}, name string, address string, passport string, phones string",
        ),
        _dimension_table(
            "companies",
            f"{_CLIENT_SCHEMA}, name string, address string, phones string, contact string",
        ),
        _dimension_table(
            "tariff_plans",
            """id bigint, name string, description string, created_at timestamp,
            updated_at timestamp, closed_at timestamp, enabled boolean, attrs string""",
        ),
        _dimension_table(
            "switch_attrs",
            "id bigint, psx string, transmit_units string, delimiter string, date_format string, "
            "tz string",
        ),
    )
}


def report_schema(time_type: str) -> str:
    """Return the report schema DDL, using ``time_type`` for the session start and end columns."""
    return f"""seq bigint, id_session bigint, id_psx bigint, id_subscriber bigint,
        start_session {time_type}, end_session {time_type}, duration int, up_tx bigint,
        down_tx bigint, source_file string, created_at timestamp"""


SESSION_TOTALS_SCHEMA = """id_psx bigint, id_session bigint, id_subscriber bigint, start_session timestamp,
    end_session timestamp, duration bigint, up_tx bigint, down_tx bigint"""

# ``origin`` records the load that ingested a row, once retention has moved the row to another load.
STAGING_TABLE = Table(
    "stg",
    "traffic",
    f"{report_schema('string')}, origin string, ingest_day int",
    partition_by=("ingest_day",),
    sort_by=("seq",),
    rebalance=False,
    streamed_by="seq",
    by_subscriber=True,
)

REPORTS_TABLE = Table(
    "ods",
    "traffic",
    f"{report_schema('timestamp')}, last_seq bigint, start_day int",
    partition_by=("start_day", "id_psx"),
    sort_by=REPORT_KEY,
    by_subscriber=True,
)

PARTIAL_AGGREGATES_TABLE = Table(
    "dds",
    "traffic",
    f"batch_hour timestamp, {SESSION_TOTALS_SCHEMA}, end_seq bigint, reports bigint, last_heard timestamp, "
    "ingest_day int",
    partition_by=("ingest_day", "id_psx"),
    sort_by=SESSION_KEY,
    by_subscriber=True,
)

FACT_TABLES = (STAGING_TABLE, REPORTS_TABLE, PARTIAL_AGGREGATES_TABLE)


def remains_of(table: Table) -> Table:
    """Return the state table that tracks expired reports indefinitely, to detect late-arriving duplicates.

    It stores their keys and, for reports that feed the totals, the values a correction must retract. It is
    partitioned by the day in the source file name, so a batch reads only the days of its own files.
    """
    key_columns = "id_psx bigint, source_file string, id_subscriber bigint, id_session bigint, start_session timestamp"
    columns = (
        f"{report_schema('timestamp')}, last_seq bigint"
        if table == REPORTS_TABLE
        else key_columns
    )
    name = f"expired_{table.layer}_{table.name}"
    return Table(
        "state",
        name,
        f"{columns}, file_day int",
        partition_by=("file_day",),
        sort_by=REPORT_KEY,
    )


EXPIRED_REPORTS_TABLE = remains_of(REPORTS_TABLE)

QUARANTINED_LINES_TABLE = Table(
    "quarantine",
    "log_lines",
    "file_path string, line_no bigint, reason string, line_text string",
)
QUARANTINED_MESSAGES_TABLE = Table(
    "quarantine",
    "messages",
    "msg_offset bigint, reason string, payload string, df_file string",
)
QUARANTINED_REPORTS_TABLE = Table(
    "quarantine", "reports", f"{report_schema('string')}, reason string"
)
