"""Builders for small test inputs. All clients, numbers and reports in the tests are synthetic."""

import json
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from switchtally.operators.dimensions import CONFORM_FUNCTIONS
from switchtally.operators.profiles import CustomerDimensions
from switchtally.schemas import SOURCE_FIELD_NAMES

MOSCOW = ZoneInfo("Europe/Moscow")
HEADER = "IdSession|IdPSX|IdSubscriber|StartSession|EndSession|Duartion|UpTx|DownTx"

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_ACCOUNT_COLUMNS = "id contract documents email id_plan"
_TABLE_COLUMNS = {
    "stg_reports": f"seq {' '.join(SOURCE_FIELD_NAMES)} created_at",
    "report_messages": "msg_offset sent_at payload headers",
    "switch_log_lines": "file_path line_no line_text",
    "subscribers": "id_on_psx id_client status",
    "accounts": _ACCOUNT_COLUMNS,
    "accounts_next": _ACCOUNT_COLUMNS,
    "persons": f"{_ACCOUNT_COLUMNS} name address passport phones",
    "companies": f"{_ACCOUNT_COLUMNS} name address phones contact",
    "tariff_plans": "id name description created_at updated_at closed_at enabled attrs",
    "switch_attrs": "id psx transmit_units delimiter date_format tz",
    "abuse_reviews": "review_id id_subscriber reviewed_at is_compromised",
}
_INT64_COLUMNS = """seq id_session id_psx id_subscriber up_tx down_tx msg_offset line_no id_on_psx id_plan
    review_id""".split()
_COLUMN_TYPES = {
    **dict.fromkeys(_INT64_COLUMNS, pa.int64()),
    **dict.fromkeys(
        ("created_at", "updated_at", "closed_at", "sent_at", "reviewed_at"),
        _UTC_TIMESTAMP,
    ),
    **dict.fromkeys(("enabled", "is_compromised"), pa.bool_()),
    "duration": pa.int32(),
    "headers": pa.list_(pa.struct({"key": pa.string(), "value": pa.string()})),
}


def parse_moscow_time(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=MOSCOW)


def client(number: int) -> str:
    return f"00000000-0000-0000-0000-{number:012x}"


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named extract's schema. Missing columns default to null."""
    types = {
        **_COLUMN_TYPES,
        "id": pa.int64() if name in ("tariff_plans", "switch_attrs") else pa.string(),
    }
    schema = pa.schema(
        {
            column: types.get(column, pa.string())
            for column in _TABLE_COLUMNS[name].split()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def staged(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_dataframe(spark, "stg_reports", rows)


def customers(spark: SparkSession, **tables: list[dict]) -> CustomerDimensions:
    return CustomerDimensions(
        *(
            CONFORM_FUNCTIONS[n](make_dataframe(spark, n, tables.get(n, [])))
            for n in CustomerDimensions._fields
        )
    )


def report(seq: int, **overrides) -> dict:
    """Build an open-session report from a switch that reports in bytes, with optional field overrides."""
    defaults = {
        "seq": seq,
        "id_session": 1,
        "id_psx": 3,
        "id_subscriber": 1,
        "start_session": "2024-01-01T12:00:00+03:00",
        "end_session": None,
        "duration": 60,
        "up_tx": 10,
        "down_tx": 100,
        "source_file": "psx_62.0_2024-01-01 12:10:00.csv",
        "created_at": parse_moscow_time("2024-01-01 12:11:00"),
    }
    return {**defaults, **overrides}


def payload(fields: dict) -> str:
    return json.dumps(
        {
            source_name: fields[name]
            for name, source_name in SOURCE_FIELD_NAMES.items()
            if name in fields
        }
    )


def message(fields: dict) -> dict:
    """Convert a staged report to its source message."""
    return {
        "msg_offset": fields["seq"],
        "sent_at": fields["created_at"],
        "payload": payload(fields),
    }


def write_log(folder: Path, name: str, *lines: str, header: str = HEADER) -> None:
    """Write pipe-delimited lines to a log file, converting the delimiter to a comma for .csv files."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    text = "".join(f"{line}\n" for line in (header, *lines))
    path.write_text(text.replace("|", ",") if name.endswith(".csv") else text)


def log_line(session: int, up_tx: int = 80, end: str = "", id_psx: int = 0) -> str:
    return f"{session}|{id_psx}|1|02-01-2024 00:00:05|{end}|595|{up_tx}|800"


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as timezone-aware datetimes."""
    table = df.select(*(columns or df.columns)).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])
