"""Reader for a snapshot of the whole pipeline, stored as one ``<table>.parquet`` extract per table."""

from pyspark.sql import DataFrame, SparkSession

from switchtally.operators.dimensions import CONFORM_FUNCTIONS
from switchtally.operators.profiles import CustomerDimensions
from switchtally.operators.reports import clean_reports, parse_reports
from switchtally.operators.sessions import to_partial_aggregates, roll_up

_ACCOUNT_SCHEMA = (
    "id string, contract string, documents string, email string, id_plan bigint"
)

SCHEMAS = {
    "stg_reports": """
        seq bigint, id_session bigint, id_psx bigint, id_subscriber bigint, start_session string,
        end_session string, duration int, up_tx bigint, down_tx bigint, source_file string,
        created_at timestamp""",
    "report_messages": """
        msg_offset bigint, sent_at timestamp, payload string,
        headers array<struct<key: string, value: string>>""",
    "switch_log_lines": "file_path string, line_no bigint, line_text string",
    "subscribers": "id_on_psx bigint, id_client string, status string",
    "accounts": _ACCOUNT_SCHEMA,
    "accounts_next": _ACCOUNT_SCHEMA,
    "persons": f"{_ACCOUNT_SCHEMA}, name string, address string, passport string, phones string",
    "companies": f"{_ACCOUNT_SCHEMA}, name string, address string, phones string, contact string",
    "tariff_plans": """
        id bigint, name string, description string, created_at timestamp, updated_at timestamp,
        closed_at timestamp, enabled boolean, attrs string""",
    "switch_attrs": """
        id bigint, psx string, transmit_units string, delimiter string, date_format string,
        tz string""",
    "abuse_reviews": """
        review_id bigint, id_subscriber bigint, reviewed_at timestamp, is_compromised boolean""",
}


class Extracts:
    """Provides the extracted tables in ``folder`` and the derived views that most analyses use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table's raw extract."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def dimension(self, name: str) -> DataFrame:
        """Read a customer export and conform it to the warehouse schema."""
        return CONFORM_FUNCTIONS[name](self.table(name))

    def customer_exports(self) -> dict[str, DataFrame]:
        """Return the five raw exports that the session view uses as lookup tables."""
        return {name: self.table(name) for name in CustomerDimensions._fields}

    def customers(self) -> CustomerDimensions:
        return CustomerDimensions(
            *(self.dimension(name) for name in CustomerDimensions._fields)
        )

    def staged(self) -> DataFrame:
        return self.table("stg_reports")

    def report_copies(self) -> DataFrame:
        """Return parsed reports without deduplication, for queries that duplicates cannot affect."""
        return parse_reports(self.staged())

    def reports(self) -> DataFrame:
        return clean_reports(self.staged())

    def partials(self) -> DataFrame:
        return to_partial_aggregates(self.reports()).withColumnRenamed(
            "created_at", "last_heard"
        )

    def sessions(self) -> DataFrame:
        return roll_up(self.reports())
