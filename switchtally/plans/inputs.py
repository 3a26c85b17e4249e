"""Input tables for analytical queries, read from an extracts directory or a live warehouse."""

from pyspark.sql import DataFrame, SparkSession

from switchtally.jobs.dimensions import read_customers
from switchtally.jobs.layers import read_report_versions
from switchtally.jobs.mart import read_sessions
from switchtally.operators.profiles import CustomerDimensions, with_account
from switchtally.operators.reports import latest_copies
from switchtally.schemas import STAGED_COLUMNS
from switchtally.sources.extracts import Extracts
from switchtally.warehouse import Warehouse
from switchtally.warehouse.tables import (
    DIMENSIONS,
    PARTIAL_AGGREGATES_TABLE,
    STAGING_TABLE,
)


class StoredTables:
    """Read warehouse layers using the same method names as ``Extracts``, without reparsing the data."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def dimension(self, name: str) -> DataFrame:
        return self.warehouse.read(DIMENSIONS[name])

    def customers(self) -> CustomerDimensions:
        return read_customers(self.warehouse)

    def staged(self) -> DataFrame:
        return self.warehouse.read(STAGING_TABLE).select(*STAGED_COLUMNS)

    def report_copies(self) -> DataFrame:
        return read_report_versions(self.warehouse)

    def reports(self) -> DataFrame:
        """Return deduplicated reports, including expired ones so no session is evaluated on partial data."""
        return latest_copies(self.report_copies())

    def partials(self) -> DataFrame:
        return self.warehouse.read(PARTIAL_AGGREGATES_TABLE)

    def sessions(self) -> DataFrame:
        return read_sessions(self.warehouse)


def tables_at(spark: SparkSession, data_dir: str) -> Extracts | StoredTables:
    """Open ``data_dir`` as a warehouse if it is one, and otherwise as an extracts directory."""
    if Warehouse.exists(spark, data_dir):
        return StoredTables(Warehouse(spark, data_dir))
    return Extracts(spark, data_dir)


def sessions_with_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions enriched with their subscriber's ``id_plan``."""
    tables = tables_at(spark, data_dir)
    return with_account(
        tables.sessions(), tables.dimension("subscribers"), tables.dimension("accounts")
    )
