"""The warehouse's Parquet tables in the Spark catalog, and the loads that change them."""

from switchtally.warehouse.catalog import Warehouse
from switchtally.warehouse.loads import Load

__all__ = ["Load", "Warehouse"]
