"""Conform customer dimension exports and deduplicate them by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.schemas import UNKNOWN_CLIENT_ID

# Columns of each dimension, key first. Column order sets the tie-break order for deduplication.
SUBSCRIBER_COLUMNS = ("id_on_psx", "id_client", "status")
ACCOUNT_COLUMNS = ("user_id", "contract", "documents", "email", "id_plan")
PERSON_COLUMNS = (*ACCOUNT_COLUMNS, "name", "address", "passport", "phones")
COMPANY_COLUMNS = (*ACCOUNT_COLUMNS, "name", "address", "phones", "contact")
PLAN_TIMES = ("created_at", "updated_at", "closed_at")
PLAN_COLUMNS = ("id", "name", "description", *PLAN_TIMES, "enabled", "attrs")
SWITCH_COLUMNS = ("id", "psx", "transmit_units", "delimiter", "date_format", "tz")


def conform_subscribers(export: DataFrame) -> DataFrame:
    """Lowercase the client UUID, defaulting to the all-zero UUID when it is missing."""
    client_id = F.when(F.col("id_client") != "", F.lower("id_client")).otherwise(
        UNKNOWN_CLIENT_ID
    )
    return (
        export.withColumn("id_client", client_id).select(*SUBSCRIBER_COLUMNS).fillna("")
    )


def _conform_clients(export: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        export.withColumn("user_id", F.lower("id"))
        .select(*columns)
        .fillna("")
        .fillna(0)
    )


def conform_accounts(export: DataFrame) -> DataFrame:
    """Lowercase the UUID into ``user_id``; fill null strings with '' and a null plan ID with 0."""
    return _conform_clients(export, ACCOUNT_COLUMNS)


def conform_persons(export: DataFrame) -> DataFrame:
    """Conform individual clients using the same rules as accounts."""
    return _conform_clients(export, PERSON_COLUMNS)


def conform_companies(export: DataFrame) -> DataFrame:
    """Conform corporate clients using the same rules as accounts."""
    return _conform_clients(export, COMPANY_COLUMNS)


def conform_plans(export: DataFrame) -> DataFrame:
    """Truncate plan timestamps to whole seconds. Nulls are meaningful, so they are preserved."""
    truncated_times = {
        name: F.timestamp_seconds(F.unix_seconds(name)) for name in PLAN_TIMES
    }
    return export.withColumns(truncated_times).select(*PLAN_COLUMNS)


def conform_switches(export: DataFrame) -> DataFrame:
    return export.select(*SWITCH_COLUMNS)


CONFORM_FUNCTIONS = {
    "subscribers": conform_subscribers,
    "accounts": conform_accounts,
    "persons": conform_persons,
    "companies": conform_companies,
    "tariff_plans": conform_plans,
    "switch_attrs": conform_switches,
}


def deduplicate_by_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on the first of ``columns``, keeping the greatest row by ``columns`` in order.

    The output key comes from the selected row rather than the grouping key. This forces a shuffle
    of this side in a downstream join, which Spark needs to split a skewed key on the other side.
    """
    deduplicated = df.groupBy(columns[0]).agg(F.max(F.struct(*columns)).alias("winner"))
    return deduplicated.select("winner.*")


def deduplicate_plans(plans: DataFrame) -> DataFrame:
    """Return one row per plan, with null strings replaced by ''."""
    return deduplicate_by_key(plans.fillna(""), PLAN_COLUMNS)
