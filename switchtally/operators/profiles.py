"""Enrich subscriber lines with customer profiles: client, person or company, phones and plan.

An unmatched lookup returns defaults ('' for strings, plan 0, the all-zero UUID), which are used
as join keys in the next lookup.

All five dimensions are first denormalized into one row per line, so the facts need a single join
regardless of the size of the customer base. Customer data grows with the network, so it has no
broadcast hint: Spark broadcasts it while it is small enough, and otherwise shuffles it and splits
the partitions of skewed subscribers.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.clients import CLIENT_NAME, CLIENT_PHONES, CLIENT_TYPE
from switchtally.operators.dimensions import (
    ACCOUNT_COLUMNS,
    COMPANY_COLUMNS,
    PERSON_COLUMNS,
    SUBSCRIBER_COLUMNS,
    deduplicate_by_key,
)
from switchtally.schemas import UNKNOWN_CLIENT_ID

# Profile columns and their SQL defaults, used when no dimension has been loaded.
_PROFILE_DEFAULTS = {
    "id_client": f"'{UNKNOWN_CLIENT_ID}'",
    "contract": "''",
    "email": "''",
    "client_type": "NULL",
    "name": "NULL",
    "phones": "array()",
    "id_plan": "0",
    "plan_name": "''",
    "plan_description": "''",
}
PROFILE_COLUMNS = tuple(_PROFILE_DEFAULTS)


class CustomerDimensions(NamedTuple):
    """Conformed dimensions used for profile lookups. They may contain duplicate keys."""

    subscribers: DataFrame
    accounts: DataFrame
    persons: DataFrame
    companies: DataFrame
    tariff_plans: DataFrame


_DEDUP_AGGREGATES = (
    "max(account) AS account, max(person) AS person, max(company) AS company"
)
_KNOWN_JOIN_CONDITION = "known.id_on_psx = facts.id_subscriber"
_FALLBACK_JOIN_CONDITION = (
    f"fallback.id_client = coalesce(known.id_client, '{UNKNOWN_CLIENT_ID}')"
)


def _client_records_sql(tables: Mapping[str, str]) -> str:
    """Build a union of the three client dimensions so one aggregation deduplicates and merges them."""

    def struct_sql(columns: Sequence[str]) -> str:
        return f"struct({', '.join(columns[1:])})"

    return f"""
        SELECT user_id, {struct_sql(ACCOUNT_COLUMNS)} AS account, NULL AS person, NULL AS company
        FROM {tables["accounts"]}
        UNION ALL
        SELECT user_id, NULL, {struct_sql(PERSON_COLUMNS)} AS person, NULL FROM {tables["persons"]}
        UNION ALL
        SELECT user_id, NULL, NULL, {struct_sql(COMPANY_COLUMNS)} AS company FROM {tables["companies"]}
    """


def _profile_columns_sql(
    owners_sql: str, passthrough_columns: str, tables: Mapping[str, str]
) -> str:
    """Build a query that derives profile columns from a client's account, person and company structs."""
    return f"""
        SELECT {passthrough_columns},
               coalesce(account.contract, '') AS contract,
               coalesce(account.email, '') AS email,
               {CLIENT_TYPE} AS client_type,
               {CLIENT_NAME} AS name,
               {CLIENT_PHONES} AS phones,
               coalesce(account.id_plan, 0) AS id_plan,
               coalesce(plan.name, '') AS plan_name,
               coalesce(plan.description, '') AS plan_description
        FROM ({owners_sql}) AS owners
        LEFT JOIN (
            SELECT max(struct(
                id, coalesce(name, '') AS name, coalesce(description, '') AS description)) AS plan
            FROM {tables["tariff_plans"]} GROUP BY id
        ) AS plans ON plan.id = coalesce(account.id_plan, 0)
    """


def profiles_sql(tables: Mapping[str, str]) -> str:
    """Build a query for one profile per subscriber line from the dimensions named in ``tables``."""
    owners_sql = f"""
        SELECT line.*, account, person, company
        FROM (
            SELECT max(struct({", ".join(SUBSCRIBER_COLUMNS)})) AS line
            FROM {tables["subscribers"]} GROUP BY id_on_psx
        ) AS known_lines
        LEFT JOIN (
            SELECT max(user_id) AS client, {_DEDUP_AGGREGATES}
            FROM ({_client_records_sql(tables)}) GROUP BY user_id
        ) AS clients ON client = line.id_client
    """
    return _profile_columns_sql(owners_sql, "id_on_psx, status, id_client", tables)


def _fallback_profile_sql(tables: Mapping[str, str]) -> str:
    """Build a single-row query for the profile of the all-zero UUID, which may be a real client."""
    owner_sql = f"""
        SELECT coalesce(max(user_id), '{UNKNOWN_CLIENT_ID}') AS id_client, {_DEDUP_AGGREGATES}
        FROM ({_client_records_sql(tables)}) WHERE user_id = '{UNKNOWN_CLIENT_ID}'
    """
    return _profile_columns_sql(owner_sql, "id_client", tables)


def _coalesce_profile_sql(column: str) -> str:
    return f"coalesce(known.{column}, fallback.{column}, {_PROFILE_DEFAULTS[column]}) AS {column}"


def with_profile_sql(facts: str, known: str, fallback: str) -> str:
    """Build the SQL equivalent of ``Profiles.attach`` over the three given relations."""
    return f"""
        SELECT /*+ BROADCAST(fallback) */ facts.*, {", ".join(map(_coalesce_profile_sql, PROFILE_COLUMNS))}
        FROM {facts} AS facts
        LEFT JOIN {known} AS known ON {_KNOWN_JOIN_CONDITION}
        LEFT JOIN {fallback} AS fallback ON {_FALLBACK_JOIN_CONDITION}
    """


def _run_query(
    build_query: Callable[[Mapping[str, str]], str], customers: CustomerDimensions
) -> DataFrame:
    placeholders = {name: f"{{{name}}}" for name in CustomerDimensions._fields}
    return customers.subscribers.sparkSession.sql(
        build_query(placeholders), **customers._asdict()
    )


def build_subscriber_profiles(customers: CustomerDimensions) -> DataFrame:
    """Return one row per subscriber line with its status and profile."""
    return _run_query(profiles_sql, customers)


class Profiles(NamedTuple):
    """Denormalized lookup tables: one row per ``known`` line and a single ``fallback`` row."""

    known: DataFrame
    fallback: DataFrame

    @classmethod
    def of(cls, customers: CustomerDimensions) -> "Profiles":
        return cls(
            build_subscriber_profiles(customers),
            _run_query(_fallback_profile_sql, customers),
        )

    def attach(self, facts: DataFrame, *columns: str) -> DataFrame:
        """Join the given profile ``columns`` (all by default) to ``facts`` on ``id_subscriber``."""
        return (
            facts.alias("facts")
            .join(self.known.alias("known"), F.expr(_KNOWN_JOIN_CONDITION), "left")
            .join(
                F.broadcast(self.fallback).alias("fallback"),
                F.expr(_FALLBACK_JOIN_CONDITION),
                "left",
            )
            .selectExpr(
                "facts.*", *map(_coalesce_profile_sql, columns or PROFILE_COLUMNS)
            )
        )


def with_profile(
    facts: DataFrame, customers: CustomerDimensions, *columns: str
) -> DataFrame:
    """Add profile ``columns`` (all by default) for each ``id_subscriber``, preserving the row count."""
    return Profiles.of(customers).attach(facts, *columns)


def with_account(
    facts: DataFrame, subscribers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join only subscribers and accounts, for callers that need to know which lookup failed.

    Adds ``status`` and ``id_plan``, and the flags ``has_line`` and ``has_account``.
    """
    unique_accounts = deduplicate_by_key(accounts, ACCOUNT_COLUMNS)
    unique_lines = deduplicate_by_key(subscribers, SUBSCRIBER_COLUMNS)
    lines_with_account = unique_lines.join(
        unique_accounts, F.col("id_client") == F.col("user_id"), "left"
    )
    fallback_account = deduplicate_by_key(
        accounts.filter(F.col("user_id") == UNKNOWN_CLIENT_ID), ACCOUNT_COLUMNS
    )
    has_line = F.col("id_on_psx").isNotNull()
    id_plan = F.when(has_line, F.col("id_plan")).otherwise(
        fallback_account.select("id_plan").scalar()
    )
    return facts.join(
        lines_with_account, F.col("id_subscriber") == F.col("id_on_psx"), "left"
    ).select(
        *facts.columns,
        has_line.alias("has_line"),
        F.coalesce("status", F.lit("")).alias("status"),
        F.col("user_id").isNotNull().alias("has_account"),
        F.zeroifnull(id_plan).alias("id_plan"),
    )


def build_phone_directory(persons: DataFrame, companies: DataFrame) -> DataFrame:
    """Explode each client's phone list into one row per entry, with a digits-only search key."""

    def pack_records(
        df: DataFrame, columns: Sequence[str], struct_name: str
    ) -> DataFrame:
        return df.select(
            F.col("user_id").alias("id_client"),
            F.struct(*columns[1:]).alias(struct_name),
        )

    clients = (
        pack_records(persons, PERSON_COLUMNS, "person")
        .unionByName(
            pack_records(companies, COMPANY_COLUMNS, "company"),
            allowMissingColumns=True,
        )
        .groupBy("id_client")
        .agg(F.max("person").alias("person"), F.max("company").alias("company"))
    )
    phone_entries = clients.select(
        "id_client",
        F.expr(CLIENT_TYPE).alias("client_type"),
        F.expr(CLIENT_NAME).alias("name"),
        F.posexplode(F.expr(CLIENT_PHONES)).alias("position", "phone"),
    )
    return phone_entries.select(
        "id_client",
        (F.col("position") + 1).alias("phone_no"),
        "phone",
        F.regexp_replace(F.coalesce("phone", F.lit("")), "[^0-9]", "").alias("digits"),
        "client_type",
        "name",
    )
