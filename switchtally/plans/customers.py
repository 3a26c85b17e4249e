"""Queries over the customer dimensions and their version history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchtally.functions.times import DatetimeLike
from switchtally.jobs.client_history import merge_export, traffic_by_version
from switchtally.jobs.dimensions import replace_dimensions
from switchtally.operators import linking, profiles
from switchtally.operators.dimensions import PERSON_COLUMNS
from switchtally.plans import common_sql as sql
from switchtally.plans.audits import ACCOUNT_SNAPSHOT_DIFF_SQL
from switchtally.plans.inputs import tables_at
from switchtally.schemas import UNKNOWN_CLIENT_ID
from switchtally.sources.exports import read_export
from switchtally.sources.extracts import Extracts
from switchtally.warehouse import Warehouse
from switchtally.warehouse.tables import DIMENSIONS

_CLIENT_DIMENSIONS = ("accounts", "persons", "companies")


def load_client_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the account, person and company dimensions and return their union."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    exports = {
        name: read_export(spark, name, extracts.path(name))
        for name in _CLIENT_DIMENSIONS
    }
    replace_dimensions(warehouse, exports)
    dimensions = (
        warehouse.read(DIMENSIONS[name]).withColumn("dimension", F.lit(name))
        for name in exports
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dimensions
    )
    return combined.select("dimension", *PERSON_COLUMNS, "contact")


def _stored_clients_sql(table: str, *string_columns: str) -> str:
    detail_exprs = (
        (
            f"coalesce({name}, '') AS {name}"
            if name in string_columns
            else f"CAST(NULL AS VARCHAR) AS {name}"
        )
        for name in ("name", "address", "passport", "phones", "contact")
    )
    return f"""SELECT '{table}' AS dimension, lower(id) AS user_id,
        coalesce(contract, '') AS contract, coalesce(documents, '') AS documents,
        coalesce(email, '') AS email, coalesce(id_plan, 0) AS id_plan, {", ".join(detail_exprs)}
    FROM {table}"""


LOAD_CLIENT_DIMENSIONS_SQL = f"""{_stored_clients_sql("accounts")}
    UNION ALL {_stored_clients_sql("persons", "name", "address", "passport", "phones")}
    UNION ALL {_stored_clients_sql("companies", "name", "address", "phones", "contact")}"""


def subscriber_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber line with its client, phone numbers and plan."""
    return profiles.build_subscriber_profiles(tables_at(spark, data_dir).customers())


SUBSCRIBER_PROFILES_SQL = sql.statement(
    sql.CUSTOMERS,
    sql.enrich_with_profile("(SELECT id AS id_subscriber, status FROM line)"),
    "SELECT id_subscriber AS id_on_psx, * EXCLUDE (id_subscriber) FROM mart",
)


def client_phone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every client's phone numbers, one per row."""
    tables = tables_at(spark, data_dir)
    return profiles.build_phone_directory(
        tables.dimension("persons"), tables.dimension("companies")
    )


_DIRECTORY_SQL = f"""{sql.CLIENT_DETAILS}, directory AS (
    SELECT id AS id_client, CAST(phone_no AS INTEGER) AS phone_no, phone,
        regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits, client_type, name
    FROM (SELECT *, unnest(phones) AS phone, generate_subscripts(phones, 1) AS phone_no
          FROM details))"""

CLIENT_PHONE_DIRECTORY_SQL = sql.statement(_DIRECTORY_SQL, "SELECT * FROM directory")


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into connected components by shared phone numbers and email addresses."""
    return linking.group_linked_clients(
        *map(tables_at(spark, data_dir).dimension, _CLIENT_DIMENSIONS)
    )


LINKED_CLIENT_GROUPS_SQL = sql.statement(
    _DIRECTORY_SQL,
    sql.ACCOUNT,
    """contacts AS (
        SELECT id_client, 'tel:' || digits AS contact FROM directory WHERE digits != ''
        UNION ALL
        SELECT id, 'mailto:' || lower(trim(email, ' ')) FROM account WHERE trim(email, ' ') != '')""",
    """links AS MATERIALIZED (
        SELECT DISTINCT one.id_client, other.id_client AS neighbour
        FROM contacts AS one JOIN contacts AS other USING (contact))""",
    """reach AS (
        SELECT id AS id_client, id AS member
        FROM (SELECT id FROM account UNION ALL SELECT id FROM details)
        UNION
        SELECT reach.id_client, neighbour FROM reach JOIN links ON links.id_client = member)""",
    """SELECT id_client, min(member) AS group_id, count(*) AS group_size
    FROM reach GROUP BY id_client""",
)


def client_history(
    spark: SparkSession,
    data_dir: str,
    effective_at: DatetimeLike = "2024-03-01 00:00:00",
) -> DataFrame:
    """Merge the next account export as of ``effective_at`` and return each client version with its traffic."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merge_export(warehouse, extracts.table("accounts"))
    merge_export(warehouse, extracts.table("accounts_next"), effective_at)
    return traffic_by_version(
        warehouse, extracts.sessions(), extracts.dimension("subscribers")
    )


_EFFECTIVE_TIME = sql.from_moscow_time("'2024-03-01 00:00:00'")

CLIENT_HISTORY_SQL = sql.statement(
    sql.SESSIONS,
    sql.LINE,
    sql.deduplicate_account_export("was", "accounts"),
    sql.deduplicate_account_export("now", "accounts_next"),
    f"changes AS ({ACCOUNT_SNAPSHOT_DIFF_SQL})",
    f"""versions AS (
        SELECT id_client, 1 AS version_no, CAST(NULL AS TIMESTAMPTZ) AS valid_from,
            CASE WHEN change_kind IS NOT NULL THEN {_EFFECTIVE_TIME} END AS valid_to, contract, email, id_plan
        FROM was LEFT JOIN changes USING (id_client)
        UNION ALL
        SELECT id_client, CASE change_kind WHEN 'added' THEN 1 ELSE 2 END, {_EFFECTIVE_TIME}, NULL,
            contract, email, id_plan
        FROM now JOIN changes USING (id_client))""",
    f"""owned AS (SELECT sessions.*, coalesce(line.id_client, '{UNKNOWN_CLIENT_ID}') AS owner
        FROM sessions LEFT JOIN line ON line.id = id_subscriber)""",
    """SELECT versions.*, count(start_session) AS sessions, CAST(coalesce(sum(up_tx), 0) AS BIGINT) AS up_tx,
        CAST(coalesce(sum(down_tx), 0) AS BIGINT) AS down_tx
    FROM versions LEFT JOIN owned ON owner = id_client
        AND coalesce(start_session >= valid_from, true) AND coalesce(start_session < valid_to, true)
    GROUP BY ALL""",
)
