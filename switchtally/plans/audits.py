"""Data-quality audits of the extracts."""

from pyspark.sql import DataFrame, SparkSession

from switchtally.operators import audits
from switchtally.operators.profiles import CustomerDimensions
from switchtally.plans import common_sql as sql
from switchtally.plans.inputs import tables_at
from switchtally.sources.extracts import Extracts


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, referential integrity violations and conflicts in the customer exports."""
    return audits.find_dimension_issues(
        *map(Extracts(spark, data_dir).table, CustomerDimensions._fields)
    )


DIMENSION_INTEGRITY_AUDIT_SQL = sql.statement(
    "line AS (SELECT CAST(id_on_psx AS VARCHAR) AS id, lower(id_client) AS owner FROM subscribers)",
    "account AS (SELECT lower(id) AS id, id_plan FROM accounts)",
    "person AS (SELECT lower(id) AS id, id_plan FROM persons)",
    "company AS (SELECT lower(id) AS id, id_plan FROM companies)",
    "detail AS (SELECT * FROM person UNION ALL SELECT * FROM company)",
    """SELECT 'repeated_subscriber' AS issue, id AS key_value FROM line
        GROUP BY id HAVING count(*) > 1
    UNION SELECT 'repeated_account', id FROM account GROUP BY id HAVING count(*) > 1
    UNION SELECT 'repeated_person', id FROM person GROUP BY id HAVING count(*) > 1
    UNION SELECT 'repeated_company', id FROM company GROUP BY id HAVING count(*) > 1
    UNION SELECT 'repeated_plan', CAST(id AS VARCHAR) FROM tariff_plans
        GROUP BY id HAVING count(*) > 1
    UNION SELECT 'subscriber_without_account', id FROM line ANTI JOIN account ON account.id = owner
    UNION SELECT 'account_without_subscriber', id FROM account ANTI JOIN line ON account.id = owner
    UNION SELECT 'account_without_plan', id FROM account
        ANTI JOIN tariff_plans ON tariff_plans.id = id_plan
    UNION SELECT 'account_without_details', id FROM account ANTI JOIN detail USING (id)
    UNION SELECT 'person_and_company', id FROM person JOIN company USING (id)
    UNION SELECT 'plan_mismatch', id FROM account JOIN detail USING (id)
        WHERE account.id_plan != detail.id_plan""",
)


def account_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients added, removed or changed in the next account export."""
    extracts = Extracts(spark, data_dir)
    return audits.diff_account_snapshots(
        extracts.table("accounts"), extracts.table("accounts_next")
    )


ACCOUNT_SNAPSHOT_DIFF_SQL = sql.statement(
    sql.deduplicate_account_export("was", "accounts"),
    sql.deduplicate_account_export("now", "accounts_next"),
    """SELECT id_client, CASE WHEN was.id IS NULL THEN 'added' WHEN now.id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        CASE WHEN change_kind != 'changed' THEN '' ELSE concat_ws(',',
            CASE WHEN was.contract IS DISTINCT FROM now.contract THEN 'contract' END,
            CASE WHEN was.documents IS DISTINCT FROM now.documents THEN 'documents' END,
            CASE WHEN was.email IS DISTINCT FROM now.email THEN 'email' END,
            CASE WHEN was.id_plan IS DISTINCT FROM now.id_plan THEN 'id_plan' END)
            END AS changed_columns,
        was.id_plan AS old_id_plan, now.id_plan AS new_id_plan
    FROM was FULL JOIN now USING (id_client)
    WHERE change_kind != 'changed' OR changed_columns != ''""",
)


def session_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose reports conflict with each other or with the session's timestamps."""
    return audits.find_inconsistent_sessions(tables_at(spark, data_dir).reports())


SESSION_CONSISTENCY_AUDIT_SQL = sql.statement(
    sql.SESSIONS,
    f"""flagged AS (
        SELECT {sql.KEY}, count(*) AS reports,
            count(DISTINCT part.start_session) > 1 AS start_varies,
            count(DISTINCT part.end_session) > 1 AS end_varies,
            bool_or(part.end_session IS NULL AND ends_so_far > 0) AS open_after_close,
            coalesce(bool_or(whole.end_session < whole.start_session), false) AS ends_before_start,
            coalesce(bool_or(abs(epoch(whole.end_session) - epoch(whole.start_session)
                - whole.duration) > 60), false) AS duration_mismatch,
            bool_or(part.duration < 0 OR part.up_tx < 0 OR part.down_tx < 0) AS negative_value
        FROM (SELECT *, count(end_session) OVER (PARTITION BY {sql.KEY} ORDER BY seq) AS ends_so_far
              FROM reports) AS part
        JOIN sessions AS whole USING ({sql.KEY}) GROUP BY ALL)""",
    """SELECT * FROM flagged WHERE start_varies OR end_varies OR open_after_close
        OR ends_before_start OR duration_mismatch OR negative_value""",
)


def misrouted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows whose switch ID does not match their source file."""
    tables = tables_at(spark, data_dir)
    return audits.misrouted_reports(tables.staged(), tables.dimension("switch_attrs"))


MISROUTED_REPORTS_SQL = f"""
    SELECT * FROM (
        SELECT seq, id_psx, source_file, psx AS claimed_code, file_code, CASE
            WHEN psx IS NULL THEN 'unknown_switch'
            WHEN file_code IS NULL OR file_code NOT IN (SELECT psx FROM switch_attrs)
                THEN 'unknown_file'
            WHEN psx = file_code THEN NULL
            WHEN EXISTS (SELECT 1 FROM switch_attrs AS other WHERE other.psx = file_code
                         AND other.transmit_units = claimed.transmit_units) THEN 'wrong_switch'
            ELSE 'wrong_unit' END AS reason
        FROM (SELECT *, CASE WHEN {sql.SLOT} IS NOT NULL THEN substr(source_file, 5, 4)
                  END AS file_code FROM stg_reports)
        LEFT JOIN switch_attrs AS claimed ON claimed.id = id_psx)
    WHERE reason IS NOT NULL"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and bytes between the staging and ODS layers, per switch and file."""
    return audits.reconcile_layers(tables_at(spark, data_dir).staged())


LAYER_RECONCILIATION_SQL = sql.statement(
    sql.SESSIONS,
    "staged AS (SELECT id_psx, source_file, count(*) AS stg_rows FROM stg_reports GROUP BY ALL)",
    f"""delivered AS (SELECT id_psx, source_file, count(*) AS readable,
        {sql.total("up_tx + down_tx", "amount")} FROM typed GROUP BY ALL)""",
    f"""kept AS (SELECT id_psx, source_file, count(*) AS reports,
        {sql.total("up_tx + down_tx", "amount")} FROM reports GROUP BY ALL)""",
    f"""corrected AS (SELECT id_psx, source_file, count(*) AS reports
        FROM (SELECT {sql.REPORT_KEY} FROM typed GROUP BY ALL
              HAVING count(DISTINCT (end_session, duration, up_tx, down_tx)) > 1)
        GROUP BY ALL)""",
    """SELECT id_psx, source_file, stg_rows, stg_rows - coalesce(readable, 0) AS rejected_rows,
        coalesce(readable - kept.reports, 0) AS extra_copies, coalesce(kept.reports, 0) AS ods_rows,
        coalesce(corrected.reports, 0) AS corrected_reports,
        coalesce(delivered.amount, 0) AS delivered_bytes, coalesce(kept.amount, 0) AS ods_bytes
    FROM staged LEFT JOIN delivered USING (id_psx, source_file)
    LEFT JOIN kept USING (id_psx, source_file) LEFT JOIN corrected USING (id_psx, source_file)""",
)
