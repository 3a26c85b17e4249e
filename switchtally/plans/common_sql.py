"""Common table expressions (CTEs) and SQL helpers shared by the DuckDB reference queries.

They reimplement the business rules as directly as possible and are not optimized for scale.
"""

from switchtally.schemas import UNKNOWN_CLIENT_ID


def statement(*parts: str) -> str:
    """Build a SQL statement from CTE definitions followed by the main query."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])}\n{parts[-1]}"


def from_moscow_time(local_time: str) -> str:
    return f"timezone('Europe/Moscow', CAST({local_time} AS TIMESTAMP))"


def is_retained(as_of: str) -> str:
    return f"(created_at + INTERVAL 72 HOURS > {from_moscow_time(repr(as_of))})"


def shard_of(num_shards: int) -> str:
    return (
        f"CAST((id_subscriber % {num_shards} + {num_shards}) % {num_shards} AS INTEGER)"
    )


def local(timestamp: str) -> str:
    return f"timezone('Europe/Moscow', {timestamp})"


def date_of(timestamp: str) -> str:
    return f"CAST({local(timestamp)} AS DATE)"


def day_key_of(timestamp: str) -> str:
    return f"CAST(strftime({local(timestamp)}, '%Y%m%d') AS INTEGER)"


def floor_timestamp(timestamp: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / {seconds}) * {seconds})"


def total(column: str, name: str | None = None) -> str:
    return f"CAST(sum({column}) AS BIGINT) AS {name or column}"


_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def parse_day_first_time(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?[-./]\d\d?[-./]\d{{4}} \d\d?:\d\d:\d\d')
        THEN try_strptime(translate({text}, './', '--'), '%d-%m-%Y %H:%M:%S') END"""


def parse_report_time(text: str) -> str:
    local_time = f"TRY_CAST(left({text}, 19) AS TIMESTAMP)"
    iso_pattern = rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({text}, '{iso_pattern}') THEN {from_moscow_time(local_time)}
        WHEN regexp_full_match({text}, '{iso_pattern}(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(regexp_replace({text}, '\.\d+', '') AS TIMESTAMPTZ)
        WHEN regexp_full_match({text}, '\d{{10}}') THEN to_timestamp(TRY_CAST({text} AS BIGINT))
        ELSE {from_moscow_time(parse_day_first_time(text))} END"""


def parse_filename_time(name: str) -> str:
    return rf"""CASE WHEN regexp_full_match({name}, '(?s)psx_.{{4}}_{_DATE_PATTERN} {_TIME_PATTERN}\.(txt|csv)')
        THEN {from_moscow_time(f"TRY_CAST(substr({name}, 10, 19) AS TIMESTAMP)")} END"""


SLOT = floor_timestamp(parse_filename_time("source_file"), 600)
KEY = "id_psx, id_session, id_subscriber"
REPORT_KEY = f"{KEY}, source_file, start_session"
COUNTER_SUMS = f"{total('up_tx')}, {total('down_tx')}"
SUMS = f"{total('duration')}, {COUNTER_SUMS}"
SESSION_AGGREGATES = f"""min(start_session) AS start_session,
    arg_max(end_session, seq) FILTER (end_session IS NOT NULL) AS end_session, {SUMS}"""


def typed(source: str = "stg_reports", name: str = "typed") -> str:
    """Build a CTE of typed staging rows, dropping rows with unparseable timestamps."""
    return f"""{name} AS (
        SELECT seq, id_session, id_psx, id_subscriber, started AS start_session,
            ended AS end_session, duration,
            CASE WHEN id_psx IN (0, 1, 2) THEN up_tx // 8 ELSE up_tx END AS up_tx,
            CASE WHEN id_psx IN (0, 1, 2) THEN down_tx // 8 ELSE down_tx END AS down_tx,
            source_file, created_at, {day_key_of("started")} AS start_day
        FROM (SELECT *, end_session IS NULL AS is_open, {parse_report_time("start_session")} AS started,
                  {parse_report_time("end_session")} AS ended FROM {source})
        WHERE started IS NOT NULL AND (is_open OR ended IS NOT NULL))"""


def sessions(source: str = "stg_reports", prefix: str = "") -> str:
    """Build the ``typed``, ``reports`` and ``sessions`` CTEs for a staging relation, named with ``prefix``."""
    return f"""{typed(source, f"{prefix}typed")},
    {prefix}reports AS (
        SELECT * REPLACE (min(seq) OVER (PARTITION BY {REPORT_KEY}) AS seq), seq AS last_seq
        FROM {prefix}typed AS copy
        QUALIFY row_number() OVER (PARTITION BY {REPORT_KEY} ORDER BY copy.seq DESC) = 1),
    {prefix}sessions AS (SELECT {KEY}, {SESSION_AGGREGATES} FROM {prefix}reports GROUP BY {KEY})"""


SESSIONS = sessions()

FIRST_DELIVERIES = f"""firsts AS (SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY {REPORT_KEY} ORDER BY seq) = 1)"""

PARTIALS = f"""partials AS (
    SELECT batch_hour, {KEY}, {SESSION_AGGREGATES}, max(seq) FILTER (end_session IS NOT NULL) AS end_seq,
        {day_key_of("batch_hour")} AS ingest_day
    FROM (SELECT *, {floor_timestamp("created_at", 3600)} AS batch_hour FROM reports)
    GROUP BY batch_hour, {KEY})"""

INTERVALS = """intervals AS (
    SELECT *, coalesce(end_session, start_session + to_seconds(duration)) AS stop
    FROM sessions WHERE stop > start_session)"""

SLOTTED = f"slotted AS (SELECT *, {SLOT} AS slot FROM reports WHERE slot IS NOT NULL)"

DAILY_USAGE = f"""daily AS (
    SELECT id_subscriber, {date_of("start_session")} AS usage_date, count(*) AS sessions,
        count(*) - count(end_session) AS open_sessions, count(DISTINCT id_psx) AS switches, {SUMS}
    FROM sessions GROUP BY ALL)"""


def _dedup_cte(name: str, table: str, key: str, /, **columns: str) -> str:
    select_list = ", ".join(f"{expr} AS {column}" for column, expr in columns.items())
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in columns)
    return f"""{name} AS (SELECT * FROM (SELECT {key} AS id, {select_list} FROM {table})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1)"""


def _coalesce_strings(*names: str) -> dict[str, str]:
    return {name: f"coalesce({name}, '')" for name in names}


_CLIENT_COLUMNS = {
    **_coalesce_strings("contract", "documents", "email"),
    "id_plan": "coalesce(id_plan, 0)",
}

LINE = _dedup_cte(
    "line",
    "subscribers",
    "id_on_psx",
    id_client=f"coalesce(nullif(lower(id_client), ''), '{UNKNOWN_CLIENT_ID}')",
    **_coalesce_strings("status"),
)
ACCOUNT = _dedup_cte("account", "accounts", "lower(id)", **_CLIENT_COLUMNS)
PLAN = _dedup_cte(
    "plan",
    "tariff_plans",
    "id",
    **_coalesce_strings("name", "description"),
    **{name: name for name in ("created_at", "updated_at", "closed_at", "enabled")},
)

_PERSON_STRING_COLUMNS = _coalesce_strings("name", "address", "passport", "phones")
_COMPANY_STRING_COLUMNS = _coalesce_strings("name", "address", "phones", "contact")

CLIENT_DETAILS = f"""{_dedup_cte("person", "persons", "lower(id)", **_CLIENT_COLUMNS, **_PERSON_STRING_COLUMNS)},
    {_dedup_cte("company", "companies", "lower(id)", **_CLIENT_COLUMNS, **_COMPANY_STRING_COLUMNS)},
    details AS (
        SELECT id,
            CASE WHEN person.name != '' THEN 'Physical'
                 WHEN company.name != '' THEN 'Company' END AS client_type,
            coalesce(nullif(company.name, ''), nullif(person.name, '')) AS name,
            coalesce(nullif(person.phones, ''), company.phones) AS listed,
            json_extract_string(CASE WHEN json_valid(listed) THEN listed END, '$[*]') AS phones
        FROM person FULL JOIN company USING (id))"""

CUSTOMERS = f"{LINE}, {ACCOUNT}, {PLAN}, {CLIENT_DETAILS}"


def enrich_with_profile(facts: str, name: str = "mart") -> str:
    """Build a CTE joining ``facts`` to customer profiles on ``id_subscriber``. Requires ``CUSTOMERS``."""
    return f"""{name} AS (
        SELECT owned.*, coalesce(account.contract, '') AS contract,
            coalesce(account.email, '') AS email, details.client_type, details.name,
            coalesce(details.phones, []) AS phones, coalesce(account.id_plan, 0) AS id_plan,
            coalesce(plan.name, '') AS plan_name, coalesce(plan.description, '') AS plan_description
        FROM (SELECT facts.*, coalesce(line.id_client, '{UNKNOWN_CLIENT_ID}') AS id_client
              FROM {facts} AS facts LEFT JOIN line ON line.id = facts.id_subscriber) AS owned
        LEFT JOIN account ON account.id = owned.id_client
        LEFT JOIN details ON details.id = owned.id_client
        LEFT JOIN plan ON plan.id = coalesce(account.id_plan, 0))"""


MART = f"{SESSIONS}, {CUSTOMERS}, {enrich_with_profile('sessions')}"

SESSIONS_WITH_PLAN = f"""{SESSIONS}, {LINE}, {ACCOUNT}, planned AS (
    SELECT sessions.*, coalesce(account.id_plan, 0) AS id_plan
    FROM sessions LEFT JOIN line ON line.id = id_subscriber
    LEFT JOIN account ON account.id = coalesce(line.id_client, '{UNKNOWN_CLIENT_ID}'))"""


def _json_integer(field: str, sql_type: str = "BIGINT") -> str:
    return f"""CASE WHEN json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(body ->> '$.{field}' AS {sql_type}) END"""


def _json_text(field: str) -> str:
    return f"CASE WHEN json_type(body, '$.{field}') = 'VARCHAR' THEN body ->> '$.{field}' END"


_REQUIRED_FIELDS = (
    "IdSession IdPSX IdSubscriber StartSession Duration UpTx DownTx SourceFile".split()
)
_FIELDS = """id_session, id_psx, id_subscriber, start_session, end_session, duration, up_tx,
    down_tx, source_file"""
_HAS_NULL_INTEGER = " OR ".join(
    f"{name} IS NULL" for name in (*KEY.split(", "), "duration", "up_tx", "down_tx")
)

MESSAGES = f"""decoded AS (
        SELECT *, CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
            WHEN {" OR ".join(f"(body ->> '$.{field}') IS NULL" for field in _REQUIRED_FIELDS)}
                THEN 'missing_field'
            WHEN {_HAS_NULL_INTEGER} OR start_session IS NULL OR source_file IS NULL
                OR json_type(body, '$.EndSession') NOT IN ('VARCHAR', 'NULL') THEN 'bad_type'
            END AS fault
        FROM (
            SELECT *, {_json_integer("IdSession")} AS id_session,
                {_json_integer("IdPSX")} AS id_psx,
                {_json_integer("IdSubscriber")} AS id_subscriber,
                {_json_text("StartSession")} AS start_session,
                {_json_text("EndSession")} AS end_session,
                {_json_integer("Duration", "INTEGER")} AS duration,
                {_json_integer("UpTx")} AS up_tx, {_json_integer("DownTx")} AS down_tx,
                {_json_text("SourceFile")} AS source_file
            FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body
                  FROM report_messages))),
    landed AS (
        SELECT msg_offset AS seq, {_FIELDS}, sent_at AS created_at
        FROM decoded WHERE fault IS NULL)"""


def _log_field(column: str) -> str:
    return f"cells[list_position(titles, '{column}')]"


def _integer_log_field(column: str, sql_type: str = "BIGINT") -> str:
    return rf"""CASE WHEN regexp_full_match({_log_field(column)}, '-?\d+')
        THEN TRY_CAST({_log_field(column)} AS {sql_type}) END"""


_HEADER_COLUMNS = (
    "IdSession IdPSX IdSubscriber StartSession EndSession Duration UpTx DownTx".split()
)

LOGS = f"""feed_lines AS (
        SELECT *, string_split(file_path, '/')[-1] AS source_file,
            substr(source_file, 5, 4) AS code, {parse_filename_time("source_file")} AS slot,
            string_split(line_text, CASE WHEN source_file LIKE '%.txt' THEN '|' ELSE ',' END) AS cells
        FROM switch_log_lines
        WHERE slot IS NOT NULL AND code || right(source_file, 4) IN
            ('66.1.txt', '66.2.txt', '66.3.txt', '62.0.csv', '69.0.csv', '65.0.csv')),
    log_headers AS (
        SELECT file_path,
            [CASE WHEN cell = 'Duartion' THEN 'Duration' ELSE cell END FOR cell IN cells] AS titles
        FROM feed_lines WHERE line_no = 1),
    checked AS (
        SELECT *, CASE
            WHEN list_sort([title FOR title IN titles IF list_contains({_HEADER_COLUMNS}, title)])
                IS DISTINCT FROM {sorted(_HEADER_COLUMNS)} THEN 'bad_header'
            WHEN len(cells) != len(titles) THEN 'field_count'
            WHEN {_HAS_NULL_INTEGER} THEN 'bad_integer'
            WHEN start_clock IS NULL THEN 'bad_start'
            WHEN end_clock IS NULL AND {_log_field("EndSession")} != '' THEN 'bad_end' END AS reason
        FROM (
            SELECT *, {_integer_log_field("IdSession")} AS id_session,
                {_integer_log_field("IdPSX")} AS id_psx, {_integer_log_field("IdSubscriber")} AS id_subscriber,
                {parse_day_first_time(_log_field("StartSession"))} AS start_clock,
                {parse_day_first_time(_log_field("EndSession"))} AS end_clock,
                {_integer_log_field("Duration", "INTEGER")} AS duration,
                {_integer_log_field("UpTx")} AS up_tx, {_integer_log_field("DownTx")} AS down_tx
            FROM feed_lines LEFT JOIN log_headers USING (file_path)
            WHERE line_no > 1 AND line_text != '')),
    logged AS (
        SELECT *, {from_moscow_time("start_clock")} AS start_session, {from_moscow_time("end_clock")} AS end_session
        FROM checked WHERE reason IS NULL),
    logs_staged AS (
        SELECT row_number() OVER (ORDER BY slot, file_path, line_no) AS seq,
            id_session, id_psx, id_subscriber, CAST(start_clock AS VARCHAR) AS start_session,
            CAST(end_clock AS VARCHAR) AS end_session, duration, up_tx, down_tx, source_file,
            slot AS created_at
        FROM logged)"""


def union_with_staging(source: str) -> str:
    """Build the ``combined`` CTE: the staged reports followed by the rows of another staging relation."""
    return f"""combined AS (
        SELECT * FROM stg_reports
        UNION ALL
        SELECT * REPLACE (row_number() OVER (ORDER BY seq)
            + (SELECT coalesce(max(seq), 0) FROM stg_reports) AS seq) FROM {source})"""


def deduplicate_account_export(name: str, table: str) -> str:
    """Build a CTE that deduplicates a raw account export to one row per client."""
    return f"""{name} AS (SELECT lower(id) AS id_client, * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY lower(id) ORDER BY contract DESC NULLS LAST,
            documents DESC NULLS LAST, email DESC NULLS LAST, id_plan DESC NULLS LAST) = 1)"""
