"""Keys and column lists shared by all layers.

A *report* records one session's activity in one ten-minute slot. Its duration and counters are
increments, and a null end time means that the session is still open.
"""

# The session ID alone is not unique: it is reused across switches and after a switch restarts.
SESSION_KEY = ("id_psx", "id_session", "id_subscriber")

# Deduplication key: rows that match on these columns are duplicates of the same report.
REPORT_KEY = ("id_psx", "source_file", "id_subscriber", "id_session", "start_session")

COUNTERS = ("up_tx", "down_tx")
TOTALS = ("duration", *COUNTERS)

# Report fields sent by a switch, in wire order.
REPORT_FIELDS = (
    "id_session",
    "id_psx",
    "id_subscriber",
    "start_session",
    "end_session",
    *TOTALS,
    "source_file",
)

STAGED_COLUMNS = ("seq", *REPORT_FIELDS, "created_at")
TYPED_COLUMNS = (*STAGED_COLUMNS, "start_day")
SESSION_COLUMNS = (*SESSION_KEY, "start_session", "end_session", *TOTALS)

# The name of each report field in log headers and JSON messages.
SOURCE_FIELD_NAMES = {
    "id_session": "IdSession",
    "id_psx": "IdPSX",
    "id_subscriber": "IdSubscriber",
    "start_session": "StartSession",
    "end_session": "EndSession",
    "duration": "Duration",
    "up_tx": "UpTx",
    "down_tx": "DownTx",
    "source_file": "SourceFile",
}

INTEGER_FIELDS = {
    "id_session": "bigint",
    "id_psx": "bigint",
    "id_subscriber": "bigint",
    "duration": "int",
    "up_tx": "bigint",
    "down_tx": "bigint",
}

# Placeholder client ID for subscriber lines with no known owner.
UNKNOWN_CLIENT_ID = "00000000-0000-0000-0000-000000000000"
