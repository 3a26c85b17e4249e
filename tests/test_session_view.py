"""Tests for the session view, using a small dataset with manually calculated expected results."""

from unittest import mock

import pytest

from switchtally.jobs import dashboard, ingest, mart
from switchtally.jobs.dimensions import replace_dimensions
from switchtally.operators.reports import clean_reports
from switchtally.plans.usage import client_usage_statement
from switchtally.warehouse import Warehouse
from switchtally.warehouse.tables import PARTIAL_AGGREGATES_TABLE
from tests.compare import get_executed_plan
from tests.rows import client, make_dataframe, parse_moscow_time, report, staged, values
from tests.stops import list_data_files

FIELDS = "id_session id_psx id_subscriber start_session end_session duration up_tx down_tx source_file"
DAY = "2024-01-01T"
REPORTS = [
    # Two files; fractional seconds are truncated, and bits are converted to bytes before summing.
    (100, 0, 1, f"{DAY}00:00:05.9+03:00", None, 595, 15, 807, "a1"),
    (100, 0, 1, f"{DAY}00:00:05.9+03:00", f"{DAY}00:15:00", 300, 15, 801, "a2"),
    # A redelivered report whose session ID is also used by another switch.
    (100, 3, 2, f"{DAY}00:01:00", f"{DAY}00:05:00", 240, 15, 807, "d1"),
    (100, 3, 2, f"{DAY}00:01:00", f"{DAY}00:05:00", 240, 15, 807, "d1"),
    # The last reported end time is not the maximum; open reports and stale duplicates do not override it.
    (200, 2, 3, f"{DAY}00:02:00", f"{DAY}00:09:00", 420, 7, -9, "c1"),
    (200, 2, 3, f"{DAY}00:01:30", f"{DAY}00:08:00", 10, 8, 16, "c2"),
    (200, 2, 3, f"{DAY}00:02:00", None, 5, 0, 0, "c3"),
    (200, 2, 3, f"{DAY}00:02:00", f"{DAY}00:09:00", 420, 7, -9, "c1"),
    # An unknown subscriber, and an open session with a counter that exceeds 32 bits.
    (300, 4, 99, "2023-12-31T21:03:00Z", "2023-12-31T21:04:00Z", 60, 1, 2, "e1"),
    (400, 5, 4, f"{DAY}00:04:00", None, 360, 5_000_000_000, 6, "f1"),
]
PLANS = {1: 1, 2: 2, 3: 1, 4: 77}
EXPORTS = {
    "subscribers": [{"id_on_psx": n, "id_client": client(n)} for n in (1, 1, 2, 3, 4)],
    "accounts": [
        {"id": client(n), "contract": f"C-{n}", "id_plan": p} for n, p in PLANS.items()
    ],
    "persons": [
        {"id": client(1), "name": "Person One", "phones": '["p1a", "p1b"]'},
        {"id": client(3), "name": "Person Three", "phones": '["p3"]'},
        {"id": client(4), "name": "", "phones": "not json"},
    ],
    "companies": [
        {"id": client(2), "name": "Company Two", "phones": '["c2"]'},
        {"id": client(3), "name": "Company Three", "phones": '["c3"]'},
    ],
    "tariff_plans": [
        {"id": 0, "name": "Zero", "description": "plan 0"},
        {"id": 1, "name": "Basic", "description": "plan 1"},
        {"id": 2, "name": "Business"},
    ],
}


@pytest.fixture(scope="module")
def filled(spark):
    warehouse = Warehouse.scratch(spark)
    replace_dimensions(
        warehouse,
        {name: make_dataframe(spark, name, rows) for name, rows in EXPORTS.items()},
    )
    rows = [
        report(seq, **dict(zip(FIELDS.split(), row))) for seq, row in enumerate(REPORTS)
    ]
    ingest.load_reports(warehouse, staged(spark, rows), "example")
    return warehouse


def test_session_view_aggregates_reports(filled):
    def timestamp_at(time_of_day):
        return parse_moscow_time(DAY + time_of_day)

    assert values(mart.read_session_view(filled), *mart.VIEW_COLUMNS[:8]) == [
        (0, 100, 1, timestamp_at("00:00:05"), timestamp_at("00:15:00"), 895, 2, 200),
        (2, 200, 3, timestamp_at("00:01:30"), timestamp_at("00:08:00"), 435, 1, 1),
        (3, 100, 2, timestamp_at("00:01:00"), timestamp_at("00:05:00"), 240, 15, 807),
        (4, 300, 99, timestamp_at("00:03:00"), timestamp_at("00:04:00"), 60, 1, 2),
        (5, 400, 4, timestamp_at("00:04:00"), None, 360, 5_000_000_000, 6),
    ]


def test_session_view_joins_dimensions(filled):
    assert values(
        mart.read_session_view(filled), "id_subscriber", *mart.VIEW_COLUMNS[8:]
    ) == [
        (
            1,
            client(1),
            "C-1",
            "",
            "Physical",
            "Person One",
            ["p1a", "p1b"],
            1,
            "Basic",
            "plan 1",
        ),
        (2, client(2), "C-2", "", "Company", "Company Two", ["c2"], 2, "Business", ""),
        (
            3,
            client(3),
            "C-3",
            "",
            "Physical",
            "Company Three",
            ["p3"],
            1,
            "Basic",
            "plan 1",
        ),
        (4, client(4), "C-4", "", None, None, [], 77, "", ""),
        (99, client(0), "", "", None, None, [], 0, "Zero", "plan 0"),
    ]


def test_latest_closed_sessions_are_sorted_newest_first(filled):
    def get_subscriber_ids(limit):
        return [
            row.id_subscriber
            for row in mart.latest_closed_sessions(filled, limit).collect()
        ]

    assert get_subscriber_ids(3) == [99, 3, 2]
    assert get_subscriber_ids(1_000_000) == [99, 3, 2, 1]


def test_published_view_supports_camel_case_columns(spark, filled):
    view = mart.publish_view(filled, "sessions_v", camel_case=True)
    result_df = spark.sql(
        f"SELECT * FROM {view} WHERE endSession IS NOT NULL ORDER BY startSession DESC"
    )
    assert result_df.columns[:3] == ["idPSX", "idSession", "idSubscriber"]
    assert [row.planName for row in result_df.collect()] == [
        "Zero",
        "Basic",
        "Business",
        "Basic",
    ]


def test_filters_apply_to_every_chart(filled):
    filters = dashboard.Filters(
        since="2024-01-01 00:01:00",
        switches=[0, 2, 3, 4],
        client_types=["Physical", "Unknown"],
    )
    assert values(
        dashboard.refresh_dashboard(filled, filters, top=1), "chart", "label", "down_tx"
    ) == [
        ("by_client_type", "Physical", 1),
        ("by_client_type", "Unknown", 2),
        ("by_hour", "2024-01-01 00:00:00", 3),
        ("by_plan", "0 Zero", 2),
        ("by_plan", "1 Basic", 1),
        ("by_switch", "2", 1),
        ("by_switch", "4", 2),
        ("top_subscribers", "99", 2),
        ("total", "ALL", 3),
    ]
    assert dashboard.refresh_dashboard(filled, dashboard.Filters(plans=[5])).isEmpty()


def test_usage_statement_reads_warehouse_by_path(spark, filled):
    statements_df = client_usage_statement(spark, filled.folder.root)
    assert values(statements_df, "contract", "duration")[:2] == [("", 60), ("C-1", 895)]


def test_dimension_update_applies_to_existing_sessions_without_rewriting_facts(
    spark, filled
):
    fact_files = list_data_files(filled, PARTIAL_AGGREGATES_TABLE)
    updated_accounts_df = make_dataframe(
        spark, "accounts", [{"id": client(1).upper(), "id_plan": 2}]
    )
    replace_dimensions(filled, {"accounts": updated_accounts_df})
    plans = dict(values(mart.read_session_view(filled), "id_subscriber", "plan_name"))
    replace_dimensions(
        filled, {"accounts": make_dataframe(spark, "accounts", EXPORTS["accounts"])}
    )
    assert plans == {1: "Business", 2: "Zero", 3: "Zero", 4: "Zero", 99: "Zero"}
    assert list_data_files(filled, PARTIAL_AGGREGATES_TABLE) == fact_files


@pytest.mark.parametrize(
    "backdated", [0, 3, 8], ids=["list_holds", "list_falls_short", "list_is_all_wrong"]
)
def test_latest_closed_sessions_handle_backdated_start_times(
    spark, warehouse, backdated
):
    closed_reports = [
        report(
            n,
            id_session=n,
            start_session=f"{DAY}12:00:{59 - n // 2}",
            end_session=f"{DAY}12:05:00",
        )
        for n in range(12)
    ]
    overrides = {
        "start_session": f"{DAY}11:00:00",
        "created_at": parse_moscow_time("2024-01-02 09:00"),
    }
    corrections = [report(100 + n, id_session=n, **overrides) for n in range(backdated)]
    ingest.load_hourly_totals(
        warehouse, clean_reports(staged(spark, closed_reports + corrections))
    )
    latest = mart.latest_closed_sessions(warehouse, 2).collect()
    assert [row.id_session for row in latest] == [backdated, backdated + 1]


def test_session_view_scans_resolved_profiles_instead_of_exports(filled):
    plan = get_executed_plan(mart.read_session_view(filled))
    assert plan.count("FileScan") == 3 and plan.count("Exchange hashpartitioning") == 1
    assert "documents" not in plan and "SortAggregate" not in plan


def test_start_time_queries_prune_partitions(spark, warehouse):
    def make_closed_report(day, index):
        timestamp = f"2024-01-{day:02} 12:00:0{index}"
        times = {
            "start_session": timestamp,
            "end_session": timestamp,
            "created_at": parse_moscow_time(timestamp),
        }
        return report(10 * day + index, id_session=10 * day + index, **times)

    def get_sessions_and_scanned_days(query_fn, *args):
        with mock.patch.object(warehouse, "read", wraps=warehouse.read) as read_spy:
            sessions = values(query_fn(warehouse, *args), "id_session")
        partitions = [
            part
            for call in read_spy.mock_calls
            if call.args[0] == PARTIAL_AGGREGATES_TABLE
            for part in call.args[1]
        ]
        return [session for (session,) in sessions], {
            part.values["ingest_day"] for part in partitions
        }

    rows = [make_closed_report(day, index) for day in (1, 11, 21) for index in range(4)]
    ingest.load_hourly_totals(warehouse, clean_reports(staged(spark, rows)))
    assert get_sessions_and_scanned_days(mart.latest_closed_sessions, 2) == (
        [212, 213],
        {"20240121"},
    )
    assert get_sessions_and_scanned_days(
        mart.sessions_started, "2024-01-11 12:00:02", "2024-01-12"
    ) == ([112, 113], {"20240111"})
    assert get_sessions_and_scanned_days(mart.latest_closed_sessions, 5)[0] == [
        113,
        210,
        211,
        212,
        213,
    ]
    assert (
        len(get_sessions_and_scanned_days(mart.latest_closed_sessions, 20_000)[0]) == 12
    )
