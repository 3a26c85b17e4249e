import json

import pytest

from switchtally.operators.log_lines import select_invalid_lines, select_valid_reports
from switchtally.sources.exports import read_export
from switchtally.sources.switch_logs import LogFolder
from tests.rows import HEADER, log_line, parse_moscow_time, values, write_log

EARLY = "psx_66.1_2024-01-02 00:10:00.txt"
LATE = "psx_62.0_2024-01-02 00:20:00.csv"


def test_resolves_columns_by_name_and_ignores_unrecognized_files(spark, tmp_path):
    write_log(tmp_path, f"a b+%/{EARLY}", log_line(1) + "\r", header=HEADER + "\r")
    reordered = ["|".join(text.split("|")[::-1]) for text in (log_line(2), HEADER)]
    write_log(
        tmp_path,
        LATE,
        reordered[0],
        header=reordered[1].replace("Duartion", "Duration"),
    )
    write_log(tmp_path, "psx_66.1_latest.txt", log_line(3))
    write_log(tmp_path, EARLY.replace(".txt", ".csv"), log_line(4))
    start = parse_moscow_time("2024-01-02 00:00:05")
    assert values(LogFolder(spark, tmp_path).reports()) == [
        (
            1,
            0,
            1,
            start,
            None,
            595,
            80,
            800,
            EARLY,
            parse_moscow_time("2024-01-02 00:10"),
        ),
        (
            2,
            0,
            1,
            start,
            None,
            595,
            80,
            800,
            LATE,
            parse_moscow_time("2024-01-02 00:20"),
        ),
    ]
    assert values(LogFolder(spark, tmp_path).files(), "file_path") == [
        (f"a b+%/{EARLY}",),
        (LATE,),
    ]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    setting("spark.sql.files.openCostInBytes", 1)
    # Simulate corruption: every tenth line repeats the header, and every seventh is empty.
    lines = [
        HEADER if n % 10 == 0 else log_line(n) if n % 7 else "" for n in range(2, 300)
    ]
    paths = [f"b/{EARLY}", f"c/{EARLY}", f"a/{LATE}"]
    for path in paths:
        write_log(tmp_path, path, *lines)

    logs = LogFolder(spark, tmp_path)
    assert logs.lines().select("block").distinct().count() > 3
    with logs.checked() as validated_df:
        invalid_lines = values(
            select_invalid_lines(validated_df), "file_path", "line_no"
        )
        sorted_reports = values(
            select_valid_reports(validated_df, "seq", "file_path"),
            "seq",
            "file_path",
            "id_session",
        )
    assert invalid_lines == sorted(
        (path, n) for path in paths for n in range(10, 300, 10)
    )
    expected = [(path, n) for path in paths for n in range(2, 300) if n % 10 and n % 7]
    assert [row[1:] for row in sorted_reports] == expected
    assert (
        len({row[0] for row in sorted_reports})
        == logs.reports().count()
        == len(expected)
    )


def test_line_numbers_are_stable_after_executor_loss(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    write_log(tmp_path, EARLY, *map(log_line, range(2, 100)))
    with LogFolder(spark, tmp_path).checked() as validated_df:
        # Simulate executor loss: drop the cache and make any rescan use different split boundaries.
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        setting("spark.sql.files.maxPartitionBytes", 1700)
        assert values(validated_df, "line_no", "id_session") == [
            (n, n) for n in range(2, 100)
        ]


@pytest.mark.parametrize("choice", [{"since": "2024-01-02 00:20"}, {"codes": ["62.0"]}])
def test_filters_prune_files_from_scan(spark, tmp_path, choice):
    write_log(tmp_path, EARLY, log_line(1))
    write_log(tmp_path, LATE, log_line(2))
    lines_df = LogFolder(spark, tmp_path, **choice).lines()
    assert lines_df.rdd.getNumPartitions() == 1
    assert all("psx_62.0" in row.uri for row in lines_df.collect())


def test_slot_range_compares_instants_across_dst_transition(spark, tmp_path):
    # Moscow clocks skipped from 02:00 to 03:00 on this date, so 02:30 is parsed as 03:30.
    for session_id, time_of_day in enumerate(["01:50", "02:30", "03:10"]):
        write_log(
            tmp_path, f"psx_66.1_2010-03-28 {time_of_day}:00.txt", log_line(session_id)
        )
    cutoff = "2010-03-28 03:20"
    assert values(LogFolder(spark, tmp_path, until=cutoff).reports(), "id_session") == [
        (0,),
        (2,),
    ]
    assert values(LogFolder(spark, tmp_path, since=cutoff).reports(), "id_session") == [
        (1,)
    ]


def test_csv_exports_are_read_by_header_name(spark, tmp_path):
    path = tmp_path / "subscribers.csv"
    path.write_text('Status,Extra,IdOnPSX,IdClient\n" HOLD, ""x""",1,7,AB\n')
    assert values(read_export(spark, "subscribers", str(path))) == [
        (7, "AB", ' HOLD, "x"')
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("IdClient,Status\na,ON\n", "lacks the columns id_on_psx"),
        ("IdClient,IdOnPSX,Status\na,seven,ON\n", "unreadable id_on_psx"),
        ("IdClient,IdOnPSX,Status\na,,ON\n", "has no id_on_psx"),
    ],
)
def test_rejects_malformed_exports(spark, tmp_path, text, complaint):
    (tmp_path / "subscribers.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_export(spark, "subscribers", str(tmp_path / "subscribers.csv")).collect()


def test_plan_export_supports_multiline_json_array(spark, tmp_path):
    path = tmp_path / "plan.json"
    path.write_text(
        json.dumps([{"Id": 1, "CreatedAt": "2020-01-01 10:00:00"}, {"Id": 2}], indent=2)
    )
    plans_df = read_export(spark, "tariff_plans", str(path), multi_line=True)
    assert values(plans_df, "id", "created_at") == [
        (1, parse_moscow_time("2020-01-01 10:00")),
        (2, None),
    ]
