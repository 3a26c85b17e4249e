import json
import random
import re
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from switchtally.feeds import FEEDS_CONF_KEY, get_feeds
from switchtally.functions import numbers, times
from switchtally.functions.clients import parse_json_array
from switchtally.functions.file_names import parse_file_slot
from switchtally.functions.time_parsing import parse_report_time
from tests.rows import MOSCOW, parse_moscow_time


def evaluate_expression(spark, inputs, expression, data_type="string"):
    """Evaluate an expression over column ``x`` and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, x {data_type}")
    table = df.select("place", expression.alias("y")).toArrow().sort_by("place")
    return table["y"].to_pylist()


def reference_parse_timestamp(text):
    """Parse the supported formats independently of Spark, returning epoch seconds or None if invalid."""
    day_first_match = re.fullmatch(
        r"(\d\d?)[-./](\d\d?)[-./](\d{4}) (\d\d?):(\d\d):(\d\d)", text, re.A
    )
    iso_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-](0\d|1[0-7]):[0-5]\d)?"
    try:
        if re.fullmatch(r"\d{10}", text, re.A):
            return int(text)
        if day_first_match:
            day, month, year, *time_parts = map(int, day_first_match.groups())
            return int(
                datetime(year, month, day, *time_parts, tzinfo=MOSCOW).timestamp()
            )
        if re.fullmatch(iso_pattern, text, re.A):
            parsed = datetime.fromisoformat(text).replace(microsecond=0)
            return int(parsed.replace(tzinfo=parsed.tzinfo or MOSCOW).timestamp())
    except ValueError:
        pass
    return None


def test_all_timestamp_formats_parse_to_same_instant(spark):
    timestamp_strings = [
        "2024-03-10T02:30:05+03:00",
        "2024-03-10 02:30:05.999999999+03:00",
        "2024-03-09T23:30:05Z",
        "2024-03-09T20:00:05.5-03:30",
        "2024-03-10T02:30:05",
        "10-03-2024 02:30:05",
        "10.3/2024 2:30:05",
        "1710027005",
    ]
    assert set(
        evaluate_expression(spark, timestamp_strings, parse_report_time("x"))
    ) == {parse_moscow_time("2024-03-10 02:30:05")}


def test_fuzzed_timestamps_match_reference_parser(spark):
    # Fuzz valid timestamps by replacing, inserting or deleting one or two characters.
    rng = random.Random(0)
    valid_inputs = [
        "2024-02-29T09:56:58+03:00",
        "2024-02-29 23:59:59.25+03:00",
        "2024-12-31T10:00:00Z",
    ]
    valid_inputs += [
        "1969-12-31T23:59:59.9Z",
        "29.02.2024 9:56:58",
        "1708894933",
        "2024-02-29 09:56:58",
    ]
    inputs = [
        "",
        "12:30:00",
        "2024-02-29",
        "    -2024-1-1 1:1:1+03:00",
        "2024-2-29T09:56:5.1+03:00",
    ]
    for _ in range(20_000):
        text = rng.choice(valid_inputs)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice([*"01369 \nTZ+-:.٣", ""])
                + text[pos + rng.randint(0, 1) :]
            )
        inputs.append(text)
    parsed = evaluate_expression(spark, inputs, F.unix_seconds(parse_report_time("x")))
    assert [
        (t, p) for t, p in zip(inputs, parsed) if p != reference_parse_timestamp(t)
    ] == []


def test_dates_and_hours_use_warehouse_timezone(spark, setting):
    utc_timestamps = [datetime(2023, 12, 31, 21, 3, 7, tzinfo=timezone.utc)]

    def get_local_time_fields():
        extractors = times.local_date, times.day_key, times.local_hour, times.local_text
        hour = times.local_text(times.floor_timestamp("x", times.HOUR))
        [row] = evaluate_expression(
            spark,
            utc_timestamps,
            F.struct(*(extract("x") for extract in extractors), hour),
            "timestamp",
        )
        return list(row.values())

    assert get_local_time_fields() == [
        date(2024, 1, 1),
        20240101,
        0,
        "2024-01-01 00:03:07",
        "2024-01-01 00:00:00",
    ]
    setting(times.TIMEZONE_CONF_KEY, "Asia/Kolkata")
    assert get_local_time_fields()[2:] == [
        2,
        "2024-01-01 02:33:07",
        "2024-01-01 02:00:00",
    ]
    timestamp_strings = [
        "1-1-2024 2:33:07",
        "2024-01-01T02:33:07+05:30",
        "2024-01-01T00:03:07+03:00",
    ]
    assert (
        evaluate_expression(spark, timestamp_strings, parse_report_time("x"))
        == utc_timestamps * 3
    )


def test_parse_file_slot_requires_full_file_name_match(spark):
    expected_slots = {
        "psx_66.1_2024-03-01 10:19:59.txt": parse_moscow_time("2024-03-01 10:10:00"),
        "psx_абвг_2024-03-01 10:10:00.csv": parse_moscow_time("2024-03-01 10:10:00"),
        "psx_66.1_2024-02-30 10:10:00.txt": None,
        "psx_66.1_2024-03-01 10:10:00.TXT": None,
        "psx_66.1_2024-03-01 10:10:00.txt\n": None,
        "old+psx_66.1_2024-03-01 10:10:00.txt": None,
    }
    assert evaluate_expression(spark, expected_slots, parse_file_slot("x")) == list(
        expected_slots.values()
    )


def test_phone_lists_must_be_strict_json_arrays(spark):
    cases = {
        '["+1", 22, null, "\\u0041"]': ["+1", "22", None, "A"],
        ' [" 1 "] ': [" 1 "],
        '["1"],["end"]] junk': [],
        **dict.fromkeys(
            [None, "", "null", "['1']", '["1"', '["1"] x', '["1"],["2"]', '"1"', "{}"],
            [],
        ),
    }
    assert evaluate_expression(spark, cases, F.expr(parse_json_array("x"))) == list(
        cases.values()
    )


def test_integer_arithmetic_is_exact(spark):
    amounts = [-9, 0, 15, 2**62 - 1]
    assert evaluate_expression(spark, amounts, numbers.int_div("x", 8), "bigint") == [
        -1,
        0,
        1,
        2**59 - 1,
    ]
    assert evaluate_expression(
        spark, amounts, numbers.power_of_two_floor("x"), "bigint"
    ) == [0, 0, 8, 2**61]


def test_feeds_can_be_overridden_in_config(spark, setting):
    feed = {
        "id_psx": 7,
        "code": "70.0",
        "extension": "csv",
        "delimiter": ";",
        "units": "bits",
    }
    setting(FEEDS_CONF_KEY, json.dumps([{**feed, "zone": "UTC"}]))
    df = spark.createDataFrame([(0, 80), (7, 80)], "id_psx bigint, up_tx bigint")
    assert dict(df.select("id_psx", numbers.counter_to_bytes("up_tx")).collect()) == {
        0: 80,
        7: 10,
    }
    with pytest.raises(ValueError, match="66.2"):
        get_feeds(["66.2"])
