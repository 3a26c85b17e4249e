"""Generate small synthetic extracts with frequent edge cases.

Timestamps use coarse intervals so that sessions tie or share boundaries, and many span midnight.
The data is skewed, with a third of the rows on one subscriber. Malformed text is intentional.
"""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from switchtally.feeds import DEFAULT_FEEDS
from tests.rows import (
    HEADER,
    make_arrow_table,
    client,
    message,
    parse_moscow_time,
    payload,
)

FIRST_DAY = parse_moscow_time("2024-02-26")
INVALID_TIMESTAMPS = [
    "",
    "NaT",
    "12:30:00",
    "2024-02-30T10:00:00+03:00",
    " 2024-03-01 10:00:00",
    "170000000",
]


def _format_timestamp_randomly(time: datetime, rng: random.Random) -> str:
    negative_offset_tz = timezone(-timedelta(hours=3, minutes=30))
    return rng.choice(
        [
            time.isoformat(),
            time.replace(microsecond=999_999).isoformat(),
            time.astimezone(negative_offset_tz).isoformat(),
            time.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
            time.strftime("%Y-%m-%d %H:%M:%S"),
            f"{time.day}/{time.month}.{time.year} {time.hour}:{time:%M:%S}",
            f"{int(time.timestamp()):010d}",
        ]
    )


def _generate_session_starts(rng: random.Random) -> list[tuple[int, int, datetime]]:
    """Return a (subscriber, switch, start time) tuple for each session."""
    starts = []
    for _ in range(700):
        subscriber = 1 if rng.random() < 1 / 3 else rng.randint(2, 14)
        minutes = rng.choice([19 * 60 + 45, 24 * 60]) + 5 * rng.randint(-12, 12)
        start = FIRST_DAY + timedelta(days=rng.randint(0, 7), minutes=minutes)
        starts.append((subscriber, rng.choice([0, 0, 1, 3, 3, 4, 9]), start))
    burst = (
        FIRST_DAY + timedelta(days=2, seconds=60 * (step // 2) - 420)
        for step in range(30)
    )
    periodic = (
        FIRST_DAY + timedelta(seconds=step * 14_400 + 30 * (step % 3))
        for step in range(20)
    )
    near_epoch = [
        parse_moscow_time("1970-01-01 03:00:10"),
        parse_moscow_time("1970-01-01 02:59:50"),
    ]
    return (
        starts
        + [(20, 3, s) for s in burst]
        + [(21, 4, s) for s in periodic]
        + [(2, 0, s) for s in near_epoch]
    )


def _generate_reports(rng: random.Random) -> list[dict]:
    rows = []
    for session_index, (subscriber, switch, start) in enumerate(
        _generate_session_starts(rng)
    ):
        for report_index in range(rng.choice([1, 1, 2, 4])):
            feed = DEFAULT_FEEDS[
                switch % 6 if rng.random() < 0.95 else rng.randrange(6)
            ]
            slot = max(start, FIRST_DAY) + timedelta(minutes=10 * (report_index + 1))
            file_name = f"psx_{feed.code}_{slot:%Y-%m-%d %H:%M:%S}.{feed.extension}"
            file_name = rng.choice(
                [file_name] * 30
                + ["manual.csv", file_name.upper(), file_name.replace(feed.code, "x")]
            )
            drifted_start = start + timedelta(
                seconds=rng.choice([0, 0, 0, 0, 1]) * report_index
            )
            delay_seconds = rng.choice([-5, 30, 30, 600.5, 7200])
            metrics = {}
            for _ in range(rng.choice([1, 1, 1, 2, 4])):
                if not metrics or rng.random() < 0.5:
                    length = rng.choice(
                        [None] * 7 + [-300, 0, 300, 600, 3600, 200_000, 700_000]
                    )
                    metrics = {
                        "duration": rng.choice([-1, 0, 300, 512, 600]),
                        "up_tx": rng.choice(
                            [-9, 0, 15, 4000, 90_000, 90_000, 5_000_000_000]
                        ),
                        "down_tx": rng.choice(
                            [-3_000_000_000, 7, 807, rng.randrange(10**9)]
                        ),
                    }
                end = (
                    None
                    if length is None
                    else _format_timestamp_randomly(
                        start + timedelta(seconds=length), rng
                    )
                )
                times = {
                    "start_session": _format_timestamp_randomly(drifted_start, rng),
                    "end_session": end,
                }
                if rng.random() < 0.03:
                    times[rng.choice(list(times))] = rng.choice(INVALID_TIMESTAMPS)
                ids = {
                    "id_session": session_index % 400,
                    "id_psx": switch,
                    "id_subscriber": subscriber,
                }
                ingest_metadata = {
                    "source_file": file_name,
                    "created_at": slot + timedelta(seconds=delay_seconds),
                }
                rows.append({**ids, **times, **metrics, **ingest_metadata})
                delay_seconds += rng.choice([1, 4000, 200_000])
    rows.sort(key=lambda row: row["created_at"])
    return [{"seq": 1000 * index - 5000, **row} for index, row in enumerate(rows)]


def _generate_messages(reports: list[dict], rng: random.Random) -> list[dict]:
    rows = []
    for offset in range(600):
        fields = {**rng.choice(reports[-200:]), "seq": offset * 3}
        overrides = rng.choice(
            [
                {},
                {},
                {"up_tx": 77},
                {"end_session": None},
                {"id_session": 1000 + offset % 7},
            ]
            + [{"end_session": f"2024-03-05T0{offset % 9}:00:00+03:00"}]
        )
        rows.append(message({**fields, **overrides}))
    valid_report = {
        **reports[-1],
        "start_session": "2024-03-05 01:00:00",
        "end_session": None,
    }
    invalid_fields = [
        {"duration": 2**31},
        {"up_tx": "15"},
        {"up_tx": 1.5},
        {"up_tx": 2**63},
        {"id_psx": None},
        {"start_session": 1709585593},
        {"source_file": {"name": "a"}},
        {"end_session": False},
        {"end_session": ""},
    ]
    malformed = [
        None,
        "",
        "null",
        "[]",
        "7",
        payload(valid_report)[:-9],
        payload(valid_report) * 2,
        payload(valid_report) + " x",
    ]
    malformed += [
        payload(valid_report).replace("IdSession", "idsession"),
        f"[{payload(valid_report)}]",
    ]
    headers = [
        {"key": "other", "value": "x"},
        *({"key": "df_file", "value": v} for v in "ab"),
    ]
    for index, text in enumerate(
        malformed + [payload({**valid_report, **field}) for field in invalid_fields]
    ):
        content = {"payload": text, "headers": [None, [], headers][index % 3]}
        rows.append(
            {
                "msg_offset": 90 * index + 1,
                "sent_at": valid_report["created_at"],
                **content,
            }
        )
    return rows


def _generate_log_lines(rng: random.Random) -> list[dict]:
    base_header = HEADER.split("|")
    headers = [base_header] * 5 + [
        base_header[::-1],
        ["Port", *base_header],
        base_header[:-1],
        [*base_header, "Duration"],
    ]
    invalid_values = [
        "",
        " 5",
        "+5",
        "1.0",
        "9" * 20,
        "31-04-2024 08:00:00",
        "2024-03-06 22:00:00",
        '"7"',
    ]
    slots = ["06 23:40", "06 23:50", "07 00:00", "07 00:05", "07 00:20"]
    paths = [
        f"{folder}/psx_{feed.code}_2024-03-{slot}:00.{feed.extension}"
        for slot in slots
        for feed in DEFAULT_FEEDS
        for folder, probability in (("collector", 0.9), ("re sent+100%/день", 0.2))
        if rng.random() < probability
    ]
    invalid_file_names = [
        "66.1_2024-03-07 00:00:00.csv",
        "62.0_latest.csv",
        "66.2_2024-02-30 00:00:00.txt",
    ]
    rows = []
    for path in paths + [f"collector/psx_{name}" for name in invalid_file_names]:
        columns, separator = rng.choice(headers), "|" if path.endswith(".txt") else ","
        lines = [separator.join(columns)]
        for _ in range(rng.choice([0, 8, 20])):
            fields = {
                "IdSession": rng.choice(["1", "2", "003"]),
                "IdPSX": rng.choice("0113"),
                "IdSubscriber": rng.choice("12"),
                "StartSession": rng.choice(
                    ["06-03-2024 23:05:07", "6.3.2024 23:05:07", "7/3/2024 0:00:00"]
                ),
                "EndSession": rng.choice(
                    ["", "", f"07-03-2024 00:0{rng.randrange(9)}:00"]
                ),
            }
            values = [
                fields.get(column, str(rng.randint(-9, 900))) for column in columns
            ]
            if rng.random() < 0.2:
                values[rng.randrange(len(values))] = rng.choice(invalid_values)
            text = separator.join(values)
            lines.append(
                rng.choice([text] * 15 + ["", text[:9], text + text, lines[0]])
            )
        numbered_lines = list(enumerate(lines, 1))[rng.random() < 0.05 :]
        rows += [
            {"file_path": path, "line_no": n, "line_text": text}
            for n, text in numbered_lines
        ]
    return rows


def _generate_dimensions(rng: random.Random) -> dict[str, list[dict]]:
    def random_client_id() -> str:
        return rng.choice([str.lower, str.upper])(client(rng.randint(0, 30)))

    def generate_clients(count: int) -> list[dict]:
        phone_edge_cases = [
            None,
            "",
            "[]",
            '["+1 5',
            "['1']",
            '["1"] x',
            '{"a": "1"}',
            '[null, "none", ""]',
        ]
        return [
            {
                "id": random_client_id(),
                "contract": rng.choice([None, "", "C-1", "c-1"]),
                "documents": rng.choice([None, "{}"]),
                "email": rng.choice(
                    [
                        None,
                        "",
                        " Ü@example.com",
                        "ü@example.com",
                        f"{random_client_id()}@a.test",
                    ]
                ),
                "id_plan": rng.choice([None, 0, 1, 2, 3, 77]),
                "name": rng.choice([None, "", " ", "Имя", "Name"]),
                "phones": rng.choice(
                    [
                        rng.choice(phone_edge_cases),
                        f'["+{rng.randint(1, 40)}-0", {rng.randint(1, 40)}0]',
                    ]
                ),
            }
            for _ in range(count)
        ]

    statuses = ["ON", "ON", " on ", "OFF", None, 'HOLD, "debt"', "two\nlines\\"]
    plan_timestamp = parse_moscow_time("2020-01-01 10:00:00.999")
    return {
        "subscribers": [
            {
                "id_on_psx": rng.randint(3, 30),
                "id_client": rng.choice([random_client_id()] * 5 + [None, ""]),
                "status": rng.choice(statuses),
            }
            for _ in range(45)
        ],
        # The all-zero UUID is a client here, so unknown subscribers inherit real values.
        "accounts": [
            *generate_clients(40),
            {"id": client(0), "contract": "zero", "id_plan": 2},
        ],
        "accounts_next": generate_clients(40),
        "persons": generate_clients(30),
        "companies": [
            *generate_clients(15),
            {"id": client(0), "contract": "zero", "name": "Nobody Ltd"},
        ],
        "tariff_plans": [
            {
                "id": 0,
                "name": "Zero",
                "description": 'line\nbreak "quoted"',
                "enabled": True,
            },
            {
                "id": 1,
                "name": None,
                "created_at": plan_timestamp,
                "enabled": False,
                "attrs": "not json",
            },
            {"id": 1, "name": "", "enabled": True},
            {"id": 2, "name": "Тариф", "description": "", "attrs": '{"speed": 5}'},
            {"id": 3, "name": "A", "enabled": True},
            {"id": 3, "name": "B", "closed_at": plan_timestamp, "enabled": True},
        ],
        "switch_attrs": [
            {
                "id": switch_id,
                "psx": feed.code,
                "transmit_units": feed.units,
                "delimiter": feed.delimiter,
                "date_format": "%d-%m-%Y %H:%M:%S",
                "tz": feed.zone,
            }
            for switch_id, feed in enumerate([*DEFAULT_FEEDS, DEFAULT_FEEDS[0]])
        ],
        "abuse_reviews": [
            {
                "review_id": review_id,
                "id_subscriber": rng.randint(1, 16),
                "reviewed_at": parse_moscow_time(f"2024-03-{rng.randint(10, 12)}"),
                "is_compromised": rng.choice([None, True, False]),
            }
            for review_id in range(30)
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    reports = _generate_reports(rng)
    tables = {
        "stg_reports": rng.sample(reports, len(reports)),
        "report_messages": _generate_messages(reports, rng),
        "switch_log_lines": _generate_log_lines(rng),
        **_generate_dimensions(rng),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
