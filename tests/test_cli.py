"""End-to-end CLI tests, from loading exports and log files to running a query."""

import pyarrow.parquet as pq
import pytest

from switchtally.cli import main
from switchtally.sources.exports import EXPORT_FILES
from tests.rows import make_arrow_table, client, log_line, report, write_log


def write_exports(folder):
    folder.mkdir()
    text_exports = {
        "subscribers": f"IdClient,IdOnPSX,Status\n{client(10).upper()},1,ON\n",
        "switch_attrs": 'Id,PSX,TransmitUnits,Delimiter,DateFormat,TZ\n3,62.0,bytes,",",x,UTC\n',
        "tariff_plans": '{"Id": 4, "Name": "Basic"}\n',
    }
    for name, text in text_exports.items():
        (folder / EXPORT_FILES[name]).write_text(text)
    for name in ("accounts", "persons", "companies"):
        table = make_arrow_table(name, [{"id": client(10), "id_plan": 4, "name": name}])
        export_columns = [
            column.title().replace("_", "") for column in table.column_names
        ]
        pq.write_table(
            table.rename_columns(export_columns), folder / EXPORT_FILES[name]
        )


def test_end_to_end_from_exports_and_logs_to_sql(spark, tmp_path_factory, capsys):
    exports, logs, topic, location = (
        tmp_path_factory.mktemp("cli") / name for name in "eltw"
    )
    write_exports(exports)
    write_log(
        logs,
        "psx_66.1_2024-01-02 00:10:00.txt",
        log_line(1),
        log_line(2, end="2.1.2024 0:09:00"),
    )

    def run(command, *arguments):
        main([command, str(location), *map(str, arguments)], spark)

    def run_and_collect(command, *arguments):
        output = tmp_path_factory.mktemp("result") / "rows"
        run(command, *arguments, "--output", output)
        return sorted(tuple(row.values()) for row in pq.read_table(output).to_pylist())

    run("bootstrap", "--exports", exports, "--prefix", "cli_", "--shards", 2)
    run("resume", "--logs", logs, "--topic", topic)
    run("stream", "--topic", topic, "--follow", "floods")
    run("compact")
    assert run_and_collect("verify") == [(0, "agrees", 2)]
    run("expire", "--as-of", "2999-01-01")

    dimensions = [("dict", name, 1) for name in sorted(EXPORT_FILES)]
    traffic = [("dm", "traffic", 2), ("ods", "traffic", 0), ("stg", "traffic", 0)]
    assert run_and_collect("bootstrap", "--exports", exports) == [
        ("dds", "traffic", 2),
        *dimensions,
        *traffic,
    ]
    assert run_and_collect(
        "sql", "SELECT psx, delimiter FROM cli_dict.switch_attrs"
    ) == [("62.0", ",")]
    [latest] = run_and_collect("latest")
    assert (latest[1], latest[6], *latest[11:13], latest[15]) == (
        2,
        10,
        "Physical",
        "companies",
        "Basic",
    )
    main(["query", "subscriber_daily_usage", str(location)], spark)
    assert "2024-01-02" in capsys.readouterr().out


def test_rejects_two_writers_for_same_layer(spark, tmp_path):
    with pytest.raises(SystemExit, match="--land-only"):
        main(
            [
                "stream",
                str(tmp_path / "w"),
                "--topic",
                str(tmp_path),
                "--follow",
                "normalize",
            ],
            spark,
        )


def test_point_in_time_query_requires_and_uses_at_option(spark, tmp_path, capsys):
    pq.write_table(
        make_arrow_table("stg_reports", [report(1)]), tmp_path / "stg_reports.parquet"
    )
    with pytest.raises(SystemExit, match="needs --at for as_of"):
        main(["query", "stale_open_sessions", str(tmp_path)], spark)
    main(
        ["query", "stale_open_sessions", str(tmp_path), "--at", "2024-01-01 14:11:01"],
        spark,
    )
    assert "7201" in capsys.readouterr().out
