"""The command line: ``python -m switchtally <command>``, or this file under ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from switchtally import plans
from switchtally.functions.times import DatetimeLike
from switchtally.jobs import (
    bootstrap,
    client_history,
    dashboard,
    dimensions,
    ingest,
    maintenance,
    mart,
    publish,
    repairs,
    summaries,
)
from switchtally.session import build_session
from switchtally.sources.exports import read_export
from switchtally.sources.switch_logs import LogFolder
from switchtally.sources.topics import open_topic
from switchtally.streaming import alerts, monitors, stages, upkeep
from switchtally.streaming.followers import read_staging_stream
from switchtally.streaming.ingest import land_topic, topic_to_mart
from switchtally.streaming.logs import publish_watched_logs, watch_logs
from switchtally.warehouse import Warehouse
from switchtally.warehouse.tables import DIMENSIONS

Options = argparse.Namespace

# The streams that can follow the staging table.
DOWNSTREAM_STAGES = {
    "normalize": stages.normalize,
    "count-deliveries": stages.count_deliveries,
    "first-copies": stages.deduplicate,
    "switch-load": monitors.track_switch_load,
    "late-reports": monitors.flag_late_reports,
    "floods": monitors.track_floods,
    "session-closes": alerts.emit_session_closes,
    "usage-alerts": alerts.raise_usage_alerts,
}


def _read_options(options: Options) -> dict[str, bool]:
    return {"in_switch_zones": options.switch_zones, "strict": options.strict}


def _bootstrap(warehouse: Warehouse, options: Options) -> DataFrame:
    """Create all layers, tables and the view, and load the six dimensions."""
    bootstrap.bootstrap(warehouse, options.exports, options.plans_as_array)
    return bootstrap.list_tables_with_counts(warehouse)


def _load_dimensions(warehouse: Warehouse, options: Options) -> None:
    """Replace dimensions with their exports."""
    dimensions.load_exports(
        warehouse, options.exports, options.only, options.plans_as_array
    )


def _publish(warehouse: Warehouse, options: Options) -> None:
    """Send log files to the topic."""
    topic = open_topic(warehouse.spark, options.topic)
    publish.publish_logs(
        warehouse, options.logs, topic, options.anchor, **_read_options(options)
    )


def _watch(warehouse: Warehouse, options: Options) -> None:
    """Send log files to the topic as they appear, late ones included."""
    logs = LogFolder(warehouse.spark, options.logs, **_read_options(options))
    topic = open_topic(warehouse.spark, options.topic)
    publish_watched_logs(logs, warehouse, topic, options.every).awaitTermination()


def _resume(warehouse: Warehouse, options: Options) -> None:
    """Send the log files from the saved bookmark on to the topic."""
    bookmark = publish.Bookmark(warehouse)
    if options.start and bookmark.load() is None:
        bookmark.save(options.start)
    topic = open_topic(warehouse.spark, options.topic)
    publish.publish_from_bookmark(
        warehouse, options.logs, topic, bookmark, options.slots_per_step
    )


def _load_logs(warehouse: Warehouse, options: Options) -> None:
    """Carry log files, of all switches or of some, through all layers."""
    ingest.load_logs(
        warehouse, options.logs, codes=options.switch, **_read_options(options)
    )


def _upsert(warehouse: Warehouse, options: Options) -> None:
    """Merge all messages now on a topic into the warehouse, as one named load."""
    ingest.upsert_messages(
        warehouse, open_topic(warehouse.spark, options.topic).read(), options.name
    )


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Ingest from the topic or a watched folder, with any followers and background upkeep."""
    spark, every = warehouse.spark, options.every
    if {"normalize", "count-deliveries"} & set(
        options.follow
    ) and not options.land_only:
        raise SystemExit(
            "normalize and count-deliveries fill the layers themselves: use --land-only"
        )
    if options.plan_traffic and not options.topic:
        raise SystemExit("--plan-traffic needs --topic")

    def started():
        if options.topic:
            topic = open_topic(spark, options.topic, options.bytes_per_trigger)
            yield (land_topic if options.land_only else topic_to_mart)(
                topic.stream(), warehouse, every
            )
            if options.plan_traffic:
                yield monitors.track_plan_traffic(topic.stream(), warehouse, every)
        if options.logs:
            logs = LogFolder(spark, options.logs, **_read_options(options))
            yield watch_logs(logs, warehouse, every, to_mart=not options.land_only)
        for name in options.follow:
            yield DOWNSTREAM_STAGES[name](
                read_staging_stream(warehouse), warehouse, every
            )

    pause = options.upkeep_minutes
    keep = timedelta(hours=options.keep_hours)
    with (
        upkeep.background_upkeep(warehouse, pause * 60, keep=keep)
        if pause
        else nullcontext()
    ):
        for query in started():
            if not every:
                query.awaitTermination()
        if every:
            spark.streams.awaitAnyTermination()


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Store each report once, and fold each session's totals within a day."""
    maintenance.compact_reports(warehouse, options.since, options.before)
    maintenance.compact_totals(warehouse, options.since, options.before)


def _expire(warehouse: Warehouse, options: Options) -> None:
    """Remove staged and typed reports that are past their retention, and print the leftovers."""
    maintenance.apply_retention(
        warehouse, options.as_of, timedelta(hours=options.keep_hours)
    )
    _leftovers(warehouse, options)


def _repair(warehouse: Warehouse, options: Options) -> None:
    """Move reports that name the wrong switch to their file's switch, and restate their sessions."""
    repairs.restate_misrouted(warehouse)


def _track_clients(warehouse: Warehouse, options: Options) -> None:
    """Merge a full account export into the history of client versions."""
    export = read_export(warehouse.spark, "accounts", options.export)
    client_history.merge_export(warehouse, export, options.effective)


def _verify(warehouse: Warehouse, options: Options) -> DataFrame:
    """Check the permanent session totals against the reports that are still retained."""
    return summaries.verify_totals(warehouse)


def _leftovers(warehouse: Warehouse, options: Options) -> None:
    """Print the bytes and path of each folder that no table uses any more, for you to delete."""
    for path, size in warehouse.leftovers().items():
        print(f"{size}\t{path}")


def _latest(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show the closed sessions that started last."""
    return mart.latest_closed_sessions(warehouse, options.rows)


def _dashboard(warehouse: Warehouse, options: Options) -> DataFrame:
    """Refresh the dashboard's charts."""
    filters = dashboard.Filters(
        options.since,
        options.until,
        options.switch_ids,
        options.plans,
        options.client_types,
    )
    return dashboard.refresh_dashboard(warehouse, filters, options.viewer)


def _sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run Spark SQL on the warehouse; the session view is dm.traffic."""
    warehouse.open_all()
    mart.read_session_view(warehouse)
    if options.camel_case_view:
        mart.publish_view(warehouse, options.camel_case_view, camel_case=True)
    return warehouse.spark.sql(options.statement)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query. One that depends on instants is never run for those of the sample tables."""
    query = plans.get_query_registry()[options.name]
    timed = {
        name: kind
        for name, kind in inspect.get_annotations(query).items()
        if kind in (DatetimeLike, Sequence[DatetimeLike])
    }
    if bool(timed) != bool(options.at):
        raise SystemExit(
            f"{options.name} needs --at for {', '.join(timed)}"
            if timed
            else "this query takes no --at"
        )
    instants = {
        name: options.at[-1] if kind == DatetimeLike else options.at
        for name, kind in timed.items()
    }
    return query(spark, options.data, **instants)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="switchtally", description="Subscriber traffic warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def with_result(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument("--show", type=int, default=20, help="rows to print otherwise")

    def with_reading(add: Callable) -> None:
        add(
            "--switch-zones",
            action="store_true",
            help="log times are local to each switch",
        )
        add(
            "--strict",
            action="store_true",
            help="fail on an invalid line, not quarantine it",
        )

    def command(run: Callable[[Warehouse, Options], DataFrame | None]) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.add_argument("warehouse", help="the warehouse's folder")
        sub.add_argument("--prefix", help="a prefix for its namespaces in the catalog")
        sub.add_argument(
            "--shards", type=int, help="shard a new warehouse's facts by subscriber"
        )
        sub.set_defaults(
            run=lambda spark, o: run(
                Warehouse(spark, o.warehouse, o.prefix, o.shards), o
            )
        )
        if inspect.signature(run).return_annotation is DataFrame:
            with_result(sub)
        return sub.add_argument

    topic_help = "kafka://host:port/topic, or a folder"
    plan_layout = {"action": "store_true", "help": "the plan export is one JSON array"}
    every_help = 'keep running, as in "1 minute"; otherwise stop when all is read'
    retention = {"type": float, "default": maintenance.RETENTION / timedelta(hours=1)}

    add = command(_bootstrap)
    add("--exports", required=True, help="the folder of dimension exports")
    add("--plans-as-array", **plan_layout)

    add = command(_load_dimensions)
    add("--exports", required=True, help="the folder of dimension exports")
    add("--only", nargs="+", choices=DIMENSIONS, default=list(DIMENSIONS))
    add("--plans-as-array", **plan_layout)

    add = command(_publish)
    add("--logs", required=True, help="the log folder")
    add("--topic", required=True, help=topic_help)
    add("--anchor", help="move all times so that the first slot falls on this time")
    with_reading(add)

    add = command(_watch)
    add("--logs", required=True, help="the log folder")
    add("--topic", required=True, help=topic_help)
    add("--every", help=every_help)
    with_reading(add)

    add = command(_resume)
    add("--logs", required=True, help="the log folder")
    add("--topic", required=True, help=topic_help)
    add("--start", help="the first slot, if no bookmark is saved yet")
    add("--slots-per-step", type=int, default=144)

    add = command(_load_logs)
    add("--logs", required=True, help="the log folder")
    add(
        "--switch",
        nargs="+",
        metavar="CODE",
        help="load only these switches, such as 66.2",
    )
    with_reading(add)

    add = command(_upsert)
    add("--topic", required=True, help=topic_help)
    add(
        "--name",
        required=True,
        help="a load that has finished under this name is not repeated",
    )

    add = command(_stream)
    add("--topic", help=topic_help)
    add("--logs", help="a log folder to watch")
    with_reading(add)
    add("--land-only", action="store_true", help="fill only the staging table")
    add("--follow", nargs="+", choices=DOWNSTREAM_STAGES, default=[])
    add(
        "--plan-traffic",
        action="store_true",
        help="keep hourly totals per plan from the topic",
    )
    add("--every", help=every_help)
    add(
        "--bytes-per-trigger",
        type=int,
        help="take a folder topic's backlog in batches of this size",
    )
    add("--keep-hours", **retention)
    add(
        "--upkeep-minutes",
        type=float,
        help="expire and compact in the background this often",
    )

    add = command(_compact)
    add("--since", type=int, metavar="YYYYMMDD")
    add("--before", type=int, metavar="YYYYMMDD")

    add = command(_expire)
    add("--as-of", required=True, help="the time to count back from")
    add("--keep-hours", **retention)

    add = command(_track_clients)
    add("--export", required=True, help="the Parquet export of accounts")
    add("--effective", help="when it takes effect; leave this out for the first export")

    command(_repair)
    command(_verify)
    command(_leftovers)

    add = command(_latest)
    add("--rows", type=int, default=1000)

    add = command(_dashboard)
    add("--since")
    add("--until")
    add("--switch-ids", nargs="+", type=int, default=[])
    add("--plans", nargs="+", type=int, default=[])
    add(
        "--client-types",
        nargs="+",
        choices=["Physical", "Company", "Unknown"],
        default=[],
    )
    add("--viewer", default="shared")

    add = command(_sql)
    add("statement")
    add(
        "--camel-case-view",
        metavar="NAME",
        help="also publish dm.NAME with columns like idPSX",
    )

    queries = plans.get_query_registry()
    sub = commands.add_parser(
        "query",
        help="Run a ready-made query.",
        epilog="\n".join(
            f"{n}: {q.__doc__.splitlines()[0]}" for n, q in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    sub.add_argument("name", choices=queries, metavar="name")
    sub.add_argument(
        "data", help="a folder of extracts or, for the analyses, a warehouse"
    )
    sub.add_argument(
        "--at",
        action="append",
        metavar="TIME",
        help="the instant, for a query that has one",
    )
    with_result(sub)
    sub.set_defaults(run=_query)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _build_parser().parse_args(arguments)
    result = options.run(spark or build_session(), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=40)


if __name__ == "__main__":
    main()
