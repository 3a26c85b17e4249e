"""Aggregations for the traffic dashboard's charts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.clients import type_label
from switchtally.functions.columns import sum_columns
from switchtally.functions.numbers import total_bytes
from switchtally.functions.times import HOUR, DatetimeLike, floor_timestamp, local_text
from switchtally.jobs.mart import sessions_started
from switchtally.runtime import materialized
from switchtally.schemas import TOTALS
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.tables import Table

_ADDITIVE_MEASURES = ("sessions", "open_sessions", *TOTALS)


def chart_table(viewer: str = "shared") -> Table:
    """Return the definition of a viewer's chart table, with one row per chart and data point."""
    columns = """chart string, label string, sessions bigint, open_sessions bigint,
        subscribers bigint, duration bigint, up_tx bigint, down_tx bigint"""
    return Table("dm", f"dashboard_{viewer}", columns, sort_by=("chart", "label"))


@dataclass(frozen=True)
class Filters:
    """A viewer's filters. An empty filter matches all rows; time bounds apply to the session start."""

    since: DatetimeLike | None = None
    until: DatetimeLike | None = None
    switches: Sequence[int] = ()
    plans: Sequence[int] = ()
    client_types: Sequence[str] = ()

    def sessions(self, warehouse: Warehouse) -> DataFrame:
        """Return the session view rows that match the filters."""
        sessions_df = sessions_started(warehouse, self.since, self.until)
        for column, selected_values in (
            (F.col("id_psx"), self.switches),
            (F.col("id_plan"), self.plans),
            (type_label(), self.client_types),
        ):
            if selected_values:
                sessions_df = sessions_df.filter(column.isin(list(selected_values)))
        return sessions_df


def _aggregate_totals(sessions_df: DataFrame) -> DataFrame:
    """Aggregate totals by ``hour``, by ``id_psx`` and by subscriber ``line`` in a single pass.

    Each subscriber has one plan and one client type, so the other charts can be rolled up from
    the per-line totals, including exact subscriber counts.
    """
    subscriber_key = "id_subscriber"
    profile_cols = ["line", "name", "id_plan", "plan_name", "client_type"]
    return (
        sessions_df.withColumns(
            {
                "hour": floor_timestamp("start_session", HOUR),
                "line": F.col(subscriber_key),
            }
        )
        .groupingSets(
            [
                [subscriber_key, "hour"],
                [subscriber_key, "id_psx"],
                [subscriber_key, *profile_cols],
            ],
            subscriber_key,
            "hour",
            "id_psx",
            *profile_cols,
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("end_session").isNull()).alias("open_sessions"),
            *sum_columns(TOTALS),
        )
        .groupBy("hour", "id_psx", *profile_cols)
        .agg(F.count("*").alias("subscribers"), *sum_columns(_ADDITIVE_MEASURES))
    )


def _build_chart_points(totals_df: DataFrame, top: int) -> DataFrame:
    """Build the data points for every chart from the output of ``_aggregate_totals``."""
    line_totals_df = totals_df.dropna(subset="line")
    top_subscribers_df = line_totals_df.orderBy(total_bytes().desc(), "line").limit(top)
    charts = {
        "total": (line_totals_df, F.lit("ALL")),
        "by_hour": (totals_df.dropna(subset="hour"), local_text("hour")),
        "by_switch": (
            totals_df.dropna(subset="id_psx"),
            F.col("id_psx").cast("string"),
        ),
        "by_plan": (
            line_totals_df,
            F.concat_ws(" ", "id_plan", F.nullif("plan_name", F.lit(""))),
        ),
        "by_client_type": (line_totals_df, type_label()),
        "top_subscribers": (top_subscribers_df, F.concat_ws(" ", "line", "name")),
    }
    chart_dfs = (
        df.withColumns({"chart": F.lit(chart), "label": label})
        for chart, (df, label) in charts.items()
    )
    return (
        reduce(DataFrame.union, chart_dfs)
        .groupBy("chart", "label")
        .agg(*sum_columns(("subscribers", *_ADDITIVE_MEASURES)))
    )


def refresh_dashboard(
    warehouse: Warehouse,
    filters: Filters = Filters(),
    viewer: str = "shared",
    top: int = 20,
) -> DataFrame:
    """Recompute all charts with ``filters`` applied, replace them in one load, and return them.

    The charts are the overall total, traffic by hour, switch, plan and client type, and the
    ``top`` subscribers by bytes. All come from a single scan of the view, so they are consistent.
    """
    table = chart_table(viewer)

    def write_charts(load: Load) -> None:
        with materialized(_aggregate_totals(filters.sessions(warehouse))) as totals_df:
            load.write({table: _build_chart_points(totals_df, top)})
        load.replace(table)

    with warehouse.turn(table.name):
        Load.anew(warehouse, "charts", write_charts)
    return table.conform(warehouse.read(table))
