"""Models trained on the extracts. Saved models are written to a scratch directory unless a path is given."""

from pyspark.sql import DataFrame, SparkSession

from switchtally.functions.times import DatetimeLike
from switchtally.models import compromise, forecast, outliers, segments
from switchtally.plans import common_sql as sql
from switchtally.plans.inputs import sessions_with_plan, tables_at
from switchtally.runtime import create_scratch_dir
from switchtally.sources.extracts import Extracts


def usage_segments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster active subscribers into four segments and return them with their usage features."""
    model_path = model_path or f"{create_scratch_dir(spark, 'segments')}/model"
    return segments.segment_subscribers(
        tables_at(spark, data_dir).sessions(), model_path
    )


def compromise_classifier(
    spark: SparkSession,
    data_dir: str,
    test_start: DatetimeLike = "2024-03-12 00:00:00",
    output_folder: str | None = None,
) -> DataFrame:
    """Predict the probability that each active subscriber's line is compromised."""
    extracts = Extracts(spark, data_dir)
    output_folder = output_folder or create_scratch_dir(spark, "compromise")
    abuse_reviews = extracts.table("abuse_reviews")
    return compromise.score_subscribers(
        extracts.sessions(), abuse_reviews, test_start, output_folder
    )


def switch_load_forecast(
    spark: SparkSession, data_dir: str, origin: DatetimeLike = "2024-03-04 00:00:00"
) -> DataFrame:
    """Return forecast and actual new session counts per switch for the 24 hours from ``origin``."""
    tables = tables_at(spark, data_dir)
    return forecast.forecast_load(
        tables.sessions(), tables.dimension("switch_attrs"), origin
    )


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each session from its duration and byte counts."""
    return outliers.compute_anomaly_scores(tables_at(spark, data_dir).sessions())


SESSION_ANOMALY_SCORES_SQL = sql.statement(
    sql.SESSIONS,
    f"""centred AS (
        SELECT {sql.KEY}, p - avg(p) OVER () AS x, q - avg(q) OVER () AS y, r - avg(r) OVER () AS z
        FROM (SELECT *, ln(1 + greatest(duration, 0)) AS p, ln(1 + greatest(up_tx, 0)) AS q,
                  ln(1 + greatest(down_tx, 0)) AS r FROM sessions))""",
    """moments AS (
        SELECT *, avg(x * x) OVER () AS a, avg(x * y) OVER () AS b, avg(x * z) OVER () AS c,
            avg(y * y) OVER () AS d, avg(y * z) OVER () AS e, avg(z * z) OVER () AS f
        FROM centred)""",
    f"""SELECT {sql.KEY},
        (x * x * (d * f - e * e) + y * y * (a * f - c * c) + z * z * (a * d - b * b)
            + 2 * x * y * (c * e - b * f) + 2 * x * z * (b * e - c * d)
            + 2 * y * z * (b * c - a * e))
        / nullif(a * (d * f - e * e) + b * (c * e - b * f) + c * (b * e - c * d), 0) AS score,
        coalesce(score > 16.27, false) AS is_anomaly
    FROM moments""",
)


def clipped_upload_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's baseline upload rate and alert threshold, removing outliers by sigma clipping."""
    return outliers.compute_upload_baselines(sessions_with_plan(spark, data_dir))


CLIPPED_UPLOAD_BASELINE_SQL = sql.statement(
    sql.SESSIONS_WITH_PLAN,
    """passes AS (
        SELECT id_plan, list(ln(up_tx / duration)) AS rates
        FROM planned WHERE up_tx > 0 AND duration > 0 GROUP BY id_plan
        UNION ALL
        SELECT id_plan, remaining
        FROM (SELECT *, [rate FOR rate IN rates IF abs(rate - mean) <= 3 * deviation] AS remaining
              FROM (SELECT *, list_avg(rates) AS mean, list_stddev_pop(rates) AS deviation
                    FROM passes WHERE list_min(rates) < list_max(rates)))
        WHERE len(remaining) < len(rates))""",
    """SELECT id_plan, max(len(rates)) AS sessions, min(len(rates)) AS kept,
        arg_min(list_avg(rates), len(rates)) AS log_mean,
        arg_min(list_stddev_pop(rates), len(rates)) AS log_deviation,
        exp(log_mean + 3 * log_deviation) AS alarm_rate
    FROM passes GROUP BY id_plan""",
)
