"""Classifier for compromised subscriber lines, trained on analyst reviews.

An attacker's sessions are mixed with the subscriber's own, so the features capture
extremes and variability across sessions as well as averages.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchtally.files import Folder
from switchtally.functions.numbers import clamped_log1p
from switchtally.functions.times import MINUTE, DatetimeLike, instant, local_hour
from switchtally.runtime import materialize, run_concurrently


def _feature_expressions() -> dict[str, Column]:
    log_up = clamped_log1p("up_tx")
    log_down = clamped_log1p("down_tx")
    log_duration = clamped_log1p("duration")
    # The upload/download ratio is only meaningful for sessions with traffic in both directions.
    log_ratio = F.when((log_up > 0) & (log_down > 0), log_up - log_down)
    log_upload_rate = log_up - log_duration

    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("int"))

    return {
        "log_sessions": F.log(F.count("*")),
        "switches": F.count_distinct("id_psx"),
        "night_share": fraction_where(local_hour("start_session") < 6),
        "short_share": fraction_where(F.col("duration") < MINUTE),
        "uploading_share": fraction_where(log_up > log_down),
        "mean_duration": F.avg(log_duration),
        "mean_direction": F.avg(log_ratio),
        "top_direction": F.max(log_ratio),
        "direction_spread": F.stddev_pop(log_ratio),
        "direction_range": F.max(log_ratio) - F.min(log_ratio),
        "mean_upload_rate": F.avg(log_upload_rate),
        "top_upload_rate": F.max(log_upload_rate),
    }


def build_traffic_features(sessions: DataFrame) -> DataFrame:
    """Build per-subscriber features from traffic only, without any identity attributes."""
    expressions = _feature_expressions()
    return sessions.groupBy("id_subscriber").agg(
        *(
            F.zeroifnull(expr).cast("double").alias(name)
            for name, expr in expressions.items()
        )
    )


def with_review_labels(
    features: DataFrame, reviews: DataFrame, test_from: DatetimeLike
) -> DataFrame:
    """Add each subscriber's latest non-null verdict as ``label``, and a ``data_split`` by review date."""
    latest_verdicts = (
        reviews.dropna(subset="is_compromised")
        .groupBy("id_subscriber")
        .agg(
            F.max(F.struct("reviewed_at", "review_id", "is_compromised")).alias(
                "verdict"
            )
        )
    )
    split = (
        F.when(F.col("verdict").isNull(), "unlabelled")
        .when(F.col("verdict.reviewed_at") < instant(test_from), "train")
        .otherwise("test")
    )
    label_columns = {"label": F.col("verdict.is_compromised"), "data_split": split}
    return (
        features.join(latest_verdicts, "id_subscriber", "left")
        .withColumns(label_columns)
        .drop("verdict")
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a regularised logistic regression to labelled rows from ``build_traffic_features``."""
    stages = [
        VectorAssembler(inputCols=list(_feature_expressions()), outputCol="features"),
        LogisticRegression(
            labelCol="target", family="binomial", regParam=0.01, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("target", F.col("label").cast("double"))
    )


def with_score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``score``, the probability of compromise, to rows from ``build_traffic_features``.

    Coefficients are inlined in a column expression to avoid building vectors or serialising the model.
    """
    assembler, regression = model.stages
    feature_weights = zip(
        assembler.getInputCols(), regression.coefficients.toArray().tolist()
    )
    margin = sum(
        (F.col(name) * weight for name, weight in feature_weights),
        F.lit(regression.intercept),
    )
    return features.withColumn("score", 1 / (1 + F.exp(-margin)))


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Return the class counts, and the area under the ROC curve if both classes are present."""
    label = F.col("label")
    counts = scored.agg(
        F.count_if(label).alias("compromised"), F.count_if(~label).alias("clean")
    )
    metrics = {**counts.first().asDict(), "area_under_roc": None}
    if metrics["compromised"] and metrics["clean"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        metrics["area_under_roc"] = evaluator.evaluate(
            scored.select("score", label.cast("double"))
        )
    return metrics


def score_subscribers(
    sessions: DataFrame, reviews: DataFrame, test_from: DatetimeLike, output_folder: str
) -> DataFrame:
    """Train on the reviews before ``test_from`` and score every active subscriber.

    Writes the ``model`` and its test-set metrics (``quality.json``) to ``output_folder``.
    With no training labels, nothing is written and every subscriber scores 0.5.
    """
    spark = sessions.sparkSession
    dataset = materialize(
        with_review_labels(build_traffic_features(sessions), reviews, test_from)
    )
    train_set = dataset.filter(F.col("data_split") == "train")
    if train_set.isEmpty():
        scored = dataset.withColumn("score", F.lit(0.5))
    else:
        model = train(train_set)
        output = Folder(spark, output_folder)
        scored = with_score(model, dataset)
        test_set = scored.filter(F.col("data_split") == "test")
        run_concurrently(
            spark,
            lambda: model.save(output.path("model")),
            lambda: output.write_json("quality.json", quality(test_set)),
        )
    return scored.select("id_subscriber", "label", "data_split", "score")
