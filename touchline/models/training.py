"""Shared helpers for fitting classifiers and publishing models with their evaluation metrics."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.scratch import new_scratch_path
from touchline.sources.folders import make_marker
from touchline.sources.publication import Publication
from touchline.sources.tables import write_table

log = logging.getLogger(__name__)


def feature_array(feature_exprs: Sequence[str]) -> Column:
    """Build the `features` array from SQL expressions. Nulls become 0, so 0 must be neutral."""
    values = ", ".join(f"coalesce(double({expr}), 0)" for expr in feature_exprs)
    return F.expr(f"array({values}) AS features")


def fit_classifier(
    train_df: DataFrame, n_features: int, n_classes: int
) -> LogisticRegressionModel:
    """Fit a logistic regression on `features` and a zero-based `label`.

    One all-zero example is added per class, as in Laplace smoothing, so that a class missing from
    a small training set still gets a non-zero probability.
    """
    smoothing_df = train_df.sparkSession.range(n_classes, numPartitions=1).selectExpr(
        f"array_repeat(0D, {n_features}) AS features", "id AS label"
    )
    df = train_df.select("features", "label").unionByName(smoothing_df)
    estimator = LogisticRegression(
        featuresCol="vector", regParam=1e-3, maxIter=50, tol=1e-4
    )
    model = estimator.fit(
        df.select(array_to_vector(col("features")).alias("vector"), "label")
    )
    # Save and reload the model to drop its training summary. The summary references the session,
    # which cannot be serialized into tasks once it has observed metrics on a write.
    path = new_scratch_path(train_df.sparkSession, "classifier")
    model.save(path)
    return LogisticRegressionModel.load(path)


def with_probabilities(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Replace `features` with `chances`, an array of predicted class probabilities."""
    scored = model.transform(df.withColumn("vector", array_to_vector(col("features"))))
    probabilities = vector_to_array(col("probability")).alias("chances")
    return scored.select(*df.drop("features").columns, probabilities)


def publish_model(
    model: LogisticRegressionModel | DataFrame, metrics_df: DataFrame, output_dir: str
) -> Row:
    """Write `model` and its holdout metrics row (`quality`) to `output_dir`, and log the metrics.

    Both are replaced together, so the metrics always match the published model.
    """
    spark = metrics_df.sparkSession
    with Publication(spark, output_dir) as publication:
        path = publication.stage("model")
        if isinstance(model, DataFrame):
            write_table(model, path)
        else:
            model.save(path)
            make_marker(spark, f"{path}/_SUCCESS")
        metrics = write_table(metrics_df, publication.stage("quality")).first()
    log.info("Quality of the model in %s: %s", output_dir, metrics.asDict())
    return metrics
