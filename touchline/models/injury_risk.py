"""Predict the probability that a player is injured during a season from pre-season features."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, zeroifnull

from touchline.functions.parsing import extract_leading_number
from touchline.models.training import (
    feature_array,
    fit_classifier,
    publish_model,
    with_probabilities,
)
from touchline.operators.joins import lookup_join
from touchline.plans.current import PLAYER_KEY, get_latest_players
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.tables import read_table

HOLDOUT_START_SEASON = "2023-2024"

_FEATURES = (
    "if(age BETWEEN 14 AND 50, age - 26, 0)",
    "pos LIKE 'GK%'",
    "pos LIKE 'DF%'",
    "pos LIKE 'FW%'",
    "seasons_before > 0",
    "injured_before / (seasons_before + 1)",
    "sqrt(greatest(mins_before, 0) / 900)",
    "nvl2(team_share_before, 1, 0)",
    "ln(team_share_before / 0.2)",
)


def build_risk_examples(player_seasons: DataFrame, reports: DataFrame) -> DataFrame:
    """Build the `injured` label and `features` for each player season.

    Only age and position come from the current season. Player and team injury history and minutes
    played come from prior seasons.
    """
    labels = reports.selectExpr(
        "season", "club AS team", "player", "true AS injured"
    ).distinct()
    players = get_latest_players(player_seasons, "team", "pos", "age", "mins")
    players = lookup_join(players, labels, ["season", "team", "player"]).fillna(
        False, ["injured"]
    )
    players = materialize(
        players.withColumn("age", extract_leading_number("age")), "player-labels"
    )

    history = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    player_window = history.partitionBy("team_id", "player")
    team_window = history.partitionBy("team_id")
    team_injury_rate = (F.sum("hurt").over(team_window) + 1) / (
        F.sum("size").over(team_window) + 5
    )
    team_features = (
        players.groupBy("team_id", "season")
        .agg(count_if("injured").alias("hurt"), count("*").alias("size"))
        .select("team_id", "season", team_injury_rate.alias("team_share_before"))
    )
    player_features = players.withColumns(
        {
            "seasons_before": count("*").over(player_window),
            "injured_before": count_if("injured").over(player_window),
            "mins_before": avg(zeroifnull("mins")).over(player_window),
        }
    )
    return lookup_join(player_features, team_features, ["team_id", "season"]).select(
        *PLAYER_KEY, "injured", feature_array(_FEATURES)
    )


def score_risk(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Predict `risk` for the output of `build_risk_examples`.

    Use `LogisticRegressionModel.load` to load a saved model.
    """
    return with_probabilities(model, examples).selectExpr(
        *PLAYER_KEY, "injured", "chances[1] AS risk"
    )


def evaluate_risk(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, mean predicted risk and the observed fraction of injured players."""
    labelled = predictions.selectExpr("risk", "double(injured) AS label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    return labelled.select(
        count("*").alias("n_rows"),
        lit(auc).alias("area_under_roc"),
        avg("risk").alias("mean_risk"),
        avg("label").alias("injured_share"),
    )


def train_risk_model(
    player_seasons: DataFrame,
    reports: DataFrame,
    output: str,
    first_held_out: str = HOLDOUT_START_SEASON,
) -> DataFrame:
    """Train on seasons before `first_held_out` and score the holdout seasons.

    Writes the model to `model` and its holdout metrics to `quality`, both under `output`.
    """
    examples = materialize(
        build_risk_examples(player_seasons, reports), "risk-examples"
    )
    is_holdout = col("season") >= first_held_out
    train_df = examples.where(~is_holdout).withColumn(
        "label", col("injured").cast("int")
    )
    model = fit_classifier(train_df, len(_FEATURES), n_classes=2)
    predictions = score_risk(model, examples.where(is_holdout))
    publish_model(model, evaluate_risk(predictions), output)
    return predictions


def injury_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the injury risk model and score seasons from 2023-2024 onwards."""
    player_seasons = read_table(spark, data_dir, "player_seasons")
    reports = read_table(spark, data_dir, "injuries")
    return train_risk_model(
        player_seasons, reports, new_scratch_path(spark, "injury-risk")
    )
