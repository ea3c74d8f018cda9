"""Predict win, draw and loss probabilities from both clubs' results before the match date."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from touchline.functions.parsing import extract_leading_number
from touchline.models.training import (
    feature_array,
    fit_classifier,
    publish_model,
    with_probabilities,
)
from touchline.operators.joins import lookup_join
from touchline.plans.current import MATCH_KEY, get_played_matches
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.tables import read_table

HOLDOUT_START_DATE = date(2023, 7, 1)

_LABEL = "instr('WDL', match_result) - 1"
# Pseudo-count of draws added to each club's history to shrink small samples towards the average.
_PRIOR_MATCHES = 10
_RECENT_MATCHES = 20
_FEATURES = (
    "decode(venue, 'Home', 1, 'Away', -1)",
    "own.margin",
    "own.recent_margin",
    "own.balance",
    "other.margin",
    "other.recent_margin",
    "other.balance",
)


def _pre_match_form(matches: DataFrame) -> DataFrame:
    """Compute `form` for each `club` on every date it appears as a team or an opponent.

    Only earlier dates contribute. Clubs are keyed by name because opponents have no id.
    """
    club_matches = matches.selectExpr(
        "match_date",
        f"""stack(2, team, 1, least(greatest(coalesce(margin, 0), -4), 4), 1 - ({_LABEL}),
                     opponent, 0, 0, 0) AS (club, played, margin, balance)""",
    )
    metrics = ("played", "margin", "balance")
    daily_totals = club_matches.groupBy("club", "match_date").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    club_window = Window.partitionBy("club").orderBy("match_date")
    expanding_window = club_window.rowsBetween(Window.unboundedPreceding, -1)
    rolling_window = club_window.rowsBetween(-_RECENT_MATCHES, -1)
    form_cols = [
        (
            F.sum(metric).over(window) / (F.sum("played").over(window) + _PRIOR_MATCHES)
        ).alias(name)
        for name, metric, window in (
            ("margin", "margin", expanding_window),
            ("recent_margin", "margin", rolling_window),
            ("balance", "balance", expanding_window),
        )
    ]
    return daily_totals.select("club", "match_date", struct(*form_cols).alias("form"))


def build_outcome_examples(match_logs: DataFrame) -> DataFrame:
    """Build the `match_result` label and pre-match `features` for each played match."""
    matches = get_played_matches(match_logs, "team", "opponent", "venue", "gf", "ga")
    matches = matches.withColumn(
        "margin", extract_leading_number("gf") - extract_leading_number("ga")
    )
    matches = materialize(matches, "played-matches")
    form = materialize(_pre_match_form(matches), "form")
    for club_col, form_col in (("team", "own"), ("opponent", "other")):
        matches = lookup_join(
            matches,
            form.toDF(club_col, "match_date", form_col),
            [club_col, "match_date"],
        )
    return matches.select(*MATCH_KEY, "match_result", feature_array(_FEATURES))


def score_outcomes(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Predict `p_win`, `p_draw` and `p_loss` for the output of `build_outcome_examples`.

    Probabilities are smoothed so they are never exactly 0 or 1.
    """
    prob_exprs = [
        f"(chances[{label}] + 1e-9) / (1 + 3e-9) AS {name}"
        for label, name in enumerate(("p_win", "p_draw", "p_loss"))
    ]
    return with_probabilities(model, examples).selectExpr(
        *MATCH_KEY, "match_result", *prob_exprs
    )


def evaluate_outcomes(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute mean log loss for the model and a baseline that predicts the training class priors."""
    priors = ", ".join(
        f"(count_if(match_result = '{r}') + 1) / (count(*) + 3)" for r in "WDL"
    )
    return predictions.withColumn(
        "shares", train_df.selectExpr(f"array({priors})").scalar()
    ).selectExpr(
        "count(*) AS n_rows",
        f"avg(-ln(array(p_win, p_draw, p_loss)[{_LABEL}])) AS log_loss",
        f"avg(-ln(shares[{_LABEL}])) AS baseline_log_loss",
    )


def train_outcome_model(
    match_logs: DataFrame, output: str, first_held_out: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on matches before `first_held_out` and score the holdout matches.

    Writes the model to `model` and its holdout metrics to `quality`, both under `output`.
    """
    examples = materialize(build_outcome_examples(match_logs), "outcome-examples")
    is_holdout = col("match_date") >= first_held_out
    train_df = examples.where(~is_holdout).withColumn("label", expr(_LABEL))
    model = fit_classifier(train_df, len(_FEATURES), n_classes=3)
    predictions = score_outcomes(model, examples.where(is_holdout))
    publish_model(model, evaluate_outcomes(predictions, train_df), output)
    return predictions


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the match outcome model and score matches from July 2023 onwards."""
    match_logs = read_table(spark, data_dir, "match_logs")
    return train_outcome_model(match_logs, new_scratch_path(spark, "match-outcome"))
