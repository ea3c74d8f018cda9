"""Predict how long an injured player will be out.

A prediction is a baseline duration scaled by multipliers for injury type and age group. Each
multiplier is fitted with a median, because a few very long absences would skew a mean. The model
is a lookup table of these multipliers.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, median

from touchline.functions.text import normalize_group_label, coalesce_unknown
from touchline.models.training import publish_model
from touchline.operators.joins import lookup_join
from touchline.plans.current import get_latest_injuries, known_injury_duration
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.tables import read_table

HOLDOUT_START_DATE = date(2023, 7, 1)

# Factors in fitting order, each with its prior weight: the injury count at which a level's own
# median gets half the weight. This shrinks the multipliers of rare levels towards 1.
_FACTORS = {"everyone": 0, "kind": 1, "age_group": 100}
# Ratios are quantized to 0.1% steps to keep the exact median's aggregation buffer small.
_MEDIAN_ERROR_RATIO = (
    "exp(median(rint(1000 * ln((actual_days + 1) / estimate))) / 1000)"
)


def _with_levels(injuries: DataFrame) -> DataFrame:
    """Add factor levels and an initial `estimate`, which models days out plus one to avoid 0."""
    return injuries.withColumns(
        {
            "everyone": lit("all"),
            "kind": normalize_group_label("injury"),
            "age_group": coalesce_unknown(expr("string(age DIV 4 * 4)")),
            "estimate": lit(1.0),
        }
    )


def _apply_factor(df: DataFrame, model: DataFrame, factor: str) -> DataFrame:
    levels = model.where(col("factor") == factor).selectExpr(
        f"level AS {factor}", "multiplier"
    )
    estimate = expr("estimate * coalesce(multiplier, 1)")
    return (
        lookup_join(df, levels, [factor])
        .withColumn("estimate", estimate)
        .drop("multiplier")
    )


def fit_lengths(train_df: DataFrame) -> DataFrame:
    """Fit a `multiplier` per `factor` and `level` from `injury`, `age` and non-null `actual_days`."""
    df, fitted_factors = _with_levels(train_df), []
    for factor, prior_weight in _FACTORS.items():
        levels = df.groupBy(
            lit(factor).alias("factor"), col(factor).alias("level")
        ).agg(
            expr(
                f"power({_MEDIAN_ERROR_RATIO}, count(*) / (count(*) + {prior_weight})) AS multiplier"
            )
        )
        fitted_factors.append(materialize(levels, "length-factors"))
        df = _apply_factor(df, fitted_factors[-1], factor)
    return reduce(DataFrame.unionByName, fitted_factors)


def predict_lengths(model: DataFrame, injuries: DataFrame) -> DataFrame:
    """Add `predicted_days` based on `injury` and `age`. Unseen levels use a multiplier of 1."""
    df = _with_levels(injuries)
    for factor in _FACTORS:
        df = _apply_factor(df, model, factor)
    return df.select(
        *injuries.columns, expr("greatest(estimate - 1, 0) AS predicted_days")
    )


def train_length_model(
    reports: DataFrame, output: str, first_held_out: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on absences ending before `first_held_out` and score those starting on or after it.

    Writes the model to `model` and its holdout metrics to `quality`, both under `output`.
    """
    injuries = get_latest_injuries(reports, "injury", "age", "returned_on")
    injuries = materialize(
        injuries.withColumn("actual_days", known_injury_duration()), "injuries"
    )
    train_df = injuries.where(col("returned_on") < first_held_out).dropna(
        subset=["actual_days"]
    )
    model = materialize(fit_lengths(train_df), "length-model")
    predictions = predict_lengths(
        model, injuries.where(col("injured_on") >= first_held_out)
    )
    with_baseline = predictions.withColumn(
        "typical", train_df.select(median("actual_days")).scalar()
    )
    metrics = with_baseline.selectExpr(
        "count(actual_days) AS n_rows",
        "avg(abs(actual_days - predicted_days)) AS mean_absolute_error",
        "avg(abs(actual_days - typical)) AS baseline_error",
    )
    publish_model(model, metrics, output)
    return predictions.select("report_id", "actual_days", "predicted_days")


def absence_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the absence length model and score injuries from July 2023 onwards."""
    reports = read_table(spark, data_dir, "injuries")
    return train_length_model(reports, new_scratch_path(spark, "absence-length"))
