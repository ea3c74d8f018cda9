"""Estimate injury rate trends across seasons, controlling for playing time, age and position.

The model is a Poisson regression of injury counts per player season, with minutes as the exposure.
Its likelihood depends only on the totals per combination of factor levels, so Spark aggregates the
data to at most twelve rows per season, and the fit is a few small matrix products on the driver.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from touchline.analytics.player_links import normalize_players, link_injuries
from touchline.functions.parsing import extract_leading_number
from touchline.operators.joins import lookup_join
from touchline.plans.current import get_latest_injuries
from touchline.sources.tables import read_table

FACTORS = ("season", "position", "age")

_AGE_GROUP = (
    "CASE WHEN years < 23 THEN 'under 23' WHEN years < 30 THEN '23-29' ELSE '30+' END"
)
_RATIOS_SCHEMA = pa.schema(
    {
        "factor": pa.string(),
        "level": pa.string(),
        "n_players": pa.int64(),
        "n_injuries": pa.int64(),
    }
    | dict.fromkeys(("rate_ratio", "ci_low", "ci_high"), pa.float64())
)
# Standard normal quantile for a two-sided 95% confidence interval.
_Z_95 = 1.96
_MAX_ITERATIONS = 100


def exposure_cells(player_seasons: DataFrame, reports: DataFrame) -> DataFrame:
    """Aggregate `n_players`, `mins` and `n_injuries` by season, position and age group.

    Players must have positive minutes, an age and a known position. Injuries after the snapshot
    date of the player's row are excluded, because the minutes only run up to that date.
    """
    players = normalize_players(player_seasons, "pos", "age", "mins")
    linked_injuries = link_injuries(get_latest_injuries(reports, "season"), players)
    snapshot_dates = players.selectExpr("row_id", "date(saved_at) AS saved_on")
    matched_injuries = lookup_join(
        linked_injuries.where("row_id IS NOT NULL"), snapshot_dates, ["row_id"]
    )
    injury_counts = (
        matched_injuries.where("injured_on <= saved_on").groupBy("row_id").count()
    )
    return (
        players.withColumns(
            {"years": extract_leading_number("age"), "position": expr("left(pos, 2)")}
        )
        .where(
            "mins > 0 AND years IS NOT NULL AND position IN ('GK', 'DF', 'MF', 'FW')"
        )
        .withColumn("age", expr(_AGE_GROUP))
        .join(injury_counts, "row_id", "left")
        .groupBy(*FACTORS)
        .agg(
            expr("count(*) AS n_players"),
            expr("sum(double(mins)) AS mins"),
            expr("coalesce(sum(count), 0) AS n_injuries"),
        )
    )


def fit_poisson(
    design: np.ndarray, exposure: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Estimate maximum-likelihood coefficients and their standard errors using Newton's method.

    The first column of `design` is the intercept. Returns None if the likelihood has no unique
    finite maximum, i.e. the factors are collinear or a rate ratio would be 0 or infinite.
    """
    if np.linalg.matrix_rank(design) < design.shape[1]:
        return None
    coefs = np.zeros(design.shape[1])
    coefs[0] = np.log(counts.sum() / exposure.sum())
    for _ in range(_MAX_ITERATIONS):
        expected = exposure * np.exp(design @ coefs)
        fisher_information = design.T @ (design * expected[:, None])
        if np.linalg.cond(fisher_information) > 1e13:
            return None
        covariance = np.linalg.inv(fisher_information)
        step = covariance @ (design.T @ (counts - expected))
        if np.abs(step).max() < 1e-7:
            return coefs, np.sqrt(np.diag(covariance))
        # Damp the step to avoid overshooting: no rate changes by more than a factor of e.
        coefs = coefs + step / max(1.0, np.abs(design @ step).max())
    return None


def rate_ratios(cells: Sequence[Row]) -> list[tuple]:
    """Return player and injury counts, rate ratio and 95% CI for each level in `exposure_cells`.

    Levels with no injuries are excluded, along with their players. Each factor's first level is
    the reference, with a ratio of 1 and no confidence interval. If `fit_poisson` finds no maximum,
    the estimates for the other levels are None.
    """
    levels = sorted(
        {
            (factor, cell[factor])
            for cell in cells
            if cell.n_injuries
            for factor in FACTORS
        }
    )
    if not levels:
        return []
    one_hot = np.array(
        [[cell[factor] == level for factor, level in levels] for cell in cells]
    )
    keep_mask = one_hot.sum(axis=1) == len(FACTORS)
    one_hot = one_hot[keep_mask]
    n_players, mins, n_injuries = (
        np.array([cell[metric] for cell in cells])[keep_mask]
        for metric in ("n_players", "mins", "n_injuries")
    )
    non_reference = [
        i for i in range(1, len(levels)) if levels[i][0] == levels[i - 1][0]
    ]
    fit = fit_poisson(
        np.column_stack([np.ones(len(mins)), one_hot[:, non_reference]]),
        mins,
        n_injuries,
    )
    estimates = dict.fromkeys(non_reference, (None, None, None))
    if fit:
        coefs, std_errors = (values[1:, None] for values in fit)
        estimates = dict(
            zip(non_reference, np.exp(coefs + std_errors * [0, -_Z_95, _Z_95]).tolist())
        )
    level_counts = zip((n_players @ one_hot).tolist(), (n_injuries @ one_hot).tolist())
    return [
        (*level, *counts, *estimates.get(i, (1.0, None, None)))
        for i, (level, counts) in enumerate(zip(levels, level_counts))
    ]


def injury_rate_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare injuries per minute by season, position and age, each adjusted for the others."""
    tables = (
        read_table(spark, data_dir, name) for name in ("player_seasons", "injuries")
    )
    rows = [
        dict(zip(_RATIOS_SCHEMA.names, row))
        for row in rate_ratios(exposure_cells(*tables).collect())
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _RATIOS_SCHEMA))
