"""Opponent-adjusted attack and defence strengths for each club."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from touchline.errors import ConvergenceError
from touchline.operators.joins import lookup_join
from touchline.operators.partitions import estimate_num_partitions
from touchline.plans.current import get_scored_matches
from touchline.scratch import materialize
from touchline.sources.tables import read_table

# Pseudo-count added to actual and expected goals to shrink small samples towards the average.
PRIOR_GOALS = 10
_TEAM_KEYS = ["season", "team"]
_ITERATION_HISTORY_SIZE = 5
# Clamp log-strength estimates to prevent overflow; real values are well within this bound.
_MAX_LOG_STRENGTH = 30


class _Schedule(NamedTuple):
    """Inputs to every iteration: `clubs` partitioned by club ID, `meetings` by opponent ID."""

    clubs: DataFrame
    meetings: DataFrame
    n_partitions: int


def fit_strengths(
    match_logs: DataFrame, tolerance: float = 8e-4, max_sweeps: int = 300
) -> DataFrame:
    """Fit `attack` and `defence` strengths per club and season, where 1 is average.

    Attack is the ratio of goals scored to the goals an average club would have scored against the
    same defences. Defence is the equivalent ratio for goals conceded, so lower is better. The two
    are interdependent and are solved jointly to within the relative `tolerance`.
    """
    with _build_schedule(_aggregate_pairings(match_logs)) as schedule:
        defences = _solve_defences(schedule, tolerance, max_sweeps)
        attacks = _opponent_adjusted_strength(schedule, defences, "goals_for")
        joined = attacks.join(
            defences.withColumnRenamed("strength", "defence").hint("merge"), "club"
        )
        fitted = joined.selectExpr(
            *_TEAM_KEYS, "n_matches", "strength AS attack", "defence"
        )
        return materialize(fitted, "fitted-strengths")


def _aggregate_pairings(match_logs: DataFrame) -> DataFrame:
    """Aggregate match counts and goals by season, club and opponent."""
    pairings = (
        get_scored_matches(match_logs, *_TEAM_KEYS, "opponent")
        .dropna(subset=[*_TEAM_KEYS, "opponent"])
        .groupBy(*_TEAM_KEYS, "opponent")
        .agg(
            expr("count(*) AS n_matches"),
            expr("sum(goals_for) AS goals_for"),
            expr("sum(goals_against) AS goals_against"),
        )
    )
    return materialize(pairings, "pairings")


def _aggregate_clubs(pairings: DataFrame) -> DataFrame:
    """Compute totals per club and season, adding season mean goals and a `club` surrogate key."""
    sums = [
        F.sum(name).alias(name) for name in ("n_matches", "goals_for", "goals_against")
    ]
    means = pairings.groupBy("season").agg(
        expr("sum(goals_for) / sum(n_matches) AS mean_goals")
    )
    clubs = lookup_join(pairings.groupBy(_TEAM_KEYS).agg(*sums), means, ["season"])
    return materialize(clubs.withColumn("club", monotonically_increasing_id()), "clubs")


@contextmanager
def _build_schedule(pairings: DataFrame) -> Iterator[_Schedule]:
    """Yield a schedule keyed by club ID, partitioned and persisted to avoid repeated shuffles.

    Opponents with no club record that season have no strength to fit and are excluded from
    `meetings`.
    """
    clubs = _aggregate_clubs(pairings)
    n_partitions = estimate_num_partitions(pairings)
    club_ids = clubs.select(*_TEAM_KEYS, "club").hint("merge")
    meetings = (
        pairings.join(club_ids, _TEAM_KEYS)
        .selectExpr("season", "opponent AS team", "club", "n_matches")
        .join(club_ids.withColumnRenamed("club", "opponent"), _TEAM_KEYS)
        .select("opponent", "club", "n_matches")
    )
    cached_tables = [
        table.repartition(n_partitions, key).sortWithinPartitions(key).persist()
        for table, key in ((clubs, "club"), (meetings, "opponent"))
    ]
    try:
        yield _Schedule(*cached_tables, n_partitions)
    finally:
        for table in cached_tables:
            table.unpersist()


def _opponent_adjusted_strength(
    schedule: _Schedule, strengths: DataFrame, goals: str
) -> DataFrame:
    """Compute each club's smoothed ratio of actual to expected goals, given opponent `strengths`.

    Each match has a base weight of 1; a rated opponent adds its `excess` (strength minus 1).
    """
    clubs, meetings, n_partitions = schedule
    opponents = strengths.repartition(n_partitions, "club").selectExpr(
        "club AS opponent", "strength"
    )
    adjustments = (
        meetings.join(opponents.hint("merge"), "opponent")
        .selectExpr("club", "n_matches * (strength - 1) AS excess")
        .repartition(n_partitions, "club")
        .groupBy("club")
        .agg(expr("sum(excess) AS excess"))
    )
    expected = f"mean_goals * (n_matches + coalesce(excess, 0)) + {PRIOR_GOALS}"
    return clubs.join(adjustments.hint("merge"), "club", "left").selectExpr(
        "club",
        *_TEAM_KEYS,
        "n_matches",
        f"{expected} AS expected",
        f"({goals} + {PRIOR_GOALS}) / ({expected}) AS strength",
    )


def _solve_defences(
    schedule: _Schedule, tolerance: float, max_sweeps: int
) -> DataFrame:
    """Alternate attack and defence updates until the defence strengths converge.

    Each iteration is a contraction in log space, so the remaining error is bounded by the last
    step times the ratio of expected to prior goals. Plain fixed-point iteration converges slowly,
    so Anderson acceleration (Anderson, 1965) weights recent results to minimise their combined
    step. Only the steps' inner products and convergence statistics are collected to the driver.
    """
    state = schedule.clubs.select("club")
    estimate, history, last_step = "0D", [], np.inf
    for sweep in range(max_sweeps):
        clamped = (
            f"least(greatest({estimate}, -{_MAX_LOG_STRENGTH}), {_MAX_LOG_STRENGTH})"
        )
        state = state.drop("expected").withColumn("guess", expr(clamped))
        defences = state.selectExpr("club", "exp(guess) AS strength")
        attacks = _opponent_adjusted_strength(schedule, defences, "goals_for")
        updated = _opponent_adjusted_strength(schedule, attacks, "goals_against")
        updated = updated.join(state.hint("merge"), "club").selectExpr(
            "club",
            "expected",
            *(
                f"{column}_{past_sweep}"
                for past_sweep in history
                for column in ("result", "step")
            ),
            f"ln(strength) AS result_{sweep}",
            f"ln(strength) - guess AS step_{sweep}",
        )
        history.append(sweep)
        inner_products = ", ".join(
            f"sum(step_{i} * step_{j})" for i in history for j in history
        )
        state = materialize(updated, "strengths")
        step, max_expected, gram = state.selectExpr(
            f"max(abs(step_{sweep}))", "max(expected)", f"array({inner_products})"
        ).first()
        if step is None or step * max_expected / PRIOR_GOALS <= tolerance:
            return state.selectExpr("club", f"exp(result_{sweep}) AS strength")
        if step > 2 * last_step:
            estimate, history = f"result_{sweep}", [sweep]
        else:
            weights = _mixing_weights(np.reshape(gram, (len(history), -1)))
            estimate = " + ".join(
                f"{w:.17e} * result_{i}" for w, i in zip(weights, history)
            )
        history, last_step = history[1 - _ITERATION_HISTORY_SIZE :], step
    raise ConvergenceError(
        f"strengths still moved by {last_step:.1e} after {max_sweeps} sweeps"
    )


def _mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Given a Gram matrix, find weights summing to 1 that minimise the combined vector's norm."""
    regularized = gram + 1e-10 * np.diag(np.diag(gram))
    weights = np.linalg.solve(regularized, np.ones(len(gram)))
    return weights / weights.sum()


def attack_defence_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each club's attack and defence per season from the stored match logs."""
    return fit_strengths(read_table(spark, data_dir, "match_logs"))
