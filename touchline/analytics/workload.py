"""Injury analysis relative to club workload (matches and minutes played).

The injury feed has no team ids, so its `club` column is joined to the team name by exact match.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, sort_array, unix_date

from touchline.analytics.matches import rest_days
from touchline.operators.intervals import (
    interval_changes,
    merge_intervals,
    running_total,
)
from touchline.operators.joins import lookup_join
from touchline.operators.partitions import estimate_num_partitions
from touchline.plans.current import (
    STUDY_END,
    get_latest_injuries,
    get_latest_players,
    known_injury_duration,
    get_played_matches,
    match_points,
)
from touchline.sources.tables import read_table


def summarise_results_by_absences(
    injury_reports: DataFrame, match_logs: DataFrame, max_bucket: int = 5
) -> DataFrame:
    """Summarise results by season and number of injured players, capped at `max_bucket`.

    A player injured on a match day counts as having played that match. Absences and match days are
    processed in one sweep-line pass per club, which avoids joining injuries to matches.
    """
    injury_intervals = get_latest_injuries(injury_reports, "returned_on").selectExpr(
        "club",
        "player",
        "bigint(unix_date(injured_on)) + 1 AS start",
        f"coalesce(unix_date(returned_on), {2**32}) AS end",
    )
    absences = merge_intervals(
        injury_intervals.where("start < end"),
        ["club", "player"],
        n_partitions=estimate_num_partitions(injury_reports),
    )
    matches = get_played_matches(match_logs, "season", "team").select(
        col("team").alias("club"),
        unix_date("match_date").alias("day"),
        "season",
        match_points().alias("points"),
    )
    return (
        interval_changes(absences, ["club"])
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("club", "day", "season")
        .agg(
            expr("coalesce(sum(change), 0) AS change"),
            expr("count(points) AS matches"),
            expr("count_if(points = 3) AS wins"),
            expr("sum(points) AS points"),
        )
        .withColumn("out", running_total("change", ["club"]))
        .where("matches > 0")
        .groupBy("season", expr(f"int(least(out, {max_bucket:d})) AS players_out"))
        .agg(
            expr("sum(matches) AS n_matches"),
            expr("sum(wins) AS wins"),
            expr("sum(points) / sum(matches) AS points_per_match"),
        )
    )


def compute_match_day_injury_rates(
    injury_reports: DataFrame, match_logs: DataFrame
) -> DataFrame:
    """Compute match-day injuries per 100 matches, by season and rest days before the match."""
    injury_counts = (
        get_latest_injuries(injury_reports)
        .groupBy(col("club").alias("team"), col("injured_on").alias("match_date"))
        .agg(expr("count(*) AS injuries"))
    )
    rest_band_expr = """CASE WHEN rest IS NULL THEN 'first' WHEN rest <= 4 THEN '1-4'
                   WHEN rest <= 7 THEN '5-7' ELSE '8+' END AS rest_band"""
    matches = get_played_matches(match_logs, "season", "team").withColumn(
        "rest", rest_days()
    )
    return (
        lookup_join(matches, injury_counts, ["team", "match_date"])
        .groupBy("season", expr(rest_band_expr))
        .agg(
            expr("count(*) AS n_matches"),
            expr("coalesce(sum(injuries), 0) AS n_injuries"),
        )
        .withColumn("per_100_matches", expr("n_injuries * 100 / n_matches"))
    )


def _count_match_days_before(date_expr: str) -> Column:
    """Count the sorted `days` before `date_expr` by binary search; 22 steps cover any calendar."""
    steps = ", ".join(str(2**bit) for bit in reversed(range(22)))
    step_expr = f"if(get(days, n + step - 1) < {date_expr}, n + step, n)"
    return expr(f"aggregate(array({steps}), 0, (n, step) -> {step_expr})")


def add_match_context(injury_reports: DataFrame, match_logs: DataFrame) -> DataFrame:
    """Return the club's last match date, 28-day match count and matches missed for each injury."""
    # Each array has at most one entry per date, even if many rows or team ids share a club name.
    calendars = (
        get_played_matches(match_logs, "team")
        .groupBy(col("team").alias("club"))
        .agg(sort_array(collect_set("match_date")).alias("days"))
    )
    match_count_cols = {
        "before_window": _count_match_days_before("injured_on - 27"),
        "until_injury": _count_match_days_before("injured_on + 1"),
        "before_return": _count_match_days_before("returned_on"),
    }
    return (
        lookup_join(
            get_latest_injuries(injury_reports, "returned_on"), calendars, ["club"]
        )
        .withColumns(match_count_cols)
        .selectExpr(
            "report_id",
            "get(days, until_injury - 1) AS last_match_on",
            "until_injury - before_window AS load_28d",
            """greatest(nvl2(returned_on, before_return, array_size(days)) - until_injury, 0)
               AS matches_missed""",
        )
    )


def compute_injury_incidence(
    injury_reports: DataFrame, player_seasons: DataFrame, study_end: date = STUDY_END
) -> DataFrame:
    """Compute injuries and days lost per 1,000 playing hours for each club and season."""
    exposure = (
        get_latest_players(player_seasons, "team", "mins")
        .where("team IS NOT NULL")
        .groupBy("season", "team")
        .agg(expr("coalesce(sum(mins), 0) / 60 AS play_hours"))
    )
    injury_totals = (
        get_latest_injuries(injury_reports, "season", "returned_on")
        .groupBy("season", col("club").alias("team"))
        .agg(
            expr("count(*) AS n_injuries"),
            F.sum(known_injury_duration(study_end)).alias("days_lost"),
        )
    )
    return (
        exposure.join(injury_totals, ["season", "team"], "left")
        .fillna(0)
        .selectExpr(
            "*",
            "if(play_hours > 0, n_injuries * 1000 / play_hours, NULL) AS injuries_per_1000h",
            "if(play_hours > 0, days_lost * 1000 / play_hours, NULL) AS days_per_1000h",
        )
    )


def results_by_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise match results by the number of injured players."""
    injury_reports = read_table(spark, data_dir, "injuries")
    return summarise_results_by_absences(
        injury_reports, read_table(spark, data_dir, "match_logs")
    )


def injury_rate_by_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare injury rates after short and long rests to assess the effect of fixture congestion."""
    injury_reports = read_table(spark, data_dir, "injuries")
    return compute_match_day_injury_rates(
        injury_reports, read_table(spark, data_dir, "match_logs")
    )


def injury_match_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relate each injury to its club's match schedule."""
    injury_reports = read_table(spark, data_dir, "injuries")
    return add_match_context(injury_reports, read_table(spark, data_dir, "match_logs"))


def injury_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's injury incidence relative to playing time."""
    injury_reports = read_table(spark, data_dir, "injuries")
    return compute_injury_incidence(
        injury_reports, read_table(spark, data_dir, "player_seasons")
    )
