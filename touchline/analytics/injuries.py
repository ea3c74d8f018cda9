"""Reports that depend only on the injury feed.

After deduplication a player has at most one injury per start date, so per-player window partitions
are bounded by the number of dates. Coarser windows run over data pre-aggregated by day or duration.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    row_number,
    when,
)

from touchline.functions.text import (
    UNKNOWN,
    normalize_group_label,
    coalesce_unknown,
    normalize_label,
)
from touchline.operators.intervals import (
    interval_changes,
    merge_intervals,
    running_total,
)
from touchline.operators.partitions import estimate_num_partitions
from touchline.operators.subtotals import ALL_LABEL
from touchline.plans.current import (
    STUDY_END,
    get_latest_injuries,
    known_injury_duration,
)
from touchline.sources.tables import read_table

STUDY_START = date(2020, 7, 1)
SEVERE_AFTER_DAYS = 28
EARLY_RECURRENCE_DAYS = 60


def compute_injury_trends(reports: DataFrame, study_end: date = STUDY_END) -> DataFrame:
    """Count injuries and days lost per league and season.

    `growth` is the ratio of the injury count to that of the previous available season.
    """
    season_window = Window.partitionBy("league", col("season") == UNKNOWN).orderBy(
        "season"
    )
    return (
        get_latest_injuries(reports, "league", "season", "returned_on")
        .withColumn("days", known_injury_duration(study_end))
        .groupBy(
            normalize_group_label("league").alias("league"),
            normalize_group_label("season").alias("season"),
        )
        .agg(
            expr("count(*) AS n_injuries"),
            expr("count(DISTINCT club, player) AS n_players"),
            expr("coalesce(sum(days), 0) AS days_lost"),
            # Spark's exact median keeps one counter per distinct value, here per duration in days.
            expr("median(days) AS median_days"),
        )
        .withColumn("growth", col("n_injuries") / lag("n_injuries").over(season_window))
    )


def compute_injury_burden(reports: DataFrame, study_end: date = STUDY_END) -> DataFrame:
    """Count injuries and days lost by season, type, position and age band, with all subtotals."""
    age = col("age")
    dimensions = {
        name: normalize_group_label(name) for name in ("season", "injury", "pos")
    }
    dimensions["age_band"] = coalesce_unknown(
        when(age < 23, "under 23").when(age < 30, "23-29").when(age >= 30, "30+")
    )
    measures = {
        "n_injuries": "count(*)",
        "n_known": "count(days)",
        "n_severe": f"count_if(days > {SEVERE_AFTER_DAYS})",
        "days_lost": "coalesce(sum(days), 0)",
    }
    # Pre-aggregate at the finest grain, because the cube expands each input row into sixteen.
    return (
        get_latest_injuries(reports, "season", "injury", "pos", "age", "returned_on")
        .withColumns({**dimensions, "days": known_injury_duration(study_end)})
        .groupBy(*dimensions)
        .agg(*(expr(f"{measure} AS {name}") for name, measure in measures.items()))
        .cube(*dimensions)
        .agg(*(expr(f"sum({name}) AS {name}") for name in measures))
        .fillna(ALL_LABEL)
    )


def _clip_to_study_period(injuries: DataFrame, study_end: date) -> DataFrame:
    """Add half-open [`start`, `end`) intervals clipped to the study end, dropping empty ones."""
    end = least("returned_on", lit(study_end + timedelta(days=1)))
    return injuries.withColumns({"start": col("injured_on"), "end": end}).where(
        "start < end"
    )


def spells(reports: DataFrame, study_end: date = STUDY_END) -> DataFrame:
    """Merge each player's overlapping, nested and adjacent injuries into continuous absences."""
    intervals = _clip_to_study_period(
        get_latest_injuries(reports, "returned_on"), study_end
    )
    merged = merge_intervals(
        intervals,
        ["club", "player"],
        expr("count(*) AS n_injuries"),
        n_partitions=estimate_num_partitions(reports),
    )
    return merged.selectExpr(
        "club",
        "player",
        "start AS first_day",
        "date_sub(end, 1) AS last_day",
        "datediff(end, start) AS days_out",
        "n_injuries",
    )


def find_recurrences(reports: DataFrame) -> DataFrame:
    """Find each player's repeat injuries of the same type, with days since the previous return."""
    episode_window = Window.partitionBy("club", "player", "kind").orderBy("injured_on")
    return (
        get_latest_injuries(reports, "injury", "returned_on")
        .withColumn("kind", normalize_label("injury"))
        .where("kind IS NOT NULL")
        .select(
            "report_id",
            lag("report_id").over(episode_window).alias("previous_report_id"),
            "kind",
            row_number().over(episode_window).alias("episode"),
            datediff("injured_on", lag("returned_on").over(episode_window)).alias(
                "gap_days"
            ),
        )
        .where("episode > 1")
        .withColumn(
            "early", expr(f"(gap_days BETWEEN 0 AND {EARLY_RECURRENCE_DAYS}) IS TRUE")
        )
    )


def players_out_per_day(
    reports: DataFrame, study_start: date = STUDY_START, study_end: date = STUDY_END
) -> DataFrame:
    """Count injured players and affected clubs per league and day, omitting days with none.

    Running totals are computed only on dates when a count changes, then expanded to daily rows.
    """
    clipped_start = greatest("injured_on", lit(study_start))
    injuries = get_latest_injuries(reports, "league", "returned_on").withColumns(
        {"league": normalize_group_label("league"), "injured_on": clipped_start}
    )
    absences = merge_intervals(
        _clip_to_study_period(injuries, study_end),
        ["league", "club", "player"],
        n_partitions=estimate_num_partitions(reports),
    )
    club_deltas = (
        interval_changes(absences, ["league", "club"])
        .groupBy("league", "club", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("out", running_total("change", ["league", "club"]))
    )
    league_deltas = club_deltas.groupBy("league", "day").agg(
        expr("sum(change) AS players"),
        expr("sum(int(out > 0) - int(out - change > 0)) AS clubs"),
    )
    return (
        league_deltas.select(
            "league",
            "day",
            lead("day")
            .over(Window.partitionBy("league").orderBy("day"))
            .alias("next_change"),
            running_total("players", ["league"]).alias("players_out"),
            running_total("clubs", ["league"]).alias("clubs_affected"),
        )
        .where("players_out > 0")
        .selectExpr(
            "league",
            "explode(sequence(day, date_sub(next_change, 1))) AS on_day",
            "players_out",
            "clubs_affected",
        )
    )


def estimate_survival_curves(
    reports: DataFrame, study_end: date = STUDY_END
) -> DataFrame:
    """Estimate the share of players still injured by injury type and days elapsed (Kaplan-Meier).

    Injuries still open at the end of the study are right-censored: they count as at risk until
    then, and never as a return.
    """
    duration_asc_window = Window.partitionBy("kind").orderBy("days_out")
    duration_desc_window = Window.partitionBy("kind").orderBy(desc("days_out"))
    conditional_survival = expr("1 - n_returned / n_at_risk")
    censor_date = lit(study_end)
    return (
        get_latest_injuries(reports, "injury", "returned_on")
        .select(
            normalize_group_label("injury").alias("kind"),
            datediff(least("returned_on", censor_date), "injured_on").alias("days_out"),
            (col("returned_on") <= censor_date).alias("returned"),
        )
        .where("days_out >= 0")
        .groupBy("kind", "days_out")
        .agg(expr("count(*) AS n_at_risk"), expr("count_if(returned) AS n_returned"))
        .withColumn("n_at_risk", F.sum("n_at_risk").over(duration_desc_window))
        .where("n_returned > 0")
        .withColumn(
            "still_out", product(conditional_survival).over(duration_asc_window)
        )
    )


def injury_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report injury trends per league and season."""
    return compute_injury_trends(read_table(spark, data_dir, "injuries"))


def injury_burden_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days lost by season, injury type, position and age band."""
    return compute_injury_burden(read_table(spark, data_dir, "injuries"))


def injury_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each player's continuous injury absences."""
    return spells(read_table(spark, data_dir, "injuries"))


def injury_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat injuries and flag early recurrences."""
    return find_recurrences(read_table(spark, data_dir, "injuries"))


def daily_injured_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count injured players per league and day over the study period."""
    return players_out_per_day(read_table(spark, data_dir, "injuries"))


def return_to_play_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the return-to-play survival curve for each injury type."""
    return estimate_survival_curves(read_table(spark, data_dir, "injuries"))
