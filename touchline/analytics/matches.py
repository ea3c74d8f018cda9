"""Reports on the match logs.

Windows are partitioned by team and run over deduplicated matches. A team has at most one match per
day, so partitions stay small no matter how many versions of each row were saved.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    expr,
    lag,
    lit,
    row_number,
    unix_date,
)

from touchline.functions.text import coalesce_unknown
from touchline.operators.subtotals import label_subtotal, append_null_row
from touchline.plans.current import (
    MATCH_KEY,
    get_played_matches,
    match_points,
    get_scored_matches,
)
from touchline.sources.tables import read_table


def deduplicate_fixtures(match_logs: DataFrame) -> DataFrame:
    """Merge both teams' records of a match into one fixture, flagged `disputed` if scores differ.

    At neutral venues, the name that sorts first is the home team. Conflicts resolve to the latest
    saved row.
    """
    is_home = "CASE venue WHEN 'Home' THEN true WHEN 'Away' THEN false ELSE team <= opponent END"
    return (
        get_scored_matches(match_logs, "team", "opponent", "venue", "comp")
        .dropna(subset=["team", "opponent"])
        .withColumn("is_home", expr(is_home))
        .selectExpr(
            "*",
            "if(is_home, team, opponent) AS home",
            "if(is_home, opponent, team) AS away",
            "if(is_home, goals_for, goals_against) AS scored",
            "if(is_home, goals_against, goals_for) AS conceded",
        )
        .groupBy("match_date", "home", "away")
        .agg(
            expr("max_by(comp, row_id) AS comp"),
            expr("max_by(scored, row_id) AS home_goals"),
            expr("max_by(conceded, row_id) AS away_goals"),
            expr("count(*) AS n_reports"),
            expr(
                "min(scored) < max(scored) OR min(conceded) < max(conceded) AS disputed"
            ),
        )
    )


def compute_recent_form(match_logs: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute each team's form before each match, and its unbeaten run including that match.

    Both reset at the start of each season.
    """
    season_window = Window.partitionBy("team_id", "season").orderBy("match_date")
    form_window = season_window.rowsBetween(-window_size, -1)
    previous_results = [
        lag("match_result", offset).over(season_window)
        for offset in range(window_size, 0, -1)
    ]
    last_loss_number = F.max(expr("if(match_result = 'L', number, 0)")).over(
        season_window
    )
    return (
        get_played_matches(match_logs, "season")
        .withColumn("number", row_number().over(season_window))
        .select(
            *MATCH_KEY,
            "season",
            "match_result",
            concat_ws("", *previous_results).alias("form"),
            coalesce(F.sum(match_points()).over(form_window), lit(0))
            .cast("int")
            .alias("form_points"),
            (col("number") - last_loss_number).alias("unbeaten_run"),
        )
    )


def _team_date_window() -> WindowSpec:
    return Window.partitionBy("team_id").orderBy(unix_date("match_date"))


def rest_days() -> Column:
    """Return the days since the team's previous match, or null for its first match."""
    return datediff("match_date", lag("match_date").over(_team_date_window()))


def compute_match_load(match_logs: DataFrame) -> DataFrame:
    """Compute rest days before each match, and match counts over the preceding 14 and 28 days."""
    rolling_counts = [
        count("*")
        .over(_team_date_window().rangeBetween(-days, -1))
        .cast("int")
        .alias(f"matches_{days}d")
        for days in (14, 28)
    ]
    return get_played_matches(match_logs).select(
        *MATCH_KEY, rest_days().alias("rest_days"), *rolling_counts
    )


def aggregate_records_by_opponent(match_logs: DataFrame) -> DataFrame:
    """Aggregate each team's own match logs by opponent. Penalty shootouts count as draws."""
    return (
        get_scored_matches(match_logs, "opponent")
        .where("opponent IS NOT NULL")
        .groupBy("team_id", "opponent")
        .agg(
            *build_record_aggregates(),
            expr("max(match_date) AS last_met"),
            expr("max_by(match_result, match_date) AS last_result"),
        )
    )


def build_record_aggregates() -> list[Column]:
    """Return aggregate expressions for played, wins, draws, losses, goals for and goals against."""
    return [
        expr("count(*) AS played"),
        expr("count_if(match_result = 'W') AS wins"),
        expr("count_if(match_result = 'D') AS draws"),
        expr("count_if(match_result = 'L') AS losses"),
        expr("sum(goals_for) AS goals_for"),
        expr("sum(goals_against) AS goals_against"),
    ]


def summarise_home_matches(match_logs: DataFrame) -> DataFrame:
    """Summarise home matches per competition and season, per season, and overall."""
    home_matches = (
        get_scored_matches(match_logs, "season", "comp", "venue", "attendance")
        .where("venue = 'Home'")
        .withColumn("comp", coalesce_unknown("comp"))
    )
    return (
        append_null_row(home_matches)
        .rollup("season", "comp")
        .agg(
            expr("decode(grouping_id(), 0, 'comp', 1, 'season', 'all') AS grain"),
            expr("count(match_result) AS n_matches"),
            expr("avg(int(match_result = 'W')) AS home_win_share"),
            expr("avg(goals_for - goals_against) AS mean_margin"),
            expr("avg(attendance) AS mean_attendance"),
        )
        .where("n_matches > 0 OR grain = 'all'")
        .select(
            "grain",
            label_subtotal("season"),
            label_subtotal("comp"),
            "n_matches",
            "home_win_share",
            "mean_margin",
            "mean_attendance",
        )
    )


def compare_goals_to_xg(match_logs: DataFrame) -> DataFrame:
    """Compare actual and expected goals (xG) per team and season, over matches that have both.

    `finishing` is goals scored minus expected goals, and `keeping` is expected goals against minus
    goals conceded.
    """
    return (
        get_scored_matches(match_logs, "season", "xg", "xga")
        .dropna(subset=["xg", "xga"])
        .groupBy("season", "team_id")
        .agg(
            expr("count(*) AS n_matches"),
            expr("sum(xg) AS xg"),
            expr("sum(xga) AS xga"),
            expr("avg(xg - xga) AS xgd_per_match"),
            expr("sum(goals_for - xg) AS finishing"),
            expr("sum(xga - goals_against) AS keeping"),
        )
    )


def unique_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated fixtures, flagging those where the two teams report different scores."""
    return deduplicate_fixtures(read_table(spark, data_dir, "match_logs"))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's previous five results and its unbeaten run at every match."""
    return compute_recent_form(read_table(spark, data_dir, "match_logs"))


def fixture_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's rest days and recent match load at every match, across all competitions."""
    return compute_match_load(read_table(spark, data_dir, "match_logs"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's all-time record against each opponent."""
    return aggregate_records_by_opponent(read_table(spark, data_dir, "match_logs"))


def expected_goals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's goals scored and conceded relative to expected goals."""
    return compare_goals_to_xg(read_table(spark, data_dir, "match_logs"))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report home win rate, mean goal margin and mean attendance."""
    return summarise_home_matches(read_table(spark, data_dir, "match_logs"))
