"""Validate published league standings and rebuild standings from match logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from touchline.functions.parsing import extract_number
from touchline.operators.joins import lookup_join
from touchline.plans.current import match_points, get_scored_matches
from touchline.plans.leagues import parse_league_pages, extract_standings
from touchline.scratch import materialize
from touchline.sources.tables import read_table

# The source site reports points per match to two decimal places.
_POINTS_PER_MATCH_TOLERANCE = 0.0051
_TOP_SCORERS_PATTERN = r"(?s)\A(.+) - [0-9]+\z"


def find_failed_checks(standings: DataFrame) -> DataFrame:
    """Return one row per standings row and failed check. Arithmetic checks pass on null inputs.

    Expected goals are not validated, because the source site rounds each value independently.
    """
    stat_cols = ("mp", "w", "d", "l", "gf", "ga", "gd", "pts")
    decimal_standings = standings.withColumns(
        {name: expr(f"CAST({name} AS decimal(20))") for name in stat_cols}
    )
    checks_expr = f"""stack(6,
        'rank', rk IS NULL,
        'team_id', team_id IS NULL,
        'played', mp != w + d + l,
        'goal_difference', gd != gf - ga,
        'points', pts != 3 * w + d,
        'points_per_match',
            mp > 0 AND abs(pts_per_mp - try_divide(double(pts), mp)) > {_POINTS_PER_MATCH_TOLERANCE}
    ) AS (check_name, failed)"""
    return (
        decimal_standings.selectExpr("page_id", "row_pos", checks_expr, "squad")
        .where("failed")
        .drop("failed")
    )


def reconcile_standings(standings: DataFrame, match_logs: DataFrame) -> DataFrame:
    """Compute each standings row's totals minus those of league matches before its fetch date."""
    league_matches = (
        get_scored_matches(match_logs, "season", "match_round")
        .where(col("match_round").startswith("Matchweek "))
        .select(
            "team_id",
            "season",
            "match_date",
            "goals_for",
            "goals_against",
            "match_result",
        )
    )
    published = standings.where("team_id IS NOT NULL")
    is_before_fetch = expr("match_date < date(fetched_at)")
    match_stats = dict(
        mp=lit(1), gf=col("goals_for"), ga=col("goals_against"), pts=match_points()
    )
    diff_cols = [
        (F.max(name) - F.sum(when(is_before_fetch, stat).otherwise(0))).alias(
            f"{name}_gap"
        )
        for name, stat in match_stats.items()
    ]
    is_reconciled = " AND ".join(f"{name}_gap <=> 0" for name in match_stats)
    return (
        lookup_join(published, league_matches, ["team_id", "season"])
        .groupBy("page_id", "row_pos", "season", "team_id")
        .agg(*diff_cols)
        .withColumn("agrees", expr(is_reconciled))
    )


def split_top_scorers(standings: DataFrame) -> DataFrame:
    """Explode values like 'A, B... - 14' into one row per scorer and flag each page's leaders."""
    names = regexp_extract("top_scorer", _TOP_SCORERS_PATTERN, 1)
    scorers = split(regexp_replace(names, r"\.\.\.\z", ""), ", ")
    return (
        standings.where(col("top_scorer").rlike(_TOP_SCORERS_PATTERN))
        .withColumn("goals", extract_number("top_scorer", r" - ([0-9]+)\z"))
        .withColumn("most_goals", F.max("goals").over(Window.partitionBy("page_id")))
        .select("*", posexplode(scorers).alias("name_pos", "scorer"))
        .select(
            "page_id",
            "row_pos",
            "name_pos",
            "season",
            "squad",
            "scorer",
            "goals",
            names.endswith("...").alias("more_names"),
            expr("goals <=> most_goals AS league_best"),
        )
    )


def build_weekly_standings(match_logs: DataFrame) -> DataFrame:
    """Rebuild every league's standings after each matchweek. Tied teams share a rank."""
    league_key = ["season", "comp"]
    matchweek = extract_number("match_round", r"\AMatchweek ([0-9]{1,2})\z")
    matches = (
        get_scored_matches(match_logs, *league_key, "match_round")
        .select(
            *league_key,
            matchweek.alias("matchweek"),
            "team_id",
            lit(1).alias("played"),
            match_points().alias("points"),
            "goals_for",
            expr("goals_for - goals_against AS goal_diff"),
        )
        .dropna(subset=["comp", "matchweek"])
    )
    matches = materialize(matches, "league-matches")
    stat_cols = ["played", "points", "goals_for", "goal_diff"]
    # Add a zero-filled row per team for each matchweek in its league (at most 100). After the union
    # with the match rows, the window fills these placeholders with the running totals.
    weeks = matches.groupBy(*league_key).agg(collect_set("matchweek").alias("weeks"))
    week_spine = lookup_join(
        matches.select(*league_key, "team_id").distinct(), weeks, league_key
    ).selectExpr(
        *league_key,
        "explode(weeks) AS matchweek",
        "team_id",
        *(f"0 AS {name}" for name in stat_cols),
    )
    cumulative_window = Window.partitionBy(*league_key, "team_id").orderBy("matchweek")
    totals = (
        week_spine.unionByName(matches)
        .withColumn("is_match", col("played") > 0)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in stat_cols})
        .where("NOT is_match")
        .drop("is_match")
    )
    return _add_ranks(materialize(totals, "weekly-totals"), [*league_key, "matchweek"])


def _add_ranks(totals: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rank distinct totals and join back to teams, to avoid sorting a large league in one task."""
    order_cols = ["points", "goal_diff", "goals_for"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(*map(desc, order_cols))
    n_teams_ahead = F.sum("count").over(rank_window) - col("count")
    ranks = totals.groupBy(*partition_cols, *order_cols).count()
    ranks = ranks.select(
        *partition_cols, *order_cols, (n_teams_ahead + 1).cast("int").alias("place")
    )
    return lookup_join(totals, ranks, partition_cols + order_cols)


def _read_published_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_standings(
        parse_league_pages(read_table(spark, data_dir, "league_pages"))
    )


def standings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published standings rows with inconsistent totals or a missing rank or team id."""
    return find_failed_checks(_read_published_standings(spark, data_dir))


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile match logs with the published standings to detect missing or incorrect matches."""
    match_logs = read_table(spark, data_dir, "match_logs")
    return reconcile_standings(_read_published_standings(spark, data_dir), match_logs)


def top_scorer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top scorers from the published standings."""
    return split_top_scorers(_read_published_standings(spark, data_dir))


def standings_by_matchweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all league standings by matchweek from the match logs."""
    return build_weekly_standings(read_table(spark, data_dir, "match_logs"))
