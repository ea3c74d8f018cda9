"""Current-state views over the history tables.

Every run saves its rows again and reports get corrected, so the raw tables hold many versions of
each match, player and injury. These views deduplicate to the latest version. Each accepts the
extra columns the caller needs, so that only those are read and shuffled.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, lit, when

from touchline.functions.parsing import iso_date, extract_leading_number
from touchline.operators.newest import keep_latest_per_key

MATCH_KEY = ("team_id", "match_date")
PLAYER_KEY = ("season", "team_id", "player")
INJURY_KEY = ("club", "player", "injured_on")
SAVE_ORDER = ("saved_at", "row_id")
REPORT_ORDER = ("reported_at", "report_id")

# Values of the Player column that identify header and footer rows in a player table.
SQUAD_TOTAL = "Squad Total"
NON_PLAYER_LABELS = ("Player", SQUAD_TOTAL, "Opponent Total")

# The last day that the injury reports cover. Later return dates are placeholders.
STUDY_END = date(2025, 6, 30)


def get_latest_matches(match_logs: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per team id and valid match date, including unplayed matches."""
    df = match_logs.select(*MATCH_KEY, *SAVE_ORDER, *columns)
    df = df.withColumn("match_date", iso_date(col("match_date")))
    return keep_latest_per_key(df.dropna(subset=MATCH_KEY), MATCH_KEY, SAVE_ORDER)


def is_played() -> Column:
    """Check whether a match row has a result."""
    return expr("match_result IN ('W', 'D', 'L')")


def with_goals(matches: DataFrame) -> DataFrame:
    """Keep played matches that have a score, parsed into `goals_for` and `goals_against`."""
    goal_cols = {
        "goals_for": extract_leading_number("gf"),
        "goals_against": extract_leading_number("ga"),
    }
    return (
        matches.where(is_played())
        .withColumns(goal_cols)
        .dropna(subset=list(goal_cols))
        .drop("gf", "ga")
    )


def get_played_matches(match_logs: DataFrame, *columns: str) -> DataFrame:
    """Return the latest match records that have a `match_result`."""
    return get_latest_matches(match_logs, "match_result", *columns).where(is_played())


def get_scored_matches(match_logs: DataFrame, *columns: str) -> DataFrame:
    """Return the latest match records with a `match_result`, `goals_for` and `goals_against`."""
    return with_goals(
        get_latest_matches(match_logs, "match_result", "gf", "ga", *columns)
    )


def match_points() -> Column:
    """Return the points for a match: 3 for a win, 1 for a draw and 0 otherwise."""
    return expr("CASE match_result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END")


def is_player() -> Column:
    """Check whether a player table row is a player rather than a header or total."""
    return ~col("player").isin(*NON_PLAYER_LABELS)


def get_latest_players(player_seasons: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per season, team id and player."""
    df = player_seasons.select(*PLAYER_KEY, *SAVE_ORDER, *columns)
    return keep_latest_per_key(
        df.dropna(subset=PLAYER_KEY).where(is_player()), PLAYER_KEY, SAVE_ORDER
    )


def get_latest_injuries(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the latest report per club, player and injury date."""
    df = reports.select(*INJURY_KEY, *REPORT_ORDER, *columns)
    return keep_latest_per_key(df.dropna(subset=INJURY_KEY), INJURY_KEY, REPORT_ORDER)


def known_injury_duration(study_end: date = STUDY_END) -> Column:
    """Return the days injured, or null unless `returned_on` is between the injury and `study_end`."""
    has_valid_return = col("returned_on").between(col("injured_on"), lit(study_end))
    return when(has_valid_return, datediff("returned_on", "injured_on"))
