"""Club-season dataset for the injury study."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from touchline.analytics.club_names import get_known_teams, link_injuries_to_teams
from touchline.analytics.players import summarise_squads
from touchline.operators.joins import lookup_join
from touchline.operators.newest import keep_latest_per_key
from touchline.plans.current import (
    STUDY_END,
    get_latest_injuries,
    known_injury_duration,
    get_played_matches,
)
from touchline.plans.leagues import parse_league_pages, extract_standings
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.csv_folder import write_csv
from touchline.sources.publication import Publication
from touchline.sources.tables import read_table

_CLUB_SEASON_KEY = ["season", "team_id"]


def export_club_seasons(
    league_pages: DataFrame,
    match_logs: DataFrame,
    player_seasons: DataFrame,
    reports: DataFrame,
    team_manifest: DataFrame,
    output_dir: str,
    study_end: date = STUDY_END,
) -> DataFrame:
    """Join the standings with match counts, squad metrics and injury totals per club season.

    Standings are deduplicated by keeping each club season's first row on the latest page. Writes
    the `club_seasons` CSV under `output_dir`, and injuries with no matching club season to
    `unmatched_injuries`.
    """
    standings = extract_standings(parse_league_pages(league_pages)).where(
        "team_id IS NOT NULL"
    )
    standings_cols = ("comp_id", "squad", "rk", "pts")
    standings = standings.selectExpr(
        *_CLUB_SEASON_KEY, "page_id", "-row_pos AS height", *standings_cols
    )
    clubs = materialize(
        keep_latest_per_key(standings, _CLUB_SEASON_KEY, ["page_id", "height"]),
        "club-finishes",
    )

    injury_team_links = link_injuries_to_teams(
        reports, get_known_teams(match_logs, team_manifest)
    )
    injuries = get_latest_injuries(reports, "season", "returned_on")
    injuries = injuries.join(
        injury_team_links.select("report_id", "team_id"), "report_id"
    )
    injuries = materialize(injuries, "club-injuries")
    unmatched = lookup_join(injuries, clubs, _CLUB_SEASON_KEY, "left_anti")

    match_counts = (
        get_played_matches(match_logs, "season").groupBy(_CLUB_SEASON_KEY).count()
    )
    injury_totals = injuries.groupBy(_CLUB_SEASON_KEY).agg(
        count("*").alias("n_injuries"),
        F.sum(known_injury_duration(study_end)).alias("days_lost"),
    )
    for metrics in (match_counts, summarise_squads(player_seasons), injury_totals):
        clubs = clubs.join(metrics, _CLUB_SEASON_KEY, "left")
    club_seasons = clubs.selectExpr(
        *_CLUB_SEASON_KEY,
        *standings_cols,
        "count AS n_matches",
        "n_used",
        "mean_age",
        "n_injuries",
        "days_lost",
    )
    club_seasons = materialize(
        club_seasons.fillna(0, ["n_matches", "n_injuries", "days_lost"]), "club-seasons"
    )
    with Publication(club_seasons.sparkSession, output_dir) as publication:
        write_csv(unmatched, publication.stage("unmatched_injuries"))
        write_csv(club_seasons, publication.stage("club_seasons"))
    return club_seasons


def club_season_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each club season's league position, match count, squad metrics and injury totals."""
    table_names = (
        "league_pages",
        "match_logs",
        "player_seasons",
        "injuries",
        "team_manifest",
    )
    inputs = [read_table(spark, data_dir, name) for name in table_names]
    return export_club_seasons(*inputs, new_scratch_path(spark, "club-study"))
