"""Link injury records, which have no player id, to stored player rows by name."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, struct, when

from touchline.functions.parsing import extract_leading_number
from touchline.functions.text import normalize_name
from touchline.operators.joins import lookup_join
from touchline.operators.near_match import find_fuzzy_matches
from touchline.operators.newest import keep_earliest_per_key
from touchline.plans.current import (
    PLAYER_KEY,
    STUDY_END,
    get_latest_injuries,
    get_latest_players,
    known_injury_duration,
)
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.csv_folder import write_csv
from touchline.sources.publication import Publication
from touchline.sources.tables import read_table

_SQUAD_KEY = ["season", "folded_club"]
_SPELLING_KEY = [*_SQUAD_KEY, "name"]


def normalize_players(player_seasons: DataFrame, *columns: str) -> DataFrame:
    """Materialize the latest player rows with the normalized names `link_injuries` joins on."""
    normalized_cols = {
        "folded_club": normalize_name("team"),
        "name": normalize_name("player"),
    }
    players = get_latest_players(player_seasons, "team", *columns)
    return materialize(players.withColumns(normalized_cols), "folded-players")


def link_injuries(injuries: DataFrame, players: DataFrame) -> DataFrame:
    """Add the matched player's `row_id`, `team_id` and name edit `distance` to the latest injuries.

    Matches the closest name in the same season and club, up to an edit distance of two, ignoring
    accents, case and surrounding whitespace. Ties are broken by the lowest row id. Most names match
    exactly, so fuzzy matching runs only on the remainder.
    """
    player_lookup = keep_earliest_per_key(
        players.select(*_SPELLING_KEY, "row_id", "team_id"), _SPELLING_KEY, ["row_id"]
    )
    normalized = injuries.withColumns(
        {"folded_club": normalize_name("club"), "name": normalize_name("player")}
    )
    joined = materialize(
        lookup_join(normalized, player_lookup, _SPELLING_KEY), "folded-injuries"
    )
    unmatched = joined.where("row_id IS NULL").drop("row_id", "team_id")

    candidates = lookup_join(
        player_lookup, unmatched.select(_SQUAD_KEY).distinct(), _SQUAD_KEY, "left_semi"
    )
    fuzzy_matches = find_fuzzy_matches(
        unmatched.select(_SPELLING_KEY).distinct(),
        candidates.withColumnRenamed("name", "known_name"),
        _SQUAD_KEY,
    )
    best_matches = keep_earliest_per_key(
        fuzzy_matches.drop("known_name"), _SPELLING_KEY, ["distance", "row_id"]
    )
    exact_matches = joined.where("row_id IS NOT NULL").withColumn("distance", lit(0))
    return exact_matches.unionByName(
        lookup_join(unmatched, best_matches, _SPELLING_KEY)
    ).drop("folded_club", "name")


def export_study_table(
    player_seasons: DataFrame,
    injury_reports: DataFrame,
    output_dir: str,
    study_end: date = STUDY_END,
) -> DataFrame:
    """Export playing time and injury totals for each player season.

    Writes two CSV outputs under `output_dir`: `player_injuries` for the study table and
    `unmatched_injuries` for injuries with no matching player.
    """
    players = normalize_players(player_seasons, "pos", "age", "mins")
    injuries = get_latest_injuries(injury_reports, "season", "returned_on")
    # Each unmatched injury forms its own group, so both outputs share a single shuffle.
    linked = link_injuries(injuries, players).select(
        "row_id",
        when(isnull("row_id"), struct(*injuries.columns)).alias("unmatched"),
        "report_id",
        "injured_on",
        known_injury_duration(study_end).alias("days"),
    )
    profile = struct(
        *PLAYER_KEY, "pos", extract_leading_number("age").alias("age_years"), "mins"
    )
    totals = materialize(
        players.select("row_id", profile.alias("profile"))
        .unionByName(linked, allowMissingColumns=True)
        .groupBy("row_id", "unmatched")
        .agg(
            F.max("profile").alias("profile"),
            count("report_id").alias("n_injuries"),
            expr("coalesce(sum(days), 0) AS days_lost"),
            F.min("injured_on").alias("first_injured_on"),
        ),
        "injury-totals",
    )
    unmatched = totals.where("row_id IS NULL").select("unmatched.*")
    study_table = totals.where("row_id IS NOT NULL").select(
        "profile.*", "n_injuries", "days_lost", "first_injured_on"
    )
    with Publication(study_table.sparkSession, output_dir) as publication:
        write_csv(unmatched, publication.stage("unmatched_injuries"))
        write_csv(study_table, publication.stage("player_injuries"))
    return study_table


def injury_player_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each injury to its player row, allowing for spelling differences."""
    injuries = get_latest_injuries(read_table(spark, data_dir, "injuries"), "season")
    players = normalize_players(read_table(spark, data_dir, "player_seasons"))
    return link_injuries(injuries, players).select(
        "report_id", "row_id", "team_id", "distance"
    )


def player_injury_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the player-season dataset for the injury study."""
    player_seasons = read_table(spark, data_dir, "player_seasons")
    injury_reports = read_table(spark, data_dir, "injuries")
    return export_study_table(
        player_seasons, injury_reports, new_scratch_path(spark, "study")
    )
