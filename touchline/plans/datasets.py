"""Table specs and column mappings for the site's match, player and standings tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.functions.headers import extract_last_levels
from touchline.functions.parsing import decimal_number, whole_number
from touchline.operators.grids import Field, project_grids, evaluate_once
from touchline.operators.locate import TableSpec

# Table ids and header keywords used by the source site.
MATCHES_SPEC = TableSpec(
    "matches", "matchlogs_for", ("Date", "Comp", "Round", "Venue", "Result")
)
PLAYERS_SPEC = TableSpec(
    "players", "stats_standard", ("Player", "Nation", "Pos", "Age", "Starts")
)
STANDINGS_KEYWORDS = ("Rk", "Squad", "Attendance", "Top Team Scorer", "Goalkeeper")
# Additional header keywords that are not unique to these tables.
LOOSE_KEYWORDS = {"matches": ("Time", "Opponent"), "players": ("MP", "Min")}

TEAM_TAGS = ("team", "team_id")

MATCH_FIELDS = (
    Field("match_date", "Date"),
    Field("match_time", "Time"),
    Field("comp", "Comp"),
    Field("match_round", "Round"),
    Field("venue", "Venue"),
    Field("match_result", "Result"),
    Field("gf", "GF"),
    Field("ga", "GA"),
    Field("opponent", "Opponent"),
    Field("attendance", "Attendance", whole_number),
)
PLAYER_FIELDS = (
    Field("player", "Player"),
    Field("nation", "Nation"),
    Field("pos", "Pos"),
    Field("age", "Age"),
    Field("mp", "MP", whole_number),
    Field("starts", "Starts", whole_number),
    Field("mins", "Min", whole_number),
    Field("goals", "Gls", whole_number),
    Field("assists", "Ast", whole_number),
    Field("yellow_cards", "CrdY", whole_number),
    Field("red_cards", "CrdR", whole_number),
)
STANDINGS_FIELDS = (
    Field("rk", "Rk", whole_number),
    Field("squad", "Squad"),
    Field("mp", "MP", whole_number),
    Field("w", "W", whole_number),
    Field("d", "D", whole_number),
    Field("l", "L", whole_number),
    Field("gf", "GF", whole_number),
    Field("ga", "GA", whole_number),
    Field("gd", "GD", whole_number),
    Field("pts", "Pts", whole_number),
    Field("pts_per_mp", "Pts/MP", decimal_number),
    Field("xg", "xG", decimal_number),
    Field("xga", "xGA", decimal_number),
    Field("xgd", "xGD", decimal_number),
    Field("xgd_per_90", "xGD/90", decimal_number),
    Field("attendance", "Attendance", whole_number),
    Field("top_scorer", "Top Team Scorer"),
    Field("goalkeeper", "Goalkeeper"),
    Field("notes", "Notes"),
)


def standings_spec() -> TableSpec:
    """Build the league standings spec, deriving the table id from `season` and `comp_id`."""
    table_id = expr("concat('results', season, comp_id, '1_overall')")
    return TableSpec("standings", table_id, STANDINGS_KEYWORDS)


def extract_match_rows(grids: DataFrame) -> DataFrame:
    """Convert located match tables into cleaned rows with the `MATCH_FIELDS` columns."""
    return project_grids(grids, MATCH_FIELDS)


def extract_player_rows(grids: DataFrame) -> DataFrame:
    """Convert located player tables into cleaned rows with the `PLAYER_FIELDS` columns.

    The top header row varies between pages, so columns are matched on the last header level only.
    """
    return project_grids(
        grids.withColumn("names", evaluate_once(extract_last_levels("names"))),
        PLAYER_FIELDS,
    )
