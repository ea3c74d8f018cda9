"""Refresh and validate the saved squads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, posexplode, when

from touchline.functions.teams import extract_season
from touchline.operators.newest import keep_latest_per_key
from touchline.plans.current import (
    PLAYER_KEY,
    SAVE_ORDER,
    SQUAD_TOTAL,
    get_latest_players,
    is_player,
)
from touchline.plans.datasets import PLAYERS_SPEC, extract_player_rows
from touchline.plans.team_runs import ROW_ORDER, collect_tables, read_run_inputs
from touchline.scratch import new_scratch_path
from touchline.sources.tables import read_table
from touchline.sources.versioned import VersionedTable

SQUAD_KEY = ("season", "team_id")
_STAT_COLUMNS = ("mp", "mins", "goals", "assists")
_SUMMED_COLUMNS = ("goals", "assists", "yellow_cards", "red_cards")


class SquadTable:
    """A table with one row per season, team and player, refreshed one whole squad at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, SQUAD_KEY)

    def seed(self, player_seasons: DataFrame) -> None:
        """Initialize the table from the rows saved by earlier runs."""
        saved_players = get_latest_players(player_seasons, *_STAT_COLUMNS)
        self.table.replace(
            saved_players.selectExpr(*PLAYER_KEY, *_STAT_COLUMNS, "'saved' AS origin")
        )

    def update(self, worklist: DataFrame, fetches: DataFrame) -> None:
        """Replace every squad whose latest page lists a player, removing players who have left.

        A team whose page failed keeps its saved squad.
        """
        tables = collect_tables(worklist, fetches, PLAYERS_SPEC)
        tables = tables.withColumn("season", extract_season("url")).dropna(
            subset=SQUAD_KEY
        )
        rows = (
            extract_player_rows(tables)
            .where(is_player())
            .select(*PLAYER_KEY, *ROW_ORDER, *_STAT_COLUMNS)
        )
        latest_players = keep_latest_per_key(rows, PLAYER_KEY, ROW_ORDER)
        self.table.merge(
            latest_players.selectExpr(*PLAYER_KEY, *_STAT_COLUMNS, "'fresh' AS origin")
        )


def check_squad_totals(player_seasons: DataFrame) -> DataFrame:
    """Compare the total row of each squad's latest snapshot with the sum of its player rows."""
    rows = player_seasons.select(*PLAYER_KEY, *SAVE_ORDER, *_SUMMED_COLUMNS).where(
        "team_id IS NOT NULL"
    )
    sums = [
        coalesce(F.sum(when(is_player(), col(stat))), lit(0))
        for stat in _SUMMED_COLUMNS
    ]
    snapshots = (
        keep_latest_per_key(rows, PLAYER_KEY, SAVE_ORDER)
        .groupBy(*SQUAD_KEY, "saved_at")
        .agg(
            F.max(when(col("player") == SQUAD_TOTAL, array(*_SUMMED_COLUMNS))).alias(
                "totals"
            ),
            array(*sums).alias("sums"),
        )
    )
    return (
        keep_latest_per_key(snapshots, SQUAD_KEY, ["saved_at"])
        .where("totals IS NOT NULL")
        .select("*", posexplode(lit(list(_SUMMED_COLUMNS))).alias("i", "stat"))
        .selectExpr(*SQUAD_KEY, "stat", "totals[i] AS stated", "sums[i] AS summed")
        .withColumn("gap", expr("stated - summed"))
    )


def player_season_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace saved squads with those on the latest pages, leaving all others unchanged."""
    squads = SquadTable(spark, new_scratch_path(spark, "squads"))
    squads.seed(read_table(spark, data_dir, "player_seasons"))
    squads.update(*read_run_inputs(spark, data_dir))
    return squads.table.read()


def squad_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each saved squad's player rows against its total row."""
    return check_squad_totals(read_table(spark, data_dir, "player_seasons"))
