"""Player reports: productivity rankings, transfers and squad profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    desc_nulls_last,
    expr,
    row_number,
)

from touchline.functions.parsing import extract_leading_number
from touchline.functions.text import coalesce_unknown
from touchline.plans.current import get_latest_players
from touchline.plans.squads import SQUAD_KEY
from touchline.sources.tables import read_table

# Per-90 rates are unreliable for players with fewer than five full matches.
MIN_MINUTES = 450


def rank_players_by_productivity(
    player_seasons: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the `top_n` players per season and main position by goals plus assists per 90 minutes.

    Spark applies the rank limit within each task before the shuffle, so the small number of window
    partitions does not concentrate all player rows in a few tasks.
    """
    rank_window = Window.partitionBy("season", "main_pos").orderBy(
        desc("per_90"), desc("mins"), "row_id"
    )
    return (
        get_latest_players(player_seasons, "pos", "mins", "goals", "assists")
        .dropna()
        .where(col("mins") >= MIN_MINUTES)
        .selectExpr(
            "*",
            "substring_index(pos, ',', 1) AS main_pos",
            "(double(goals) + assists) * 90 / mins AS per_90",
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("season", "main_pos", "place", "team_id", "player", "mins", "per_90")
    )


def find_transfers(player_seasons: DataFrame) -> DataFrame:
    """Pair each team a player left after one season with each team they joined in the next.

    There are no player ids, so players are identified by name, nation and birth year.
    """
    identity_key = ["player", "nation", "born"]
    tenures = (
        get_latest_players(player_seasons, "nation", "age")
        .withColumns(
            {
                "nation": coalesce_unknown("nation"),
                "year": extract_leading_number("season"),
            }
        )
        .withColumn("born", col("year") - extract_leading_number("age"))
        .where("born IS NOT NULL")
        .groupBy(*identity_key, "team_id")
        .agg(collect_set("year").alias("years"))
        .selectExpr("*", "transform(years, year -> year + 1) AS next_years")
    )
    departures = tenures.selectExpr(
        *identity_key,
        "explode(array_except(next_years, years)) AS move_year",
        "team_id AS from_team_id"
    )
    arrivals = tenures.selectExpr(
        *identity_key,
        "explode(array_except(years, next_years)) AS move_year",
        "team_id AS to_team_id"
    )
    return departures.join(arrivals, [*identity_key, "move_year"])


def summarise_squads(player_seasons: DataFrame) -> DataFrame:
    """Compute each squad's size, minutes-weighted mean age and top 11 players' share of minutes.

    Pre-aggregation keeps the window sort small regardless of squad size. It produces one row per
    distinct `mins` value, with player count `n`, and one row per nation, with `n` set to 0.
    """
    players = get_latest_players(player_seasons, "nation", "age", "mins").withColumns(
        {
            "age": extract_leading_number("age"),
            "mins": expr("if(mins > 0, double(mins), NULL)"),
        }
    )
    by_minutes = [*SQUAD_KEY, "mins"]
    by_nation = [*SQUAD_KEY, "nation"]
    minutes_window = Window.partitionBy(*SQUAD_KEY).orderBy(desc_nulls_last("mins"))
    return (
        players.groupingSets([by_minutes, by_nation], *SQUAD_KEY, "mins", "nation")
        .agg(
            expr("if(grouping(mins) = 0, count(*), 0) AS n"),
            expr("count(age) AS n_aged"),
            expr("sum(age) AS ages"),
        )
        .withColumn("ahead", F.sum("n").over(minutes_window) - col("n"))
        .groupBy(*SQUAD_KEY)
        .agg(
            expr("sum(n) AS n_players"),
            expr("sum(if(mins IS NULL, 0, n)) AS n_used"),
            expr("count(nation) AS n_nations"),
            expr("try_divide(sum(ages * mins), sum(n_aged * mins)) AS mean_age"),
            expr(
                "sum(greatest(least(n, 11 - ahead), 0) * mins) / sum(n * mins) AS top11_share"
            ),
        )
    )


def player_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most productive players per season and position."""
    return rank_players_by_productivity(read_table(spark, data_dir, "player_seasons"))


def player_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player transfers between consecutive seasons."""
    return find_transfers(read_table(spark, data_dir, "player_seasons"))


def squad_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each squad's size, age and rotation."""
    return summarise_squads(read_table(spark, data_dir, "player_seasons"))
