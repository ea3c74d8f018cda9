"""Elo ratings of all clubs, across leagues and cups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from touchline.plans.current import get_played_matches
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.folders import read_parts
from touchline.sources.tables import read_table

START_RATING = 1500
K_FACTOR = 20
_RATINGS_SCHEMA = "team string, month_start date, n_matches bigint, rating double"


def monthly_ratings(match_logs: DataFrame) -> DataFrame:
    """Return each club's rating at the end of every calendar month in which it played.

    Clubs are keyed by exact name. A match row updates only the rating of its `team`, and all
    matches in a month use the ratings from the start of that month. Cup matches prevent rating
    leagues independently, so months are processed sequentially. Each is a distributed step that
    reads only that month's matches and writes its ratings to the shared scratch directory.
    """
    spark = match_logs.sparkSession
    pairings = _pairings_by_month(match_logs)
    months = sorted(
        row.month_start for row in pairings.select("month_start").distinct().collect()
    )
    ratings_dir = new_scratch_path(spark, "ratings")
    paths = []
    for month in months:
        ratings = read_parts(spark, _RATINGS_SCHEMA, paths[-1:])
        paths.append(f"{ratings_dir}/{month}")
        _update_ratings(
            ratings, pairings.where(f"month_start = '{month}'")
        ).write.parquet(paths[-1])
    return read_parts(spark, _RATINGS_SCHEMA, paths).where("n_matches > 0")


def _pairings_by_month(match_logs: DataFrame) -> DataFrame:
    """Materialize match count and total `score` per team, opponent and month, partitioned by month."""
    pairings = (
        get_played_matches(match_logs, "team", "opponent")
        .dropna(subset=["team", "opponent"])
        .groupBy("team", "opponent", trunc("match_date", "month").alias("month_start"))
        .agg(
            expr("count(*) AS n_matches"),
            expr("sum(decode(match_result, 'W', 1D, 'D', 0.5D, 0D)) AS score"),
        )
    )
    return materialize(
        pairings.hint("rebalance", "month_start"), "pairings", ["month_start"]
    )


def _update_ratings(ratings: DataFrame, pairings: DataFrame) -> DataFrame:
    """Apply one month's pairings and return the ratings of all clubs seen so far.

    Uses a sort-merge join even when the ratings are small enough to broadcast, because a broadcast
    would send them through the driver for every month.
    """
    rating_diff = f"coalesce(own, {START_RATING}) - coalesce(other, {START_RATING})"
    rating_change = (
        f"{K_FACTOR} * (score - n_matches / (1 + power(10, -({rating_diff}) / 400)))"
    )
    opponent_ratings = ratings.selectExpr("team AS opponent", "rating AS other").hint(
        "merge"
    )
    return (
        pairings.join(opponent_ratings, "opponent", "left")
        .drop("opponent")
        .unionByName(ratings.select("team", "rating"), allowMissingColumns=True)
        .withColumn("own", F.max("rating").over(Window.partitionBy("team")))
        .withColumn("change", expr(rating_change))
        .groupBy("team")
        .agg(
            expr("max(month_start) AS month_start"),
            expr("sum(n_matches) AS n_matches"),
            expr(
                f"coalesce(max(rating), {START_RATING}) + coalesce(sum(change), 0) AS rating"
            ),
        )
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Elo ratings for all clubs from the `match_logs` table."""
    return monthly_ratings(read_table(spark, data_dir, "match_logs"))
