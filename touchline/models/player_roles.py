"""Identify playing styles by clustering players on their per-90-minute statistics."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit

from touchline.analytics.players import MIN_MINUTES
from touchline.plans.current import PLAYER_KEY, get_latest_players
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.tables import read_table, write_table

_RATES = {"goals_90": "goals", "assists_90": "assists", "cards_90": "yellow_cards"}
_SEEDS = range(5)
# Within-cluster variance is about 0.4 of the total for good fits and 0.5 for poor local optima.
_MAX_UNEXPLAINED_VARIANCE_RATIO = 0.45


def per_90_rates(player_seasons: DataFrame) -> DataFrame:
    """Compute per-90 goals, assists and yellow cards for players with at least `MIN_MINUTES`."""
    rate_exprs = [
        f"{count_col} * 90D / mins AS {rate}" for rate, count_col in _RATES.items()
    ]
    return (
        get_latest_players(player_seasons, "mins", *_RATES.values())
        .dropna()
        .where(col("mins") >= MIN_MINUTES)
        .selectExpr(*PLAYER_KEY, *rate_exprs)
    )


def _fit_best_kmeans(
    features_df: DataFrame, k: int, total_sum_squares: float
) -> KMeansModel:
    """Return the lowest-cost k-means model, restarting with a new seed after a poor local optimum."""
    models = []
    for seed in _SEEDS:
        models.append(
            KMeans(k=k, seed=seed, tol=1e-2, predictionCol="cluster_id").fit(
                features_df
            )
        )
        if (
            models[-1].summary.trainingCost
            <= _MAX_UNEXPLAINED_VARIANCE_RATIO * total_sum_squares
        ):
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_players(player_seasons: DataFrame, output: str, k: int = 4) -> DataFrame:
    """Assign player seasons to `k` clusters and write sizes and centroids to `{output}/clusters`.

    Rates are standardized to unit variance first, so all three are weighted equally.
    """
    rates = materialize(per_90_rates(player_seasons), "output-rates")
    moments = [f"struct(avg({rate}), stddev_pop({rate}))" for rate in _RATES]
    n_rows, *moments = rates.selectExpr("count(*)", *moments).first()
    if n_rows == 0:
        clustered = rates.withColumn("cluster_id", lit(0))
    else:
        scaled = [
            (col(rate) - mean) / (sd or 1.0)
            for rate, (mean, sd) in zip(_RATES, moments)
        ]
        features_df = rates.withColumn("features", array_to_vector(array(*scaled)))
        total_sum_squares = n_rows * sum(sd > 0 for _, sd in moments)
        clustered = (
            _fit_best_kmeans(features_df, k, total_sum_squares)
            .transform(features_df)
            .drop("features")
        )
    centroids = [avg(rate).alias(rate) for rate in _RATES]
    clusters = clustered.groupBy("cluster_id").agg(
        count("*").alias("n_players"), *centroids
    )
    write_table(clusters, f"{output}/clusters")
    return clustered


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player seasons into four playing styles."""
    player_seasons = read_table(spark, data_dir, "player_seasons")
    return cluster_players(player_seasons, new_scratch_path(spark, "player-roles"))
