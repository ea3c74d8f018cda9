"""Approximate summary statistics using bounded-memory sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from touchline.functions.text import normalize_group_label, coalesce_unknown
from touchline.operators.subtotals import label_subtotal, append_null_row
from touchline.plans.current import (
    get_latest_injuries,
    is_player,
    known_injury_duration,
)
from touchline.sources.tables import read_repartitioned, read_table

# 2^14 registers give a standard error of 0.8%, so an error of 5% is extremely unlikely.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Enough counters to keep the count error for frequent values below 0.1% of the row count.
_MAX_ITEMS_TRACKED = 3_000


def estimate_distinct_players(player_seasons: DataFrame) -> DataFrame:
    """Estimate distinct player names by nation and season, with subtotals and a grand total.

    HLL sketches are built in a single pass, then merged to compute the totals.
    """
    group_sketches = (
        player_seasons.where(is_player())
        .groupBy(coalesce_unknown("nation").alias("nation"), "season")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("player"), _HLL_LG_CONFIG_K).alias("names"),
        )
    )
    return (
        append_null_row(group_sketches)
        .cube("nation", "season")
        .agg(
            expr("coalesce(sum(rows), 0) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(names, true)) AS approx_players"),
            expr("grouping_id() = 3 AS overall"),
        )
        .where("n_rows > 0 OR overall")
        .select(
            label_subtotal("nation"),
            label_subtotal("season"),
            "n_rows",
            "approx_players",
        )
    )


def estimate_absence_percentiles(injury_reports: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of known injury durations in days, per injury type and overall."""
    durations = get_latest_injuries(injury_reports, "injury", "returned_on").select(
        normalize_group_label("injury").alias("kind"),
        known_injury_duration().alias("days"),
    )
    return (
        append_null_row(durations)
        .rollup("kind")
        .agg(
            count("days").alias("n"),
            percentile_approx("days", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias("q"),
            expr("grouping(kind) = 1 AS overall"),
        )
        .where("n > 0 OR overall")
        .withColumn("kind", label_subtotal("kind"))
        .selectExpr("kind", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Count nulls and estimate the distinct count and most frequent value of each string column.

    All columns are profiled in a single pass. If the sketch finds no frequent value, all values are
    equally rare within its error bound, and the minimum value is reported with a count of 1.
    """
    column_names = [name for name, data_type in df.dtypes if data_type == "string"]
    columns = [df[df.columns.index(name)] for name in column_names]
    values_by_column = map_from_arrays(lit(column_names), array(*columns))
    top_value_expr = (
        f"approx_top_k(value, 1, {_MAX_ITEMS_TRACKED}) FILTER (WHERE value IS NOT NULL)"
    )
    unpivoted = df.select(
        explode(values_by_column).alias("column_name", "value"), lit(1).alias("row")
    )
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(column_names)).alias("column_name")
    )
    return (
        unpivoted.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr("count(row) AS n_rows"),
            expr("count(row) - count(value) AS n_null"),
            expr(
                f"hll_sketch_agg(nvl2(value, xxhash64(value), NULL), {_HLL_LG_CONFIG_K}) AS seen"
            ),
            expr(f"get({top_value_expr}, 0) AS top"),
            expr("min(value) AS least"),
        )
        .selectExpr(
            "column_name",
            "n_rows",
            "n_null",
            "hll_sketch_estimate(seen) AS approx_distinct",
            "coalesce(top.item, least) AS top_value",
            "coalesce(top.count, nvl2(least, 1L, NULL)) AS top_count",
        )
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players per nation and season, with totals."""
    return estimate_distinct_players(read_table(spark, data_dir, "player_seasons"))


def approx_absence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of absence duration for each injury type."""
    return estimate_absence_percentiles(read_table(spark, data_dir, "injuries"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of the match history."""
    return profile_text_columns(read_repartitioned(spark, data_dir, "match_logs"))
