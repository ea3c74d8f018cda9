"""Entity resolution for team ids that may refer to the same club."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from touchline.functions.teams import is_team_id
from touchline.operators.components import connected_components
from touchline.operators.joins import lookup_join
from touchline.scratch import materialize
from touchline.sources.tables import read_table


def group_team_ids(match_logs: DataFrame, team_manifest: DataFrame) -> DataFrame:
    """Group team ids that share a name, directly or transitively through renames and id changes.

    `group_id` is the minimum id in the group. Different clubs with the same name are also merged,
    so groups need manual review. Each id has an edge only to the minimum id for each of its names,
    which avoids generating all pairs.
    """
    id_name_pairs = (
        match_logs.selectExpr("team_id", "trim(team) AS name")
        .unionByName(team_manifest.selectExpr("team_id", "trim(team_name) AS name"))
        .where(is_team_id(col("team_id")) & (col("name") != ""))
        .distinct()
    )
    id_name_pairs = materialize(id_name_pairs, "ids-and-names")
    min_ids = id_name_pairs.groupBy("name").agg(F.min("team_id").alias("other"))
    edges = lookup_join(id_name_pairs, min_ids, ["name"]).selectExpr(
        "team_id AS node", "other"
    )
    roots = connected_components(edges).withColumnRenamed("node", "team_id")
    members = lookup_join(id_name_pairs, roots, ["team_id"]).selectExpr(
        "team_id", "coalesce(root, team_id) AS group_id", "name"
    )
    group_sizes = members.groupBy("group_id").agg(
        count_distinct("team_id").alias("n_ids"),
        count_distinct("name").alias("n_names"),
    )
    return lookup_join(members.drop("name").distinct(), group_sizes, ["group_id"])


def club_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group team ids from the match logs and team manifest that may refer to the same club."""
    match_logs = read_table(spark, data_dir, "match_logs")
    return group_team_ids(match_logs, read_table(spark, data_dir, "team_manifest"))
