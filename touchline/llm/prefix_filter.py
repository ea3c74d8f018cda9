"""Filters that prune the candidate pairs of a set similarity join without false negatives."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from touchline.operators.joins import lookup_join, never_broadcast
from touchline.operators.partitions import spread
from touchline.scratch import materialize

_PARITY_COLUMNS = [f"parity_{word}" for word in range(8)]
_TILE_KEYS = ["shingle", "tile_row", "tile_column"]
_TILES_PER_PARTITION = 4


def find_candidate_pairs(
    sets: DataFrame, threshold: Fraction, tile_side: int = 512
) -> DataFrame:
    """Return (`node`, `other`) pairs that differ in `component` and may have similar `shingles`.

    Shingles are ordered by ascending frequency. The overlap of two sets is bounded by the number of
    shingles from their first shared one onwards, so each shingle of a set has a `reach`: the size
    of the largest set that could still match through it. A page's unique shingles sort first and
    fill its prefix, so pages that only share a passage are never compared. Members of a shingle's
    largest component are not compared with each other either.

    The symmetric difference of a compared pair is at least the number of shingles that occur in no
    other set, plus the Hamming distance between the parity bitmaps of the remaining shingles
    (Sandes et al., "Bitmap Filter", 2020). A pair is returned, with this lower bound as
    `least_difference`, only if it can still reach the Jaccard similarity `threshold`.

    When more than `tile_side` sets join on one shingle, the comparisons are split into tiles that
    can run in separate tasks.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefixes = materialize(
        _filter_cross_component(_compute_prefixes(sets, numerator, denominator)),
        "contested-prefixes",
    )
    probe_side, index_side = _assign_tiles(prefixes, tile_side)
    hamming_terms = (
        f"bit_count(a.{parity} ^ b.{parity})" for parity in _PARITY_COLUMNS
    )
    min_difference = " + ".join(["a.n_own", "b.n_own", *hamming_terms])
    join_condition = expr(
        f"""a.shingle = b.shingle AND a.tile_row = b.tile_row AND a.tile_column = b.tile_column
        AND (b.component = b.largest OR a.component < b.component)
        AND a.size <= b.reach AND b.size <= a.reach
        AND ({min_difference}) * {numerator + denominator} <= (a.size + b.size) * {denominator - numerator}"""
    )
    return (
        probe_side.alias("a")
        .join(never_broadcast(index_side).alias("b"), join_condition)
        .selectExpr(
            "a.node", "b.node AS other", f"{min_difference} AS least_difference"
        )
        .distinct()
    )


def _assign_tiles(entries: DataFrame, tile_side: int) -> tuple[DataFrame, DataFrame]:
    """Hash entries outside the largest component to tile rows, and all entries to tile columns.

    Each pair is then compared in exactly one tile. A shingle is capped at a few tiles per
    partition, after which the tiles get larger, since more replication would add no parallelism.
    """
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_tiles = _TILES_PER_PARTITION * n_partitions
    n_rows = least(ceil(col("n_asking") / tile_side), lit(math.isqrt(max_tiles)))
    n_columns = least(ceil(col("n_entries") / tile_side), ceil(max_tiles / n_rows))
    tile_counts = {"tile_row": n_rows, "tile_column": n_columns}

    def partition_by_tile(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucket = pmod(xxhash64("node"), tile_counts[hash_axis]).alias(hash_axis)
        replicas = explode(sequence(lit(0), tile_counts[replica_axis] - 1)).alias(
            replica_axis
        )
        return spread(df.select("*", bucket, replicas), *_TILE_KEYS)

    probe_side = partition_by_tile(
        entries.where("component != largest"), "tile_row", "tile_column"
    )
    return probe_side, partition_by_tile(entries, "tile_column", "tile_row")


def _compute_prefixes(sets: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """Return each set's rarest shingles that also occur in another set, with their `reach`."""
    entries = sets.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = entries.groupBy("shingle").count().where("count > 1")
    node_window = Window.partitionBy("node")
    parities = {
        name: bit_xor(
            expr(
                f"if((shingle >> 6 & 7) = {word}, shiftleft(1L, int(shingle & 63)), 0L)"
            )
        ).over(node_window)
        for word, name in enumerate(_PARITY_COLUMNS)
    }
    suffix_size = (
        row_number().over(node_window.orderBy(desc("count"), "shingle")).cast("long")
    )
    n_unshared = col("size") - count("*").over(node_window)
    return materialize(
        lookup_join(entries, shared_shingles, ["shingle"], "inner")
        .withColumns({"onwards": suffix_size, "n_own": n_unshared, **parities})
        .where(f"onwards * {denominator} >= size * {numerator}")
        .withColumn(
            "reach", expr(f"onwards * {numerator + denominator} div {numerator} - size")
        )
        .drop("count", "onwards"),
        "prefixes",
    )


def _filter_cross_component(prefixes: DataFrame) -> DataFrame:
    """Keep entries that could match across components and add each shingle's `largest` component."""
    shingle_stats = (
        prefixes.groupBy("shingle", "component")
        .agg(
            count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("n_entries"),
            (F.sum("n") - F.max("n")).alias("n_asking"),
            F.max(struct("n", "component"))["component"].alias("largest"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .where("n_asking > 0")
    )
    joined = lookup_join(prefixes, shingle_stats, ["shingle"], "inner")
    return joined.where("reach >= least_size AND size <= most_reach")
