"""Assign consecutive row numbers without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from touchline.scratch import checkpoint, materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add `output_col` with consecutive row numbers from `start`, ordered by `order_by`.

    An unpartitioned window would sort everything in one task. Instead, rows are range-partitioned
    and numbered locally, and only one count per partition is collected to compute the offsets. The
    checkpoint pins the partitioning, so a task retry cannot change the numbers. The result is
    sorted. Spark reads `df` twice, once to sample range bounds; materialize it first if expensive.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = start - first_id
        start += n_rows
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return partitioned_df.withColumn(
        output_col, expr(f"_id + array({offsets_sql})[_range]")
    ).drop("_range", "_id")


def partition_by_range(
    df: DataFrame, *order_by: str, is_short: bool = False
) -> DataFrame:
    """Sort rows and add their partition id as `_range`. Materialize the result to pin the ranges.

    Set `is_short` for a table known to be small: it uses one partition, with no sampling or shuffle.
    """
    partitioned_df = df.coalesce(1) if is_short else df.repartitionByRange(*order_by)
    return partitioned_df.sortWithinPartitions(*order_by).withColumn(
        "_range", spark_partition_id()
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over the preceding rows of each `within` group.

    `df` must be the materialized output of `partition_by_range`, and `order_by` must be unique.
    Each partition sums its own rows, then adds an offset derived from the per-partition totals.
    """

    def sum_preceding(keys: Sequence[str], sort_col: str) -> Column:
        return F.sum(value_col).over(Window.partitionBy(*keys).orderBy(sort_col)) - col(
            value_col
        )

    partition_cols = [*within, "_range"]
    totals = df.groupBy(partition_cols).agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(
        *partition_cols, sum_preceding(within, "_range").alias("_offset")
    )
    local_sums = df.withColumn(
        output_col, sum_preceding(partition_cols, order_by)
    ).join(offsets, partition_cols)
    return local_sums.withColumn(output_col, col("_offset") + col(output_col)).drop(
        "_range", "_offset"
    )


def compute_row_offsets(
    grids: DataFrame, order_by: str, within: Sequence[str] = ()
) -> DataFrame:
    """Map each grid's unique `order_by` to `first_row`, the sum of prior `n_rows` per `within`."""
    counts = partition_by_range(
        grids.select(*within, order_by, "n_rows"), *within, order_by
    )
    offsets = add_exclusive_prefix_sum(
        materialize(counts, "row-counts"), "n_rows", "first_row", order_by, within
    )
    return offsets.select(order_by, "first_row")


def with_row_offsets(
    grids: DataFrame, order_by: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each grid's `first_row` offset. Only the keys and row counts are sorted, not the grids."""
    return grids.join(compute_row_offsets(grids, order_by, within), order_by, "left")
