"""Sweep-line operators that merge and count intervals without a self-join.

These windows run over each group's distinct time points. Callers pre-aggregate to days or time
slots, so the date range bounds the window partition size regardless of the raw row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    *aggregations: Column,
    reach: Column | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) intervals within each group.

    `reach` is the latest start at which the next interval is still merged; it defaults to `end`.
    `aggregations` are computed over each set of merged intervals.

    A task holds its intervals in a sort and several hash tables at once, using many times the
    shuffle size that Spark sizes tasks by. For large inputs, set `n_partitions` from the row count.
    """
    if n_partitions is not None:
        intervals = intervals.repartition(n_partitions, *keys)
    window = Window.partitionBy(*keys).orderBy("start", "end")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prev_max_end = F.max(col("end") if reach is None else reach).over(preceding_window)
    return (
        intervals.withColumn("_after_gap", col("start") > prev_max_end)
        .withColumn("_run", count_if("_after_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregations)
        .drop("_run")
    )


def interval_changes(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each interval into a `change` of +1 on its start `day` and -1 on its end `day`."""
    stack_expr = "stack(2, start, 1L, end, -1L) AS (day, change)"
    return intervals.selectExpr(*keys, stack_expr)


def running_total(value: Column | str, keys: Sequence[str]) -> Column:
    """Return the cumulative sum of `value` per group, including all rows of the current `day`."""
    return F.sum(value).over(Window.partitionBy(*keys).orderBy("day"))
