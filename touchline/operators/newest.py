"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Keep the row with the greatest `order_by` per key, plus `aggregations` over the key's rows.

    Uses an aggregation instead of a window: partial aggregation reduces each task's input to one
    row per key before the shuffle, so a skewed key costs no more than any other. All columns of
    `df` are carried through, so select the required ones first.
    """
    return _deduplicate_by_key(F.max, df, keys, order_by, aggregations)


def keep_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Keep the row with the smallest `order_by` per key. See `keep_latest_per_key`."""
    return _deduplicate_by_key(F.min, df, keys, order_by, aggregations)


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregations: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *value_cols)).alias("_row"), *aggregations
    )
    return deduplicated_df.select("*", "_row.*").drop("_row")
