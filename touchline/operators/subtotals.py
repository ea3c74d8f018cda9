"""Helpers for reports with subtotal and grand total rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

ALL_LABEL = "(ALL)"


def label_subtotal(dimension: str) -> Column:
    """Label rollup or cube subtotals as '(ALL)'. The source dimension must not contain nulls."""
    return coalesce(dimension, lit(ALL_LABEL)).alias(dimension)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that Spark emits a grand total even for empty input."""
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row_df, allowMissingColumns=True)
