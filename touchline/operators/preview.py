"""Helpers for previewing a dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from touchline.operators.numbering import add_row_numbers


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows. Each task keeps only its local top `n`, avoiding a full sort."""
    return df.orderBy(*order_by).limit(n)


def format_preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> str:
    """Format the header and the first `n` rows for logging."""
    lines = [df.columns, *preview_rows(df, order_by, n).collect()]
    return "\n".join(" | ".join(map(str, line)) for line in lines)


def distinct_values(df: DataFrame, column: str, order_by: Sequence[str]) -> DataFrame:
    """Return distinct values, including null, with `n_records` and first-occurrence `seen_order`."""
    value_counts = df.groupBy(column).agg(
        F.min(struct(*order_by)).alias("_first"), count("*").alias("n_records")
    )
    return add_row_numbers(value_counts, ["_first"], "seen_order").select(
        "seen_order", column, "n_records"
    )
