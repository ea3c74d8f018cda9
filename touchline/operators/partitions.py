"""Repartitioning helpers for data that is expensive to process relative to its size."""

from pyspark.sql import Column, DataFrame

REPARTITION_PAGES_CONF = "spark.touchline.pages.spread"
_ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys`, using the larger of the shuffle partition count and the core count.

    Spark sizes tasks by bytes on disk, and tables compress so well that a single task can end up
    with minutes of work.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def estimate_num_partitions(table: DataFrame) -> int:
    """Derive a partition count from a materialized table's row count, with at least one per core.

    This keeps the number of rows per task bounded as the table grows.
    """
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, table.count() // _ROWS_PER_TASK + 1)


def repartition_pages_if_enabled(pages: DataFrame) -> DataFrame:
    """Repartition pages before parsing if `REPARTITION_PAGES_CONF` is set to true.

    Pages are normally parsed directly from small input splits. A shuffle is only worthwhile if they
    are stored in so few row groups that most cores would be idle.
    """
    is_enabled = (
        pages.sparkSession.conf.get(REPARTITION_PAGES_CONF, "false").lower() == "true"
    )
    return spread(pages, "page_id") if is_enabled else pages
