"""Streaming jobs that monitor team page fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, window

from touchline.functions.markup import contains_table_tag
from touchline.operators.intervals import merge_intervals
from touchline.scratch import new_scratch_path
from touchline.streaming.job import StreamJob

BURST_GAP = "30 minutes"


class FetchHealth(StreamJob):
    """Tracks the hourly fetch failure rate, which spikes when the site stops serving pages."""

    FEED = "team_pages"
    KEY = ("hour_start",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        html = col("html")
        return (
            stream_df.groupBy(window("fetched_at", "1 hour"))
            .agg(
                count("*").alias("n_fetches"),
                count_if(html.isNull() | (html == "")).alias("n_no_html"),
                count_if((html != "") & ~contains_table_tag(html)).alias("n_no_table"),
            )
            .selectExpr(
                "window.start AS hour_start",
                "n_fetches",
                "n_no_html",
                "n_no_table",
                "(n_no_html + n_no_table) / n_fetches AS failure_share",
            )
        )


class FetchBursts(StreamJob):
    """Sessionizes fetches into retry bursts per URL and flags the bursts that returned a table.

    The stream aggregates by URL and tumbling window of `BURST_GAP`, so each group belongs to one
    burst. Nearby windows are merged on read, which lets a late fetch bridge two bursts. A session
    window could do that only with a watermark, or by rewriting every burst in every micro-batch.
    """

    FEED = "team_pages"
    KEY = ("url", "slot")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.groupBy("url", window("fetched_at", BURST_GAP))
            .agg(
                F.min("fetched_at").alias("start"),
                F.max("fetched_at").alias("end"),
                count("*").alias("n_fetches"),
                (count_if(contains_table_tag(col("html"))) > 0).alias("got_table"),
            )
            .withColumn("slot", col("window.start"))
            .drop("window")
        )

    def read(self) -> DataFrame:
        bursts = merge_intervals(
            self.table.read(),
            ["url"],
            F.sum("n_fetches").alias("n_fetches"),
            bool_or("got_table").alias("got_table"),
            reach=expr(f"end + INTERVAL {BURST_GAP}"),
        )
        return bursts.withColumnsRenamed({"start": "started_at", "end": "ended_at"})


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored team fetches as a stream and return the hourly failure rate."""
    return FetchHealth(spark, new_scratch_path(spark, "fetch-health")).replay(data_dir)


def stream_fetch_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored team fetches as a stream and group them into retry bursts."""
    return FetchBursts(spark, new_scratch_path(spark, "fetch-bursts")).replay(data_dir)
