"""Streaming jobs for the injury feed, which contains duplicate, corrected and late reports."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc, unix_date, zeroifnull

from touchline.functions.text import normalize_group_label
from touchline.operators.newest import keep_latest_per_key
from touchline.plans.current import INJURY_KEY, REPORT_ORDER
from touchline.scratch import new_scratch_path
from touchline.sources.versioned import VersionedTable
from touchline.streaming.job import StreamJob, cached

SURGE_MIN_REPORTS = 5


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate a stream by `report_id`, regardless of how far apart duplicates arrive.

    A streaming `dropDuplicates` shuffles all copies of a report to one task, so each Arrow batch
    is deduplicated locally first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["report_id"], return_index=True)[1])

    return reports.mapInArrow(deduplicate_batches, reports.schema).dropDuplicates(
        ["report_id"]
    )


class InjuryRegister(StreamJob):
    """Maintains one record per injury from its latest report and quarantines incomplete reports."""

    FEED = "injuries"
    KEY = INJURY_KEY

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.quarantine = VersionedTable(spark, f"{output}/quarantine", ["report_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        reports = deduplicate_reports(
            stream_df.select(*INJURY_KEY, *REPORT_ORDER, "injury", "returned_on")
        )
        # Give each incomplete report its own group so that it is quarantined without being merged.
        has_null_key = " OR ".join(f"{column} IS NULL" for column in INJURY_KEY)
        return keep_latest_per_key(
            reports.selectExpr(
                "*", f"if({has_null_key}, report_id, NULL) AS rejected_id"
            ),
            [*INJURY_KEY, "rejected_id"],
            REPORT_ORDER,
            count("*").alias("n_reports"),
            F.min("reported_at").alias("first_reported_at"),
        )

    def save(self, batch: DataFrame) -> None:
        report_columns = (*INJURY_KEY, "report_id", "injury", "returned_on")
        reason = """CASE WHEN club IS NULL THEN 'no_club' WHEN player IS NULL THEN 'no_player'
                         ELSE 'no_injured_on' END AS reason"""
        with cached(batch):
            rejected = batch.where("rejected_id IS NOT NULL")
            self.quarantine.merge(
                rejected.selectExpr(*report_columns, "reported_at", reason)
            )
            accepted = batch.where("rejected_id IS NULL")
            self.table.merge(
                accepted.select(*report_columns, "n_reports", "first_reported_at")
            )


class InjurySurges(StreamJob):
    """Counts reports per league and week. A surge is over twice the prior four weeks' mean."""

    FEED = "injuries"
    KEY = ("league", "week_start")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        week_start = trunc(col("reported_at").cast("date"), "week")
        reports = stream_df.withColumns(
            {"league": normalize_group_label("league"), "week_start": week_start}
        )
        reports = reports.select("report_id", *self.KEY)
        return (
            deduplicate_reports(reports)
            .groupBy(*self.KEY)
            .agg(count("*").alias("n_reports"))
        )

    def read(self) -> DataFrame:
        league_window = Window.partitionBy("league").orderBy(unix_date("week_start"))
        prior_reports = zeroifnull(
            F.sum("n_reports").over(league_window.rangeBetween(-28, -7))
        )
        is_surge = expr(
            f"n_reports >= {SURGE_MIN_REPORTS} AND 2 * n_reports > prior_reports"
        )
        return (
            self.table.read()
            .withColumn("prior_reports", prior_reports)
            .withColumn("surge", is_surge)
        )


def stream_injury_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the injury reports into one current record per injury."""
    return InjuryRegister(spark, new_scratch_path(spark, "injury-register")).replay(
        data_dir
    )


def stream_injury_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the injury reports into weekly counts per league, and flag sudden surges."""
    return InjurySurges(spark, new_scratch_path(spark, "injury-surges")).replay(
        data_dir
    )
