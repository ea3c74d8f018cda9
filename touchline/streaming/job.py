"""Base class for streaming jobs: a Parquet file source, a checkpointed query and an output table.

Arbitrarily late rows must still be processed, so no job sets a watermark. Instead, state is limited
to a few values per key in RocksDB, and each micro-batch writes only the keys it changed. All writes
are idempotent upserts, so reprocessing a micro-batch after a restart is safe.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from touchline.scratch import new_scratch_path
from touchline.session import temporary_settings
from touchline.sources.tables import SCHEMAS, read_table
from touchline.sources.versioned import VersionedTable

# By default, Spark ignores files over a week older than the newest, such as backfilled files.
_UNLIMITED_FILE_AGE = "10000000d"
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch within a `with` block so that multiple writes do not recompute it."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


class StreamJob(ABC):
    """Updates a result under `output` as files for the `FEED` table arrive in a landing folder."""

    FEED: str
    KEY: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self.table = VersionedTable(spark, f"{output}/table", self.KEY)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the stream of rows to upsert."""

    def save(self, batch: DataFrame) -> None:
        """Upsert one micro-batch of `changes`. Implementations must be idempotent."""
        self.table.merge(batch)

    def read(self) -> DataFrame:
        """Return the result as of the last saved micro-batch."""
        return self.table.read()

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files_per_batch: int = 10_000,
    ) -> StreamingQuery:
        """Start streaming from `landing_dir`, resuming from the checkpoint if there is one.

        With a `trigger_interval` such as '5 minutes', the query keeps running. Otherwise it
        processes the available files and stops.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.FEED])
        reader = reader.options(
            maxFilesPerTrigger=max_files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        stream_df = reader.parquet(landing_dir)
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch, _: self.save(batch))
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        settings = dict(_ROCKSDB_STATE_STORE_SETTINGS)
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # Each partition has its own RocksDB instance, and streaming never coalesces small ones.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with temporary_settings(self.spark, settings):
            return writer.start()

    def replay(self, data_dir: str, n_chunks: int = 3) -> DataFrame:
        """Replay a stored table through a new job in arrival order and return the result.

        The query stops after each chunk and resumes for the next, simulating scheduled runs.
        """
        landing_dir = new_scratch_path(self.spark, "landing")
        for chunk in _split_by_arrival_order(
            read_table(self.spark, data_dir, self.FEED), n_chunks
        ):
            chunk.write.mode("append").parquet(landing_dir)
            self.start(landing_dir).awaitTermination()
        return self.read()


def _split_by_arrival_order(df: DataFrame, n_chunks: int) -> Iterator[DataFrame]:
    """Split `df` into consecutive ranges of its first column, the ID assigned at ingestion."""
    arrival_id = col(df.columns[0])
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(arrival_id), F.max(arrival_id)).first()
    )
    boundaries = [
        min_id + (max_id - min_id + 1) * i // n_chunks for i in range(n_chunks + 1)
    ]
    for low, high in zip(boundaries, boundaries[1:]):
        yield df.where(arrival_id.between(low, high - 1))
