"""Intermediate results, written to the cluster's shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.errors import InputError


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_dir(spark)}/touchline-{app_id}/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to Parquet and read it back, so consumers can reuse it with column pruning."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, purpose: str, *metric_exprs: str) -> tuple:
    """Return the materialized `df`, followed by the SQL aggregates observed during the write."""
    observation = Observation()
    metric_columns = [
        F.expr(expr).alias(f"_{i}") for i, expr in enumerate(metric_exprs)
    ]
    materialized = materialize(df.observe(observation, *metric_columns), purpose)
    metrics = observation.get
    return materialized, *(metrics[f"_{i}"] for i in range(len(metric_exprs)))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to truncate its lineage, preserving its partitions and their order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()
