"""Helpers for reading corpus tables and joining per-document results back to the source rows."""

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from touchline.scratch import materialize
from touchline.session import limit_arrow_batch_size

# Two million rows of three or four numeric columns make a hash table of about 200 MB.
_BROADCAST_ROWS = 2_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from a few configuration rows without requiring a Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(f"array<struct<{columns}>>"))
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, treating null as empty. Pure ASCII text uses the much faster `lower`."""
    return (
        when(text.isNull(), "")
        .when(octet_length(text) == length(text), lower(text))
        .otherwise(translate(text, ascii_uppercase, ascii_lowercase))
    )


def prepare_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and binary `text` (null as empty) for Python workers.

    The hash distinguishes rows with null or duplicate ids.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )


def materialize_keys(keys: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow numeric table and broadcast it if it has at most `_BROADCAST_ROWS` rows.

    Broadcasting avoids shuffling the texts it is joined to. Larger tables use a shuffle join.
    """
    materialized = materialize(keys, label)
    return (
        broadcast(materialized)
        if materialized.count() <= _BROADCAST_ROWS
        else materialized
    )


def document_join_condition(docs: DataFrame, keys: DataFrame) -> Column:
    """Build the null-safe condition that joins `docs` to `keys` on `doc_id` and `text_hash`."""
    same_id = docs["doc_id"].eqNullSafe(keys["doc_id"])
    return same_id & (xxhash64(docs["text"]) == keys["text_hash"])


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` and `text_hash` are listed in `exclusions`."""
    keys = materialize_keys(
        exclusions.select("doc_id", "text_hash").distinct(), "unwanted"
    )
    return docs.join(keys, document_join_condition(docs, keys), "left_anti")
