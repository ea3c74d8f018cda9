"""Helpers for building small corpora to test the corpus operators."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCS_SCHEMA = "doc_id bigint, text string"


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = DataType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns({name: lit("clash") for name in names.split()})


def read_stored_rows(tables, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{tables.folder}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 10_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]
