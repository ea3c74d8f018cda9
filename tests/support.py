"""Helpers for building inputs and comparing results."""

import csv
import math
from collections.abc import Iterable
from datetime import datetime
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
}


class Tables:
    """Expose each Parquet table in a data folder as an attribute holding a list of row objects."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name not in SCHEMAS:
            raise AttributeError(name)
        return _load_rows(f"{self.folder}/{name}.parquet")

    def sql(self, query: str) -> tuple[list[str], list[tuple]]:
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.sql(f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'")
            result = conn.sql(query)
            return list(result.columns), result.fetchall()


@cache
def _load_rows(path: str) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in pq.read_table(path).to_pylist()]


def make_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is an input table name or DDL string."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, 0 if value is None else value)
            for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    df: DataFrame, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats with a relative `tolerance`."""

    def values_equal(a, b):
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
        return a == b

    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_csv_folder(folder) -> tuple[list[str], list[list[str]]]:
    """Read part files in order with `csv.reader`, asserting that they share the same header."""
    headers, records = set(), []
    for part_file in sorted(Path(folder).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    assert len(headers) == 1
    return list(headers.pop()), records


def make_html_table(
    header: Iterable[str], *rows: Iterable, attributes: str = ""
) -> str:
    head = "".join(f"<th>{name}</th>" for name in header)
    body = "\n".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table {attributes}><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"


def make_worklist_and_fetches(
    spark: SparkSession, *html_pages: str
) -> tuple[DataFrame, DataFrame]:
    """Build the worklist and fetches DataFrames, with one team per HTML page."""
    worklist_rows = [(n, f"Team {n}", str(n), str(n)) for n in range(len(html_pages))]
    fetch_rows = [
        (n, str(n), datetime(2025, 1, 1), html) for n, html in enumerate(html_pages)
    ]
    return make_df(spark, "team_manifest", worklist_rows), make_df(
        spark, "team_pages", fetch_rows
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
