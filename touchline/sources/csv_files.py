"""Read CSV files whose headers may differ.

The input is a path, or a table with one row per file and the file contents in `csv_text`. Spark's
CSV reader would apply the first file's header to every file.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, posexplode_outer, transform

from touchline.functions.csv_text import split_fields, split_records
from touchline.functions.headers import name_or_placeholder, suffix_duplicate_names
from touchline.functions.text import null_if_missing
from touchline.operators.column_types import flag_repeated_headers, infer_types
from touchline.operators.grids import Field, evaluate_once, pick_columns
from touchline.operators.joins import lookup_join
from touchline.operators.partitions import spread
from touchline.scratch import materialize
from touchline.sources.csv_lines import read_raw_records
from touchline.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

RECORD_KEY = ("file_id", "record_pos")
_RECORDS_PER_CHUNK = 1000


def load_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into the `parse_records` format, numbering files by path.

    No task has to load a whole file, so files can be any size.
    """
    files, records = read_raw_records(spark, path)
    headers = records.where("number = 0").select(
        "file_id", _parse_header_names(col("record")).alias("names")
    )
    rows = records.where("number > 0").selectExpr(
        "file_id", "number - 1 AS record_pos", "record"
    )
    files_without_rows = files.where("n_records < 2").select("file_id")
    rows = rows.unionByName(files_without_rows, allowMissingColumns=True)
    return _with_cells(
        lookup_join(rows, materialize(headers, "csv-headers"), ["file_id"])
    )


def read_files(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read one dataset's files from the `csv_files` table in `data_dir`."""
    return read_table(spark, data_dir, "csv_files").where(col("dataset") == dataset)


def split_files(files: DataFrame) -> DataFrame:
    """Split each file into header `names` and raw `records`; both are null if it has no header."""
    return files.select("file_id", split_records("csv_text").alias("lines")).select(
        "file_id",
        _parse_header_names(get("lines", 0)).alias("names"),
        expr("if(size(lines) > 0, slice(lines, 2, size(lines)), NULL) AS records"),
    )


def _parse_header_names(header: Column) -> Column:
    return suffix_duplicate_names(transform(split_fields(header), name_or_placeholder))


def parse_records(files: DataFrame) -> DataFrame:
    """Return one grid row per record; a file with no records gets one with a null `record_pos`.

    `problem` is 'no_header' for an empty file and 'too_many_fields' for a record with more fields
    than its header. In the latter case, `record` holds the raw text.

    A single task has to find each file's record boundaries. The records are then repartitioned so
    that a large file does not cause a straggler.
    """
    records = split_files(files).select(
        "file_id", "names", posexplode_outer("records").alias("record_pos", "record")
    )
    return _with_cells(
        spread(records, "file_id", expr(f"record_pos DIV {_RECORDS_PER_CHUNK}"))
    )


def _with_cells(records: DataFrame) -> DataFrame:
    cells = transform(split_fields(col("record")), null_if_missing)
    return records.withColumn("cells", evaluate_once(cells)).selectExpr(
        *RECORD_KEY,
        "names",
        "cells",
        """CASE WHEN names IS NULL THEN 'no_header'
                WHEN size(cells) > size(names) THEN 'too_many_fields' END AS problem""",
        "if(size(cells) > size(names), record, NULL) AS record",
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records from `parse_records`. Missing trailing fields are read as null."""
    return records.where("record_pos IS NOT NULL AND problem IS NULL").drop(
        "problem", "record"
    )


def filter_invalid_records(records: DataFrame) -> DataFrame:
    """Return the `parse_records` rows to quarantine: those with too many fields or no header."""
    return records.where("problem IS NOT NULL").select(*RECORD_KEY, "problem", "record")


def read_fields(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Read `fields` from all valid records, matching columns by exact header name."""
    return pick_columns(filter_valid_records(parse_records(files)), fields)


def scan_csv(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Return valid `parse_records` rows under a merged schema, inferring types from all values.

    Records with too many fields and empty files go to `quarantine_path`, and their count is logged.
    """
    records = materialize(records, "csv-records")
    if n_invalid := write_table(
        filter_invalid_records(records), quarantine_path
    ).count():
        log.warning(
            "Set %d overlong records and empty files aside in %s",
            n_invalid,
            quarantine_path,
        )
    return infer_types(
        flag_repeated_headers(filter_valid_records(records)), "file_id", keep=RECORD_KEY
    )
