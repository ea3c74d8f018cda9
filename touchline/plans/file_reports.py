"""Profile and preview saved CSV files before loading them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode_outer, size, transform

from touchline.functions.csv_text import split_fields
from touchline.functions.text import null_if_missing
from touchline.operators.column_types import inferred_type
from touchline.operators.grids import Field, unpivot_cells, pick_columns
from touchline.operators.partitions import spread
from touchline.operators.preview import distinct_values, format_preview
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.csv_files import (
    RECORD_KEY,
    parse_records,
    filter_invalid_records,
    filter_valid_records,
    read_files,
    scan_csv,
    split_files,
)
from touchline.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def read_cells(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Unpivot valid records into cells. Quarantine empty files and records with too many fields."""
    records = parse_records(files)
    write_table(filter_invalid_records(records), quarantine_path)
    return unpivot_cells(filter_valid_records(records))


def infer_file_schemas(files: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, and count its non-null and missing values."""
    is_valid_sql = "record_pos IS NOT NULL AND problem IS NULL"
    records = parse_records(files).selectExpr(
        "file_id",
        "names",
        f"{is_valid_sql} AS good",
        f"if({is_valid_sql}, cells, NULL) AS cells",
    )
    return (
        unpivot_cells(records)
        .groupBy("file_id", "col_pos", "column_name")
        .agg(
            inferred_type(),
            expr("count(cell) AS n_values"),
            expr("count_if(good AND cell IS NULL) AS n_missing"),
        )
    )


def preview_files(files: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` values of each column in each file, with the file's valid record count."""
    valid_records = F.filter(
        "records", lambda record: size(split_fields(record)) <= size("names")
    )
    previews = (
        split_files(spread(files, "file_id"))
        .select("file_id", "names", valid_records.alias("good"))
        .select(
            "file_id",
            "names",
            size("good").cast("bigint").alias("n_records"),
            transform(F.slice("good", 1, n), split_fields).alias("first"),
        )
        .select("*", posexplode_outer("names").alias("col_pos", "column_name"))
        .where("col_pos IS NOT NULL")
    )
    values = [
        null_if_missing(expr(f"get(get(first, {i}), col_pos)")).alias(f"value_{i + 1}")
        for i in range(n)
    ]
    return previews.select("file_id", "col_pos", "column_name", "n_records", *values)


def list_leagues_in_files(files: DataFrame) -> DataFrame:
    """Log a preview of the injury files and return their distinct leagues in first-seen order."""
    records = materialize(filter_valid_records(parse_records(files)), "injury-records")
    log.info("First records:\n%s", format_preview(records, RECORD_KEY))
    return distinct_values(
        pick_columns(records, [Field("league", "league")]), "league", RECORD_KEY
    )


def csv_file_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each saved CSV file using its own header, quarantining invalid records."""
    files = read_table(spark, data_dir, "csv_files")
    return read_cells(files, new_scratch_path(spark, "csv-quarantine"))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every saved CSV file."""
    return infer_file_schemas(read_table(spark, data_dir, "csv_files"))


def player_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns, record count and first five rows of every saved player file."""
    return preview_files(read_files(spark, data_dir, "players"))


def injury_file_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leagues that the saved injury files cover."""
    return list_leagues_in_files(read_files(spark, data_dir, "injuries"))


def injury_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved injury files as one table with an inferred schema."""
    files = read_files(spark, data_dir, "injuries")
    return scan_csv(parse_records(files), new_scratch_path(spark, "csv-quarantine"))
