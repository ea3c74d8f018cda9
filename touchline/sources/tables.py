"""Schemas and I/O for the input tables, each stored as `<name>.parquet` in one data folder."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import InputError
from touchline.operators.partitions import spread, repartition_pages_if_enabled
from touchline.sources.folders import folder_writer
from touchline.sources.publication import replacing

# A Parquet row group with this many pages takes a few megabytes on disk.
ROWS_PER_GROUP = 2000

SCHEMAS = {
    "league_pages": """page_id bigint, url string, comp_id string, season string,
        fetched_at timestamp_ntz, html string""",
    "team_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "raw_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "pages": "page_id bigint, url string, html string",
    "team_manifest": "team_seq bigint, team_name string, team_id string, url string",
    "match_logs": """row_id bigint, saved_at timestamp_ntz, season string, team string,
        team_id string, match_date string, match_time string, comp string, match_round string,
        venue string, match_result string, gf string, ga string, opponent string, xg double,
        xga double, poss bigint, attendance bigint, notes string""",
    "player_seasons": """row_id bigint, saved_at timestamp_ntz, season string, team string,
        team_id string, player string, nation string, pos string, age string, mp bigint,
        starts bigint, mins bigint, goals bigint, assists bigint, yellow_cards bigint,
        red_cards bigint""",
    "injuries": """report_id bigint, reported_at timestamp_ntz, season string, league string,
        club string, player string, pos string, age bigint, injury string, injured_on date,
        returned_on date, notes string""",
    "csv_files": """file_id bigint, file_path string, dataset string, saved_at timestamp_ntz,
        csv_text string""",
    "table_grids": """grid_id bigint, dataset string, team string, team_id string,
        header_levels array<array<string>>, body_rows array<array<string>>""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a page table that will be parsed in full, repartitioning it if enabled."""
    return repartition_pages_if_enabled(read_table(spark, data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it to distribute expensive per-row work across all cores."""
    df = read_table(spark, data_dir, name)
    return spread(df, df.columns[0])


def bloom_filter_options(
    column: str, rows_per_group: int = ROWS_PER_GROUP
) -> dict[str, object]:
    """Return Parquet options that let value lookups on `column` skip nearly all row groups.

    Each row group gets a Bloom filter, which works regardless of sort order. It is probed once per
    lookup value, so it is sized for a very low false positive rate, at 5 to 10 bytes per row.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.expected.ndv#{column}": rows_per_group,
        f"parquet.bloom.filter.fpp#{column}": 1e-6,
        "parquet.block.row.count.limit": rows_per_group,
    }


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Replace the Parquet table at `path` in an all-or-nothing write and return the new table."""
    with replacing(df.sparkSession, path) as folder:
        folder_writer(df).options(**options).parquet(
            folder, partitionBy=list(partition_by)
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    """Raise `InputError` if `df` is missing any of `required_columns`."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise InputError(f"{input_name} lacks the columns {', '.join(missing_columns)}")
