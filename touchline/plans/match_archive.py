"""Combine the history, file and raw table job outputs into one match dataset for all seasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, lit, when

from touchline.functions.parsing import extract_leading_number
from touchline.operators.grids import Field, pick_columns
from touchline.operators.newest import keep_latest_per_key
from touchline.plans.current import MATCH_KEY, is_played
from touchline.plans.datasets import MATCH_FIELDS, MATCHES_SPEC
from touchline.plans.file_loads import MatchFileLoader
from touchline.plans.match_history import (
    MatchHistory,
    filter_valid_key_rows,
    filter_invalid_key_rows,
)
from touchline.plans.raw_grids import export_stacked, read_stacked
from touchline.plans.team_runs import read_run_inputs
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.csv_files import RECORD_KEY, read_files
from touchline.sources.csv_folder import write_csv
from touchline.sources.publication import Publication
from touchline.sources.tables import read_table, write_table

_ORIGINS_BY_ASCENDING_PRIORITY = ["grid", "file", "history"]
_VALUE_COLUMNS = ("comp", "venue", "opponent", "match_result", "gf", "ga")


def _select_with_origin(
    rows: DataFrame, origin: str, *position_columns: str
) -> DataFrame:
    match_date = col("match_date").cast("string")
    return rows.select(
        lit(origin).alias("origin"),
        *position_columns,
        "team_id",
        match_date,
        *_VALUE_COLUMNS,
    )


def _read_file_rows(loader: MatchFileLoader) -> DataFrame:
    """Read the loader's table, adding `venue` and `ga`, which it stores only as string columns."""
    column_map = loader.text_columns()
    text_columns = {
        name: (
            col(f"`{column_map[header]}`")
            if header in column_map
            else lit(None).cast("string")
        )
        for name, header in (("venue", "Venue"), ("ga", "GA"))
    }
    return loader.table.read().withColumns(text_columns)


def export_archive(
    spark: SparkSession,
    history_path: str,
    files_path: str,
    grids_path: str,
    output_dir: str,
) -> DataFrame:
    """Write one row per team id and date as the CSV `matches` under `output_dir`; return the rows.

    The input paths are the outputs of `MatchHistory`, `MatchFileLoader` and `export_stacked`, in
    descending priority. Each match takes its whole row from the highest-priority source that has
    it, using the last row if that source has duplicates. `n_rows` counts its rows across all three
    sources. File and grid rows without a team id or a valid date go to the `quarantine` table,
    with their origin, source position and rejection reason.
    """
    fields = [*MATCH_FIELDS, Field("team_id", "team_id")]
    grid_rows = pick_columns(
        read_stacked(spark, grids_path, MATCHES_SPEC.dataset), fields
    )
    file_rows = _read_file_rows(MatchFileLoader(spark, files_path))
    fallback_rows = _select_with_origin(file_rows, "file", *RECORD_KEY).unionByName(
        _select_with_origin(grid_rows, "grid", "row_index"), allowMissingColumns=True
    )
    history_rows = _select_with_origin(
        MatchHistory(spark, history_path).table.read(), "history"
    )
    rows = filter_valid_key_rows(
        fallback_rows.unionByName(history_rows, allowMissingColumns=True)
    ).withColumn(
        "strength", array_position(lit(_ORIGINS_BY_ASCENDING_PRIORITY), col("origin"))
    )
    order_by = ["strength", *RECORD_KEY, "row_index"]
    archive = keep_latest_per_key(
        rows, MATCH_KEY, order_by, count("*").alias("n_rows")
    ).select(
        *MATCH_KEY,
        "comp",
        "venue",
        "opponent",
        when(is_played(), col("match_result")).alias("match_result"),
        extract_leading_number("gf").alias("goals_for"),
        extract_leading_number("ga").alias("goals_against"),
        "origin",
        "n_rows",
    )
    archive = materialize(archive, "match-archive")
    with Publication(spark, output_dir) as publication:
        write_table(
            filter_invalid_key_rows(fallback_rows), publication.stage("quarantine")
        )
        write_csv(archive, publication.stage("matches"))
    return archive


def match_archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the match history, files and raw tables, and publish them as one match dataset."""
    archive_dir = new_scratch_path(spark, "archive")
    history = MatchHistory(spark, f"{archive_dir}/history")
    history.seed(read_table(spark, data_dir, "match_logs"))
    history.update(*read_run_inputs(spark, data_dir))
    MatchFileLoader(spark, f"{archive_dir}/files").load(
        read_files(spark, data_dir, MATCHES_SPEC.dataset)
    )
    raw_grids = read_table(spark, data_dir, "table_grids")
    export_stacked(
        raw_grids.where(col("dataset") == MATCHES_SPEC.dataset),
        f"{archive_dir}/stacked",
    )
    source_paths = (f"{archive_dir}/{name}" for name in ("history", "files", "stacked"))
    return export_archive(spark, *source_paths, archive_dir)
