"""Per-page CSV export of team pages, using only each page's own columns and no worklist."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_size,
    col,
    concat,
    exists,
    explode,
    expr,
    isnotnull,
    lit,
    transform,
    zip_with,
)

from touchline.functions.csv_text import csv_record
from touchline.functions.headers import expand_column_names
from touchline.functions.layout import slot_width
from touchline.operators.extract import parse_pages
from touchline.operators.grids import clean_cell, evaluate_once, with_row_counts
from touchline.operators.joins import never_broadcast
from touchline.operators.locate import OK, PAGE_MISSING, locate_tables
from touchline.plans.datasets import MATCHES_SPEC, PLAYERS_SPEC
from touchline.plans.page_store import get_latest_pages
from touchline.plans.team_runs import log_visible_tables
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.folders import change_extension, folder_writer
from touchline.sources.publication import replacing
from touchline.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

# Limits memory use: a table's CSV text is a single value, and a task holds several copies of it.
_MAX_TEXT_BYTES = 2**26


def _build_csv_text() -> Column:
    expanded_cells_sql = f"flatten(transform(cells, (cell, at) -> array_repeat(cell, {slot_width('at')})))"
    rows = expr(
        f"if(edges IS NULL, rows, transform(rows, cells -> {expanded_cells_sql}))"
    )
    cleaned_rows = transform(
        rows, lambda cells: zip_with("names", cells, lambda _, cell: clean_cell(cell))
    )
    non_empty_rows = F.filter(cleaned_rows, lambda cells: exists(cells, isnotnull))
    records = transform(array_prepend(non_empty_rows, col("names")), csv_record)
    return concat(array_join(records, "\n"), lit("\n"))


def convert_pages_to_csv(pages: DataFrame) -> DataFrame:
    """Convert `html` to one row per dataset: `status` and, if ok, `n_rows`, `n_cols`, `csv_text`."""
    located = locate_tables(
        parse_pages(pages), MATCHES_SPEC, PLAYERS_SPEC, max_bytes=_MAX_TEXT_BYTES
    )
    return with_row_counts(
        located.withColumn("names", evaluate_once(expand_column_names()))
    ).select(
        *pages.drop("html").columns,
        "dataset",
        "status",
        "n_rows",
        array_size("names").alias("n_cols"),
        _build_csv_text().alias("csv_text"),
    )


def export_page_csvs(fetches: DataFrame, output: str) -> DataFrame:
    """Write the CSV text of each URL's latest page to a table keyed by `url` and `dataset`."""
    page_csvs = convert_pages_to_csv(
        get_latest_pages(fetches).select("url", "page_id", "html")
    )
    datasets = explode(lit([MATCHES_SPEC.dataset, PLAYERS_SPEC.dataset]))
    keys = fetches.select("url").distinct().withColumn("dataset", datasets)
    joined = keys.join(never_broadcast(page_csvs), ["url", "dataset"], "left")
    return write_table(joined.fillna(PAGE_MISSING, ["status"]), output)


def export_one_page(
    page: DataFrame, output: str, describe: bool = False
) -> dict[str, str]:
    """Write the `matches` and `players` of a single `html` row under `output`, one CSV file each.

    If `describe` is set, also log the page's visible tables. Returns each dataset's status; a
    missing table does not prevent the other from being written.
    """
    if describe:
        log_visible_tables(page)
    page_csvs = materialize(convert_pages_to_csv(page.select("html")), "page-csv")
    outcomes = page_csvs.select("dataset", "status", "n_rows").collect()
    for dataset, status, n_rows in outcomes:
        if status != OK:
            log.warning("The page gives no %s: %s", dataset, status)
            continue
        dataset_csv = page_csvs.where(col("dataset") == dataset)
        path = f"{output}/{dataset}"
        # Strip the trailing newline, since the text writer appends its own.
        lines = dataset_csv.selectExpr("left(csv_text, length(csv_text) - 1) AS lines")
        with replacing(page.sparkSession, path) as folder:
            folder_writer(lines.coalesce(1)).text(folder)
            change_extension(page.sparkSession, folder, ".txt", ".csv")
        log.info("Wrote %d rows to %s", n_rows, path)
    return {outcome.dataset: outcome.status for outcome in outcomes}


def team_page_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each team's latest page to a match CSV and a player CSV with the page's columns."""
    fetches = read_table(spark, data_dir, "team_pages")
    return export_page_csvs(fetches, new_scratch_path(spark, "page-csv"))
