"""Recover tables from malformed HTML, as a browser would render them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode_outer, expr, isnull, lit, when

from touchline.operators.extract import parse_pages, with_grids
from touchline.operators.grids import (
    PAGE_GRID_COLUMNS,
    clean_rows,
    unpivot_cells,
    with_row_counts,
)
from touchline.operators.locate import TableSpec, has_keywords
from touchline.plans.datasets import MATCHES_SPEC, PLAYERS_SPEC
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.csv_folder import write_csv
from touchline.sources.publication import Publication
from touchline.sources.tables import read_pages, write_table

# This source's pages were rendered by a browser, so regular runs miss only their malformed tables.
_REPAIRED_SOURCE = "team_pages"
_PAGE_KEY = ["source", "page_id"]
_TABLE_KEY = [*_PAGE_KEY, "comment_pos", "table_pos"]


def salvage_tables(pages: DataFrame, *specs: TableSpec) -> DataFrame:
    """Return a grid for each table that needs recovery, with its `repairs` and `dataset`.

    This covers malformed tables whose `source` is 'team_pages' and all tables from other sources.
    A table is assigned to the first spec whose keywords all appear in its header. A page that needs
    recovery but has no table still yields one row. When no rows can be recovered, `loss` gives the
    reason.
    """
    is_raw = col("source") != _REPAIRED_SOURCE
    tables_to_salvage = F.filter("tables", lambda table: is_raw | table["broken"])
    tables = (
        parse_pages(pages.select(*_PAGE_KEY, "html"), as_browser=True)
        .select(
            *_PAGE_KEY,
            "error",
            isnull("tables").alias("no_html"),
            explode_outer(tables_to_salvage),
        )
        .withColumnRenamed("col", "table")
        .where(is_raw | expr("`table` IS NOT NULL OR error IS NOT NULL"))
    )
    dataset_candidates = [
        when(has_keywords(col("table"), spec.keywords, match_all=True), spec.dataset)
        for spec in specs
    ]
    loss_reason_sql = """CASE WHEN no_html THEN 'the fetch has no html' WHEN error IS NOT NULL THEN error
        WHEN `table` IS NULL THEN 'the page has no table'
        WHEN rows IS NULL THEN 'a table claims more cells than can be laid out'
        WHEN n_rows = 0 THEN 'no row has a value' END AS loss"""
    return with_row_counts(with_grids(tables)).select(
        *_PAGE_KEY,
        "table.comment_pos",
        "table.table_pos",
        coalesce(*dataset_candidates, lit(None).cast("string")).alias("dataset"),
        "table.repairs",
        "n_rows",
        expr(loss_reason_sql),
        *PAGE_GRID_COLUMNS,
    )


def export_salvage(pages: DataFrame, output: str) -> DataFrame:
    """Write the recovered `cells` as a table under `output`, and return them.

    Also writes two CSV reports: `repairs` lists the fixes applied to each table, and `lost_pages`
    lists the pages with no recoverable rows. Such pages do not block the rest of the export.
    """
    grids = materialize(
        salvage_tables(pages, MATCHES_SPEC, PLAYERS_SPEC), "salvaged-tables"
    )
    cells = unpivot_cells(
        clean_rows(grids.select(*_TABLE_KEY, "dataset", *PAGE_GRID_COLUMNS))
    )
    cells = cells.select(
        *_TABLE_KEY, "row_pos", "col_pos", "dataset", "column_name", "cell"
    )
    repairs = grids.where("table_pos IS NOT NULL").selectExpr(
        *_TABLE_KEY, "dataset", "n_rows", "array_join(repairs, ' ') AS repairs", "loss"
    )
    outcomes = grids.groupBy(_PAGE_KEY).agg(
        expr("min(loss) AS reason"), expr("bool_and(loss IS NOT NULL) AS is_lost")
    )
    with Publication(pages.sparkSession, output) as publication:
        write_table(cells, publication.stage("cells"))
        write_csv(repairs, publication.stage("repairs"))
        write_csv(
            outcomes.where("is_lost").drop("is_lost"), publication.stage("lost_pages")
        )
    return pages.sparkSession.read.schema(cells.schema).parquet(f"{output}/cells")


def broken_markup_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the malformed tables of team pages and all tables of raw, unrendered pages."""
    team_pages, raw_pages = (
        read_pages(spark, data_dir, name).withColumn("source", lit(name))
        for name in (_REPAIRED_SOURCE, "raw_pages")
    )
    return export_salvage(
        team_pages.unionByName(raw_pages), new_scratch_path(spark, "salvage")
    )
