"""Exports from the persistent page store, refreshed incrementally as fetches arrive."""

import logging
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from touchline import __version__
from touchline.operators.column_dictionary import ColumnDictionary
from touchline.operators.grids import PAGE_GRID_COLUMNS, clean_rows
from touchline.operators.locate import TableSpec
from touchline.plans.datasets import MATCHES_SPEC, PLAYERS_SPEC
from touchline.plans.page_store import FETCH_ORDER, PageStore
from touchline.plans.team_runs import (
    TeamRun,
    find_tables,
    join_tables_to_worklist,
    read_run_inputs,
)
from touchline.scratch import materialize, materialize_with_metrics, new_scratch_path
from touchline.sources.tables import require_columns
from touchline.sources.versioned import VersionedTable
from touchline.sources.worklist import WORKLIST_COLUMNS

log = logging.getLogger(__name__)

_LINE_KEY = ["team_seq", "dataset"]
_POPULATED_CELLS_SQL = """filter(
    transform(layout, step -> struct(step.col_order, get(cells, step.slot) AS cell)),
    step -> step.cell IS NOT NULL)"""


class MaterializedPageTables:
    """A materialized view of the tables located in a store's team pages, stored under `path`.

    Each row records its source fetch, so the view needs no separate checkpoint and an interruption
    loses only the refresh in progress. Each combination of store, specs and library version gets
    its own view.
    """

    def __init__(self, store: PageStore, path: str, *specs: TableSpec):
        self.store, self.specs = store, specs
        config_hash = sha256(
            repr((__version__, store.path, specs)).encode()
        ).hexdigest()[:16]
        self._view = VersionedTable(store.spark, f"{path}/{config_hash}", ["url"])

    def refresh(self, worklist: DataFrame) -> int:
        """Parse only the new or changed pages in the worklist, and return their count.

        Changes are detected by ID alone. HTML from batches before those pages' earliest `delivery`
        is not read.
        """
        fetch_key = ["url", *FETCH_ORDER]
        stale = self.store.pages("team_pages", worklist).select(*fetch_key, "delivery")
        if self._view.exists():
            stale = stale.join(
                self._view.read().select(fetch_key), fetch_key, "left_anti"
            )
        stale, n_stale, min_delivery = materialize_with_metrics(
            stale, "stale-pages", "count(*)", "min(delivery)"
        )
        if n_stale or not self._view.exists():
            pages = self.store.pages("team_pages", stale).where(
                col("delivery") >= min_delivery
            )
            self._view.merge(find_tables(pages, *self.specs))
        log.info("Parsed %d new or changed pages", n_stale)
        return n_stale

    def run(self, worklist: DataFrame) -> TeamRun:
        """Refresh the view and join its tables to each worklist entry."""
        require_columns(worklist, WORKLIST_COLUMNS, "the work list")
        self.refresh(worklist)
        tables = join_tables_to_worklist(worklist, self._view.read(), *self.specs)
        return TeamRun(materialize(tables, "team-tables"), *self.specs)


def export_from_store(worklist: DataFrame, store: PageStore, output: str) -> TeamRun:
    """Overwrite the match and player CSVs under `output` from the store's latest team pages.

    The output depends only on the worklist and the store, so a retry produces the same header and
    rows. Tables are cached in `parsed` under `output`, so a page is reparsed only when it has
    changed. A dataset without any successful team is logged and skipped.
    """
    run = MaterializedPageTables(
        store, f"{output}/parsed", MATCHES_SPEC, PLAYERS_SPEC
    ).run(worklist)
    empty_datasets = {total.dataset for total in run.totals if not total.publishable}
    for dataset in empty_datasets:
        log.error("Nothing to export: no listed team gave any %s", dataset)
    if specs := [spec for spec in run.specs if spec.dataset not in empty_datasets]:
        publishable_tables = run.tables.where(~col("dataset").isin(*empty_datasets))
        (TeamRun(publishable_tables, *specs) if empty_datasets else run).publish(output)
    return run


def compare_runs(first_run: TeamRun, final_run: TeamRun) -> DataFrame:
    """Compare each worklist entry's page and row count across two runs, and count its `n_new` rows.

    A row is new if no row of the entry's table in the first run has the same values under the same
    column names.
    """
    baseline = first_run.tables.selectExpr(
        *_LINE_KEY, "page_id AS first_page_id", "n_rows AS first_rows"
    )
    entries = final_run.tables.select(*_LINE_KEY, "page_id", "status", "n_rows").join(
        baseline, _LINE_KEY, "left"
    )
    refetched = entries.where("NOT page_id <=> first_page_id").select(_LINE_KEY)
    old, new = (
        run.tables.where("n_rows > 0")
        .join(refetched, _LINE_KEY, "left_semi")
        .selectExpr(
            *_LINE_KEY,
            *PAGE_GRID_COLUMNS,
            f"struct({run_index} AS run, team_seq) AS place",
        )
        for run_index, run in enumerate((first_run, final_run))
    )
    column_dictionary = ColumnDictionary(old.union(new), "place")

    def extract_row_contents(grids: DataFrame) -> DataFrame:
        return clean_rows(column_dictionary.align(grids)).selectExpr(
            *_LINE_KEY, f"{_POPULATED_CELLS_SQL} AS content"
        )

    new = extract_row_contents(new).join(
        extract_row_contents(old).hint("merge"), [*_LINE_KEY, "content"], "left_anti"
    )
    return (
        entries.join(
            new.groupBy(_LINE_KEY).agg(count("*").alias("n_new")), _LINE_KEY, "left"
        )
        .select(
            *_LINE_KEY,
            "first_page_id",
            "page_id",
            "status",
            "first_rows",
            "n_rows",
            "n_new",
        )
        .fillna(0, ["first_rows", "n_rows", "n_new"])
    )


def page_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare page store exports before and after merging the fetches from June 2025 onward."""
    worklist, fetches = read_run_inputs(spark, data_dir)
    is_before_cutoff = expr("fetched_at < TIMESTAMP_NTZ '2025-06-01'")
    folder = new_scratch_path(spark, "store-export")
    store = PageStore(spark, f"{folder}/store")
    runs = []
    for batch in (fetches.where(is_before_cutoff), fetches.where(~is_before_cutoff)):
        store.merge(batch.withColumn("source", lit("team_pages")))
        runs.append(export_from_store(worklist, store, folder))
    return compare_runs(*runs)
