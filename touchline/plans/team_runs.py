"""Main job: extract a table from each listed team's page, tag its rows and union the results."""

import logging
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays

from touchline.errors import EmptyRunError, RowCountMismatchError
from touchline.functions.headers import expand_column_names
from touchline.functions.text import sql_string_literal
from touchline.operators.column_dictionary import ColumnDictionary
from touchline.operators.column_types import (
    MAX_SCHEMA_COLUMNS,
    flag_repeated_headers,
    infer_types,
    extract_banners,
)
from touchline.operators.extract import VISIBLE, extract_tables, parse_pages, with_grids
from touchline.operators.grids import (
    PAGE_GRID_COLUMNS,
    clean_rows,
    fill_tags,
    tag_rows,
    tagged_names,
    with_row_counts,
)
from touchline.operators.joins import salted_join
from touchline.operators.locate import (
    NO_HTML_DETAIL,
    PAGE_MISSING,
    TableSpec,
    locate_tables,
)
from touchline.operators.numbering import with_row_offsets
from touchline.operators.partitions import spread
from touchline.operators.preview import format_preview
from touchline.plans.datasets import (
    MATCHES_SPEC,
    PLAYERS_SPEC,
    TEAM_TAGS,
    extract_match_rows,
    extract_player_rows,
)
from touchline.plans.page_store import FETCH_ORDER, PageStore, get_latest_pages
from touchline.scratch import materialize, new_scratch_path
from touchline.session import run_concurrently
from touchline.sources.csv_folder import write_csv
from touchline.sources.publication import Publication
from touchline.sources.stacked_csv import output_name, write_with_wide
from touchline.sources.tables import read_table, require_columns, write_table
from touchline.sources.worklist import WORKLIST_COLUMNS, limit_teams

log = logging.getLogger(__name__)

ROW_ORDER = ("team_seq", "row_pos")


def limit_run_inputs(
    worklist: DataFrame, fetches: DataFrame, max_teams: int | None
) -> tuple[DataFrame, DataFrame]:
    """Limit a run's inputs to the first `max_teams` worklist entries; 0 or None means no limit.

    The selected URLs are pushed down as a predicate and checked against each Parquet row group's
    Bloom filter, so a trial run skips most unrelated pages in a page store or ingested directory.
    The URLs are inlined in the query plan, so the limit is meant for trial runs. To process a large
    subset, pass a shorter worklist instead.
    """
    worklist = limit_teams(worklist, max_teams)
    if max_teams:
        urls = {
            sql_string_literal(url)
            for (url,) in worklist.select("url").dropna().collect()
        }
        fetches = fetches.where(
            f"url IN ({', '.join(sorted(urls))})" if urls else "false"
        )
    return worklist, fetches


def get_worklist_pages(worklist: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the latest page for each distinct URL in the worklist."""
    return get_latest_pages(fetches.select("url", *FETCH_ORDER, "html"), worklist)


def find_tables(pages: DataFrame, *specs: TableSpec) -> DataFrame:
    """Return one `locate_tables` row per page and spec, with the cleaned row count in `n_rows`."""
    parsed = parse_pages(pages.select("url", *FETCH_ORDER, "html"))
    return with_row_counts(locate_tables(parsed, *specs))


def join_tables_to_worklist(
    worklist: DataFrame, page_tables: DataFrame, *specs: TableSpec
) -> DataFrame:
    """Join `find_tables` output to the worklist, returning one grid per entry and spec.

    `page_tables` must come from one page per URL. Duplicate entries each get the table, though the
    page is parsed once. Entries without a table are kept, with the reason in `status` and `detail`.
    """
    entries = worklist.selectExpr(
        "team_seq", "team_name AS team", "team_id", "url"
    ).withColumn("dataset", explode(lit([spec.dataset for spec in specs])))
    return salted_join(
        entries, page_tables, ["url", "dataset"], "team_seq"
    ).withColumns(
        {
            "status": expr(f"coalesce(status, '{PAGE_MISSING}')"),
            "detail": expr(f"if(status IS NULL, '{NO_HTML_DETAIL}', detail)"),
        }
    )


def attach_tables(
    worklist: DataFrame, pages: DataFrame, *specs: TableSpec
) -> DataFrame:
    """Parse `pages` (one row per URL) and join their tables to the worklist."""
    return join_tables_to_worklist(worklist, find_tables(pages, *specs), *specs)


def collect_tables(
    worklist: DataFrame, fetches: DataFrame, *specs: TableSpec
) -> DataFrame:
    """Join each entry to the tables on its URL's latest page, with no fallback to older fetches."""
    require_columns(worklist, WORKLIST_COLUMNS, "the work list")
    return attach_tables(worklist, get_worklist_pages(worklist, fetches), *specs)


def build_run_status(tables: DataFrame) -> DataFrame:
    """Return the status, failure reason and row count for each worklist entry and dataset."""
    return tables.selectExpr(
        "team_seq",
        "dataset",
        "team AS team_name",
        "page_id",
        "status",
        "n_rows",
        "detail",
    )


def summarize_run_status(status: DataFrame, *specs: TableSpec) -> DataFrame:
    """Aggregate run status by dataset. Any located table, even if empty, makes it publishable."""
    datasets = status.sparkSession.range(1, numPartitions=1).select(
        explode(lit([spec.dataset for spec in specs])).alias("dataset")
    )
    return (
        status.unionByName(datasets, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            expr("count(status) AS n_listed"),
            expr("count_if(status = 'ok') AS n_ok"),
            expr("count_if(status != 'ok') AS n_failed"),
            expr("coalesce(sum(n_rows), 0) AS n_rows"),
            expr("count(DISTINCT if(n_rows > 0, team_name, NULL)) AS n_teams"),
        )
        .withColumn("publishable", col("n_ok") > 0)
    )


class TeamRun:
    """Materialized grids from one run over a worklist, shared by all its reports and outputs."""

    def __init__(self, tables: DataFrame, *specs: TableSpec):
        self.tables, self.specs = tables, specs

    @classmethod
    def from_fetches(
        cls,
        worklist: DataFrame,
        fetches: DataFrame,
        *specs: TableSpec,
        max_teams: int | None = None,
    ) -> "TeamRun":
        """Build a run by parsing the latest fetch of each worklist URL."""
        tables = collect_tables(*limit_run_inputs(worklist, fetches, max_teams), *specs)
        return cls(materialize(tables, "team-tables"), *specs)

    @classmethod
    def from_store(
        cls,
        worklist: DataFrame,
        store: PageStore,
        *specs: TableSpec,
        max_teams: int | None = None,
    ) -> "TeamRun":
        """Build a run from the listed team pages in `store`, which holds only the latest pages."""
        pages = store.pages(
            "team_pages", None if max_teams else limit_teams(worklist, None)
        )
        tables = attach_tables(*limit_run_inputs(worklist, pages, max_teams), *specs)
        return cls(materialize(tables, "team-tables"), *specs)

    @cached_property
    def totals(self) -> list[Row]:
        """The run summary from `summarize_run_status`, one row per dataset."""
        return summarize_run_status(
            build_run_status(self.tables), *self.specs
        ).collect()

    def grids(self, spec: TableSpec) -> DataFrame:
        """Return a dataset's located tables, each with its worklist position and team."""
        return spread(self._located(spec).drop("n_rows"), "team_seq")

    def numbered_grids(self, spec: TableSpec) -> DataFrame:
        """Return `grids` with each grid's cumulative row offset in `first_row`."""
        return spread(
            with_row_offsets(self._located(spec), "team_seq").drop("n_rows"), "team_seq"
        )

    def typed(
        self, spec: TableSpec, max_columns: int = MAX_SCHEMA_COLUMNS
    ) -> DataFrame:
        """Union a dataset's tables under a merged schema, inferring types from all values."""
        rows = extract_banners(flag_repeated_headers(clean_rows(self.grids(spec))))
        rows = materialize(tag_rows(rows, TEAM_TAGS), "tagged-rows")
        return infer_types(rows, "team_seq", [*ROW_ORDER, "banner"], max_columns)

    def publish(self, output_dir: str) -> dict[str, int]:
        """Overwrite the `<dataset>` and `<dataset>_status` CSVs in `output_dir`, all or nothing.

        Returns the row count observed while writing each dataset; see `write`.
        """
        with Publication(self.tables.sparkSession, output_dir) as publication:
            return self.write(publication)

    def write(self, publication: Publication) -> dict[str, int]:
        """Stage each dataset and its status report, and return the written row counts.

        Rows are in worklist order and columns in order of first appearance. Raises an error, so
        nothing is published, if a dataset has no successful team or its written row count does not
        match the written status report.
        """
        for summary in self.totals:
            if not summary.publishable:
                entries = self.tables.where(col("dataset") == summary.dataset)
                status_counts = dict(entries.groupBy("status").count().collect())
                raise EmptyRunError(
                    f"no listed team gave any {summary.dataset}: {status_counts}"
                )
        written_counts, *expected_counts = run_concurrently(
            self.tables.sparkSession,
            partial(self._write_rows, publication),
            *(
                partial(self._write_status, summary.dataset, publication)
                for summary in self.totals
            ),
        )
        for (dataset, _, n_ok, n_failed, *_), n_expected in zip(
            self.totals, expected_counts
        ):
            path = f"{publication.output}/{dataset}"
            n_rows = written_counts[dataset]
            if n_rows != n_expected:
                raise RowCountMismatchError(
                    f"wrote {n_rows} rows for {path}, but listed {n_expected}"
                )
            log.info("Wrote %d rows of %d teams for %s", n_rows, n_ok, path)
            if n_failed:
                log.warning(
                    "%d teams failed; %s_status has the reasons", n_failed, path
                )
        return written_counts

    def _located(self, spec: TableSpec) -> DataFrame:
        located = self.tables.where(
            (col("dataset") == spec.dataset) & (col("status") == "ok")
        )
        return located.select("team_seq", *TEAM_TAGS, "n_rows", *PAGE_GRID_COLUMNS)

    def _write_status(self, dataset: str, publication: Publication) -> int:
        status = build_run_status(self.tables).where(col("dataset") == dataset)
        observation = Observation()
        status = status.observe(observation, expr("sum(n_rows) AS n_rows"))
        write_csv(status, publication.stage(f"{dataset}_status"))
        return observation.get["n_rows"]

    def _write_rows(self, publication: Publication) -> dict[str, int]:
        row_counts = {summary.dataset: summary.n_rows for summary in self.totals}
        row_count_map = map_from_arrays(
            lit(list(row_counts)), lit(list(row_counts.values()))
        )
        grids = self.tables.where("status = 'ok'").where(
            col("dataset").isin(*row_counts)
        )
        grids = grids.select(
            "dataset", "team_seq", *TEAM_TAGS, *PAGE_GRID_COLUMNS
        ).withColumns(
            {
                "dataset": output_name(row_count_map[col("dataset")]),
                "names": tagged_names(TEAM_TAGS),
            }
        )
        columns = ColumnDictionary(grids, "team_seq")
        rows = fill_tags(
            clean_rows(columns.align(grids).orderBy("team_seq")), TEAM_TAGS
        )
        jobs = (
            partial(write_with_wide, rows, columns, dataset, publication)
            for dataset in row_counts
        )
        return dict(zip(row_counts, run_concurrently(grids.sparkSession, *jobs)))


def export_matches(
    worklist: DataFrame,
    fetches: DataFrame,
    output_dir: str,
    max_teams: int | None = None,
) -> TeamRun:
    """Publish the matches of all listed teams. A match that both teams list appears twice."""
    run = TeamRun.from_fetches(worklist, fetches, MATCHES_SPEC, max_teams=max_teams)
    run.publish(output_dir)
    return run


def export_players(
    worklist: DataFrame,
    fetches: DataFrame,
    output_dir: str,
    max_teams: int | None = None,
) -> TeamRun:
    """Publish the players of all listed teams, including totals rows."""
    run = TeamRun.from_fetches(worklist, fetches, PLAYERS_SPEC, max_teams=max_teams)
    run.publish(output_dir)
    return run


def get_visible_table_shapes(pages: DataFrame) -> DataFrame:
    """Return the shape and first ten column names of each visible table in `pages`."""
    return with_grids(
        extract_tables(pages).where(f"table.comment_pos = {VISIBLE}")
    ).select(
        "table.table_pos",
        expr("size(table.lines) - table.n_header_rows AS n_rows"),
        expr("coalesce(element_at(edges, -1), n_slots) AS n_cols"),
        expand_column_names(10).alias("names"),
    )


def log_visible_tables(page: DataFrame) -> None:
    """Log the shape and leading column names of each visible table on a single page."""
    for table_pos, n_rows, n_cols, names in sorted(
        get_visible_table_shapes(page).collect()
    ):
        log.info(
            "Table %d has %d rows and %s columns: %s", table_pos, n_rows, n_cols, names
        )


def run_match_trial(
    worklist: DataFrame, fetches: DataFrame, output_dir: str, max_teams: int | None = 1
) -> TeamRun:
    """Run the match job on the first `max_teams` teams, writing to `trial` under `output_dir`.

    Logs the tables on the first team's page and a preview of the rows. If no team succeeds, the
    failure is logged and reflected in the run's `totals`, and nothing is written.
    """
    run = TeamRun.from_fetches(worklist, fetches, MATCHES_SPEC, max_teams=max_teams)
    log_visible_tables(get_worklist_pages(*limit_run_inputs(worklist, fetches, 1)))
    try:
        run.publish(f"{output_dir}/trial")
    except EmptyRunError as error:
        log.error("The trial run failed: %s", error)
    else:
        log.info(
            "First rows:\n%s",
            format_preview(extract_match_rows(run.grids(MATCHES_SPEC)), ROW_ORDER),
        )
    return run


def _move_tag_columns_last(df: DataFrame) -> DataFrame:
    position_columns = (*ROW_ORDER, "row_index")
    return df.select(
        *position_columns, *df.drop(*position_columns, *TEAM_TAGS).columns, *TEAM_TAGS
    )


def read_run_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the worklist and team page fetches from `data_dir`."""
    return read_table(spark, data_dir, "team_manifest"), read_table(
        spark, data_dir, "team_pages"
    )


def all_matches_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the matches of all listed teams and return the standard match columns."""
    run = export_matches(
        *read_run_inputs(spark, data_dir), new_scratch_path(spark, "matches")
    )
    return _move_tag_columns_last(extract_match_rows(run.numbered_grids(MATCHES_SPEC)))


def all_players_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the players of all listed teams and return the standard player columns."""
    run = export_players(
        *read_run_inputs(spark, data_dir), new_scratch_path(spark, "players")
    )
    return _move_tag_columns_last(extract_player_rows(run.numbered_grids(PLAYERS_SPEC)))


def all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the matches of all listed teams, with source column names and inferred types."""
    return TeamRun.from_fetches(*read_run_inputs(spark, data_dir), MATCHES_SPEC).typed(
        MATCHES_SPEC
    )


def all_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the players of all listed teams, with source column names and inferred types."""
    return TeamRun.from_fetches(*read_run_inputs(spark, data_dir), PLAYERS_SPEC).typed(
        PLAYERS_SPEC
    )


def trial_match_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial of the match job on the first team in the worklist."""
    run = run_match_trial(
        *read_run_inputs(spark, data_dir),
        new_scratch_path(spark, "matches"),
        max_teams=1,
    )
    match_columns = (
        "match_date",
        "comp",
        "venue",
        "match_result",
        "gf",
        "ga",
        "opponent",
    )
    return extract_match_rows(run.grids(MATCHES_SPEC)).select(
        *ROW_ORDER, *match_columns, *TEAM_TAGS
    )


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the status of every listed team for matches and players."""
    status = build_run_status(
        collect_tables(*read_run_inputs(spark, data_dir), MATCHES_SPEC, PLAYERS_SPEC)
    )
    return write_table(status, new_scratch_path(spark, "status"))


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts for matches and players, and whether each dataset is publishable."""
    status = build_run_status(
        collect_tables(*read_run_inputs(spark, data_dir), MATCHES_SPEC, PLAYERS_SPEC)
    )
    return summarize_run_status(status, MATCHES_SPEC, PLAYERS_SPEC)
