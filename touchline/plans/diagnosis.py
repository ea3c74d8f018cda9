"""Diagnose the root cause of each team failure in a run, down to the table and span."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    lit,
    struct,
    transform,
)

from touchline.functions.markup import extract_page_title
from touchline.operators.extract import VISIBLE, parse_pages
from touchline.operators.joins import salted_join, lookup_join
from touchline.operators.locate import (
    NO_HTML_DETAIL,
    OK,
    STATUS_TOO_WIDE,
    TableSpec,
    choose_table,
    locate_tables,
    span_error_sql,
    table_label_sql,
    describe_spec,
)
from touchline.plans.datasets import MATCHES_SPEC, PLAYERS_SPEC
from touchline.plans.team_runs import get_worklist_pages, read_run_inputs
from touchline.scratch import materialize
from touchline.sources.tables import require_columns
from touchline.sources.worklist import WORKLIST_COLUMNS

log = logging.getLogger(__name__)

_TABLE_SUMMARIES_SQL = """transform(tables, one -> named_struct(
    'comment_pos', one.comment_pos, 'table_pos', one.table_pos, 'table_id', one.table_id,
    'bad_span', one.bad_span))"""
_SPEC_MISMATCH_SQL = f"concat({table_label_sql('found')}, ' is not ', wanted)"
# (cause, SQL condition, SQL detail message), in evaluation order.
_FAILURE_CAUSES = (
    ("bad_span", "found.bad_span IS NOT NULL", span_error_sql("found")),
    (
        STATUS_TOO_WIDE,
        "found IS NOT NULL AND (found.comment_pos, found.table_pos) = chosen",
        "detail",
    ),
    ("no_keyword", f"found.comment_pos = {VISIBLE}", _SPEC_MISMATCH_SQL),
    ("no_id", "found IS NOT NULL", _SPEC_MISMATCH_SQL),
    ("no_url", "url IS NULL", "'the line has no url'"),
    (
        "never_fetched",
        "n_fetches IS NULL",
        "concat('nothing was ever fetched from \"', url, '\"')",
    ),
    (
        "no_html",
        "page_id IS NULL",
        f"concat('{NO_HTML_DETAIL}; there were ', n_fetches)",
    ),
    ("empty_page", "is_empty", "'the page is empty'"),
    (
        "no_table",
        "true",
        """concat_ws(' ', 'the page', concat('"', title, '"'),
            coalesce(concat('could not be read: ', fault), 'has no table'))""",
    ),
)


def _collect_page_diagnostics(pages: DataFrame, *specs: TableSpec) -> DataFrame:
    """Return the status of each page and spec, with diagnostic details for failures."""
    pages_with_metadata = pages.select(
        "url",
        "page_id",
        "html",
        expr("html = '' AS is_empty"),
        extract_page_title("html").alias("title"),
    )

    def build_target_entry(spec: TableSpec) -> list:
        chosen_position = transform(
            array(choose_table(col("tables"), spec)),
            lambda table: struct(table["comment_pos"], table["table_pos"]),
        )
        target = struct(
            chosen_position[0].alias("chosen"), describe_spec(spec).alias("wanted")
        )
        return [lit(spec.dataset), target]

    targets_by_dataset = create_map(
        *(part for spec in specs for part in build_target_entry(spec))
    )
    diagnostics = {
        "fault": col("error"),
        "brief": expr(_TABLE_SUMMARIES_SQL),
        "aims": targets_by_dataset,
    }
    return locate_tables(
        parse_pages(pages_with_metadata).withColumns(diagnostics), *specs
    ).selectExpr(
        *(
            "url",
            "dataset",
            "page_id",
            "status",
            "detail",
            "is_empty",
            "title",
            "fault",
        ),
        f"if(status = '{OK}', NULL, brief) AS brief",
        "aims[dataset].chosen AS chosen",
        "aims[dataset].wanted AS wanted",
    )


def diagnose_failures(
    worklist: DataFrame, fetches: DataFrame, *specs: TableSpec
) -> DataFrame:
    """Diagnose each worklist entry and dataset that would fail in a run, and log failure counts.

    Each failure has one row per table on its page, indexed by `finding_pos`. `cause` states why
    the table was rejected: 'bad_span', with `span_name` and `span_value`; 'no_keyword' for a
    visible table; 'no_id' for a table in an HTML comment; or 'too_wide' for the selected table if
    it cannot be expanded into a grid. A failure with no tables has a single row: 'no_url',
    'never_fetched', 'no_html', 'empty_page' or 'no_table'. For 'no_table', `detail` includes the
    page title, which helps identify blocked requests, and any parse error message.
    """
    require_columns(worklist, WORKLIST_COLUMNS, "the work list")
    fetch_counts = fetches.groupBy("url").agg(count("*").alias("n_fetches"))
    team_datasets = worklist.select(
        "team_seq", "team_name", "url", explode(lit([spec.dataset for spec in specs]))
    ).withColumnRenamed("col", "dataset")
    pages = _collect_page_diagnostics(get_worklist_pages(worklist, fetches), *specs)
    outcomes = salted_join(team_datasets, pages, ["url", "dataset"], "team_seq")
    failures = outcomes.where(f"status IS DISTINCT FROM '{OK}'")
    cause_clauses = " ".join(
        f"WHEN {condition} THEN '{cause}'" for cause, condition, _ in _FAILURE_CAUSES
    )
    detail_clauses = " ".join(
        f"WHEN {condition} THEN {detail}" for _, condition, detail in _FAILURE_CAUSES
    )
    findings = materialize(
        lookup_join(failures, fetch_counts, ["url"])
        .selectExpr("*", "posexplode_outer(brief) AS (position, found)")
        .selectExpr(
            "team_seq",
            "dataset",
            "coalesce(position, 0) AS finding_pos",
            "team_name",
            "page_id",
            f"CASE {cause_clauses} END AS cause",
            "found.comment_pos",
            "found.table_pos",
            "found.table_id",
            "found.bad_span.name AS span_name",
            "found.bad_span.value AS span_value",
            f"CASE {detail_clauses} END AS detail",
        ),
        "findings",
    )
    failure_counts = findings.rollup("dataset", "cause").agg(count_distinct("team_seq"))
    failure_counts = failure_counts.dropna(subset="dataset").sort("dataset", "cause")
    for dataset, cause, n_teams in failure_counts.collect():
        log.warning(
            "%s: %d teams %s", dataset, n_teams, f"show {cause}" if cause else "failed"
        )
    return findings


def failure_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root cause for each worklist team that yields no matches or no players."""
    return diagnose_failures(
        *read_run_inputs(spark, data_dir), MATCHES_SPEC, PLAYERS_SPEC
    )
