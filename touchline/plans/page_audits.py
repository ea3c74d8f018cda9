"""Page audits: ambiguous table selection, header drift and match changes between fetches."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
)

from touchline.functions.parsing import iso_date
from touchline.operators.extract import parse_pages
from touchline.operators.grids import PAGE_GRID_COLUMNS, explode_by_column
from touchline.operators.joins import never_broadcast
from touchline.operators.locate import (
    TableSpec,
    locate_tables,
    find_table_by_headers,
    filter_tables_with_valid_spans,
)
from touchline.operators.numbering import add_row_numbers
from touchline.operators.partitions import spread
from touchline.plans.datasets import (
    LOOSE_KEYWORDS,
    MATCHES_SPEC,
    PLAYERS_SPEC,
    extract_match_rows,
)
from touchline.plans.page_store import FETCH_ORDER
from touchline.plans.team_runs import collect_tables, read_run_inputs
from touchline.scratch import materialize
from touchline.sources.tables import read_pages


def audit_keywords(pages: DataFrame, *specs: TableSpec) -> DataFrame:
    """Report which visible table the any-keyword, all-keywords and extended-keyword rules select.

    A page is `suspect` when the default any-keyword rule selects a table that the strict
    all-keywords rule does not.
    """

    def find_table_positions(spec: TableSpec) -> Column:
        tables = col("tables")
        extended_keywords = (*spec.keywords, *LOOSE_KEYWORDS.get(spec.dataset, ()))
        return struct(
            lit(spec.dataset).alias("dataset"),
            find_table_by_headers(tables, spec.keywords)["table_pos"].alias("pos_any"),
            find_table_by_headers(tables, spec.keywords, match_all=True)[
                "table_pos"
            ].alias("pos_all"),
            find_table_by_headers(tables, extended_keywords)["table_pos"].alias(
                "pos_wide"
            ),
        )

    return (
        parse_pages(pages.where("html IS NOT NULL"))
        .withColumn("tables", filter_tables_with_valid_spans(col("tables")))
        .select("page_id", inline(array(*map(find_table_positions, specs))))
        .withColumn("suspect", expr("pos_any IS NOT NULL AND NOT pos_any <=> pos_all"))
    )


def build_column_history(pages: DataFrame, *specs: TableSpec) -> DataFrame:
    """Return page counts, first and last seen times and position range per dataset and column."""
    located = locate_tables(parse_pages(pages), *specs).where("status = 'ok'")
    headers = located.select("dataset", "url", "fetched_at", "names", "edges")
    headers = materialize(headers, "headers")
    dataset_counts = headers.groupBy("dataset").agg(count("*").alias("n_located"))
    return (
        explode_by_column(headers, "names", "column_name")
        .groupBy("dataset", "column_name")
        .agg(
            expr("count(*) AS n_pages"),
            expr("count(DISTINCT url) AS n_urls"),
            expr("min(fetched_at) AS first_seen"),
            expr("max(fetched_at) AS last_seen"),
            expr("min(col_pos) AS min_pos"),
            expr("max(col_pos) AS max_pos"),
        )
        .join(broadcast(dataset_counts), "dataset")
        .selectExpr(
            "dataset",
            "column_name",
            "n_pages",
            "n_urls",
            "n_pages / n_located AS page_share",
            "first_seen",
            "last_seen",
            "min_pos",
            "max_pos",
        )
    )


def pair_consecutive_fetches(fetches: DataFrame) -> DataFrame:
    """Pair each fetch's `page_id` with the `previous_page_id` of the same URL.

    Uses a self-join on consecutive row numbers to avoid skew: `lag` partitioned by URL would send
    the whole history of a frequently fetched URL through one task.
    """
    numbered = add_row_numbers(
        fetches.select("url", *FETCH_ORDER), ["url", *FETCH_ORDER], "position"
    )
    previous = numbered.selectExpr(
        "url", "position + 1 AS position", "page_id AS previous_page_id"
    )
    return numbered.join(previous, ["url", "position"]).select(
        "page_id", "url", "previous_page_id"
    )


def detect_match_changes(pages: DataFrame) -> DataFrame:
    """Return the matches added, removed or changed between consecutive successful fetches."""
    located = locate_tables(parse_pages(pages), MATCHES_SPEC).where("status = 'ok'")
    versions = materialize(
        located.select("url", *FETCH_ORDER, *PAGE_GRID_COLUMNS), "page-versions"
    )
    unpivoted_pairs = pair_consecutive_fetches(versions).selectExpr(
        "*", "stack(2, page_id, true, previous_page_id, false) AS (version, is_new)"
    )
    tables = never_broadcast(
        versions.selectExpr("page_id AS version", *PAGE_GRID_COLUMNS)
    )
    grids = spread(tables, "version").join(unpivoted_pairs, "version")
    return (
        extract_match_rows(grids)
        .withColumn("match_date", iso_date(col("match_date")))
        .where("match_date IS NOT NULL")
        .withColumn("match", struct("opponent", "match_result", "gf", "ga"))
        .groupBy("page_id", "match_date", "url", "previous_page_id")
        .agg(
            expr("max_by(match, row_pos) FILTER (WHERE NOT is_new) AS old"),
            expr("max_by(match, row_pos) FILTER (WHERE is_new) AS new"),
        )
        .where("NOT old <=> new")
        .selectExpr(
            "page_id",
            "match_date",
            "url",
            "previous_page_id",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed'
               END AS change_kind""",
            "old.match_result AS old_result",
            "new.match_result AS new_result",
        )
    )


def compare_rules(
    worklist: DataFrame, fetches: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the worklist entries whose table would change with `salvage` and `match_all` enabled.

    `effect` is 'gained', 'lost' or 'swapped'. Pages are parsed once for both rule sets.
    """
    baseline_spec = replace(spec, dataset="usual")
    strict_salvage_spec = replace(spec, dataset="careful", salvage=True, match_all=True)
    outcome_sql = "struct(status, comment_pos, table_pos, n_rows)"
    return (
        collect_tables(worklist, fetches, baseline_spec, strict_salvage_spec)
        .groupBy("team_seq", "team", "page_id")
        .agg(
            expr(f"max({outcome_sql}) FILTER (WHERE dataset = 'usual') AS usual"),
            expr(f"max({outcome_sql}) FILTER (WHERE dataset = 'careful') AS careful"),
        )
        .where("usual != careful")
        .selectExpr(
            "team_seq",
            "team",
            "page_id",
            """CASE WHEN usual.status != 'ok' THEN 'gained' WHEN careful.status != 'ok' THEN 'lost'
                    ELSE 'swapped' END AS effect""",
            "usual.n_rows AS rows_before",
            "careful.n_rows AS rows_after",
        )
    )


def header_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag team pages where the keyword rule may have selected the wrong table."""
    return audit_keywords(
        read_pages(spark, data_dir, "team_pages"), MATCHES_SPEC, PLAYERS_SPEC
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the match and player tables before they are unioned."""
    return build_column_history(
        read_pages(spark, data_dir, "team_pages"), MATCHES_SPEC, PLAYERS_SPEC
    )


def match_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the match table of each team page changed between fetches."""
    return detect_match_changes(read_pages(spark, data_dir, "team_pages"))


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the match export would gain and lose with salvage and the strict keyword rule."""
    return compare_rules(*read_run_inputs(spark, data_dir), MATCHES_SPEC)
