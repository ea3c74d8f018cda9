"""Worklist maintenance: retries, merges, season backfills and loading saved files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
)

from touchline.functions.teams import (
    DEFAULT_BASE_URL,
    is_team_id,
    build_team_path,
    build_team_url,
)
from touchline.operators.extract import parse_pages
from touchline.operators.grids import pick_columns
from touchline.operators.joins import lookup_join
from touchline.operators.locate import TableSpec, locate_tables
from touchline.operators.newest import keep_latest_per_key, keep_earliest_per_key
from touchline.operators.numbering import add_row_numbers
from touchline.plans.datasets import MATCHES_SPEC
from touchline.plans.leagues import find_teams
from touchline.plans.team_runs import collect_tables, read_run_inputs
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.csv_files import (
    RECORD_KEY,
    parse_records,
    filter_valid_records,
    read_files,
    split_files,
)
from touchline.sources.publication import Publication
from touchline.sources.tables import read_table, write_table
from touchline.sources.versioned import VersionedTable
from touchline.sources.worklist import (
    TEAM_COLUMNS,
    TEAM_FIELDS,
    WORKLIST_COLUMNS,
    write_worklist,
)

log = logging.getLogger(__name__)

STUDY_SEASONS = tuple(f"{year}-{year + 1}" for year in range(2020, 2025))


def deduplicate_by_url(worklist: DataFrame) -> DataFrame:
    """Keep the first worklist entry for each URL, dropping entries with a null URL."""
    entries = worklist.select(*WORKLIST_COLUMNS).where("url IS NOT NULL")
    return keep_earliest_per_key(entries, ["url"], ["team_seq"])


def find_failed_teams(
    worklist: DataFrame, fetches: DataFrame, spec: TableSpec = MATCHES_SPEC
) -> DataFrame:
    """Return the URLs whose latest page yields no table, with a summary of their fetch history.

    `fallback_page_id` is the latest fetch that does contain the table. Only fetches of failed URLs
    are parsed, repartitioned by `page_id` to avoid skew from frequently fetched URLs.
    """
    tables = collect_tables(deduplicate_by_url(worklist), fetches, spec).where(
        "status != 'ok'"
    )
    failed = tables.selectExpr(
        "url", "team_seq", "team AS team_name", "team_id", "status"
    )
    failed = materialize(failed, "failed-teams")
    attempts = lookup_join(
        fetches, failed.select("url"), ["url"], "left_semi"
    ).repartition("page_id")
    history = (
        locate_tables(parse_pages(attempts), spec)
        .groupBy("url")
        .agg(
            expr("count(*) AS n_fetches"),
            expr(
                """max_by(page_id, struct(fetched_at, page_id)) FILTER (WHERE status = 'ok')
                   AS fallback_page_id"""
            ),
        )
    )
    return failed.join(history, "url", "left").fillna(0, ["n_fetches"])


def export_retry_list(
    worklist: DataFrame, fetches: DataFrame, output_dir: str
) -> DataFrame:
    """Write the teams without a match table to a CSV worklist for retrying.

    `output_dir` may be the directory that `worklist` was read from.
    """
    failed = materialize(find_failed_teams(worklist, fetches), "retry-list")
    n_missing_urls = worklist.where("url IS NULL").count()
    write_worklist(
        failed.orderBy("team_seq"),
        output_dir,
        "status",
        "n_fetches",
        "fallback_page_id",
    )
    log.info(
        "%d teams failed, and %d lines have no url to retry",
        failed.count(),
        n_missing_urls,
    )
    return failed


def merge_worklists(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a generated worklist into a manually maintained one, keyed by URL.

    Matched URLs keep their position and take the name and ID from `updates` ('confirmed' or
    'corrected'). URLs absent from `updates` are retained ('kept'); new ones are appended ('added').
    """
    next_seq = existing.selectExpr("coalesce(max(team_seq) + 1, 0)").first()[0]
    existing = deduplicate_by_url(existing)
    new_values = struct("team_seq", "team_name", "team_id").alias("new")
    updates = deduplicate_by_url(updates).select("url", new_values)
    merged = existing.join(updates, "url", "left").selectExpr(
        "url",
        "team_seq",
        "if(new IS NULL, team_name, new.team_name) AS team_name",
        "if(new IS NULL, team_id, new.team_id) AS team_id",
        """CASE WHEN new IS NULL THEN 'kept'
                WHEN team_name <=> new.team_name AND team_id <=> new.team_id THEN 'confirmed'
                ELSE 'corrected' END AS action""",
    )
    inserts = add_row_numbers(
        updates.join(existing, "url", "left_anti"),
        ["new.team_seq"],
        "team_seq",
        next_seq,
    )
    return merged.unionByName(
        inserts.selectExpr(
            "url", "team_seq", "new.team_name", "new.team_id", "'added' AS action"
        )
    )


def update_worklist(
    table: VersionedTable, updates: DataFrame, quarantine_path: str
) -> DataFrame:
    """Merge `updates` into a stored worklist, writing dropped entries to `quarantine_path`."""
    existing = table.read().select(*WORKLIST_COLUMNS)
    dropped = existing.join(deduplicate_by_url(existing), "team_seq", "left_anti")
    reason_expr = "if(url IS NULL, 'no_url', 'repeated_url') AS reason"
    write_table(dropped.selectExpr("*", reason_expr), quarantine_path)
    table.replace(merge_worklists(existing, updates))
    return table.read()


def find_missing_seasons(
    worklist: DataFrame,
    match_logs: DataFrame,
    fetches: DataFrame,
    seasons: Sequence[str] = STUDY_SEASONS,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Return the URL for each listed team and season that has no saved matches.

    `has_page` is true if the page is already stored and only needs processing.
    """
    valid_entries = worklist.where(
        col("team_name").isNotNull() & is_team_id(col("team_id"))
    )
    teams = keep_latest_per_key(
        valid_entries.select("team_id", "team_seq", "team_name"),
        ["team_id"],
        ["team_seq"],
    )
    saved_seasons = match_logs.select("team_id", "season").distinct()
    fetched_urls = (
        fetches.where("html IS NOT NULL")
        .selectExpr("url", "true AS has_page")
        .distinct()
    )
    return (
        teams.withColumn("season", explode(lit(list(seasons))))
        .join(saved_seasons, ["team_id", "season"], "left_anti")
        .withColumn("url", build_team_url("team_id", "season", "team_name", base_url))
        .join(fetched_urls, "url", "left")
        .selectExpr(
            "team_id", "season", "team_name", "url", "has_page IS NOT NULL AS has_page"
        )
    )


def export_backfill_list(missing_seasons: DataFrame, output_dir: str) -> DataFrame:
    """Write `find_missing_seasons` output as a CSV worklist, ordered by team and season."""
    numbered = add_row_numbers(
        materialize(missing_seasons, "backfill"), ["team_id", "season"], "team_seq"
    )
    write_worklist(numbered, output_dir, "season", "has_page")
    return numbered.drop("team_seq")


def flag_problems(worklist: DataFrame) -> DataFrame:
    """Add a `problem` column with each entry's first failed validation check, or null if valid."""
    first_occurrences = worklist.groupBy("url").agg(
        F.min("team_seq").alias("first_seq")
    )
    problem = (
        when(col("url").isNull(), "no_url")
        .when(col("team_name").isNull(), "no_name")
        .when(~is_team_id(col("team_id")), "bad_id")
        .when(~col("url").contains(build_team_path("team_id")), "id_not_in_url")
        .when(col("first_seq") < col("team_seq"), "repeated_url")
    )
    return lookup_join(worklist, first_occurrences, ["url"]).select(
        *worklist.columns, problem.alias("problem")
    )


def load_worklist_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Concatenate saved worklists, in file order, into the `worklist` table under `output_dir`.

    Files missing a required column are skipped entirely and recorded in `rejected_files`.
    """
    required_columns = lit(list(TEAM_COLUMNS))
    missing_columns = coalesce(
        array_except(required_columns, "names"), required_columns
    )
    rejected = split_files(files).select(
        "file_id", explode(missing_columns).alias("missing_column")
    )
    records = filter_valid_records(parse_records(files)).withColumn(
        "accepted", size(missing_columns) == 0
    )
    entries = materialize(pick_columns(records, TEAM_FIELDS), "worklist-lines").where(
        "accepted"
    )
    entries = add_row_numbers(entries, RECORD_KEY, "team_seq").select(
        "team_seq", "file_id", *TEAM_COLUMNS
    )
    with Publication(files.sparkSession, output_dir) as publication:
        write_table(rejected, publication.stage("rejected_files"))
        schema = write_table(
            flag_problems(entries), publication.stage("worklist")
        ).schema
    return files.sparkSession.read.schema(schema).parquet(f"{output_dir}/worklist")


def failed_team_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a retry worklist of the teams that failed in the match job."""
    return export_retry_list(
        *read_run_inputs(spark, data_dir), new_scratch_path(spark, "retry")
    )


def manifest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the teams on league pages into a stored copy of the manually maintained worklist."""
    output_dir = new_scratch_path(spark, "worklist")
    table = VersionedTable(spark, f"{output_dir}/worklist", ["team_seq"])
    table.replace(read_table(spark, data_dir, "team_manifest"))
    league_teams = find_teams(read_table(spark, data_dir, "league_pages"))
    return update_worklist(table, league_teams, f"{output_dir}/set_aside")


def season_backfill_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a backfill worklist of the team seasons missing from the match history."""
    worklist, fetches = read_run_inputs(spark, data_dir)
    missing_seasons = find_missing_seasons(
        worklist, read_table(spark, data_dir, "match_logs"), fetches
    )
    return export_backfill_list(missing_seasons, new_scratch_path(spark, "backfill"))


def manifest_file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all saved worklist files in order and flag invalid entries."""
    files = read_files(spark, data_dir, "manifest")
    return load_worklist_files(files, new_scratch_path(spark, "worklist-files"))
