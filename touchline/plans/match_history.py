"""Compact, upsert into and export the saved match history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, struct, when

from touchline.functions.parsing import extract_number, iso_date, extract_leading_number
from touchline.operators.newest import keep_latest_per_key
from touchline.operators.preview import preview_rows
from touchline.plans.current import MATCH_KEY, SAVE_ORDER, get_latest_matches, is_played
from touchline.plans.datasets import MATCHES_SPEC, extract_match_rows
from touchline.plans.team_runs import ROW_ORDER, collect_tables, read_run_inputs
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.csv_folder import read_csv, write_csv
from touchline.sources.publication import Publication
from touchline.sources.tables import read_repartitioned, read_table, write_table
from touchline.sources.versioned import VersionedTable

_TEXT_COLUMNS = ("comp", "venue", "opponent", "match_result", "gf", "ga")
_VALUE_COLUMNS = (*_TEXT_COLUMNS, "attendance")
_SHOOTOUT_PATTERN = r"\(([0-9]+)\)"


def _nan_strings_to_null(*names: str) -> dict[str, Column]:
    """Build expressions that convert 'nan' to null. Earlier runs saved missing strings as 'nan'."""
    return {name: expr(f"nullif({name}, 'nan')") for name in names}


def filter_valid_key_rows(matches: DataFrame) -> DataFrame:
    """Parse `match_date` and keep the rows that have a team id and a valid date."""
    return matches.withColumn("match_date", iso_date(col("match_date"))).dropna(
        subset=MATCH_KEY
    )


def filter_invalid_key_rows(matches: DataFrame) -> DataFrame:
    """Return the rows that `filter_valid_key_rows` drops, with the rejection `reason`."""
    reason = when(col("team_id").isNull(), "no_team_id").when(
        iso_date(col("match_date")).isNull(), "bad_date"
    )
    return matches.withColumn("reason", reason).where("reason IS NOT NULL")


def compact_matches(match_logs: DataFrame) -> DataFrame:
    """Deduplicate to the latest typed row per team and date; `n_versions` counts saved versions."""
    rows = filter_valid_key_rows(
        match_logs.select(*MATCH_KEY, *SAVE_ORDER, "season", *_TEXT_COLUMNS)
    )
    cleaned_columns = _nan_strings_to_null("season", "comp", "venue", "opponent")
    return (
        keep_latest_per_key(rows, MATCH_KEY, SAVE_ORDER, count("*").alias("n_versions"))
        .withColumns(cleaned_columns)
        .select(
            *MATCH_KEY,
            "row_id",
            *cleaned_columns,
            when(is_played(), col("match_result")).alias("match_result"),
            extract_leading_number("gf").alias("goals_for"),
            extract_leading_number("ga").alias("goals_against"),
            extract_number("gf", _SHOOTOUT_PATTERN).alias("shootout_for"),
            extract_number("ga", _SHOOTOUT_PATTERN).alias("shootout_against"),
            "n_versions",
        )
    )


def export_compacted(match_logs: DataFrame, output_dir: str) -> DataFrame:
    """Publish the compacted `matches`, partitioned by season, and a `quarantine` of invalid rows."""
    spark = match_logs.sparkSession
    # Spark writes empty and null seasons to the same partition directory.
    compacted = compact_matches(match_logs).withColumn(
        "blank_season", col("season") == ""
    )
    with Publication(spark, output_dir) as publication:
        write_table(
            filter_invalid_key_rows(match_logs), publication.stage("quarantine")
        )
        write_table(compacted, publication.stage("matches"), ["season"])
    published = spark.read.schema(compacted.schema).parquet(f"{output_dir}/matches")
    restored = published.withColumn("season", expr("if(blank_season, '', season)"))
    return restored.select(compacted.columns).drop("blank_season")


class MatchHistory:
    """Match table keyed by team id and date. Each new run is upserted; rows are never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, f"{path}/matches", MATCH_KEY)
        self.saved_quarantine = VersionedTable(
            spark, f"{path}/quarantine_saved", ["row_id"]
        )
        self.fresh_quarantine = VersionedTable(
            spark, f"{path}/quarantine_fresh", ["page_id"]
        )

    def seed(self, match_logs: DataFrame) -> None:
        """Initialize the history from the rows saved by earlier runs."""
        self.saved_quarantine.replace(filter_invalid_key_rows(match_logs))
        latest_matches = get_latest_matches(match_logs, *_VALUE_COLUMNS).drop(
            *SAVE_ORDER
        )
        self.table.replace(
            latest_matches.withColumns(_nan_strings_to_null(*_TEXT_COLUMNS))
        )

    def update(self, worklist: DataFrame, fetches: DataFrame) -> DataFrame:
        """Upsert the latest matches for the teams in `worklist`.

        Incoming values, including nulls, overwrite stored ones. Returns the `action` for each
        incoming key: 'inserted', 'updated' or 'unchanged'. Unchanged rows are not written.
        """
        incoming = extract_match_rows(collect_tables(worklist, fetches, MATCHES_SPEC))
        incoming = incoming.select("page_id", *ROW_ORDER, *MATCH_KEY, *_VALUE_COLUMNS)
        incoming = materialize(incoming, "fresh-matches")
        self.fresh_quarantine.merge(filter_invalid_key_rows(incoming))

        source = keep_latest_per_key(
            filter_valid_key_rows(incoming.drop("page_id")), MATCH_KEY, ROW_ORDER
        ).drop(*ROW_ORDER)
        values = struct(*_VALUE_COLUMNS)
        target = self.table.read() if self.table.exists() else source.limit(0)
        action = (
            when(col("stored").isNull(), "inserted")
            .when(col("stored") == values, "unchanged")
            .otherwise("updated")
        )
        compared = source.join(
            target.select(*MATCH_KEY, values.alias("stored")), list(MATCH_KEY), "left"
        )
        compared = materialize(
            compared.withColumn("action", action).drop("stored"), "upsert"
        )
        self.table.merge(compared.where("action != 'unchanged'").drop("action"))
        return compared.select(*MATCH_KEY, "action")


def build_summary_report(match_logs: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` saved matches with the total row count and distinct team count."""
    preview_columns = (
        "row_id",
        "team",
        "match_date",
        "comp",
        "venue",
        "opponent",
        "match_result",
    )
    totals = match_logs.selectExpr(
        "struct(count(*) AS total_rows, count(DISTINCT team) AS total_teams)"
    )
    preview = preview_rows(match_logs.select(*preview_columns), ["row_id"], n)
    return preview.withColumn("totals", totals.scalar()).select(
        *preview_columns, "totals.*"
    )


def find_data_quality_issues(match_logs: DataFrame) -> DataFrame:
    """Return current matches that reports skip or misread, with the first failed check as `fault`.

    'overdue' flags a match saved after its date with no result or score, which usually means it
    was rescheduled and left a stale row.
    """
    expected_result_sql = "decode(sign(goals_for - goals_against), 1, 'W', 0, 'D', 'L')"
    fault_sql = f"""CASE
        WHEN match_result NOT IN ('W', 'D', 'L') THEN 'unreadable_result'
        WHEN match_result IS NOT NULL AND NOT has_score THEN 'result_without_score'
        WHEN match_result IS NULL AND has_score THEN 'score_without_result'
        WHEN match_result != {expected_result_sql} THEN 'result_against_score'
        WHEN match_result IS NULL AND match_date < date(saved_at) THEN 'overdue' END AS fault"""
    return (
        get_latest_matches(match_logs, "match_result", "gf", "ga")
        .withColumns(_nan_strings_to_null("match_result"))
        .withColumns(
            {
                "goals_for": extract_leading_number("gf"),
                "goals_against": extract_leading_number("ga"),
            }
        )
        .withColumn(
            "has_score", expr("goals_for IS NOT NULL AND goals_against IS NOT NULL")
        )
        .selectExpr(*MATCH_KEY, "row_id", "match_result", "gf", "ga", fault_sql)
        .where("fault IS NOT NULL")
    )


def match_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved matches whose result and score are missing or contradict each other."""
    return find_data_quality_issues(read_table(spark, data_dir, "match_logs"))


def match_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all saved runs into a table partitioned by season."""
    match_logs = read_table(spark, data_dir, "match_logs")
    return export_compacted(match_logs, new_scratch_path(spark, "history"))


def match_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert matches from the latest pages into the history and return each row with its action."""
    history = MatchHistory(spark, new_scratch_path(spark, "history"))
    history.seed(read_table(spark, data_dir, "match_logs"))
    actions = history.update(*read_run_inputs(spark, data_dir))
    return (
        history.table.read()
        .join(actions, list(MATCH_KEY), "left")
        .fillna("kept", ["action"])
    )


def match_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, team count and first ten rows of the saved match history."""
    return build_summary_report(read_table(spark, data_dir, "match_logs"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the match history as CSV and read back the columns prone to serialization errors."""
    match_logs = read_repartitioned(spark, data_dir, "match_logs")
    output_dir = new_scratch_path(spark, "export")
    write_csv(match_logs, output_dir)
    text_columns = ("team", "team_id", "match_date", "gf", "opponent")
    projected = match_logs.select(
        "row_id", "saved_at", *text_columns, "xg", "attendance", "notes"
    )
    return read_csv(spark, output_dir, projected.schema)
