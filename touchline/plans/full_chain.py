"""Run the end-to-end pipeline: league pages to standings and worklist, then matches and players."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from touchline.functions.teams import DEFAULT_BASE_URL
from touchline.plans.datasets import MATCHES_SPEC, PLAYERS_SPEC
from touchline.plans.leagues import build_worklist, parse_league_pages, write_standings
from touchline.plans.team_runs import TeamRun
from touchline.scratch import new_scratch_path
from touchline.session import run_concurrently
from touchline.sources.publication import Publication
from touchline.sources.tables import read_table
from touchline.sources.worklist import read_worklist, write_worklist


def run_pipeline(
    league_fetches: DataFrame,
    team_fetches: DataFrame,
    output_dir: str,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Write `standings`, `worklist`, `matches`, `players` and the status lists under `output_dir`.

    The team steps read the worklist back from its CSV, so the published worklist matches the one
    processed. A rerun replaces all outputs together, or none if it fails. Returns team and row
    counts per league page.
    """
    leagues = parse_league_pages(league_fetches)
    spark = leagues.sparkSession
    with Publication(spark, output_dir) as publication:

        def run_teams() -> tuple[DataFrame, TeamRun]:
            teams = build_worklist(leagues, base_url)
            staging_path = publication.stage("worklist")
            write_worklist(teams, staging_path)
            run = TeamRun.from_fetches(
                read_worklist(spark, staging_path),
                team_fetches,
                MATCHES_SPEC,
                PLAYERS_SPEC,
            )
            run.write(publication)
            return teams, run

        run_standings = partial(write_standings, leagues, publication)
        _, (teams, run) = run_concurrently(spark, run_standings, run_teams)

    counts_by_page = (
        run.tables.select("team_seq", "dataset", "status", "n_rows")
        .join(teams.select("team_seq", "page_id"), "team_seq")
        .groupBy("page_id")
        .agg(
            expr("count_if(dataset = 'matches') AS n_teams"),
            expr("count_if(dataset = 'matches' AND status = 'ok') AS matches_ok"),
            expr("count_if(dataset = 'players' AND status = 'ok') AS players_ok"),
            expr("sum(n_rows) FILTER (WHERE dataset = 'matches') AS match_rows"),
            expr("sum(n_rows) FILTER (WHERE dataset = 'players') AS player_rows"),
        )
    )
    pages = leagues.selectExpr(
        "page_id", "comp_id", "season", "n_rows AS standings_rows"
    )
    return pages.join(counts_by_page, "page_id", "left").fillna(0)


def league_to_datasets_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the stored league and team pages."""
    league_fetches = read_table(spark, data_dir, "league_pages")
    team_fetches = read_table(spark, data_dir, "team_pages")
    return run_pipeline(league_fetches, team_fetches, new_scratch_path(spark, "chain"))
