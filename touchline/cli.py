"""Command-line interface. Each command is a function whose parameters define its options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, localtimestamp

from touchline.catalog import REPORTS
from touchline.errors import InputError, TouchlineError
from touchline.functions.teams import DEFAULT_BASE_URL
from touchline.models import absence_length, injury_risk, match_outcome, player_roles
from touchline.operators.locate import OK
from touchline.plans import (
    diagnosis,
    file_loads,
    full_chain,
    leagues,
    match_archive,
    match_history,
    page_csv,
    page_store,
    raw_grids,
    resumable,
    squads,
    store_export,
    team_runs,
    worklists,
)
from touchline.plans.datasets import MATCHES_SPEC, PLAYERS_SPEC, extract_match_rows
from touchline.plans.salvage import export_salvage
from touchline.scratch import materialize, new_scratch_path
from touchline.session import build_session
from touchline.sources.csv_files import load_records, scan_csv
from touchline.sources.csv_folder import read_csv_text, write_csv
from touchline.sources.html_folder import ingest_html_folder
from touchline.sources.publication import finish_publication
from touchline.sources.tables import read_table, require_columns, write_table
from touchline.sources.versioned import VersionedTable
from touchline.sources.worklist import read_worklist, validate_team_seq, write_worklist
from touchline.streaming.fetches import FetchBursts, FetchHealth
from touchline.streaming.injuries import InjuryRegister, InjurySurges
from touchline.streaming.matches import MatchIngest, TeamRecords

log = logging.getLogger(__name__)

_STREAMS = {
    "records": TeamRecords,
    "health": FetchHealth,
    "bursts": FetchBursts,
    "injuries": InjuryRegister,
    "surges": InjurySurges,
}
_OPTION_HELP = {
    "all_keywords": "accept a visible table only if its header has every keyword",
    "base_url": "scheme and host of the team addresses",
    "csv_files": "Parquet table with one row per saved CSV file",
    "data": "folder with the input tables",
    "describe": "also list the shape and first columns of every visible table",
    "every": "keep running and look for new files at this interval, such as '5 minutes'",
    "landing": "folder in which the feed's Parquet files arrive",
    "league_pages": "Parquet table of league page fetches, or a page store",
    "listing": "CSV with file_name, page_id, url and, optionally, fetched_at and further columns",
    "max_teams": "process only the first lines of the work list; 0 means all",
    "output": "folder to write to",
    "pages": "Parquet table with page_id and html",
    "salvage": "also use tables with broken spans, read as a browser would",
    "seed": "Parquet table of saved rows to start a new table from",
    "team_pages": "Parquet table of team page fetches, or a page store",
    "worklist": "work list as CSV, or as a table whose path ends in .parquet",
}


def _load_worklist(spark: SparkSession, path: str) -> DataFrame:
    is_parquet = path.rstrip("/").endswith(".parquet")
    worklist = spark.read.parquet(path) if is_parquet else read_worklist(spark, path)
    validate_team_seq(worklist)
    return worklist


def _load_fetches(spark: SparkSession, path: str, source: str) -> DataFrame:
    store = page_store.PageStore(spark, path)
    return store.pages(source) if store.exists() else spark.read.parquet(path)


def _load_all_fetches(spark: SparkSession, path: str) -> DataFrame:
    """Load team fetches, including those without HTML, for which a store keeps only the URL."""
    store = page_store.PageStore(spark, path)
    if not store.exists():
        return spark.read.parquet(path)
    return store.read().where("source = 'team_pages'")


def _show_or_write(df: DataFrame, output: str | None, as_csv: bool) -> None:
    if output is None:
        df.show()
    elif as_csv:
        write_csv(df, output)
    else:
        write_table(df, output)


def standings(spark: SparkSession, *, league_pages: str, output: str) -> None:
    """Export the standings from stored league pages as CSV."""
    leagues.export_standings(_load_fetches(spark, league_pages, "league_pages"), output)


def find_teams(
    spark: SparkSession,
    *,
    league_pages: str,
    output: str,
    base_url: str = DEFAULT_BASE_URL,
) -> None:
    """Export the teams linked from stored league pages as a CSV work list."""
    leagues.export_worklist(
        _load_fetches(spark, league_pages, "league_pages"), output, base_url
    )


def export(
    spark: SparkSession,
    dataset: Literal["matches", "players", "both"],
    *,
    worklist: str,
    team_pages: str,
    output: str,
    max_teams: int = 0,
    salvage: bool = False,
    all_keywords: bool = False,
) -> None:
    """Export the matches or players of all listed teams as CSV."""
    specs = [
        replace(spec, salvage=salvage, match_all=all_keywords)
        for spec in (MATCHES_SPEC, PLAYERS_SPEC)
        if dataset in (spec.dataset, "both")
    ]
    teams_df = _load_worklist(spark, worklist)
    store = page_store.PageStore(spark, team_pages)
    if store.exists() and not max_teams:
        run = store_export.MaterializedPageTables(
            store, f"{output}/parsed", *specs
        ).run(teams_df)
    elif store.exists():
        run = team_runs.TeamRun.from_store(teams_df, store, *specs, max_teams=max_teams)
    else:
        fetches = spark.read.parquet(team_pages)
        run = team_runs.TeamRun.from_fetches(
            teams_df, fetches, *specs, max_teams=max_teams
        )
    run.publish(output)


def page(
    spark: SparkSession, html_file: str, *, output: str, describe: bool = False
) -> int:
    """Export the matches and players of one saved page as CSV, without a work list."""
    html_df = spark.read.text(html_file, wholetext=True).toDF("html")
    if html_df.count() != 1:
        raise InputError(f"{html_file} is not a single file with content")
    return (
        0 if OK in page_csv.export_one_page(html_df, output, describe).values() else 1
    )


def trial(
    spark: SparkSession,
    *,
    worklist: str,
    team_pages: str,
    output: str,
    max_teams: int = 1,
) -> int:
    """Run a trial match export on the first teams in the work list and show the results."""
    inputs = _load_worklist(spark, worklist), _load_fetches(
        spark, team_pages, "team_pages"
    )
    return (
        0
        if team_runs.run_match_trial(*inputs, output, max_teams).totals[0].publishable
        else 1
    )


def resume(
    spark: SparkSession,
    *,
    worklist: str,
    team_pages: str,
    output: str,
    instalments: int = 10,
) -> None:
    """Export matches in batches; rerun the same command to resume after an interruption."""
    inputs = _load_worklist(spark, worklist), _load_fetches(
        spark, team_pages, "team_pages"
    )
    run = resumable.ResumableRun(spark, f"{output}/instalments")
    run.advance(*inputs, instalments)
    run.publish(output)


def retry_list(
    spark: SparkSession, *, worklist: str, team_pages: str, output: str
) -> None:
    """Export the teams without a match table as a new CSV work list."""
    inputs = _load_worklist(spark, worklist), _load_fetches(
        spark, team_pages, "team_pages"
    )
    worklists.export_retry_list(*inputs, f"{output}/retry_list")


def diagnose(
    spark: SparkSession, *, worklist: str, team_pages: str, output: str
) -> None:
    """Export the actual reason for every team that gives no matches or no players, as CSV."""
    inputs = _load_worklist(spark, worklist), _load_all_fetches(spark, team_pages)
    write_csv(
        diagnosis.diagnose_failures(*inputs, MATCHES_SPEC, PLAYERS_SPEC),
        f"{output}/diagnosis",
    )


def recover(spark: SparkSession, *, pages: str, output: str) -> None:
    """Salvage all tables from raw HTML pages and report the repairs applied to each."""
    export_salvage(
        spark.read.parquet(pages).withColumn("source", lit("raw_pages")), output
    )


def finish(spark: SparkSession, *, output: str) -> None:
    """Complete an export that was interrupted while publishing its staged directories."""
    finish_publication(spark, output)


def merge_worklist(
    spark: SparkSession,
    *,
    worklist: str,
    league_pages: str,
    output: str,
    base_url: str = DEFAULT_BASE_URL,
) -> None:
    """Merge the teams from league pages into a manually maintained work list and export it."""
    teams_df = leagues.find_teams(
        _load_fetches(spark, league_pages, "league_pages"), base_url
    )
    # Materialize first, because the output may overwrite the input work list.
    merged_df = materialize(
        worklists.merge_worklists(_load_worklist(spark, worklist), teams_df), "worklist"
    )
    write_worklist(merged_df.orderBy("team_seq"), f"{output}/merged_worklist", "action")


def chain(
    spark: SparkSession,
    *,
    league_pages: str,
    team_pages: str,
    output: str,
    base_url: str = DEFAULT_BASE_URL,
) -> None:
    """Run the full pipeline, exporting standings, work list, matches and players."""
    league_fetches = _load_fetches(spark, league_pages, "league_pages")
    team_fetches = _load_fetches(spark, team_pages, "team_pages")
    full_chain.run_pipeline(league_fetches, team_fetches, output, base_url)


def ingest_html(spark: SparkSession, *, folder: str, listing: str, output: str) -> None:
    """Load a folder of saved HTML files into a page table."""
    listing_df = read_csv_text(spark, listing)
    require_columns(listing_df, ["page_id"], "the listing")
    fetched_at = (
        col("fetched_at") if "fetched_at" in listing_df.columns else localtimestamp()
    )
    casts = {
        "page_id": expr("bigint(page_id)"),
        "fetched_at": fetched_at.cast("timestamp_ntz"),
    }
    ingest_html_folder(listing_df.withColumns(casts), folder, output)


def store_pages(
    spark: SparkSession,
    *,
    fetches: str,
    source: Literal["team_pages", "league_pages"],
    output: str,
) -> None:
    """Merge a table of fetches into the store of current pages."""
    fetches_df = spark.read.parquet(fetches).withColumn("source", lit(source))
    page_store.PageStore(spark, output).merge(fetches_df)


def update(
    spark: SparkSession,
    dataset: Literal["matches", "players"],
    *,
    worklist: str,
    team_pages: str,
    output: str,
    seed: str | None = None,
) -> None:
    """Merge the current pages into the persistent matches or players table."""
    inputs = _load_worklist(spark, worklist), _load_fetches(
        spark, team_pages, "team_pages"
    )
    store_cls = (
        match_history.MatchHistory if dataset == "matches" else squads.SquadTable
    )
    store = store_cls(spark, output)
    if seed and not store.table.exists():
        store.seed(spark.read.parquet(seed))
    store.update(*inputs)


def compact(spark: SparkSession, *, match_logs: str, output: str) -> None:
    """Deduplicate saved match rows by team and match, and write them partitioned by season."""
    match_history.export_compacted(spark.read.parquet(match_logs), output)


def load_files(
    spark: SparkSession,
    dataset: Literal["injuries", "matches"],
    *,
    csv_files: str,
    output: str,
) -> None:
    """Incrementally load saved CSV files into a typed table, quarantining invalid records."""
    loader_cls = (
        file_loads.InjuryFileLoader
        if dataset == "injuries"
        else file_loads.MatchFileLoader
    )
    loader_cls(spark, output).load(
        spark.read.parquet(csv_files).where(col("dataset") == dataset)
    )


def open_csv(spark: SparkSession, path: str, *, output: str | None = None) -> None:
    """Read CSV files with arbitrary headers into one typed table; show it or save it as Parquet."""
    quarantine_path = (
        f"{(output or new_scratch_path(spark, 'csv')).rstrip('/')}_quarantine"
    )
    _show_or_write(
        scan_csv(load_records(spark, path), quarantine_path), output, as_csv=False
    )


def stack(spark: SparkSession, *, grids: str, output: str, typed: bool = False) -> None:
    """Clean raw tables, union them per dataset and export them as CSV or typed Parquet."""
    job = raw_grids.export_typed if typed else raw_grids.export_stacked
    job(spark.read.parquet(grids), output)


def archive(
    spark: SparkSession, *, history: str, files: str, stacked: str, output: str
) -> None:
    """Export one match CSV from the outputs of 'update matches', 'load-files' and 'stack'."""
    match_archive.export_archive(spark, history, files, stacked, output)


def stream(
    spark: SparkSession,
    job: Literal["matches", "records", "health", "bursts", "injuries", "surges"],
    *,
    landing: str,
    output: str,
    every: str | None = None,
    worklist: str | None = None,
) -> None:
    """Run a streaming job over the files that have landed since it last ran."""
    if job == "matches":
        if worklist is None:
            raise InputError("the matches stream needs --worklist")
        runner = MatchIngest(spark, output, _load_worklist(spark, worklist))
    else:
        runner = _STREAMS[job](spark, output)
    runner.start(landing, every).awaitTermination()


def read(
    spark: SparkSession,
    path: str,
    *,
    job: Literal[
        "table", "matches", "records", "health", "bursts", "injuries", "surges"
    ] = "table",
    output: str | None = None,
    csv: bool = False,
) -> None:
    """Show or save a page store, a table (e.g. <output>/matches from 'update') or stream output."""
    if (store := page_store.PageStore(spark, path)).exists():
        df = store.read()
    elif job == "table":
        df = VersionedTable.open(spark, path).read()
    elif job == "matches":
        df = extract_match_rows(VersionedTable.open(spark, f"{path}/table").read())
    else:
        df = _STREAMS[job](spark, path).read()
    _show_or_write(df, output, csv)


def train(
    spark: SparkSession,
    model: Literal["injury-risk", "absence-length", "match-outcome", "player-roles"],
    *,
    data: str,
    output: str,
) -> None:
    """Train a model and save it with its evaluation metrics and scores."""
    train_fn, *table_names = {
        "injury-risk": (injury_risk.train_risk_model, "player_seasons", "injuries"),
        "absence-length": (absence_length.train_length_model, "injuries"),
        "match-outcome": (match_outcome.train_outcome_model, "match_logs"),
        "player-roles": (player_roles.cluster_players, "player_seasons"),
    }[model]
    scores_df = train_fn(
        *(read_table(spark, data, name) for name in table_names), output
    )
    write_table(scores_df, f"{output}/scores")


def report(
    spark: SparkSession,
    name: str,
    *,
    data: str,
    output: str | None = None,
    csv: bool = False,
) -> None:
    """Run a report (see `list`) on a data folder and show or save the result."""
    if name not in REPORTS:
        raise InputError(f"there is no report {name}; see the command 'list'")
    _show_or_write(REPORTS[name](spark, data), output, csv)


_COMMANDS = (
    standings,
    find_teams,
    export,
    page,
    trial,
    resume,
    retry_list,
    diagnose,
    recover,
    finish,
    merge_worklist,
    chain,
    ingest_html,
    store_pages,
    update,
    compact,
    load_files,
    open_csv,
    stack,
    archive,
    stream,
    read,
    train,
    report,
)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    kwargs = {"help": _OPTION_HELP.get(parameter.name)}
    if get_origin(parameter.annotation) is Literal:
        kwargs["choices"] = get_args(parameter.annotation)
    elif parameter.annotation is bool:
        kwargs["action"] = "store_true"
    elif parameter.annotation is int:
        kwargs["type"] = int
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **kwargs)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **kwargs)
    else:
        parser.add_argument(flag, default=parameter.default, **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Football data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Name and describe all reports.").set_defaults(
        command=None
    )
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, report_fn in REPORTS.items():
            print(f"{name:26} {report_fn.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        return (
            command(SparkSession.getActiveSession() or build_session(), **options) or 0
        )
    except TouchlineError as error:
        log.error("%s", error)
        return 1
