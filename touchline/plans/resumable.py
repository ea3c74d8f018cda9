"""Run the match job in batches, so that long runs can resume after an interruption."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from touchline.errors import InputError
from touchline.operators.grids import PAGE_GRID_COLUMNS
from touchline.operators.joins import never_broadcast
from touchline.operators.numbering import add_row_numbers
from touchline.plans.datasets import MATCHES_SPEC, TEAM_TAGS, extract_match_rows
from touchline.plans.team_runs import (
    ROW_ORDER,
    TeamRun,
    attach_tables,
    get_worklist_pages,
    read_run_inputs,
    build_run_status,
)
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.folders import list_committed_parts, read_parts, write_part
from touchline.sources.tables import require_columns
from touchline.sources.worklist import WORKLIST_COLUMNS

log = logging.getLogger(__name__)

_FINISHED_LINE_SCHEMA = """team_seq bigint, team string, team_id string, dataset string, page_id bigint,
    status string, detail string, n_rows bigint,
    names array<string>, edges array<int>, rows array<array<string>>"""


class ResumableRun:
    """A resumable match run whose only state is its output folder.

    Each batch is a single write with one row per processed worklist entry, including failed and
    empty ones, and the entry's matches nested in that row. The checkpoint and the data are
    therefore always consistent, and uncommitted batches are ignored.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    def advance(
        self,
        worklist: DataFrame,
        fetches: DataFrame,
        instalments: int = 10,
        stop_after: int | None = None,
    ) -> None:
        """Process pending worklist entries in order, committing them in `instalments` equal batches.

        `stop_after` ends the run after that many batches. Fetches are read once: if this call
        processes several batches, only their pages are first materialized, partitioned by batch.
        Entries are keyed by `team_seq`, so between calls the worklist may grow but must not be
        renumbered.
        """
        require_columns(worklist, WORKLIST_COLUMNS, "the work list")
        if instalments < 1:
            raise InputError(f"a run needs at least one instalment, not {instalments}")
        pending = worklist.join(
            self._finished().select("team_seq"), "team_seq", "left_anti"
        )
        pending = add_row_numbers(pending, ["team_seq"], "position")
        n_pending = pending.count()
        if n_pending == 0:
            return
        instalments = min(instalments, n_pending)
        pending = pending.withColumn(
            "part", expr(f"position * {instalments} DIV {n_pending}")
        )
        batch_ids = range(instalments)[:stop_after]
        pending = pending.where(col("part") < len(batch_ids))
        pages = get_worklist_pages(pending, fetches)
        if len(batch_ids) > 1:
            pages = never_broadcast(pages).join(
                pending.select("url", "part").distinct(), "url"
            )
            pages = materialize(pages, "pending-pages", partition_by=["part"])
        else:
            pages = pages.withColumn("part", lit(0))
        for batch_id in batch_ids:
            batch_entries, batch_pages = (
                df.where(f"part = {batch_id}").drop("part") for df in (pending, pages)
            )
            write_part(
                attach_tables(batch_entries, batch_pages, MATCHES_SPEC),
                self.output,
                "instalment",
            )
            log.info(
                "Saved instalment %d of %d in %s",
                batch_id + 1,
                instalments,
                self.output,
            )

    def status(self) -> DataFrame:
        """Return the status of every processed worklist entry."""
        return build_run_status(self._finished())

    def matches(self) -> DataFrame:
        """Return the match rows of the processed worklist entries."""
        return extract_match_rows(
            self._finished().select("team_seq", *TEAM_TAGS, *PAGE_GRID_COLUMNS)
        )

    def publish(self, output: str) -> None:
        """Write the processed entries exactly as an uninterrupted `export_matches` would."""
        TeamRun(self._finished(), MATCHES_SPEC).publish(output)

    def _finished(self) -> DataFrame:
        batch_paths = [
            f"{self.output}/{name}"
            for name in list_committed_parts(self.spark, self.output)
        ]
        return read_parts(self.spark, _FINISHED_LINE_SCHEMA, batch_paths)


def resume_match_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the match job halfway, resume it from its output alone and return its rows."""
    inputs = read_run_inputs(spark, data_dir)
    output = new_scratch_path(spark, "matches")
    ResumableRun(spark, output).advance(*inputs, instalments=2, stop_after=1)
    resumed_run = ResumableRun(spark, output)
    resumed_run.advance(*inputs, instalments=1)
    match_columns = ("match_date", "comp", "match_result", "opponent")
    return resumed_run.matches().select(*ROW_ORDER, *match_columns, *TEAM_TAGS)
