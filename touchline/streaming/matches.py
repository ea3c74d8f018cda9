"""Streaming jobs that incrementally update the match dataset and team season records."""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_json, inline, struct
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from touchline.analytics.matches import build_record_aggregates
from touchline.functions.parsing import iso_date
from touchline.operators.extract import parse_pages
from touchline.operators.grids import PAGE_GRID_COLUMNS
from touchline.operators.joins import salted_join
from touchline.operators.locate import locate_tables
from touchline.operators.newest import keep_latest_per_key
from touchline.operators.partitions import repartition_pages_if_enabled
from touchline.plans.current import MATCH_KEY, with_goals
from touchline.plans.datasets import MATCHES_SPEC, TEAM_TAGS, extract_match_rows
from touchline.plans.page_store import FETCH_ORDER
from touchline.plans.team_runs import ROW_ORDER
from touchline.scratch import new_scratch_path
from touchline.sources.bucketed import BucketedTable
from touchline.sources.tables import read_table, require_columns
from touchline.sources.versioned import VersionedTable
from touchline.sources.worklist import WORKLIST_COLUMNS
from touchline.streaming.job import StreamJob, cached


class MatchIngest(StreamJob):
    """Ingest each worklist team's matches from its latest page fetch containing a match table.

    Failed fetches are recorded in `failures` and leave stored matches intact. Late-arriving older
    fetches are ignored. A newer table replaces all of the team's rows, even if it is empty. Fetch
    metadata for each worklist entry is stored across `n_buckets` buckets, so a batch reads only the
    metadata buckets for its own keys and never scans the stored matches.
    """

    FEED = "team_pages"
    KEY = ("team_seq",)

    def __init__(
        self, spark: SparkSession, output: str, worklist: DataFrame, n_buckets: int = 8
    ):
        super().__init__(spark, output)
        require_columns(worklist, WORKLIST_COLUMNS, "the work list")
        self._lines = worklist.selectExpr(
            "team_seq", "team_name AS team", "team_id", "url"
        )
        self.failures = VersionedTable(spark, f"{output}/failures", ["page_id"])
        self._sources = BucketedTable(spark, f"{output}/sources", self.KEY, n_buckets)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def save(self, batch_df: DataFrame) -> None:
        tables_df = locate_tables(
            parse_pages(repartition_pages_if_enabled(batch_df)), MATCHES_SPEC
        )
        tables_df = tables_df.select(
            "url", *FETCH_ORDER, "status", "detail", *PAGE_GRID_COLUMNS
        )
        with cached(tables_df):
            self.failures.merge(
                tables_df.where("status != 'ok'").drop(*PAGE_GRID_COLUMNS)
            )
            valid_df = tables_df.where("status = 'ok'").drop("status", "detail")
            latest_df = keep_latest_per_key(valid_df, ["url"], FETCH_ORDER)
            candidates_df = salted_join(
                self._lines, latest_df, ["url"], "team_seq", "inner"
            )
            with cached(candidates_df):
                self._save_newer(candidates_df)

    def _save_newer(self, candidates_df: DataFrame) -> None:
        """Upsert each fetch unless the team already has the same or a newer one stored.

        Matches are written before their fetch metadata, so a failure between the two writes only
        causes the matches to be rewritten on retry.
        """
        metadata_cols = [*self.KEY, *FETCH_ORDER]
        fetch_version = struct(*FETCH_ORDER)
        if self.table.exists() and not self._sources.exists():
            self._sources.upsert(self.table.read().select(metadata_cols))
        metadata_df = self._sources.read_buckets(candidates_df.select(metadata_cols))
        stored_df = metadata_df.select("team_seq", fetch_version.alias("stored"))
        is_newer = col("stored").isNull() | (fetch_version > col("stored"))
        updates_df = (
            candidates_df.join(stored_df, "team_seq", "left")
            .where(is_newer)
            .drop("stored")
        )
        self._sources.upsert(self.table.merge(updates_df).select(metadata_cols))

    def read(self) -> DataFrame:
        return extract_match_rows(self.table.read())


class TeamRecords(StreamJob):
    """Maintain each team's season records from a stream with duplicate and corrected matches.

    The streaming state holds each team's latest row per match date. A batch reads state only for
    the teams it contains. Teams whose matches changed are fully reaggregated and saved, so a
    correction replaces the older row's contribution, even if it moves the match to another season
    or removes its result.
    """

    FEED = "match_logs"
    KEY = ("team_id",)
    _FACTS = "season string, match_result string, gf string, ga string"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # A version is (team_id, match_date, saved_at, row_id, facts), so newer ones sort later.
        def keep_latest_versions(versions: Iterable[tuple]) -> list[tuple]:
            return list({version[:2]: version for version in sorted(versions)}.values())

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Drop superseded rows before the shuffle to reduce skew from frequently saved teams."""
            for batch in batches:
                latest = keep_latest_versions(
                    zip(*(column.to_pylist() for column in batch.columns))
                )
                yield pa.record_batch(list(map(list, zip(*latest))), batch.schema)

        def update_team_state(
            key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            previous = current = (
                [(*key, *values) for values in zip(*state.get)] if state.exists else []
            )
            for pdf in batches:
                current = keep_latest_versions(
                    [*current, *pdf.itertuples(index=False, name=None)]
                )
            if current != previous:
                _, *columns = map(list, zip(*current))
                state.update(tuple(columns))
                yield pd.DataFrame({"team_id": key, "facts": [columns[-1]]})

        epoch_seconds_sql = (
            "cast(saved_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(20, 6))"
        )
        versions_df = stream_df.withColumn(
            "day", iso_date(col("match_date"))
        ).selectExpr(
            "team_id",
            "unix_date(day) AS match_date",
            f"bigint({epoch_seconds_sql} * 1000000) AS saved_at",
            "row_id",
            "to_json(struct(season, match_result, gf, ga)) AS facts",
        )
        versions_df = versions_df.dropna(subset=MATCH_KEY).fillna(
            -(2**62), ["saved_at", "row_id"]
        )
        state_schema = "days array<int>, saves array<bigint>, ids array<bigint>, facts array<string>"
        by_team = versions_df.mapInArrow(
            deduplicate_batches, versions_df.schema
        ).groupBy("team_id")
        output_schema = "team_id string, facts array<string>"
        timeout = GroupStateTimeout.NoTimeout
        return by_team.applyInPandasWithState(
            update_team_state, output_schema, state_schema, "update", timeout
        )

    def save(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            facts_df = batch_df.select("team_id", explode("facts").alias("facts"))
            matches_df = facts_df.select(
                "team_id", inline(array(from_json("facts", self._FACTS)))
            )
            records_df = (
                with_goals(matches_df)
                .groupBy("season", "team_id")
                .agg(*build_record_aggregates())
            )
            # Key-only rows ensure the merge clears stored records for teams that no longer have any.
            self.table.merge(
                records_df.unionByName(
                    batch_df.select("team_id"), allowMissingColumns=True
                )
            )

    def read(self) -> DataFrame:
        return self.table.read().where("played > 0")


def stream_match_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored team page fetches as a stream and return the worklist teams' matches."""
    worklist = read_table(spark, data_dir, "team_manifest")
    matches_df = MatchIngest(
        spark, new_scratch_path(spark, "match-ingest"), worklist
    ).replay(data_dir)
    match_cols = ("match_date", "comp", "match_result", "gf", "ga", "opponent")
    return matches_df.select(*ROW_ORDER, "page_id", *match_cols, *TEAM_TAGS)


def stream_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay saved matches as a stream and return each team's record per season."""
    return TeamRecords(spark, new_scratch_path(spark, "team-records")).replay(data_dir)
