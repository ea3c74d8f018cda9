"""Load saved CSV files into typed tables and repair saved standings."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_prepend,
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    nullif,
    trim,
)

from touchline.functions.headers import suffix_duplicate_names
from touchline.functions.parsing import (
    extract_number,
    cast_if_matches,
    iso_date,
    parse_iso_or_day_first_date,
)
from touchline.functions.teams import is_team_id
from touchline.functions.text import string_array_literal
from touchline.operators.column_dictionary import ColumnDictionary
from touchline.operators.column_types import (
    MAX_SCHEMA_COLUMNS,
    OVERFLOW,
    variant_object,
)
from touchline.operators.grids import (
    Field,
    disambiguate_names,
    first_seen_names,
    pick_columns,
    tag_rows,
    to_wide,
    with_fields,
)
from touchline.operators.joins import lookup_join
from touchline.operators.newest import keep_latest_per_key
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.csv_files import (
    RECORD_KEY,
    parse_records,
    filter_invalid_records,
    filter_valid_records,
    read_fields,
    read_files,
)
from touchline.sources.publication import Publication
from touchline.sources.stacked_csv import write_stacked
from touchline.sources.versioned import VersionedTable
from touchline.sources.worklist import TEAM_FIELDS


def _trim_to_null(text: Column) -> Column:
    return nullif(trim(text), lit(""))


def _parse_count(text: Column) -> Column:
    """Parse a count. Integer columns with nulls are often exported as floats, such as 4210.0."""
    return extract_number(text, r"\A([0-9]+)(\.0)?\z", "bigint")


_INJURY_TEXT = ("season", "league", "club", "player", "injury")
_INJURY_FIELDS = tuple(
    Field(name, name, _trim_to_null)
    for name in (*_INJURY_TEXT, "injured_on", "returned_on")
)
_MATCH_FIELDS = (
    Field("match_date", "Date", iso_date),
    Field("comp", "Comp"),
    Field("match_result", "Result"),
    Field("gf", "GF"),
    Field("opponent", "Opponent"),
    Field(
        "xg", "xG", lambda text: cast_if_matches(text, r"[0-9]+(\.[0-9]+)?", "double")
    ),
    Field("attendance", "Attendance", _parse_count),
    Field("team", "team"),
    Field("team_id", "team_id"),
)


def validate_injury_records(records: DataFrame) -> DataFrame:
    """Cast well-formed injury records and add a `verdict`: 'ok' or the validation error."""
    typed = pick_columns(records, _INJURY_FIELDS).withColumns(
        {
            "has_return": col("returned_on").isNotNull(),
            "injured_on": parse_iso_or_day_first_date(col("injured_on")),
            "returned_on": parse_iso_or_day_first_date(col("returned_on")),
        }
    )
    verdict_sql = """CASE WHEN player IS NULL THEN 'no_player'
                      WHEN club IS NULL THEN 'no_club'
                      WHEN injured_on IS NULL THEN 'bad_start'
                      WHEN has_return AND (returned_on IS NULL OR returned_on < injured_on)
                      THEN 'bad_return' ELSE 'ok' END"""
    return typed.withColumn("verdict", expr(verdict_sql)).selectExpr(
        *RECORD_KEY,
        *(field.name for field in _INJURY_FIELDS),
        "if(verdict = 'ok', datediff(returned_on, injured_on), NULL) AS days_out",
        "verdict",
    )


class FileLoader(ABC):
    """Loads each file once into a persistent `table` and a `quarantine` table.

    A file is marked as loaded only after both tables are written, and both are keyed by file.
    Retrying an interrupted load is therefore idempotent: it replaces its own rows without
    adding duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, f"{path}/table", ["file_id"])
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", ["file_id"])
        self._loaded = VersionedTable(spark, f"{path}/loaded_files", ["file_id"])

    def load(self, files: DataFrame) -> None:
        """Load `files` incrementally, skipping any `file_id` that is already loaded."""
        if self._loaded.exists():
            files = files.join(self._loaded.read(), "file_id", "left_anti")
            if files.isEmpty():
                return
        records = materialize(parse_records(files), "csv-records")
        accepted, rejected = self._sort_out(records)
        self.table.merge(accepted)
        self.quarantine.merge(rejected)
        self._loaded.merge(
            records.where("coalesce(record_pos, 0) = 0").select("file_id")
        )

    @abstractmethod
    def _sort_out(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the output of `parse_records` into accepted and quarantined rows."""


class InjuryFileLoader(FileLoader):
    """Loads injury files. Records without a player, a club or valid dates are quarantined."""

    def _sort_out(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        validated = validate_injury_records(filter_valid_records(records))
        malformed = filter_invalid_records(records).withColumnRenamed(
            "problem", "verdict"
        )
        rejected = validated.where("verdict != 'ok'").unionByName(
            malformed, allowMissingColumns=True
        )
        return validated.where("verdict = 'ok'"), rejected

    def judged_records(self) -> DataFrame:
        """Return all well-formed records, accepted or quarantined, with their `verdict`."""
        rejected = self.quarantine.read().where(
            "record_pos IS NOT NULL AND record IS NULL"
        )
        return self.table.read().unionByName(rejected.drop("record"))


class MatchFileLoader(FileLoader):
    """Loads match files, casting known columns and keeping the rest as named string columns.

    Headers that differ only in case need distinct column names. The header-to-column mapping is
    stored with the table and is append-only, so it stays stable across loads. Once there are
    `max_columns` string columns, additional headers become keys of the VARIANT column `overflow`.
    """

    COLUMNS = (*RECORD_KEY, *(field.name for field in _MATCH_FIELDS))

    def __init__(
        self, spark: SparkSession, path: str, max_columns: int = MAX_SCHEMA_COLUMNS
    ):
        super().__init__(spark, path)
        self._max_columns = max_columns
        self._headers = VersionedTable(spark, f"{path}/headers", ["header"])

    def text_columns(self) -> dict[str, str]:
        """Return the stored mapping from CSV header to string column name."""
        return dict(self._headers.read().collect()) if self._headers.exists() else {}

    def _sort_out(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        column_map = self.text_columns()
        typed_headers = [field.header for field in _MATCH_FIELDS]
        free_slots = self._max_columns - len(column_map)
        unmapped_headers = array_except(
            "names", string_array_literal([*typed_headers, *column_map])
        )
        candidates = first_seen_names(
            records.withColumn("names", unmapped_headers), "file_id"
        )
        candidates = candidates.orderBy("first_seen").take(max(free_slots, 0) + 1)
        if new_headers := [row.column_name for row in candidates[: max(free_slots, 0)]]:
            column_map |= zip(
                new_headers,
                disambiguate_names(
                    new_headers, [*self.COLUMNS, OVERFLOW, *column_map.values()]
                ),
            )
            pairs = arrays_zip(
                string_array_literal(column_map),
                string_array_literal(column_map.values()),
            )
            one_row = records.sparkSession.range(1, numPartitions=1)
            self._headers.replace(
                one_row.select(inline(pairs).alias("header", "column_name"))
            )
        rows = with_fields(filter_valid_records(records), _MATCH_FIELDS)
        keep_columns = self.COLUMNS
        if len(candidates) > len(new_headers):
            rows = _with_overflow_columns(rows, [*typed_headers, *column_map])
            keep_columns = (*keep_columns, OVERFLOW)
        return to_wide(rows, list(column_map), keep_columns).toDF(
            *keep_columns, *column_map.values()
        ), filter_invalid_records(records)


def _with_overflow_columns(rows: DataFrame, mapped_headers: Sequence[str]) -> DataFrame:
    """Pack the cells of unmapped headers into `overflow`, keeping the leftmost of any duplicates."""
    entry_sql = (
        "struct(name AS key, get(cells, int(array_position(names, name)) - 1) AS value)"
    )
    entries_sql = f"filter(transform(_others, name -> {entry_sql}), entry -> entry.value IS NOT NULL)"
    return (
        rows.withColumn(
            "_others", array_except("names", string_array_literal(mapped_headers))
        )
        .withColumn(OVERFLOW, expr(entries_sql))
        .withColumn(OVERFLOW, variant_object(col(OVERFLOW)))
    )


def backfill_team_ids(
    standings_files: DataFrame, worklist_files: DataFrame
) -> DataFrame:
    """Backfill missing team ids in saved standings with the last worklist id for each team name.

    Returns grid rows with the id filled in. `id_source` is 'file', 'lookup' or 'none'.
    """
    worklist_teams = read_fields(worklist_files, TEAM_FIELDS).where(
        is_team_id(col("team_id"))
    )
    worklist_teams = worklist_teams.selectExpr(
        *RECORD_KEY, "team_name AS squad", "team_id AS listed_id"
    )
    id_lookup = keep_latest_per_key(worklist_teams, ["squad"], RECORD_KEY).drop(
        *RECORD_KEY
    )
    fields = [Field("squad", "Squad"), Field("saved_id", "team_id")]
    records = with_fields(filter_valid_records(parse_records(standings_files)), fields)
    backfilled = lookup_join(records, id_lookup, ["squad"]).selectExpr(
        *RECORD_KEY,
        "squad",
        "coalesce(saved_id, listed_id) AS team_id",
        """CASE WHEN saved_id IS NOT NULL THEN 'file' WHEN listed_id IS NOT NULL THEN 'lookup'
                ELSE 'none' END AS id_source""",
        "names",
        "cells",
    )
    return tag_rows(backfilled, ["team_id"])


def repair_standings(
    standings_files: DataFrame, worklist_files: DataFrame, output_dir: str
) -> DataFrame:
    """Write saved standings, with all columns and backfilled team ids, as one CSV dataset.

    The dataset is written to `standings` under `output_dir`, with `file_id` as its first column.
    """
    repaired = materialize(
        backfill_team_ids(standings_files, worklist_files), "standings"
    )
    renamed_headers = expr(
        "transform(names, name -> if(name = 'file_id', 'saved file_id', name))"
    )
    rows = repaired.select(
        "file_id",
        suffix_duplicate_names(
            array_prepend(renamed_headers, "file_id"), avoid_clashes=True
        ).alias("names"),
        expr("array_prepend(cells, string(file_id)) AS cells"),
    )
    columns = ColumnDictionary(rows, "file_id")
    with Publication(rows.sparkSession, output_dir) as publication:
        write_stacked(columns.align(rows), columns, "", publication.stage("standings"))
    return repaired.drop("names", "cells")


def injury_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved injury files and return each record with its validation result."""
    loader = InjuryFileLoader(spark, new_scratch_path(spark, "injuries"))
    loader.load(read_files(spark, data_dir, "injuries"))
    return loader.judged_records()


def match_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved match files into one table and return its typed columns."""
    loader = MatchFileLoader(spark, new_scratch_path(spark, "matches"))
    loader.load(read_files(spark, data_dir, "matches"))
    return loader.table.read().select(*loader.COLUMNS)


def standings_id_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing team ids in saved standings files from the saved worklists."""
    standings, worklists = (
        read_files(spark, data_dir, name) for name in ("standings", "manifest")
    )
    return repair_standings(standings, worklists, new_scratch_path(spark, "standings"))
