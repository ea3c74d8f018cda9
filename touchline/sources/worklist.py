"""Work lists, which specify the team pages to process and their order."""

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import InputError
from touchline.operators.grids import Field, pick_columns
from touchline.operators.numbering import add_row_numbers
from touchline.sources.csv_files import RECORD_KEY, filter_valid_records, load_records
from touchline.sources.csv_folder import read_csv_text, write_csv
from touchline.sources.tables import require_columns

TEAM_COLUMNS = ("team_name", "team_id", "url")
WORKLIST_COLUMNS = ("team_seq", *TEAM_COLUMNS)
TEAM_FIELDS = tuple(Field(name, name) for name in TEAM_COLUMNS)


def read_worklist(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV work list with IDs as strings. If absent, `team_seq` follows file order."""
    worklist = read_csv_text(spark, path)
    require_columns(worklist, TEAM_COLUMNS, f"the work list {path}")
    if "team_seq" not in worklist.columns:
        records = pick_columns(
            filter_valid_records(load_records(spark, path)), TEAM_FIELDS
        )
        worklist = add_row_numbers(records, RECORD_KEY, "team_seq")
    return worklist.selectExpr("bigint(team_seq) AS team_seq", *TEAM_COLUMNS)


def validate_team_seq(worklist: DataFrame) -> None:
    """Raise `InputError` if `team_seq` has null or duplicate values, e.g. after manual edits."""
    require_columns(worklist, WORKLIST_COLUMNS, "the work list")
    n_invalid = worklist.selectExpr("count(*) - count(DISTINCT team_seq)").first()[0]
    if n_invalid:
        raise InputError(
            f"{n_invalid} lines of the work list have no team_seq of their own"
        )


def write_worklist(worklist: DataFrame, path: str, *extra_columns: str) -> None:
    """Overwrite `path` with a CSV work list that round-trips through `read_worklist`."""
    write_csv(worklist.select(*WORKLIST_COLUMNS, *extra_columns), path)


def limit_teams(worklist: DataFrame, max_teams: int | None) -> DataFrame:
    """Return the first `max_teams` rows for a trial run; 0 or None means no limit."""
    require_columns(worklist, WORKLIST_COLUMNS, "the work list")
    if max_teams is not None and max_teams < 0:
        raise InputError(f"the team limit must not be negative, but is {max_teams}")
    return worklist.orderBy("team_seq").limit(max_teams) if max_teams else worklist
