"""Locate a dataset's table among the tables parsed from a page."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    exists,
    expr,
    flatten,
    forall,
    get,
    inline,
    lit,
    struct,
)

from touchline.functions.layout import MAX_TEXT_BYTES
from touchline.operators.extract import VISIBLE, with_grids
from touchline.operators.grids import PAGE_GRID_COLUMNS

OK = "ok"
PAGE_MISSING = "page_missing"
PARSE_ERROR = "parse_error"
TABLE_NOT_FOUND = "table_not_found"
STATUS_TOO_WIDE = "too_wide"

NO_HTML_DETAIL = "no fetch of this address has html"


@dataclass(frozen=True)
class TableSpec:
    """Match criteria for a dataset's table: an id in an HTML comment, or else header keywords.

    `table_id` may be a column when the id varies by page. `match_all` requires every keyword
    instead of any. `salvage` also accepts malformed tables, interpreted as a browser would.
    `drop_placeholders` omits blank header levels from the column names.
    """

    dataset: str
    table_id: str | Column
    keywords: Sequence[str]
    match_all: bool = False
    salvage: bool = False
    drop_placeholders: bool = False


def find_table_in_comments(tables: Column, table_id: str | Column) -> Column:
    """Return the first table whose enclosing HTML comment contains id="`table_id`"."""
    return get(
        F.filter(tables, lambda t: array_contains(t["comment_ids"], table_id)), 0
    )


def has_keywords(
    table: Column, keywords: Sequence[str], match_all: bool = False
) -> Column:
    """Check whether any keyword (or every keyword, with `match_all`) occurs in a header cell.

    This is a case-sensitive substring match, so 'Pos' also matches 'Poss'.
    """
    header_cells = flatten(F.slice(table["lines"], 1, table["n_header_rows"])["texts"])
    return (forall if match_all else exists)(
        lit(list(keywords)),
        lambda keyword: exists(header_cells, lambda cell: cell.contains(keyword)),
    )


def find_table_by_headers(
    tables: Column, keywords: Sequence[str], match_all: bool = False
) -> Column:
    """Return the first visible table that satisfies `has_keywords`."""

    def is_match(table: Column) -> Column:
        return (table["comment_pos"] == VISIBLE) & has_keywords(
            table, keywords, match_all
        )

    return get(F.filter(tables, is_match), 0)


def filter_tables_with_valid_spans(tables: Column) -> Column:
    """Filter out tables with a non-integer colspan or rowspan."""
    return F.filter(tables, lambda table: ~table["broken"])


def choose_table(tables: Column, spec: TableSpec) -> Column:
    """Return the table matching `spec`, or null if the page has none."""
    candidates = tables if spec.salvage else filter_tables_with_valid_spans(tables)
    return coalesce(
        find_table_in_comments(candidates, spec.table_id),
        find_table_by_headers(candidates, spec.keywords, spec.match_all),
    )


def table_label_sql(table: str) -> str:
    """Build SQL for a table's location label, e.g. 'table 0 in comment 2 (id stats)'."""
    return f"""concat_ws(' ', 'table', {table}.table_pos,
        if({table}.comment_pos = {VISIBLE}, NULL, concat('in comment ', {table}.comment_pos)),
        concat('(id ', {table}.table_id, ')'))"""


def span_error_sql(table: str) -> str:
    """Build SQL for an error message naming a table and its invalid span; null for valid tables."""
    span = f"""{table}.bad_span.name, '="', {table}.bad_span.value, '"'"""
    return f"concat({table_label_sql(table)}, ' has ', {span}, ', which is no integer')"


def describe_spec(spec: TableSpec) -> Column:
    """Return a human-readable description of the match criteria in `spec`."""
    keyword_text = f"{'all' if spec.match_all else 'any'} of {', '.join(spec.keywords)}"
    suffix = lit(f'" or visible with {keyword_text} in its header')
    return concat_ws("", lit('in a comment with id="'), lit(spec.table_id), suffix)


def locate_tables(
    parsed_df: DataFrame, *specs: TableSpec, max_bytes: int = MAX_TEXT_BYTES
) -> DataFrame:
    """Replace each page's `tables` and `error` with one row per spec, even if no table matches.

    Each row has `dataset`, `status` and the failure reason in `detail`. Rows with status 'ok' also
    have the table's `comment_pos`, `table_pos`, `broken`, `n_body_rows` and grid. The status is
    'too_wide' if `with_grids` cannot lay out the matched table given `max_bytes`.
    """
    spec_structs = [
        struct(
            lit(spec.dataset).alias("dataset"),
            lit(spec.drop_placeholders).alias("_short_names"),
            describe_spec(spec).alias("_wanted"),
            choose_table(col("tables"), spec).alias("table"),
        )
        for spec in specs
    ]
    span_errors = (
        f"transform(filter(tables, one -> one.broken), one -> {span_error_sql('one')})"
    )
    passthrough_cols = [
        parsed_df[name] for name in parsed_df.columns if name not in ("tables", "error")
    ]
    selected_df = parsed_df.selectExpr(
        "*",
        "array_size(tables) AS _n_tables",
        f"coalesce(error, get({span_errors}, 0)) AS _fault",
    ).select(*passthrough_cols, "_n_tables", "_fault", inline(array(*spec_structs)))
    short_names = (
        "_short_names" if any(spec.drop_placeholders for spec in specs) else "false"
    )
    too_wide_detail = f"concat({table_label_sql('`table`')}, ' claims more cells than can be laid out')"
    status_rules = [
        ("rows IS NOT NULL", OK, "NULL"),
        ("`table` IS NOT NULL", STATUS_TOO_WIDE, too_wide_detail),
        ("_n_tables IS NULL", PAGE_MISSING, f"'{NO_HTML_DETAIL}'"),
        ("_fault IS NOT NULL", PARSE_ERROR, "_fault"),
        ("_n_tables = 0", TABLE_NOT_FOUND, "'the page has no table'"),
        ("true", TABLE_NOT_FOUND, "concat('no table of ', _n_tables, ' is ', _wanted)"),
    ]
    status_cases = " ".join(
        f"WHEN {condition} THEN '{status}'" for condition, status, _ in status_rules
    )
    detail_cases = " ".join(
        f"WHEN {condition} THEN {reason}" for condition, _, reason in status_rules
    )
    metadata_fields = ("comment_pos", "table_pos", "broken", "n_body_rows")
    return with_grids(selected_df, short_names, max_bytes).select(
        *passthrough_cols,
        "dataset",
        expr(f"CASE {status_cases} END AS status"),
        expr(f"CASE {detail_cases} END AS detail"),
        *(
            expr(f"if(rows IS NOT NULL, `table`.{field}, NULL) AS {field}")
            for field in metadata_fields
        ),
        *PAGE_GRID_COLUMNS,
    )
