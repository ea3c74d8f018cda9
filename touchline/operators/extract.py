"""Extract tables, links and comments from stored HTML pages.

Each operator takes a DataFrame with an `html` column, processes pages without a shuffle, and passes
all other columns through. Operators that scan pages in Python also limit the session's Arrow batch
size; see `limit_arrow_batch_size`.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    explode,
    get,
    posexplode,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from touchline.functions import layout
from touchline.functions.headers import number_slots, build_slot_names
from touchline.functions.markup import extract_html_comments, contains_table_tag
from touchline.functions.spans import read_tables
from touchline.functions.text import strip_white_space
from touchline.operators import html_scan
from touchline.operators.grids import evaluate_once
from touchline.session import limit_arrow_batch_size

# Pickle the scanner by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(html_scan)

VISIBLE = -1

# As Python objects, scanned pages use many times the memory of their HTML. Flush results after
# this many input bytes, regardless of the incoming batch size.
_CHUNK_BYTES = 1 << 19

_RAW_PAGE_SCHEMA = """struct<
    tables array<struct<
        comment_pos int, table_pos int, comment_ids array<string>, table_id string,
        repairs array<string>,
        rows array<struct<
            section string, tags array<string>, texts array<string>,
            spans array<struct<colspan string, rowspan string>>
        >>
    >>,
    marked_cells array<struct<
        tag string, mark string, links array<struct<href string, pieces array<string>>>
    >>,
    error string
>"""


def _scan(pages: DataFrame, as_browser: bool, mark: str | None) -> DataFrame:
    limit_arrow_batch_size(pages.sparkSession)
    spark_type = DataType.fromDDL(_RAW_PAGE_SCHEMA)
    arrow_type = to_arrow_type(spark_type)
    scan_page = html_scan.scan_page

    def try_scan_page(page: pa.Scalar) -> tuple:
        try:
            return (
                *scan_page(str(page.as_buffer(), "utf-8", "replace"), as_browser, mark),
                None,
            )
        except Exception as error:
            return [], [], f"{type(error).__name__}: {error}"

    @arrow_udf(spark_type)
    def scan_html(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunk, n_bytes = [], 0
            for page in batch:
                if n_bytes >= _CHUNK_BYTES:
                    yield pa.array(chunk, arrow_type)
                    chunk, n_bytes = [], 0
                chunk.append(try_scan_page(page) if page.is_valid else None)
                n_bytes += page.as_buffer().size if page.is_valid else 0
            yield pa.array(chunk, arrow_type)

    # Mark the UDF as nondeterministic. Otherwise Catalyst inlines it into every filter on its
    # result, and each copy parses the page again.
    scanned = pages.withColumn("_page", scan_html.asNondeterministic()("html")).drop(
        "html"
    )
    return scanned.select("*", "_page.marked_cells") if mark else scanned


def parse_pages(
    pages: DataFrame, as_browser: bool = False, mark: str | None = None
) -> DataFrame:
    """Replace `html` with a much smaller array of parsed `tables`; null HTML yields null.

    Tables are produced by `read_tables`. Visible tables come first and have `comment_pos` -1.
    `comment_ids` holds the values following id=" anywhere in a table's comment, and `repairs` lists
    its markup errors. Hidden elements and tables without text are skipped. A page that fails to
    parse for any reason has no tables and a message in `error`; other pages are unaffected.

    With `as_browser`, raw pages are parsed according to the HTML standard: an unclosed comment
    extends to the end, a table outside any cell closes the open table, and truncated tags and text
    between cells are dropped. With `mark`, the same scan also returns `marked_cells`.
    """
    tables = F.expr(read_tables("_page.tables", as_browser))
    scanned = _scan(pages, as_browser, mark)
    return scanned.select(
        "*", "_page.error", evaluate_once(tables).alias("tables")
    ).drop("_page")


def extract_tables(pages: DataFrame, as_browser: bool = False) -> DataFrame:
    """Return one row per `table` found by `parse_pages`."""
    parsed = parse_pages(pages, as_browser)
    return parsed.withColumn("table", explode("tables")).drop("tables", "error")


def with_grids(
    tables: DataFrame,
    drop_placeholders: str = "false",
    max_bytes: int = layout.MAX_TEXT_BYTES,
) -> DataFrame:
    """Convert each `table` to a grid with `n_levels` header levels and `n_slots` names.

    Blank rows in a multi-row header are ignored. The grid is null if the table is null, would
    expand to more than `max_bytes` of text, or has spans so expensive to resolve that it would
    delay other pages.
    """
    lines = "table.lines"
    n_header_rows = "table.n_header_rows"
    header_lines = f"slice({lines}, 1, {n_header_rows})"
    numbers_are_names = drop_placeholders != "false"
    steps = {
        "_covers": layout.compute_line_layouts(lines),
        "_shape": layout.table_shape(lines, "_covers"),
        "_folded": layout.compute_compressed_edges(
            "_shape", header_lines, numbers_are_names
        ),
        "_edges": layout.select_edges_within_limits(
            "_shape", "_folded", f"size({lines})", max_bytes
        ),
        "_filled": layout.fill_line_slots(lines, "_covers", "_edges"),
        "_levels": f"""filter(slice(_filled, 1, {n_header_rows}),
            level -> {n_header_rows} = 1 OR exists(level, text -> text != ''))""",
        # The generator blocks predicate pushdown into the steps above; see `evaluate_once`.
        "_grid": f"""explode(array(named_struct(
            'n_levels', array_size(_levels),
            'names', {build_slot_names("_levels", "_edges", drop_placeholders)},
            'edges', if(element_at(_edges, -1) >= size(_edges), _edges, NULL),
            'rows', slice(_filled, {n_header_rows} + 1, size(_filled)))))""",
    }
    for name, expr in steps.items():
        tables = tables.selectExpr("*", f"{expr} AS {name}")
    return tables.select(
        "*",
        "_grid.n_levels",
        F.expr("array_size(_grid.names) AS n_slots"),
        number_slots("_grid.names", "_grid.edges").alias("names"),
        "_grid.edges",
        "_grid.rows",
    ).drop(*steps)


def extract_comments(pages: DataFrame) -> DataFrame:
    """Return one row per HTML comment, with `comment_pos`, `comment_text` and `has_table`."""
    comments = posexplode(extract_html_comments("html")).alias(
        "comment_pos", "comment_text"
    )
    return (
        pages.select("*", comments)
        .drop("html")
        .withColumn("has_table", contains_table_tag(col("comment_text")))
    )


def extract_marked_cells(pages: DataFrame, mark: str) -> DataFrame:
    """Replace `html` with `marked_cells`, the cells outside comments that have attribute `mark`.

    Each entry holds its `tag`, the attribute value as `mark`, and all `links`, including hidden ones.
    """
    return _scan(pages, False, mark).drop("_page")


def first_links(mark_value: str, href_part: str) -> Column:
    """Return the first link matching `href_part` for each td in `marked_cells` with `mark_value`.

    Each result is a struct of `href` and `link_text`, both null if no link matches. The link's text
    nodes are stripped individually and concatenated without a separator.
    """

    def get_first_link(cell: Column) -> Column:
        link = get(
            F.filter(cell["links"], lambda link: link["href"].contains(href_part)), 0
        )
        text = array_join(transform(link["pieces"], strip_white_space), "")
        return struct(link["href"].alias("href"), text.alias("link_text"))

    matching_cells = F.filter(
        "marked_cells",
        lambda cell: (cell["mark"] == mark_value) & (cell["tag"] == "td"),
    )
    return transform(matching_cells, get_first_link)
