"""Tests for the page scanner, using synthetic, deliberately malformed HTML."""

import re
import time
from html import escape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_html_table
from touchline.operators.html_scan import scan_page

GRID_2X2 = [["a", "b"], ["c", "d"]]


def scan(html, as_browser=False):
    return [
        dict(
            zip(("comment_pos", "table_pos", "comment_ids", "id", "repairs"), metadata)
        )
        | {
            "header": [texts for section, _, texts, _ in rows if section == "thead"],
            "rows": [texts for section, _, texts, _ in rows if section != "thead"],
            "spans": [spans for *_, spans in rows],
        }
        for *metadata, rows in scan_page(html, as_browser)[0]
    ]


@pytest.mark.parametrize(
    "inside, rows",
    [
        ("<tr><td>a<td>b<tr><td>c<td>d", GRID_2X2),
        ("<TR><TD>a</TD><TD>b</TD></TR><tr><td>c</td><td>d</td></tr>", GRID_2X2),
        ("<td>a</td><td>b</td></tr><td>c<td>d", GRID_2X2),
        (
            "<tr><td><b>a</td></b><td>b</div></tr></tr><tr><td><i><b>c</i></b><td>d",
            GRID_2X2,
        ),
        (
            "<tr><td title='>' x=\"</td>\">a<!-- <td>x --><td>b<script><td>y</script>",
            [["a", "b"]],
        ),
        ('<tr><td>a<td>b<tr><td>c<td class="cut', [["a", "b"], ["c", ""]]),
        ("<tr><td>&nbsp;a<br>b \t c&amp;amp; 1 < 2\n", [["a b c&amp; 1 < 2"]]),
        ("<tr><td>a\n b", [["a  b"]]),
        (
            "<tr><td>a<b style='display : none'><b>x</b>y</b>b<td style=display:none>z",
            [["ab"]],
        ),
        ("<tr style=display:none><td>x<tr><td><img style=display:none>a", [["a"]]),
        ("<tr><td><p style=display:none>x<p>a", [["a"]]),
    ],
)
def test_extracts_cell_text(inside, rows):
    assert [table["rows"] for table in scan(f"<table>{inside}")] == [rows]


@pytest.mark.parametrize(
    "inside, rows, repairs",
    [
        ("<tr><td><b>a</b></td></tr></table>", [["a"]], ""),
        ("<tr><td>a</th>b</td></tr></table>", [["ab"]], "unmatched_end_tag"),
        ("<tr><td>a</td>b</tr></table>", [["a"]], "text_between_cells"),
        ("<td>a</td></tr></table>", [["a"]], "implied_row"),
        ("<tr><td><b>a</td></tr></table>", [["a"]], "implied_end_tag"),
        ("<tr><td>a</td></tr><table></table><tr><td>b", [["a"]], "unclosed_table"),
        ("<tr><td>a</td></tr><tr class='cut", [["a"]], "cut_off_tag unclosed_table"),
    ],
)
def test_browser_mode_applies_and_reports_repairs(inside, rows, repairs):
    (table,) = scan(f"<table>{inside}", as_browser=True)
    assert (table["rows"], table["repairs"]) == (rows, repairs.split())


def test_browser_mode_extends_unclosed_comment_to_end_of_page():
    (table,) = scan(f"<!-- --><!-- {make_html_table('h')}", as_browser=True)
    assert (table["comment_pos"], table["repairs"]) == (1, ["unclosed_comment"])


def test_nested_table_is_extracted_and_included_in_outer_cell_text():
    outer, inner = scan(
        f"<table><tr><td>x{make_html_table('h', 'a')}y</td><td>z</td></tr></table>"
    )
    assert (outer["table_pos"], outer["rows"]) == (0, [["xhay", "z"]])
    assert (inner["table_pos"], inner["header"], inner["rows"]) == (1, [["h"]], [["a"]])


def test_numbers_tables_per_comment_and_skips_blank_tables():
    table_html = make_html_table("h", attributes='data-id="x"')
    blank_html = make_html_table(["&nbsp;"])
    scanned_tables = scan(
        f"<!-- --><!--{blank_html}{table_html}{table_html}-->{table_html}<!-- never closed {table_html}"
    )
    positions = [
        (table["comment_pos"], table["table_pos"], table["comment_ids"])
        for table in scanned_tables
    ]
    assert positions == [
        (-1, 0, []),
        (-1, 1, []),
        (1, 0, ["x", "x"]),
        (1, 1, ["x", "x"]),
    ]


def test_span_attributes_are_returned_unparsed():
    outer, inner = scan(
        "<table><tr><td><table><tr><td>a<td colspan=2px>b<td rowspan=' &#50;'><td>"
    )
    assert (outer["spans"], inner["spans"]) == (
        [[]],
        [[None, ("2px", None), (None, " 2")]],
    )


def test_extracts_all_match_dates_from_malformed_pages(medium):
    pages = (
        pq.read_table(f"{medium.folder}/raw_pages.parquet")["html"]
        .drop_null()
        .to_pylist()
    )
    for html in pages:
        cells = {cell for table in scan(html) for row in table["rows"] for cell in row}
        assert set(re.findall(r">(\d{4}-\d\d-\d\d)<", html)) <= cells


@pytest.mark.parametrize(
    "junk", ["<!--", "<a x='", "<script>", "<", "<tr><td>", 'id="', "<b></i>"]
)
def test_scans_malformed_html_in_linear_time(junk):
    start_time = time.process_time()
    scan_page(f"<table>{junk * 40_000}")
    assert time.process_time() - start_time < 10


def test_extracts_links_only_from_marked_cells():
    html = """<table><tr><th k=v><a href=1>x</a><TD K="v" style="display:none"><a>y</a>
        <a href="2&amp;3"> A <b>B</b><td k=v>none<td><a href=4>z</a></table><!-- <td k=v> -->"""
    links = [(None, ["y"]), ("2&3", [" A ", "B"])]
    expected = [("th", "v", [("1", ["x"])]), ("td", "v", links), ("td", "v", [])]
    assert scan_page(html, mark="k")[1] == expected


word_strategy = st.text(
    st.characters(exclude_categories=("Cs", "Cc", "Z", "Cn")), max_size=6
)


@settings(deadline=None, database=None)
@given(
    rows=st.lists(st.lists(word_strategy, min_size=2, max_size=2), max_size=4),
    left_out=st.sets(
        st.sampled_from(["</td>", "</tr>", "</th>", "</tbody>", "</table>"])
    ),
)
def test_grid_round_trips_with_or_without_end_tags(rows, left_out):
    html = make_html_table("ab", *([escape(cell) for cell in row] for row in rows))
    for tag in left_out:
        html = html.replace(tag, "")
    assert [(table["header"], table["rows"]) for table in scan(html)] == [
        ([["a", "b"]], rows)
    ]


TAG_SOUP = (
    "<table> </table> <thead> <tfoot> <tr> </tr> <td> </td> <th> <br> </b> x &amp; <!-- --> "
    "<script> </script> <tr><td>a</td><th><b>b</b></th></tr> <tr><th></th></tr>"
).split() + [
    "\n",
    " ",
    "<td rowspan=2>",
    "<b style=display:none>",
    "<tbody style=display:none>",
]
TAG_SOUP += [
    "<td k=v>",
    "<a href=x>",
    '<tr><td k="&lt;"><a href="1">&gt;</a><a></a></td></tr>',
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TAG_SOUP), max_size=25), st.booleans())
def test_plain_row_fast_path_matches_slow_path(fragments, as_browser):
    html = "<table>" + "".join(fragments)
    slow_path_html = html.replace("<tr>", "<TR>")
    assert (
        scan_page(html, as_browser, "k")[0]
        == scan_page(slow_path_html, as_browser, "k")[0]
    )
    assert "</table>" in html or scan_page(html, mark="k") == scan_page(
        slow_path_html, mark="k"
    )
