"""Tests for spans, header rows and collapsed columns on synthetic, deliberately malformed HTML."""

import random
import time
from tests.support import (
    assert_rows_equal,
    make_df,
    make_html_table,
    collect_sorted_rows,
)
from touchline.operators.extract import extract_tables, parse_pages, with_grids
from touchline.operators.grids import explode_by_column
from touchline.operators.locate import TableSpec, locate_tables
from touchline.plans.datasets import MATCHES_SPEC

GRIDS = {
    "<tfoot><tr><td>c<td>d</tfoot><tbody><tr><td>a<td>b": ["ab", "cd"],
    "<tr><th>h<tr><tr><th>a<td>b<tr><th>c": ["ab", "c"],
    "<tr><td rowspan=9 colspan=2>a<td>b<tr><td>c": ["aab", "aac"],
    "<tr><td rowspan=2>a<tfoot><tr><td>b": ["a", "b"],
    "<tr><td>a<td>b<td rowspan=2>c<tr><td>d": ["abc", "d_c"],
    "<tr><td rowspan=0>a<td rowspan=''>b<td rowspan=-3>c<tr><td>d": ["abc", "d"],
    "<tr><td colspan=0>a<td colspan=''>b<td colspan=-1 rowspan=2>c<td colspan=' +2'>d": [
        "bdd"
    ],
    "<tr><td colspan=2px>a<td colspan=all>b<td colspan=0 rowspan=0>c<tr><td>d": [
        "aabc",
        "d__c",
    ],
}


def make_pages_df(spark, html_pages):
    return make_df(spark, "page_id int, html string", enumerate(html_pages))


def make_wide_table_html(rng, cell_values):
    def make_row(tag):
        widths = rng.choices([2, 9, 25, 40], k=4)
        spans = (f"colspan={width} rowspan={rng.choice('112')}" for width in widths)
        cells = [
            f"<{tag} {rng.choice([span, ''])}>{rng.choice(cell_values)}"
            for span in spans
        ]
        return "<tr>" + "".join(cells[: rng.randrange(1, 5)])

    header = "".join(make_row("th") for _ in range(rng.randrange(3)))
    return f"<table><thead>{header}<tbody>{make_row('td')}{make_row('td')}</table>"


def test_expands_rowspan_and_colspan_into_grid(spark):
    grids_df = with_grids(
        extract_tables(
            make_pages_df(spark, [f"<table>{inner_html}" for inner_html in GRIDS])
        )
    )
    result = collect_sorted_rows(grids_df.select("page_id", "rows", "table.broken"))
    rendered_grids = [
        ["".join(cell or "_" for cell in row) for row in rows] for _, rows, _ in result
    ]
    assert rendered_grids == list(GRIDS.values())
    assert [is_broken for *_, is_broken in result] == [False] * 7 + [True]


def test_long_tables_with_rowspans_are_not_truncated(spark):
    n_rows = 100_000
    header = "<table><tr><th>Date<th>Comp"
    full_height_span = f"<tr><td rowspan={n_rows}>a<td>0" + "".join(
        f"<tr><td>{n}" for n in range(1, n_rows)
    )
    two_row_spans = "".join(
        f"<tr><td rowspan=2>a<td>{n}<tr><td>{n + 1}" for n in range(0, n_rows, 2)
    )
    located_df = locate_tables(
        parse_pages(
            make_pages_df(spark, [header + full_height_span, header + two_row_spans])
        ),
        MATCHES_SPEC,
    )
    expected = [["a", str(n)] for n in range(n_rows)]
    assert [(row.status, row.rows == expected) for row in located_df.collect()] == [
        ("ok", True)
    ] * 2


def test_short_names_of_collapsed_columns_are_unique(spark):
    html_pages = [
        f"<table><tr><th colspan=30>Pos<th>{n}<tr><th>a<tr><td colspan=60>x"
        for n in "b5"
    ]
    html_pages.append(html_pages[1].replace(">5", ">50"))
    spec = TableSpec("short", "absent", ["Pos"], drop_placeholders=True)
    located_df = locate_tables(parse_pages(make_pages_df(spark, html_pages)), spec)
    names_df = explode_by_column(located_df, "names", "column_name").select(
        "page_id", "col_pos", "column_name"
    )
    leading_names = ["Pos_a", "Pos", *(f"Pos.{n}" for n in range(1, 29))]
    trailing_names = [str(n) for n in range(31, 60)]
    expected = [
        [*leading_names, "b", *trailing_names],
        [*leading_names, "5", *trailing_names],
        [*leading_names, "50", *trailing_names],
    ]
    expected[2][50] = "50.1"
    assert_rows_equal(
        names_df, [(n, *column) for n in range(3) for column in enumerate(expected[n])]
    )


def test_oversized_pages_fail_fast_in_isolation_with_error_details(spark):
    header = "<table><tr><th>Date"
    html_pages = [
        make_html_table(["Date"], ["today"]),
        header + "<tr><td rowspan=2>a<td colspan=2>b<tr><td>c" * 5000,
        header + "<tr><td colspan=30000000>x" * 100,
        header + "<tr>" + "<td rowspan=99999>x" * 20_000 + "<tr><td>" * 20_000,
        header + "<th>" * 20_000 + "<tr><td colspan=20000>x" * 20_000,
        header + "<th>Unnamed: 3<tr><td colspan=30000000>x",
        "<table><td>some text" * 50_000,
    ]
    start_time = time.monotonic()
    located_df = locate_tables(
        parse_pages(make_pages_df(spark, html_pages)), MATCHES_SPEC
    )
    _, statuses, details = zip(
        *collect_sorted_rows(located_df.select("page_id", "status", "detail"))
    )
    assert statuses == ("ok", "ok", *["too_wide"] * 4, "parse_error")
    assert details[2].startswith("table 0 claims") and details[-1].startswith(
        "OverflowError: "
    )
    assert time.monotonic() - start_time < 120
