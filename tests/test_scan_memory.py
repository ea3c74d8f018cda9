"""Test that the scanner keeps only a few pages in memory at a time, using synthetic pages."""

import weakref

import pytest

from tests.support import assert_rows_equal, make_df, make_html_table
from touchline.operators import html_scan
from touchline.operators.extract import extract_marked_cells, parse_pages

N_PAGES = 60


@pytest.fixture
def pages(spark):
    """Return a single partition of 100 kB pages, mixed with nulls and one 2 MB page."""

    def make_page(page_id):
        table = make_html_table(["Squad"], [page_id]).replace(
            "<td>", f'<td data-stat="{page_id}">'
        )
        return (
            table + " " * (2_000_000 if page_id == 30 else 100_000)
            if page_id % 7
            else None
        )

    rows = [(page_id, make_page(page_id)) for page_id in range(N_PAGES)]
    return make_df(spark, "page_id bigint, html string", rows).coalesce(1)


@pytest.fixture(autouse=True)
def room_for_ten_pages(monkeypatch):
    scan_page, result_refs = html_scan.scan_page, []

    class WeakReferenceableList(list):
        pass

    def scan_with_page_limit(*args):
        if sum(ref() is not None for ref in result_refs) >= 10:
            raise MemoryError("ten scanned pages are held already")
        tables, marked_cells = scan_page(*args)
        result_refs.append(weakref.ref(tables := WeakReferenceableList(tables)))
        return tables, marked_cells

    monkeypatch.setattr(html_scan, "scan_page", scan_with_page_limit)


def expected_page_numbers():
    return [
        (page_id, str(page_id) if page_id % 7 else None) for page_id in range(N_PAGES)
    ]


def test_parse_pages_uses_bounded_memory(pages):
    parsed_df = parse_pages(pages)
    assert_rows_equal(
        parsed_df.selectExpr("page_id", "get(tables, 0).lines[1].texts[0]"),
        expected_page_numbers(),
    )


def test_extract_marked_cells_uses_bounded_memory(pages):
    scanned_df = extract_marked_cells(pages, "data-stat")
    assert_rows_equal(
        scanned_df.selectExpr("page_id", "get(marked_cells, 0).mark"),
        expected_page_numbers(),
    )
