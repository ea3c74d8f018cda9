"""Tests for the diagnostics on failed teams and salvaged tables. All HTML is synthetic."""

import logging

from pyspark.sql.functions import lit

from tests.support import (
    make_df,
    make_html_table,
    make_worklist_and_fetches,
    read_csv_folder,
    collect_sorted_rows,
)
from touchline.operators import html_scan
from touchline.plans.datasets import MATCHES_SPEC
from touchline.plans.diagnosis import diagnose_failures
from touchline.plans.salvage import export_salvage
from touchline.plans.team_runs import collect_tables, build_run_status


def test_reports_root_cause_of_each_failure(spark, monkeypatch, caplog):
    original_scan_page = html_scan.scan_page

    def faulty_scan_page(html, *args):
        return {}["unforeseen"] if html == "trap" else original_scan_page(html, *args)

    monkeypatch.setattr(html_scan, "scan_page", faulty_scan_page)
    inputs = make_worklist_and_fetches(
        spark,
        make_html_table(["Date"], ["today"]),
        "<title>Slow &amp; steady</title>",
        "<!-- --><!-- <table id=log><tr><td rowspan=' two'>x -->",
        make_html_table(["Other"]) + f"<table><tr><th colspan={10**12}>Date",
        "trap",
    )
    with caplog.at_level(logging.INFO, "touchline"):
        failures = collect_sorted_rows(
            diagnose_failures(*inputs, MATCHES_SPEC).select(
                "team_seq", "cause", "detail"
            )
        )
    span_error = 'table 0 in comment 1 (id log) has rowspan=" two", which is no integer'
    table_criteria = 'in a comment with id="matchlogs_for" or visible with any of Date, Comp, Round, Venue'
    assert failures == [
        (1, "no_table", 'the page "Slow & steady" has no table'),
        (2, "bad_span", span_error),
        (3, "no_keyword", f"table 0 is not {table_criteria}, Result in its header"),
        (3, "too_wide", "table 1 claims more cells than can be laid out"),
        (4, "no_table", "the page could not be read: KeyError: 'unforeseen'"),
    ]
    assert "matches: 4 teams failed" in caplog.text
    status_rows = collect_sorted_rows(
        build_run_status(collect_tables(*inputs, MATCHES_SPEC)).select(
            "team_seq", "detail"
        )
    )
    expected_details = [
        None,
        "the page has no table",
        span_error,
        failures[3][2],
        "KeyError: 'unforeseen'",
    ]
    assert status_rows == list(enumerate(expected_details))


def test_salvage_reports_repairs_and_unrecoverable_pages(spark, tmp_path):
    html_pages = [
        "<table><td colspan=2px>a</td>b</tr></table>",
        make_html_table("h"),
        "Slow down",
        None,
    ]
    pages_df = make_df(spark, "page_id bigint, html string", enumerate(html_pages))
    cells_df = export_salvage(pages_df.withColumn("source", lit("raw")), str(tmp_path))
    assert collect_sorted_rows(cells_df.select("page_id", "col_pos", "cell")) == [
        (0, 0, "a"),
        (0, 1, "a"),
    ]
    repairs = [row[-2] for row in sorted(read_csv_folder(tmp_path / "repairs")[1])]
    assert repairs == ["implied_row odd_span text_between_cells", ""]
    assert sorted(read_csv_folder(tmp_path / "lost_pages")[1]) == [
        ["raw", "1", "no row has a value"],
        ["raw", "2", "the page has no table"],
        ["raw", "3", "the fetch has no html"],
    ]
