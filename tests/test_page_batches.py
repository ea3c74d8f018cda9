"""Pages reach Python a few megabytes at a time. The padded pages are made up for the test."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.support import make_arrow_table, assert_rows_equal, make_df, make_html_table
from tests.test_reports import BRUTE_FORCE_REPORTS
from touchline.catalog import REPORTS
from touchline.operators.extract import parse_pages
from touchline.session import temporary_settings

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
PADDING = " " * 3_000_000
# Spark ends a batch with the page that takes it over 8 MB.
MAX_BATCH_BYTES = 8_000_000 + len(PADDING)

PAGE_REPORTS = [
    "top_scorer_split",
    "club_season_dataset",
    "league_team_ids",
    "resume_match_run",
    "match_archive_export",
    "league_to_datasets_run",
    "header_keyword_audit",
    "all_players",
    "stream_match_ingest",
    "match_page_changes",
    "standings_validation",
    "manifest_merge",
    "standings_all_columns",
    "standings_reconciliation",
]


@pytest.fixture(scope="module")
def padded(built, tmp_path_factory):
    """The built tables, with white space that changes no result before every page with a table."""

    def pad(html):
        return PADDING + html if html and "<table" in html else html

    folder = tmp_path_factory.mktemp("padded-tables")
    odd_tables.write(folder)
    for name in ("league_pages", "team_pages"):
        pages = [
            {**vars(page), "html": pad(page.html)} for page in getattr(built, name)
        ]
        pq.write_table(make_arrow_table(name, pages), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def batch_sizes(spark, monkeypatch, tmp_path):
    """List the bytes of the scanner's batches, in a session that has not chosen their size."""
    arrow_udf, log = F.arrow_udf, tmp_path / "batches"

    def watch(function):
        def watched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                with log.open("a") as file:
                    file.write(f"{batch.nbytes}\n")
                yield from function([batch])

        return watched if function.__name__ == "scan_html" else function

    monkeypatch.setattr(
        F, "arrow_udf", lambda kind: lambda udf: arrow_udf(watch(udf), kind)
    )
    spark.conf.unset(BATCH_BYTES_CONF)
    return lambda: [int(size) for size in log.read_text().split()]


@pytest.mark.parametrize("name", PAGE_REPORTS)
def test_report_gets_its_pages_in_small_batches(
    spark, built, padded, batch_sizes, name
):
    report = REPORTS[name]
    brute_force = BRUTE_FORCE_REPORTS.get(name)
    expected = (
        brute_force(built) if brute_force else report(spark, built.folder).collect()
    )
    assert_rows_equal(report(spark, padded).drop("detail"), expected)
    assert max(batch_sizes()) <= MAX_BATCH_BYTES < sum(batch_sizes())


def test_a_batch_size_that_the_session_has_chosen_is_kept(spark, batch_sizes):
    pages = make_df(
        spark, "html string", [(PADDING + make_html_table(["Squad"], ["A"]),)] * 3
    )
    with temporary_settings(spark, {BATCH_BYTES_CONF: "1000000"}):
        assert_rows_equal(
            parse_pages(pages.coalesce(1)).selectExpr("size(tables)"), [(1,)] * 3
        )
    assert len(batch_sizes()) == 3
