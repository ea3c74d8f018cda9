"""Tests for union by column name at any width: column dictionary, CSV export and typed tables."""

import hashlib
import json
import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.brute_force import runs
from tests.support import (
    assert_rows_equal,
    make_df,
    make_html_table,
    make_worklist_and_fetches,
    read_csv_folder,
    collect_sorted_rows,
)
from tests.test_layout import make_wide_table_html
from touchline.operators.column_dictionary import ColumnDictionary
from touchline.plans import leagues, raw_grids, team_runs
from touchline.plans.datasets import MATCHES_SPEC
from touchline.plans.file_loads import MatchFileLoader
from touchline.plans.page_csv import convert_pages_to_csv
from touchline.session import temporary_settings
from touchline.sources.stacked_csv import write_stacked


def make_wide_cell_table(header, width):
    return f'<table><tr><th>{header}</th></tr><tr><td colspan="{width}">x</td></tr></table>'


def compute_line_digests(folder):
    """Return the SHA-1 digests of the CSV header lines and data lines, reading in chunks."""
    header_digests, record_digests = set(), []
    for part_file in sorted(folder.glob("*.csv")):
        digests, digest = [], hashlib.sha1()
        with part_file.open("rb") as file:
            while chunk := file.readline(1 << 20):
                digest.update(chunk)
                if chunk.endswith(b"\n"):
                    digests.append(digest.digest())
                    digest = hashlib.sha1()
        header_digests.add(digests[0])
        record_digests += digests[1:]
    return header_digests, record_digests


def compute_expected_digest(prefix, field, width):
    """Return the SHA-1 digest of a line made of `prefix` and `width - 1` copies of `field`.

    If `field` ends with a space, each copy is followed by its 1-based index.
    """
    digest = hashlib.sha1(prefix.encode())
    for chunk_start in range(1, width, 100_000):
        indices = range(chunk_start, min(chunk_start + 100_000, width))
        is_numbered = field.endswith(" ")
        text = (
            field + field.join(map(str, indices))
            if is_numbered
            else field * len(indices)
        )
        digest.update(text.encode())
    digest.update(b"\n")
    return digest.digest()


def collect_overflow_values(df, *sort_keys):
    rows = collect_sorted_rows(df.selectExpr(*sort_keys, "to_json(overflow)"))
    return [text and json.loads(text) for *_, text in rows]


def test_many_column_names_are_ranked_across_partitions_without_collecting(
    spark, tmp_path, monkeypatch
):
    collected, collect = [], DataFrame.collect
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: collected.append(collect(df)) or collected[-1]
    )
    input_df = spark.range(30_000).selectExpr(
        "-id AS id",
        "array('same', concat('n,\"', id)) AS names",
        "array('a', string(id)) AS cells",
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        columns = ColumnDictionary(input_df, "id")
        aligned_df = columns.align(input_df.where("id > -3")).orderBy("id")
        assert write_stacked(aligned_df, columns, "", str(tmp_path)) == 3
    header, records = read_csv_folder(tmp_path)
    assert header == ["same", *(f'n,"{n}' for n in reversed(range(30_000)))]
    assert [record[-3:] for record in records] == [
        ["2", "", ""],
        ["", "1", ""],
        ["", "", "0"],
    ]
    assert {len(record) for record in records} == {30_001}
    assert len(str(collected)) < 200


def test_run_length_encoded_and_explicit_columns_align_by_name(spark, tmp_path):
    rng = random.Random(6)
    texts = ["Date", "Date", 'Date "a,b"', ""]
    html_pages = [make_wide_table_html(rng, texts) for _ in range(40)]
    html_pages[3:3] = [
        make_html_table(["Date", "Date.20", "Unnamed: 30", "Unnamed: 030"], "abcd")
    ]
    worklist, fetches = make_worklist_and_fetches(spark, *html_pages)
    team_runs.export_matches(worklist, fetches, str(tmp_path))
    tables = SimpleNamespace(
        team_manifest=worklist.collect(), team_pages=fetches.collect()
    )
    team_headers = [
        team.table.names for team in runs.run(tables, "matches") if team.table
    ]
    header = list(
        dict.fromkeys(
            name for names in team_headers for name in (*names, *runs.TEAM_COLUMNS)
        )
    )
    rows = [cells for _, cells in runs.stacked(tables, "matches")]
    records = [[cells.get(name) or "" for name in header] for cells in rows]
    assert read_csv_folder(tmp_path / "matches") == (header, records)


@pytest.mark.parametrize("width", [300_000, 30_000_000])
def test_match_export_keeps_all_columns_of_wide_and_normal_tables(
    spark, tmp_path, width
):
    inputs = make_worklist_and_fetches(
        spark, make_html_table(["Date"], ["today"]), make_wide_cell_table("Date", width)
    )
    run = team_runs.export_matches(*inputs, str(tmp_path))
    assert run.totals[0].n_ok == 2
    assert compute_line_digests(tmp_path / "matches") == (
        {compute_expected_digest("Date,team,team_id", ",Unnamed: ", width)},
        [
            compute_expected_digest("today,Team 0,0", ",", width),
            compute_expected_digest("x,Team 1,1", ",x", width),
        ],
    )


@pytest.mark.parametrize("width", [300_000, 30_000_000])
def test_standings_export_keeps_all_columns_of_wide_and_normal_tables(
    spark, tmp_path, width
):
    pages = enumerate(
        [make_html_table(["Rk"], ["1"]), make_wide_cell_table("Rk", width)]
    )
    fetches = [(n, str(n), "c", "s", datetime(2025, 1, 1), html) for n, html in pages]
    typed_df = leagues.export_standings(
        make_df(spark, "league_pages", fetches), str(tmp_path)
    )
    assert_rows_equal(typed_df.select("page_id", "rk"), [(0, 1), (1, None)])
    header_digests, record_digests = compute_line_digests(tmp_path / "standings")
    assert header_digests == {
        compute_expected_digest("Rk,comp_id,season,page_id", ",Unnamed: ", width)
    }
    assert set(record_digests) == {
        compute_expected_digest("1,c,s,0", ",", width),
        compute_expected_digest("x,c,s,1", ",x", width),
    }


def test_wide_table_is_written_separately_to_avoid_excessive_padding(spark, tmp_path):
    narrow_html = make_html_table(["Date"], *[["today"]] * 4000)
    worklist, fetches = make_worklist_and_fetches(
        spark, make_wide_cell_table("Date", 300_000), narrow_html
    )
    run = team_runs.TeamRun.from_fetches(worklist, fetches, MATCHES_SPEC)
    assert run.publish(str(tmp_path)) == {"matches": 4001}
    expected_narrow = (["Date", "team", "team_id"], [["today", "Team 1", "1"]] * 4000)
    assert read_csv_folder(tmp_path / "matches") == expected_narrow
    assert read_csv_folder(tmp_path / "matches_wide")[1] == [
        ["x"] * 300_000 + ["Team 0", "0"]
    ]
    team_runs.TeamRun(run.tables.where("team_seq = 1"), MATCHES_SPEC).publish(
        str(tmp_path)
    )
    assert not list((tmp_path / "matches_wide").iterdir())


def test_page_csv_expands_colspans_and_rejects_only_oversized_pages(spark):
    pages = make_df(
        spark,
        "html string",
        [(make_wide_cell_table("Date", n),) for n in (40, 30_000_000)],
    )
    csv_df = (
        convert_pages_to_csv(pages)
        .where("dataset = 'matches'")
        .select("status", "n_cols", "csv_text")
    )
    header = ",".join(["Date", *(f"Unnamed: {n}" for n in range(1, 40))])
    assert_rows_equal(
        csv_df,
        [("ok", 40, f"{header}\n{','.join('x' * 40)}\n"), ("too_wide", None, None)],
    )


def test_columns_over_schema_limit_keep_typed_values_in_overflow(spark):
    narrow_html = make_html_table(["Date", "overflow"], ["today", "own"])
    wide_html = "<table><tr><th>Date<tr><td>then<td colspan=30000000>7<td>1.5<td>TRUE<td>N/A<td>end"
    typed_df = team_runs.TeamRun.from_fetches(
        *make_worklist_and_fetches(spark, narrow_html, wide_html), MATCHES_SPEC
    ).typed(MATCHES_SPEC, 20)
    assert (
        typed_df.dtypes[-1] == ("Unnamed: 16", "bigint") and len(typed_df.columns) == 25
    )
    assert_rows_equal(
        typed_df.select("`overflow.1`", "Unnamed: 16"), [("own", None), (None, 7)]
    )
    trailing_values = {
        f"Unnamed: 3000000{n}": value for n, value in ((1, 1.5), (2, True), (4, "end"))
    }
    assert collect_overflow_values(typed_df, "team_seq") == [
        None,
        {"Unnamed: 17 .. Unnamed: 30000000": 7, **trailing_values},
    ]


def test_raw_grid_export_infers_schema_per_dataset(spark, tmp_path):
    datasets = enumerate(["ab", "cde"])
    grids = [
        (n, name, None, None, [[char] for char in name], [[*"123"]])
        for n, name in datasets
    ]
    schema_df = raw_grids.export_typed(
        make_df(spark, "table_grids", grids), str(tmp_path), 2
    )
    assert_rows_equal(
        schema_df.select("column_name", "data_type"), zip("abcde", ["bigint"] * 5)
    )
    narrow_df, wide_df = (
        spark.read.parquet(f"{tmp_path}/dataset-{name}") for name in ("ab", "cde")
    )
    assert narrow_df.columns == ["grid_id", "row_pos", "a", "b"]
    assert collect_overflow_values(wide_df) == [{"e": 3}]


def test_loader_writes_new_columns_to_overflow_at_column_limit(spark, tmp_path):
    csv_texts = ["GF,a\n1,x", "b,c,GF,d\ny,z,2,", "e,a\nv,w"]
    loader = MatchFileLoader(spark, str(tmp_path), max_columns=2)
    for n_files in (1, 2, 3):
        loader.load(
            make_df(
                spark, "file_id bigint, csv_text string", enumerate(csv_texts[:n_files])
            )
        )
    loaded_df = loader.table.read()
    expected = [("1", "x", None), ("2", None, "y"), (None, "w", None)]
    assert_rows_equal(loaded_df.select("gf", "a", "b"), expected)
    assert collect_overflow_values(loaded_df, "file_id") == [
        None,
        {"c": "z"},
        {"e": "v"},
    ]
