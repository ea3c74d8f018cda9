from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, make_html_table, read_csv_folder
from touchline.catalog import REPORTS
from touchline.cli import main
from touchline.streaming.fetches import FetchHealth


def run(command: str) -> int:
    return main(command.split())


def test_list_prints_one_line_per_report(capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        REPORTS
    )


@pytest.mark.usefixtures("spark")
def test_ingests_html_and_exports_matches_csv(tmp_path):
    valid_html = make_html_table(["Date", "Crowd"], ["2025-01-01", "1,200"])
    malformed_html = valid_html.replace("<td>", "<td colspan=x>")
    (tmp_path / "elm.html").write_text(malformed_html)
    (tmp_path / "listing.csv").write_text("file_name,page_id,url\nelm.html,1,elm\n")
    (tmp_path / "teams.csv").write_text(
        "team_name,team_id,url\nElm,00123456,elm\nOak,1,oak\n"
    )
    pages_dir = tmp_path / "pages"
    output_dir = tmp_path / "out"
    listing_path = tmp_path / "listing.csv"
    assert (
        run(
            f"ingest-html --folder {tmp_path} --listing {listing_path} --output {pages_dir}"
        )
        == 0
    )
    export_command = f"export matches --worklist {tmp_path}/teams.csv --team-pages {pages_dir} --output {output_dir}"
    assert run(export_command) == 1
    assert run(f"{export_command} --salvage") == 0
    expected = ["Date", "Crowd", "team", "team_id"], [
        ["2025-01-01", "1200", "Elm", "00123456"]
    ]
    assert read_csv_folder(output_dir / "matches") == expected


@pytest.mark.usefixtures("spark")
def test_report_writes_csv(small, tmp_path):
    assert (
        run(
            f"report match_report_preview --data {small.folder} --output {tmp_path} --csv"
        )
        == 0
    )
    assert len(read_csv_folder(tmp_path)[1]) == 10
    assert run(f"report absent --data {small.folder}") == 1


@pytest.mark.usefixtures("spark")
def test_rejects_worklist_with_null_or_duplicate_team_seq(tmp_path, caplog):
    (tmp_path / "teams.csv").write_text(
        "team_seq,team_name,team_id,url\n1,A,a,u\n1,B,b,v\n,C,c,w"
    )
    assert (
        run(f"resume --worklist {tmp_path} --team-pages unread --output {tmp_path}/out")
        == 1
    )
    assert "2 lines of the work list" in caplog.text


def test_stream_processes_landing_folder(spark, small, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(
        make_arrow_table("team_pages", map(vars, small.team_pages)),
        tmp_path / "in" / "a",
    )
    assert run(f"stream health --landing {tmp_path}/in --output {tmp_path}/out") == 0
    hourly_df = FetchHealth(spark, f"{tmp_path}/out").read()
    assert hourly_df.groupBy().sum("n_fetches").first()[0] == len(small.team_pages)
    assert run(f"read {tmp_path}/out --job health --output {tmp_path}/csv --csv") == 0
    assert len(read_csv_folder(tmp_path / "csv")[1]) == hourly_df.count()


@pytest.mark.usefixtures("spark")
def test_export_and_read_use_latest_page_in_store(tmp_path):
    (tmp_path / "teams.csv").write_text("team_seq,team_name,team_id,url\n0,Elm,e,elm\n")
    store_dir = tmp_path / "store"
    output_dir = tmp_path / "out"
    for day in (1, 2):
        fetch = (day, "elm", datetime(2025, 1, day), make_html_table(["Date"], [day]))
        fetches_path = tmp_path / f"{day}.parquet"
        pq.write_table(make_arrow_table("team_pages", [fetch]), fetches_path)
        assert (
            run(
                f"store-pages --fetches {fetches_path} --source team_pages --output {store_dir}"
            )
            == 0
        )
    common_args = f"--worklist {tmp_path}/teams.csv --team-pages {store_dir} --output {output_dir}"
    for command, folder in (("export matches", "matches"), ("trial", "trial/matches")):
        assert run(f"{command} {common_args}") == 0
        assert read_csv_folder(output_dir / folder)[1] == [["2", "Elm", "e"]]
    assert run(f"read {store_dir} --output {tmp_path}/pages --csv") == 0
    assert len(read_csv_folder(tmp_path / "pages")[1]) == 1
    assert (
        run(f"diagnose {common_args}") == 0
        and run(f"finish --output {output_dir}") == 0
    )
    assert [row[5] for row in read_csv_folder(output_dir / "diagnosis")[1]] == [
        "no_keyword"
    ]


@pytest.mark.usefixtures("spark")
def test_exports_single_page_to_csv_without_worklist(tmp_path, caplog):
    (tmp_path / "elm.html").write_text(
        make_html_table(["Player", "Note"], ["Zoë", 'a "b", c'])
    )
    assert run(f"page {tmp_path}/elm.html --output {tmp_path}/out --describe") == 0
    (part_file,) = (tmp_path / "out").glob("*/part-*")
    assert part_file.parent.name == "players"
    assert part_file.read_text(encoding="utf-8") == 'Player,Note\nZoë,"a ""b"", c"\n'
    assert "gives no matches" in caplog.text and "Table 0 has 1 rows" in caplog.text
