"""Tests for late, duplicate and corrected rows, restarting the streaming job for each input file."""

import os
import time
import uuid
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import make_arrow_table, assert_rows_equal, make_df, make_html_table
from touchline.sources.bucketed import BucketedTable
from touchline.streaming.fetches import FetchBursts, FetchHealth
from touchline.streaming.injuries import InjuryRegister, InjurySurges
from touchline.streaming.matches import MatchIngest, TeamRecords


def timestamp_at(minutes):
    return datetime(2025, 1, 6) + timedelta(minutes=minutes)


@pytest.fixture
def deliver(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_job(job_class, rows, *job_args, days_old=0):
        file = landing_dir / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(job_class.FEED, rows), file)
        os.utime(file, (time.time() - days_old * 86_400,) * 2)
        job = job_class(spark, str(tmp_path / "output"), *job_args)
        job.start(str(landing_dir)).awaitTermination()
        return job

    return run_job


def test_replay_of_saved_but_uncommitted_batch_is_idempotent(deliver):
    class CrashAfterSaveJob(FetchHealth):
        def save(self, batch):
            super().save(batch)
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        deliver(CrashAfterSaveJob, [(1, "u", timestamp_at(0), None)])
    job = deliver(FetchHealth, [(2, "u", timestamp_at(59), "<TABLE>")])
    assert_rows_equal(job.read(), [(timestamp_at(0), 2, 1, 0, 0.5)])


def test_file_with_year_old_mtime_is_processed(deliver):
    deliver(FetchHealth, [(1, "u", timestamp_at(0), None)])
    job = deliver(FetchHealth, [(2, "u", timestamp_at(1), "<table>")], days_old=365)
    assert_rows_equal(job.read(), [(timestamp_at(0), 2, 1, 0, 0.5)])


def test_batch_rewrites_only_changed_teams(deliver, tmp_path):
    def make_win(row_id, team, day):
        defaults = {
            "season": "s",
            "match_result": "W",
            "gf": "1",
            "ga": "0",
            "saved_at": timestamp_at(0),
        }
        return dict(
            defaults, row_id=row_id, team_id=str(team), match_date=f"2025-01-0{day}"
        )

    deliver(TeamRecords, [make_win(team, team, 1) for team in range(3000)])
    original_files = {
        file: file.read_bytes() for file in (tmp_path / "output").rglob("*.parquet")
    }
    for file in original_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    stale_rows = [make_win(-team, team, 1) for team in range(1000, 2000)]
    job = deliver(
        TeamRecords,
        [make_win(5000 + team, team, 2) for team in range(1000)] + stale_rows,
    )
    new_files = set((tmp_path / "output").rglob("*.parquet")) - set(original_files)
    rewritten_teams = {
        team
        for file in new_files
        for team in pq.read_table(file)["team_id"].to_pylist()
    }
    assert rewritten_teams == set(map(str, range(1000)))
    for file, content in original_files.items():
        file.write_bytes(content)
    expected = [(str(team), 1 + (team < 1000)) for team in range(3000)]
    assert_rows_equal(job.read().select("team_id", "wins"), expected)


def test_very_late_fetch_merges_two_bursts(deliver):
    first_batch = [
        (1, "u", timestamp_at(0), None),
        (2, "u", timestamp_at(60), "<table>"),
        (3, "u", timestamp_at(10**6), ""),
    ]
    assert deliver(FetchBursts, first_batch).read().count() == 3
    job = deliver(FetchBursts, [(4, "u", timestamp_at(30), None)])
    assert_rows_equal(
        job.read(),
        [
            ("u", timestamp_at(0), timestamp_at(60), 3, True),
            ("u", timestamp_at(10**6), timestamp_at(10**6), 1, False),
        ],
    )


def test_only_newer_successful_fetch_replaces_team_matches(spark, deliver):
    worklist = make_df(
        spark, "team_manifest", [(i, "T", "t", url) for i, url in enumerate("aab")]
    )
    first_batch = [
        (i, url, timestamp_at(5), make_html_table(["Date"], "x"))
        for i, url in enumerate("ab")
    ]
    deliver(MatchIngest, first_batch, worklist)
    second_batch = [
        (2, "a", timestamp_at(9), "Slow down"),
        (3, "a", timestamp_at(1), make_html_table(["Date"], "y", "z")),
        (4, "b", timestamp_at(5), make_html_table(["Date"])),
    ]
    job = deliver(MatchIngest, second_batch, worklist)
    assert_rows_equal(
        job.read().select("team_seq", "page_id", "match_date"),
        [(0, 0, "x"), (1, 0, "x")],
    )
    assert_rows_equal(
        job.failures.read().select("page_id", "status"), [(2, "table_not_found")]
    )


def test_ingest_recovers_from_failure_without_reading_stored_matches(
    spark, deliver, tmp_path, monkeypatch
):
    def make_fetch_batch(page_id, minute, day):
        return [(page_id, "a", timestamp_at(minute), make_html_table(["Date"], day))]

    def fail_upsert(*_):
        raise InterruptedError

    worklist = make_df(spark, "team_manifest", [(0, "T", "t", "a")])
    deliver(MatchIngest, make_fetch_batch(0, 1, "x"), worklist)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BucketedTable, "upsert", fail_upsert)
        deliver(MatchIngest, make_fetch_batch(1, 9, "y"), worklist)
    original_files = {
        file: file.read_bytes() for file in tmp_path.glob("output/table/*/*.parquet")
    }
    for file in original_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    job = deliver(MatchIngest, make_fetch_batch(2, 5, "z"), worklist)
    for file, content in original_files.items():
        file.write_bytes(content)
    assert original_files
    assert_rows_equal(job.read().select("page_id", "match_date"), [(1, "y")])


def test_correction_retracts_previous_row_from_aggregates(deliver):
    def make_match(row_id, minute, team_id, season, result):
        defaults = {
            "match_date": "2025-01-01",
            "gf": "2",
            "ga": "1",
            "saved_at": timestamp_at(minute),
        }
        return dict(
            defaults, row_id=row_id, team_id=team_id, season=season, match_result=result
        )

    deliver(
        TeamRecords,
        [make_match(i, 5, team_id, "old", "W") for i, team_id in enumerate("abc")],
    )
    corrections = [
        make_match(3, 9, "a", "old", None),
        make_match(4, 9, "b", "new", "D"),
        make_match(5, 1, "c", "old", "L"),
    ]
    expected = [("new", "b", 1, 0, 1, 0, 2, 1), ("old", "c", 1, 1, 0, 0, 2, 1)]
    assert_rows_equal(deliver(TeamRecords, corrections).read(), expected)


def report(report_id, minute, injury="Knock", club="Elm"):
    defaults = {"player": "Bo", "injured_on": date(2025, 1, 1), "league": "L"}
    return dict(
        defaults,
        report_id=report_id,
        reported_at=timestamp_at(minute),
        injury=injury,
        club=club,
    )


def test_injury_register_deduplicates_reports_and_keeps_latest(deliver):
    first_batch = [report(1, 5, None), report(2, 5, club=None)]
    deliver(InjuryRegister, first_batch)
    job = deliver(InjuryRegister, [*first_batch, report(3, 1)])
    register_df = job.read().select(
        "report_id", "injury", "n_reports", "first_reported_at"
    )
    assert_rows_equal(register_df, [(1, None, 2, timestamp_at(1))])
    assert_rows_equal(
        job.quarantine.read().select("report_id", "reason"), [(2, "no_club")]
    )


def test_late_reports_can_clear_surge_flag(deliver):
    week_reports = [report(i, 0) for i in range(5)]
    assert_rows_equal(
        deliver(InjurySurges, week_reports).read(),
        [("l", date(2025, 1, 6), 5, 0, True)],
    )
    job = deliver(InjurySurges, week_reports + [report(i, -1) for i in range(5, 15)])
    expected = [
        ("l", date(2024, 12, 30), 10, 0, True),
        ("l", date(2025, 1, 6), 5, 10, False),
    ]
    assert_rows_equal(job.read(), expected)
