"""Tests for the study table export, using synthetic players and injuries."""

from datetime import date, datetime

from tests.support import assert_rows_equal, make_df
from touchline.analytics.player_links import export_study_table
from touchline.sources.csv_folder import read_csv_text

SAVED_AT = datetime(2025, 2, 1)


def player(row_id, name):
    defaults = {
        "saved_at": SAVED_AT,
        "season": "s",
        "team": "Elm",
        "team_id": "e",
        "age": "27-123",
    }
    return dict(defaults, row_id=row_id, player=name)


def report(report_id, name, day, back=None):
    defaults = {
        "reported_at": SAVED_AT,
        "season": "s",
        "club": "Elm",
        "injured_on": date(2025, 1, day),
    }
    return dict(
        defaults,
        report_id=report_id,
        player=name,
        returned_on=back and date(2025, 1, back),
    )


def test_each_injury_is_linked_to_one_player_or_exported_as_unmatched(spark, tmp_path):
    players = make_df(
        spark, "player_seasons", [player(1, "Anna Berg"), player(2, "Never Hurt")]
    )
    matched_reports = [report(1, "Anna Berg", 1, back=4), report(2, "Ana Berg", 9)]
    unmatched_reports = [
        report(3, "No Such One", 2, back=3),
        report(4, "No Such One", 5),
    ]
    injuries = make_df(
        spark, "injuries", [*matched_reports, *unmatched_reports, *unmatched_reports]
    )
    study_df = export_study_table(players, injuries, str(tmp_path))
    assert_rows_equal(
        study_df.select(
            "player", "age_years", "n_injuries", "days_lost", "first_injured_on"
        ),
        [("Anna Berg", 27, 2, 3, date(2025, 1, 1)), ("Never Hurt", 27, 0, 0, None)],
    )
    unmatched_df = read_csv_text(spark, f"{tmp_path}/unmatched_injuries")
    assert_rows_equal(
        unmatched_df.select("report_id", "returned_on"),
        [("3", "2025-01-03"), ("4", None)],
    )
    assert (
        read_csv_text(spark, f"{tmp_path}/player_injuries").columns == study_df.columns
    )
