"""Report tests on small synthetic datasets, with hand-computed results for boundary cases."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, assert_rows_equal
from touchline.catalog import REPORTS
from touchline.sources.tables import SCHEMAS

SEASON, SAVED = "2024-2025", datetime(2025, 7, 1)
COMMON_FIELDS = dict(season=SEASON, saved_at=SAVED, reported_at=SAVED, fetched_at=SAVED)


def january_date(day):
    return date(2024, 12, 31) + timedelta(day)


def make_match(day, result="W", score="1:0", team="A", **overrides):
    goals = dict(zip(("gf", "ga"), score.split(":")))
    club = dict(team=team, team_id=team.lower(), opponent="Z")
    return (
        club
        | goals
        | dict(match_date=str(january_date(day)), match_result=result)
        | overrides
    )


def injury(injury_day, return_day, player="Bo", **overrides):
    dates = dict(
        injured_on=january_date(injury_day),
        returned_on=return_day and january_date(return_day),
    )
    return dict(club="A", player=player, league="L", injury="Knee") | dates | overrides


def player(name, **overrides):
    return dict(team="A", team_id="a", player=name) | overrides


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the given tables, assigning row ids from 0."""

    def run_report(name, **tables):
        for table, rows in tables.items():
            records = [
                COMMON_FIELDS | {SCHEMAS[table].split()[0]: n} | row
                for n, row in enumerate(rows)
            ]
            pq.write_table(
                make_arrow_table(table, records), tmp_path / f"{table}.parquet"
            )
        return REPORTS[name](spark, str(tmp_path))

    return run_report


def test_spells_merge_adjacent_and_nested_injuries_and_clip_to_study_end(report):
    injuries = [
        injury(1, 10),
        injury(2, 4),
        injury(10, 12),
        injury(13, 14),
        injury(20, 20),
    ]
    assert_rows_equal(
        report(
            "injury_spells", injuries=[*injuries, injury(181, None), injury(182, None)]
        ),
        [
            ("A", "Bo", january_date(1), january_date(11), 11, 3),
            ("A", "Bo", january_date(13), january_date(13), 1, 1),
            ("A", "Bo", date(2025, 6, 30), date(2025, 6, 30), 1, 1),
        ],
    )


def test_daily_counts_deduplicate_players_and_exclude_return_date(report):
    injuries = [injury(1, 3), injury(2, 4), injury(3, 4, club="B", league=" l")]
    expected = [
        ("l", january_date(1), 1, 1),
        ("l", january_date(2), 1, 1),
        ("l", january_date(3), 2, 2),
    ]
    assert_rows_equal(report("daily_injured_players", injuries=injuries), expected)


def test_open_injuries_remain_at_risk_until_censored(report):
    injuries = [
        injury(1, 3),
        injury(179, None),
        injury(176, 181),
        injury(170, 182),
        injury(9, 8),
    ]
    expected = [("knee", 2, 4, 1, 0.75), ("knee", 5, 2, 1, 0.375)]
    assert_rows_equal(report("return_to_play_curve", injuries=injuries), expected)


def test_recurrence_is_early_from_day_0_to_day_60(report):
    injuries = [
        injury(1, 2),
        injury(62, 63, injury=" KNEE"),
        injury(124, 130),
        injury(129, None),
    ]
    assert_rows_equal(
        report("injury_recurrence", injuries=[*injuries, injury(140, 141)]).drop(
            "kind"
        ),
        [
            (1, 0, 2, 60, True),
            (2, 1, 3, 61, False),
            (3, 2, 4, -1, False),
            (4, 3, 5, None, False),
        ],
    )


def test_trend_growth_skips_missing_and_unknown_seasons(report):
    injuries = [
        injury(1, 2, season="2020-2021"),
        injury(3, 5),
        injury(6, 9),
        injury(7, 182),
    ]
    assert_rows_equal(
        report("injury_trends", injuries=[*injuries, injury(8, None, season=" ")]).drop(
            "league"
        ),
        [
            ("2020-2021", 1, 1, 1, 1.0, None),
            (SEASON, 3, 1, 5, 2.5, 3.0),
            ("unknown", 1, 1, 0, None, None),
        ],
    )


def test_age_band_and_severity_boundaries(report):
    injuries = [injury(1, 29, age=22), injury(2, 31, age=23), injury(3, None, age=30)]
    burden = report("injury_burden_breakdown", injuries=injuries)
    by_age = burden.where("season = '(ALL)' AND injury = season AND pos = season")
    assert_rows_equal(
        by_age.drop("season", "injury", "pos"),
        [("under 23", 1, 1, 0, 28), ("23-29", 1, 1, 1, 29), ("30+", 1, 0, 0, 0)]
        + [("(ALL)", 3, 2, 1, 57)],
    )


def test_incidence_is_null_without_playing_time(report):
    players = [
        player("Bo", mins=120),
        player("Squad Total", mins=120),
        player("Cy", team="B"),
    ]
    assert_rows_equal(
        report(
            "injury_incidence",
            injuries=[injury(1, 4), injury(5, 182)],
            player_seasons=players,
        ),
        [
            (SEASON, "A", 2.0, 2, 3, 1000.0, 1500.0),
            (SEASON, "B", 0.0, 0, 0, None, None),
        ],
    )


def test_match_on_injury_or_return_date_is_not_counted_as_missed(report):
    tables = dict(
        match_logs=[
            make_match(1),
            make_match(2),
            make_match(29, "D"),
            make_match(30, "L"),
            make_match(35),
        ],
        injuries=[injury(29, 35), injury(5, None, club="B")],
    )
    assert_rows_equal(
        report("injury_match_context", **tables),
        [(0, january_date(29), 2, 1), (1, None, 0, 0)],
    )
    assert_rows_equal(
        report("results_by_absences"), [(SEASON, 0, 4, 3, 2.5), (SEASON, 1, 1, 0, 0.0)]
    )


def test_rest_day_and_match_load_boundaries(report):
    matches = [make_match(day) for day in (1, 5, 15, 22, 30)] + [make_match(29, None)]
    assert_rows_equal(
        report("fixture_congestion", match_logs=matches).drop("team_id", "match_date"),
        [(None, 0, 0), (4, 1, 1), (10, 2, 2), (7, 1, 3), (8, 1, 3)],
    )
    assert_rows_equal(
        report("injury_rate_by_rest", injuries=[injury(30, None), injury(6, 7)]).drop(
            "season"
        ),
        [
            ("first", 1, 0, 0.0),
            ("1-4", 1, 0, 0.0),
            ("5-7", 1, 0, 0.0),
            ("8+", 2, 1, 50.0),
        ],
    )


def test_form_uses_previous_five_matches_within_season(report):
    matches = [make_match(day, result) for day, result in enumerate("WLDWWDW")] + [
        make_match(9, season="x")
    ]
    assert_rows_equal(
        report("team_form", match_logs=matches).select(
            "form", "form_points", "unbeaten_run"
        ),
        [("", 0, 1), ("W", 3, 0), ("WL", 3, 1), ("WLD", 4, 2), ("WLDW", 7, 3)]
        + [("WLDWW", 10, 4), ("LDWWD", 8, 5), ("", 0, 1)],
    )


def test_standings_rank_ties_equally_and_carry_totals_forward(report):
    def make_league_match(matchweek, team, *outcome):
        return make_match(
            matchweek,
            *outcome,
            team=team,
            comp="L",
            match_round=f"Matchweek {matchweek}",
        )

    matches = [
        make_league_match(1, "A"),
        make_league_match(1, "B"),
        make_league_match(2, "C", "W", "2:1"),
        make_league_match(100, "D"),
    ]
    assert_rows_equal(
        report("standings_by_matchweek", match_logs=matches).drop("season", "comp"),
        [(1, "a", 1, 3, 1, 1, 1), (1, "b", 1, 3, 1, 1, 1), (1, "c", 0, 0, 0, 0, 3)]
        + [(2, "a", 1, 3, 1, 1, 2), (2, "b", 1, 3, 1, 1, 2), (2, "c", 1, 3, 2, 1, 1)],
    )


def test_deduplicates_fixtures_and_counts_shootouts_as_draws(report):
    matches = [
        make_match(1, "W", "2:0", venue="Home", attendance=10),
        make_match(1, "L", "1:2", team="Z", opponent="A", venue="Away"),
        make_match(2, "D", "1 (4):1 (3)", venue="Home"),
        make_match(3, "W", "3:0", team="Z", opponent="A", venue="Neutral"),
    ]
    assert_rows_equal(
        report("unique_fixtures", match_logs=matches).drop("match_date", "comp"),
        [
            ("A", "Z", 2, 1, 2, True),
            ("A", "Z", 1, 1, 1, False),
            ("A", "Z", 0, 3, 1, False),
        ],
    )
    assert_rows_equal(
        report("head_to_head"),
        [
            ("a", "Z", 2, 1, 1, 0, 3, 1, january_date(2), "D"),
            ("z", "A", 2, 1, 0, 1, 4, 2, january_date(3), "W"),
        ],
    )
    grains = [
        ("comp", SEASON, "unknown"),
        ("season", SEASON, "(ALL)"),
        ("all", "(ALL)", "(ALL)"),
    ]
    assert_rows_equal(
        report("home_advantage"), [(*grain, 2, 0.5, 1.0, 10.0) for grain in grains]
    )


def test_compaction_breaks_ties_by_highest_row_id(report):
    matches = [make_match(1), make_match(1, "w", "1 (4):x", comp="nan", season="")]
    expected = ("a", january_date(1), 1, "", None, None, "Z", None, 1, None, 4, None, 2)
    assert_rows_equal(
        report("match_history_compaction", match_logs=matches), [expected]
    )


def test_squad_profile_handles_top_eleven_ties_and_null_age_or_minutes(report):
    squad = [player(f"P{n}", mins=10, age="20-100", nation="x") for n in range(12)]
    squad += [player("Old", mins=60, age="35"), player("Ageless", mins=20)]
    squad += [player("Idle", nation="y")]
    expected = [(SEASON, "a", 15, 14, 2, 25.0, 0.85)]
    assert_rows_equal(report("squad_profile", player_seasons=squad), expected)


def test_leaders_require_450_minutes_and_break_ties_by_most_minutes(report):
    stats = {"Short": (449, 9), "Bo": (450, 1), "Cy": (900, 2), "Di": (900, 2)}
    players = [
        player(n, pos="FW,MF", mins=m, goals=g, assists=0)
        for n, (m, g) in stats.items()
    ]
    leaders = report("player_leaders", player_seasons=players).select(
        "main_pos", "place", "player"
    )
    assert_rows_equal(leaders, [("FW", 1, "Cy"), ("FW", 2, "Di"), ("FW", 3, "Bo")])


def test_player_moves_require_consecutive_seasons_and_same_birth_year(report):
    stints = [(2020, "a", 20), (2021, "b", 21), (2021, "c", 30), (2023, "d", 23)]
    players = [
        player("Bo", season=str(y), team_id=team, age=str(age))
        for y, team, age in stints
    ]
    expected = [("Bo", "unknown", 2000, 2021, "a", "b")]
    assert_rows_equal(report("player_moves", player_seasons=players), expected)


def test_squad_totals_check_uses_latest_snapshot_only(report):
    players = [
        player("Squad Total", goals=5),
        player("Bo", goals=9),
        player("Bo", goals=3),
    ]
    players.append(player("Gone", goals=2, saved_at=SAVED - timedelta(1)))
    actual = report("squad_totals_check", player_seasons=players).drop(
        "season", "team_id"
    )
    missing_totals = [
        (stat, None, 0, None) for stat in ("assists", "yellow_cards", "red_cards")
    ]
    assert_rows_equal(actual, [("goals", 5, 3, 2), *missing_totals])


def test_page_is_stale_only_when_older_than_720_hours(report):
    age_hours = {"new": 0, "edge": 720, "old": 721}
    pages = [
        dict(url=u, html="", fetched_at=SAVED - timedelta(hours=h))
        for u, h in age_hours.items()
    ]
    manifest_rows = [dict(url=url) for url in ("edge", "old", "null", "absent", None)]
    coverage = report(
        "manifest_page_coverage",
        team_manifest=manifest_rows,
        team_pages=[*pages, manifest_rows[2]],
    )
    states = dict(
        new="unlisted",
        edge="fresh",
        old="stale",
        null="no_html",
        absent="never_fetched",
    )
    assert_rows_equal(coverage.select("url", "state"), states.items())


def test_groups_ids_across_renames_and_backfills_with_latest_name(report):
    id_a = "0000000a"
    id_b = "0000000b"
    id_c = "0000000c"
    pairs = [
        (id_a, "Elm "),
        (id_b, "Elm"),
        (id_b, "Oak FC"),
        (id_c, "elm"),
        ("bad", "Elm"),
    ]
    manifest_rows = [dict(team_id=team_id, team_name=name) for team_id, name in pairs]
    matches = [
        make_match(1, team="Elm", team_id=id_b, season=f"{y}-{y + 1}")
        for y in range(2020, 2024)
    ]
    groups = report(
        "club_identity_groups", team_manifest=manifest_rows, match_logs=matches
    )
    assert_rows_equal(
        groups, [(id_a, id_a, 2, 2), (id_b, id_a, 2, 2), (id_c, id_c, 1, 1)]
    )
    url = f"https://stats.example.com/en/squads/{id_b}/{SEASON}/Oak-FC-Stats"
    missing = report("season_backfill_urls", team_pages=[dict(url=url, html="")])
    assert_rows_equal(
        missing.where(f"team_id = '{id_b}'"), [(id_b, SEASON, "Oak FC", url, True)]
    )
