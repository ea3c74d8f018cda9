"""Check that every exact report has a SQL definition or brute-force reference implementation."""

import pytest

from tests.brute_force import archives, files, pages, runs, study
from touchline.catalog import REPORTS
from touchline.definitions import get_sql_definition

BRUTE_FORCE_REPORTS = {
    name: getattr(module, name)
    for module in (pages, runs, files, study, archives)
    for name in REPORTS
    if hasattr(module, name)
}
SQL_REPORTS = [name for name, report in REPORTS.items() if get_sql_definition(report)]
REPORTS_REJECTING_EMPTY_RUNS = {
    "all_matches_export",
    "all_players_export",
    "league_to_datasets_run",
}


def test_only_approximate_reports_and_models_lack_reference_implementations():
    assert set(REPORTS) - {*BRUTE_FORCE_REPORTS, *SQL_REPORTS} == {
        "approx_distinct_players",
        "approx_absence_quantiles",
        "approx_column_profile",
        "club_name_resolution",
        "injury_team_link",
        "club_season_dataset",
        "injury_risk_model",
        "absence_length_model",
        "match_outcome_model",
        "player_role_clusters",
    }


def test_reference_results_are_non_empty_for_built_tables(built):
    assert not [
        name
        for name in SQL_REPORTS
        if not built.sql(get_sql_definition(REPORTS[name]))[1]
    ]
    assert not [
        name
        for name, brute_force in BRUTE_FORCE_REPORTS.items()
        if not list(brute_force(built))
    ]
