"""Registry of jobs that take only (spark, data_dir), keyed by function name."""

from touchline.analytics import (
    club_identity,
    club_names,
    club_seasons,
    injuries,
    matches,
    player_links,
    players,
    sketches,
    standings,
    workload,
)
from touchline.models import (
    absence_length,
    elo,
    injury_rates,
    injury_risk,
    match_outcome,
    player_roles,
    strengths,
)
from touchline.plans import (
    diagnosis,
    file_loads,
    file_reports,
    full_chain,
    leagues,
    match_archive,
    match_history,
    page_audits,
    page_csv,
    page_store,
    page_tables,
    raw_grids,
    resumable,
    salvage,
    squads,
    store_export,
    team_runs,
    worklists,
)
from touchline.streaming import fetches as fetch_streams
from touchline.streaming import injuries as injury_streams
from touchline.streaming import matches as match_streams

_REPORT_FUNCTIONS = (
    page_store.current_pages,
    page_store.manifest_page_coverage,
    page_tables.page_comments,
    page_tables.table_catalog,
    page_tables.table_cells,
    page_tables.table_headers,
    page_tables.locate_tables,
    page_tables.page_match_logs,
    page_tables.page_player_stats,
    page_audits.header_keyword_audit,
    page_audits.header_drift,
    page_audits.match_page_changes,
    salvage.broken_markup_recovery,
    page_audits.match_rule_comparison,
    leagues.team_cell_links,
    leagues.league_team_ids,
    leagues.league_table_export,
    leagues.standings_all_columns,
    leagues.team_manifest_export,
    team_runs.all_matches_export,
    team_runs.all_players_export,
    team_runs.all_matches,
    team_runs.all_players,
    team_runs.trial_match_run,
    team_runs.run_status_report,
    team_runs.run_totals,
    diagnosis.failure_diagnosis,
    resumable.resume_match_run,
    store_export.page_store_export,
    page_csv.team_page_csv,
    full_chain.league_to_datasets_run,
    worklists.failed_team_worklist,
    worklists.manifest_merge,
    worklists.season_backfill_urls,
    worklists.manifest_file_read,
    match_history.match_history_faults,
    match_history.match_history_compaction,
    match_history.match_log_upsert,
    match_archive.match_archive_export,
    match_history.match_report_preview,
    match_history.csv_round_trip,
    squads.player_season_refresh,
    squads.squad_totals_check,
    file_reports.csv_file_cells,
    file_reports.csv_column_types,
    file_reports.player_file_preview,
    file_reports.injury_file_leagues,
    file_reports.injury_file_scan,
    file_loads.injury_file_load,
    file_loads.match_file_load,
    file_loads.standings_id_backfill,
    raw_grids.clean_grids,
    raw_grids.grid_column_types,
    raw_grids.stack_grids,
    club_identity.club_identity_groups,
    club_names.injury_team_link,
    club_names.club_name_resolution,
    injuries.injury_trends,
    injuries.injury_burden_breakdown,
    injuries.injury_spells,
    injuries.injury_recurrence,
    injuries.daily_injured_players,
    injuries.return_to_play_curve,
    matches.unique_fixtures,
    matches.team_form,
    matches.fixture_congestion,
    matches.head_to_head,
    matches.expected_goals_table,
    matches.home_advantage,
    player_links.injury_player_link,
    player_links.player_injury_dataset,
    club_seasons.club_season_dataset,
    players.player_leaders,
    players.player_moves,
    players.squad_profile,
    sketches.approx_distinct_players,
    sketches.approx_absence_quantiles,
    sketches.approx_column_profile,
    standings.standings_validation,
    standings.standings_reconciliation,
    standings.top_scorer_split,
    standings.standings_by_matchweek,
    workload.results_by_absences,
    workload.injury_rate_by_rest,
    workload.injury_match_context,
    workload.injury_incidence,
    absence_length.absence_length_model,
    elo.elo_ratings,
    injury_rates.injury_rate_ratios,
    injury_risk.injury_risk_model,
    match_outcome.match_outcome_model,
    player_roles.player_role_clusters,
    strengths.attack_defence_strengths,
    fetch_streams.stream_fetch_health,
    fetch_streams.stream_fetch_bursts,
    injury_streams.stream_injury_register,
    injury_streams.stream_injury_surges,
    match_streams.stream_match_ingest,
    match_streams.stream_team_records,
)
REPORTS = {function.__name__: function for function in _REPORT_FUNCTIONS}
