-- The current matches, players and injuries, which the other definitions build on.
WITH keyed_matches AS (
    SELECT * REPLACE (TRY_CAST(match_date AS DATE) AS match_date)
    FROM match_logs
    WHERE team_id IS NOT NULL
      AND regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(match_date AS DATE) >= DATE '0001-01-01'
), current_matches AS (
    SELECT *,
           TRY_CAST(regexp_extract(gf, '^[0-9]+') AS INTEGER) AS goals_for,
           TRY_CAST(regexp_extract(ga, '^[0-9]+') AS INTEGER) AS goals_against,
           count(*) OVER (PARTITION BY team_id, match_date) AS n_versions
    FROM keyed_matches
    QUALIFY row_number() OVER (
        PARTITION BY team_id, match_date ORDER BY saved_at DESC, row_id DESC) = 1
), played_matches AS (
    SELECT *, CASE match_result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points
    FROM current_matches
    WHERE match_result IN ('W', 'D', 'L')
), scored_matches AS (
    SELECT * FROM played_matches WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL
), current_players AS (
    SELECT *, TRY_CAST(regexp_extract(age, '^[0-9]+') AS INTEGER) AS age_years
    FROM player_seasons
    WHERE team_id IS NOT NULL AND player NOT IN ('Player', 'Squad Total', 'Opponent Total')
    QUALIFY row_number() OVER (
        PARTITION BY season, team_id, player ORDER BY saved_at DESC, row_id DESC) = 1
), current_injuries AS (
    SELECT *,
           CASE WHEN returned_on BETWEEN injured_on AND DATE '2025-06-30'
                THEN returned_on - injured_on END AS known_days,
           coalesce(nullif(lower(trim(league, ' ')), ''), 'unknown') AS league_label,
           coalesce(nullif(lower(trim(season, ' ')), ''), 'unknown') AS season_label,
           nullif(lower(trim(injury, ' ')), '') AS kind
    FROM injuries
    WHERE club IS NOT NULL AND player IS NOT NULL AND injured_on IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY club, player, injured_on ORDER BY reported_at DESC, report_id DESC) = 1
)
