WITH teams AS (
    SELECT team_id, arg_max(team_name, team_seq) AS team_name
    FROM team_manifest
    WHERE team_name IS NOT NULL AND regexp_full_match(team_id, '[0-9a-f]{8}')
    GROUP BY team_id
), wanted AS (
    SELECT team_id,
           unnest(['2020-2021', '2021-2022', '2022-2023', '2023-2024', '2024-2025']) AS season,
           team_name
    FROM teams
), missing AS (
    SELECT *, 'https://stats.example.com/en/squads/' || team_id || '/' || season || '/'
              || replace(team_name, ' ', '-') || '-Stats' AS url
    FROM wanted ANTI JOIN match_logs USING (team_id, season)
)
SELECT *, url IN (SELECT url FROM team_pages WHERE html IS NOT NULL) AS has_page FROM missing
