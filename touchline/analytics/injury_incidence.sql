WITH squads AS (
    SELECT season, team, sum(coalesce(mins, 0)) / 60 AS play_hours
    FROM current_players
    WHERE team IS NOT NULL
    GROUP BY season, team
)
SELECT s.season, s.team, s.play_hours, count(i.report_id) AS n_injuries,
       coalesce(sum(i.known_days), 0)::BIGINT AS days_lost,
       CASE WHEN play_hours > 0 THEN n_injuries * 1000 / play_hours END AS injuries_per_1000h,
       CASE WHEN play_hours > 0 THEN days_lost * 1000 / play_hours END AS days_per_1000h
FROM squads s
LEFT JOIN current_injuries i ON i.season = s.season AND i.club = s.team
GROUP BY s.season, s.team, s.play_hours
