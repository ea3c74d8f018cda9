SELECT row_id, team, match_date, comp, venue, opponent, match_result,
       (SELECT count(*) FROM match_logs) AS total_rows,
       (SELECT count(DISTINCT team) FROM match_logs) AS total_teams
FROM match_logs
ORDER BY row_id
LIMIT 10
