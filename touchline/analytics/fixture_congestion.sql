SELECT m.team_id, m.match_date, (m.match_date - max(e.match_date))::INTEGER AS rest_days,
       count(*) FILTER (WHERE m.match_date - e.match_date <= 14)::INTEGER AS matches_14d,
       count(*) FILTER (WHERE m.match_date - e.match_date <= 28)::INTEGER AS matches_28d
FROM played_matches m
LEFT JOIN played_matches e ON e.team_id = m.team_id AND e.match_date < m.match_date
GROUP BY m.team_id, m.match_date
