SELECT season, team_id, count(*) AS n_matches, sum(m.xg) AS xg, sum(m.xga) AS xga,
       (sum(m.xg) - sum(m.xga)) / count(*) AS xgd_per_match,
       sum(goals_for) - sum(m.xg) AS finishing, sum(m.xga) - sum(goals_against) AS keeping
FROM scored_matches m
WHERE NOT isnan(m.xg) AND NOT isnan(m.xga)
GROUP BY season, team_id
