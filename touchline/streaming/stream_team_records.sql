SELECT season, team_id, count(*) AS played,
       count(*) FILTER (WHERE match_result = 'W') AS wins,
       count(*) FILTER (WHERE match_result = 'D') AS draws,
       count(*) FILTER (WHERE match_result = 'L') AS losses,
       sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against
FROM scored_matches
GROUP BY season, team_id
