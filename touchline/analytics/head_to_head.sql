SELECT team_id, opponent, count(*) AS played,
       count(*) FILTER (WHERE match_result = 'W') AS wins,
       count(*) FILTER (WHERE match_result = 'D') AS draws,
       count(*) FILTER (WHERE match_result = 'L') AS losses,
       sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
       max(match_date) AS last_met, last(match_result ORDER BY match_date) AS last_result
FROM scored_matches
WHERE opponent IS NOT NULL
GROUP BY team_id, opponent
