WITH league_matches AS (
    SELECT *, substr(match_round, 11)::INTEGER AS matchweek
    FROM scored_matches
    WHERE comp IS NOT NULL AND regexp_full_match(match_round, 'Matchweek [0-9]{1,2}')
), slots AS (
    SELECT *
    FROM (SELECT DISTINCT season, comp, matchweek FROM league_matches)
    JOIN (SELECT DISTINCT season, comp, team_id FROM league_matches) USING (season, comp)
), totals AS (
    SELECT s.season, s.comp, s.matchweek, s.team_id, count(m.row_id) AS played,
           coalesce(sum(m.points), 0)::BIGINT AS points,
           coalesce(sum(m.goals_for), 0)::BIGINT AS goals_for,
           coalesce(sum(m.goals_for - m.goals_against), 0)::BIGINT AS goal_diff
    FROM slots s
    LEFT JOIN league_matches m
      ON m.season = s.season AND m.comp = s.comp AND m.team_id = s.team_id
     AND m.matchweek <= s.matchweek
    GROUP BY s.season, s.comp, s.matchweek, s.team_id
)
SELECT *, rank() OVER (PARTITION BY season, comp, matchweek
                       ORDER BY points DESC, goal_diff DESC, goals_for DESC)::INTEGER AS place
FROM totals
