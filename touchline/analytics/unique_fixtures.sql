WITH sided AS (
    SELECT *, CASE WHEN venue = 'Home' THEN true WHEN venue = 'Away' THEN false
                   ELSE NOT team > opponent END AS at_home
    FROM scored_matches
    WHERE team IS NOT NULL AND opponent IS NOT NULL
), reports (match_date, row_id, comp, home, away, scored, conceded) AS (
    SELECT match_date, row_id, comp, team, opponent, goals_for, goals_against
    FROM sided WHERE at_home
    UNION ALL
    SELECT match_date, row_id, comp, opponent, team, goals_against, goals_for
    FROM sided WHERE NOT at_home
)
SELECT match_date, home, away, last(comp ORDER BY row_id) AS comp,
       last(scored ORDER BY row_id) AS home_goals, last(conceded ORDER BY row_id) AS away_goals,
       count(*) AS n_reports, count(DISTINCT (scored, conceded)) > 1 AS disputed
FROM reports
GROUP BY match_date, home, away
