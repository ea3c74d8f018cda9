WITH absences AS (
    SELECT m.row_id, m.season, m.points, least(count(DISTINCT i.player), 5)::INTEGER AS players_out
    FROM played_matches m
    LEFT JOIN current_injuries i
      ON i.club = m.team AND i.injured_on < m.match_date
     AND coalesce(i.returned_on, DATE 'infinity') > m.match_date
    GROUP BY m.row_id, m.season, m.points
)
SELECT season, players_out, count(*) AS n_matches, count(*) FILTER (WHERE points = 3) AS wins,
       avg(points) AS points_per_match
FROM absences
GROUP BY season, players_out
