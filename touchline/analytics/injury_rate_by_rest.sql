WITH rested AS (
    SELECT *, match_date - lag(match_date) OVER (PARTITION BY team_id ORDER BY match_date) AS rest
    FROM played_matches
)
SELECT m.season,
       CASE WHEN rest >= 8 THEN '8+' WHEN rest >= 5 THEN '5-7' WHEN rest >= 1 THEN '1-4'
            ELSE 'first' END AS rest_band,
       count(DISTINCT m.row_id) AS n_matches, count(i.report_id) AS n_injuries,
       n_injuries * 100 / n_matches AS per_100_matches
FROM rested m
LEFT JOIN current_injuries i ON i.club = m.team AND i.injured_on = m.match_date
GROUP BY m.season, rest_band
