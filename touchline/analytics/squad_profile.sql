WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY season, team_id ORDER BY mins DESC NULLS LAST) AS place
    FROM current_players
)
SELECT season, team_id, count(*) AS n_players, count(*) FILTER (WHERE mins > 0) AS n_used,
       count(DISTINCT nation) AS n_nations,
       sum(age_years * mins) FILTER (WHERE mins > 0)
           / sum(mins) FILTER (WHERE mins > 0 AND age_years IS NOT NULL) AS mean_age,
       sum(mins) FILTER (WHERE mins > 0 AND place <= 11)
           / sum(mins) FILTER (WHERE mins > 0) AS top11_share
FROM ranked
GROUP BY season, team_id
