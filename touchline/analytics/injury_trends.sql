WITH totals AS (
    SELECT league_label AS league, season_label AS season, count(*) AS n_injuries,
           count(DISTINCT (club, player)) AS n_players,
           coalesce(sum(known_days), 0)::BIGINT AS days_lost,
           median(known_days::DOUBLE) AS median_days
    FROM current_injuries
    GROUP BY league_label, season_label
)
SELECT *, n_injuries / (
           SELECT arg_max(e.n_injuries, e.season) FROM totals e
           WHERE e.league = t.league AND e.season < t.season
             AND 'unknown' NOT IN (e.season, t.season)) AS growth
FROM totals t
