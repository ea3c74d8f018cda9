WITH days AS (
    SELECT league_label AS league, club, player,
           unnest(range(injured_on, least(coalesce(returned_on, DATE '2025-07-01'),
                                          DATE '2025-07-01'), INTERVAL 1 DAY))::DATE AS on_day
    FROM current_injuries
)
SELECT league, on_day, count(DISTINCT (club, player)) AS players_out,
       count(DISTINCT club) AS clubs_affected
FROM days
WHERE on_day >= DATE '2020-07-01'
GROUP BY league, on_day
