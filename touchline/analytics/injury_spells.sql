WITH days AS (
    SELECT club, player, report_id,
           unnest(range(injured_on, least(coalesce(returned_on, DATE '2025-07-01'),
                                          DATE '2025-07-01'), INTERVAL 1 DAY))::DATE AS on_day
    FROM current_injuries
), runs AS (
    SELECT *, on_day - dense_rank() OVER (PARTITION BY club, player ORDER BY on_day)::INTEGER AS run
    FROM days
)
SELECT club, player, min(on_day) AS first_day, max(on_day) AS last_day,
       count(DISTINCT on_day)::INTEGER AS days_out, count(DISTINCT report_id) AS n_injuries
FROM runs
GROUP BY club, player, run
