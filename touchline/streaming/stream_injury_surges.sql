WITH weeks AS (
    SELECT coalesce(nullif(lower(trim(league, ' ')), ''), 'unknown') AS league,
           date_trunc('week', reported_at)::DATE AS week_start,
           count(DISTINCT report_id) AS n_reports
    FROM injuries
    GROUP BY 1, 2
)
SELECT w.league, w.week_start, w.n_reports, coalesce(sum(e.n_reports), 0)::BIGINT AS prior_reports,
       w.n_reports >= 5 AND w.n_reports > prior_reports / 2 AS surge
FROM weeks w
LEFT JOIN weeks e ON e.league = w.league AND w.week_start - e.week_start BETWEEN 1 AND 28
GROUP BY w.league, w.week_start, w.n_reports
