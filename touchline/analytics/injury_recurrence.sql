SELECT report_id, lag(report_id) OVER episodes AS previous_report_id, kind,
       row_number() OVER episodes::INTEGER AS episode,
       (injured_on - lag(returned_on) OVER episodes)::INTEGER AS gap_days,
       coalesce(gap_days BETWEEN 0 AND 60, false) AS early
FROM current_injuries
WHERE kind IS NOT NULL
WINDOW episodes AS (PARTITION BY club, player, kind ORDER BY injured_on)
QUALIFY episode >= 2
