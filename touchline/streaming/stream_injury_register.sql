SELECT club, player, injured_on, c.report_id, c.injury, c.returned_on,
       count(DISTINCT r.report_id) AS n_reports, min(r.reported_at) AS first_reported_at
FROM current_injuries c
JOIN injuries r USING (club, player, injured_on)
GROUP BY club, player, injured_on, c.report_id, c.injury, c.returned_on
