SELECT report_id, max(match_date) FILTER (WHERE match_date <= injured_on) AS last_match_on,
       count(*) FILTER (WHERE match_date BETWEEN injured_on - 27 AND injured_on)::INTEGER
           AS load_28d,
       count(*) FILTER (
           WHERE match_date > injured_on AND (returned_on IS NULL OR match_date < returned_on)
       )::INTEGER AS matches_missed
FROM current_injuries
LEFT JOIN (SELECT DISTINCT team AS club, match_date FROM played_matches) USING (club)
GROUP BY report_id
