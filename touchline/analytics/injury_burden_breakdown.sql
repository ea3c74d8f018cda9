WITH labelled (s, i, p, a, days) AS (
    SELECT season_label, coalesce(kind, 'unknown'),
           coalesce(nullif(lower(trim(pos, ' ')), ''), 'unknown'),
           CASE WHEN age IS NULL THEN 'unknown' WHEN age < 23 THEN 'under 23'
                WHEN age <= 29 THEN '23-29' ELSE '30+' END,
           known_days
    FROM current_injuries
)
SELECT coalesce(s, '(ALL)') AS season, coalesce(i, '(ALL)') AS injury, coalesce(p, '(ALL)') AS pos,
       coalesce(a, '(ALL)') AS age_band, count(*) AS n_injuries, count(days) AS n_known,
       count(*) FILTER (WHERE days > 28) AS n_severe, coalesce(sum(days), 0)::BIGINT AS days_lost
FROM labelled
GROUP BY CUBE (s, i, p, a)
HAVING count(*) > 0
