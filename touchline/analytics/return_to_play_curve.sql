WITH timed AS (
    SELECT coalesce(kind, 'unknown') AS kind,
           coalesce(returned_on <= DATE '2025-06-30', false) AS returned,
           (CASE WHEN returned THEN returned_on ELSE DATE '2025-06-30' END - injured_on)::INTEGER
               AS days_out
    FROM current_injuries
    WHERE injured_on <= DATE '2025-06-30' AND coalesce(returned_on >= injured_on, true)
), steps AS (
    SELECT DISTINCT kind, days_out,
           count(*) OVER (PARTITION BY kind ORDER BY days_out DESC) AS n_at_risk,
           count(*) FILTER (WHERE returned) OVER (PARTITION BY kind, days_out) AS n_returned
    FROM timed
)
SELECT *,
       product(1 - n_returned / n_at_risk) OVER (PARTITION BY kind ORDER BY days_out) AS still_out
FROM steps
WHERE n_returned > 0
