WITH gaps AS (
    SELECT url, fetched_at, coalesce(contains(lower(html), '<table'), false) AS has_table,
           fetched_at - lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at) AS gap
    FROM team_pages
), numbered AS (
    SELECT *, count(*) FILTER (WHERE gap > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY url ORDER BY fetched_at) AS burst
    FROM gaps
)
SELECT url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_fetches,
       bool_or(has_table) AS got_table
FROM numbered
GROUP BY url, burst
