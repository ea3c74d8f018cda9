WITH listed AS (
    SELECT url, count(*) AS n FROM team_manifest WHERE url IS NOT NULL GROUP BY url
), fetched AS (
    SELECT url, count(*) AS n, max(fetched_at) FILTER (WHERE html IS NOT NULL) AS last_html_at
    FROM team_pages
    GROUP BY url
)
SELECT url, coalesce(listed.n, 0) AS n_listed, coalesce(fetched.n, 0) AS n_fetches, last_html_at,
       CASE WHEN listed.n IS NULL THEN 'unlisted'
            WHEN fetched.n IS NULL THEN 'never_fetched'
            WHEN last_html_at IS NULL THEN 'no_html'
            WHEN last_html_at + INTERVAL 720 HOURS < (SELECT max(fetched_at) FROM team_pages)
            THEN 'stale'
            ELSE 'fresh' END AS state
FROM listed FULL JOIN fetched USING (url)
