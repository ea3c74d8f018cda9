WITH fetches AS (
    SELECT 'team_pages' AS source, url, page_id, fetched_at, html FROM team_pages
    UNION ALL
    SELECT 'league_pages', url, page_id, fetched_at, html FROM league_pages
), counts AS (
    SELECT source, url, count(*) AS n_fetches, count(*) - count(html) AS n_null
    FROM fetches
    GROUP BY source, url
), latest AS (
    SELECT source, url, page_id, fetched_at, length(html) AS n_chars
    FROM fetches
    WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, url ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT * FROM counts LEFT JOIN latest USING (source, url)
