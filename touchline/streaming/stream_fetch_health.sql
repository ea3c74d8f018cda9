SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_fetches,
       count(*) FILTER (WHERE coalesce(html, '') = '') AS n_no_html,
       count(*) FILTER (WHERE html <> '' AND NOT contains(lower(html), '<table')) AS n_no_table,
       (n_no_html + n_no_table) / n_fetches AS failure_share
FROM team_pages
GROUP BY hour_start
