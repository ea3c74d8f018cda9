WITH home AS (
    SELECT * REPLACE (coalesce(comp, 'unknown') AS comp) FROM scored_matches WHERE venue = 'Home'
)
SELECT CASE grouping(home.season, home.comp) WHEN 0 THEN 'comp' WHEN 1 THEN 'season' ELSE 'all' END
           AS grain,
       coalesce(home.season, '(ALL)') AS season, coalesce(home.comp, '(ALL)') AS comp,
       count(*) AS n_matches, avg((match_result = 'W')::INTEGER) AS home_win_share,
       avg(goals_for - goals_against) AS mean_margin, avg(attendance) AS mean_attendance
FROM home
GROUP BY ROLLUP (home.season, home.comp)
