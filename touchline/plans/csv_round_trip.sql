WITH missing (token) AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A',
                   'NULL', 'null', 'None',
                   'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'])
)
SELECT row_id, saved_at,
       CASE WHEN team NOT IN (FROM missing) THEN team END AS team,
       CASE WHEN team_id NOT IN (FROM missing) THEN team_id END AS team_id,
       CASE WHEN match_date NOT IN (FROM missing) THEN match_date END AS match_date,
       CASE WHEN gf NOT IN (FROM missing) THEN gf END AS gf,
       CASE WHEN opponent NOT IN (FROM missing) THEN opponent END AS opponent,
       xg, attendance,
       CASE WHEN notes NOT IN (FROM missing) THEN notes END AS notes
FROM match_logs
