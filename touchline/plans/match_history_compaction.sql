SELECT team_id, match_date, row_id, nullif(season, 'nan') AS season, nullif(comp, 'nan') AS comp,
       nullif(venue, 'nan') AS venue, nullif(opponent, 'nan') AS opponent,
       CASE WHEN match_result IN ('W', 'D', 'L') THEN match_result END AS match_result,
       goals_for, goals_against,
       TRY_CAST(regexp_extract(gf, '\(([0-9]+)\)', 1) AS INTEGER) AS shootout_for,
       TRY_CAST(regexp_extract(ga, '\(([0-9]+)\)', 1) AS INTEGER) AS shootout_against,
       n_versions
FROM current_matches
