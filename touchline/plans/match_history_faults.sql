WITH matches AS (
    SELECT * REPLACE (nullif(match_result, 'nan') AS match_result),
           CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D'
                WHEN goals_for < goals_against THEN 'L' END AS by_score
    FROM current_matches
)
SELECT team_id, match_date, row_id, match_result, gf, ga,
       CASE WHEN match_result IS NULL AND by_score IS NULL THEN 'overdue'
            WHEN match_result IS NULL THEN 'score_without_result'
            WHEN match_result NOT IN ('W', 'D', 'L') THEN 'unreadable_result'
            WHEN by_score IS NULL THEN 'result_without_score'
            ELSE 'result_against_score' END AS fault
FROM matches
WHERE match_result IS DISTINCT FROM by_score OR (by_score IS NULL AND match_date < saved_at::DATE)
