WITH so_far AS (
    SELECT *, string_agg(match_result, '') OVER in_order AS results,
           sum(points) OVER (in_order ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent_points
    FROM played_matches
    WINDOW in_order AS (PARTITION BY team_id, season ORDER BY match_date)
)
SELECT team_id, match_date, season, match_result, right(left(results, -1), 5) AS form,
       coalesce(recent_points, 0)::INTEGER AS form_points,
       length(regexp_extract(results, '[WD]*$'))::INTEGER AS unbeaten_run
FROM so_far
