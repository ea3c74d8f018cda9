WITH last_save AS (
    SELECT * FROM player_seasons
    WHERE team_id IS NOT NULL
    QUALIFY saved_at = max(saved_at) OVER (PARTITION BY season, team_id)
), squad_rows AS (
    SELECT * FROM last_save
    WHERE player NOT IN ('Opponent Total', 'Player')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY season, team_id, player)
), figures AS (
    SELECT season, team_id, player = 'Squad Total' AS is_total,
           unnest(['goals', 'assists', 'yellow_cards', 'red_cards']) AS stat,
           unnest([goals, assists, yellow_cards, red_cards]) AS figure
    FROM squad_rows
)
SELECT season, team_id, stat, max(figure) FILTER (WHERE is_total) AS stated,
       coalesce(sum(figure) FILTER (WHERE NOT is_total), 0)::BIGINT AS summed,
       stated - summed AS gap
FROM figures
GROUP BY season, team_id, stat
HAVING bool_or(is_total)
