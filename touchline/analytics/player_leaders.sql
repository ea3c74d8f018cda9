WITH rated AS (
    SELECT *, split_part(pos, ',', 1) AS main_pos, (goals + assists) * 90 / mins AS per_90
    FROM current_players
    WHERE mins >= 450 AND goals IS NOT NULL AND assists IS NOT NULL AND pos IS NOT NULL
)
SELECT season, main_pos,
       row_number() OVER (
           PARTITION BY season, main_pos ORDER BY per_90 DESC, mins DESC, row_id)::INTEGER AS place,
       team_id, player, mins, per_90
FROM rated
QUALIFY place <= 10
