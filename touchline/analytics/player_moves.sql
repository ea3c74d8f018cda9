WITH listings AS (
    SELECT DISTINCT player, coalesce(nation, 'unknown') AS nation, team_id,
           TRY_CAST(regexp_extract(season, '^[0-9]+') AS INTEGER) AS move_year,
           move_year - age_years AS born
    FROM current_players
), year_before AS (
    SELECT * REPLACE (move_year + 1 AS move_year) FROM listings
)
SELECT player, nation, born, move_year, gone.team_id AS from_team_id, come.team_id AS to_team_id
FROM (FROM year_before EXCEPT FROM listings) gone
JOIN (FROM listings EXCEPT FROM year_before) come USING (player, nation, born, move_year)
