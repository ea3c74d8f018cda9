WITH RECURSIVE pairs AS (
    SELECT team_id, name
    FROM (SELECT team_id, trim(team, ' ') AS name FROM match_logs
          UNION
          SELECT team_id, trim(team_name, ' ') FROM team_manifest)
    WHERE regexp_full_match(team_id, '[0-9a-f]{8}') AND name <> ''
), reachable (team_id, other) AS (
    SELECT team_id, team_id FROM pairs
    UNION
    SELECT r.team_id, namesake.team_id
    FROM reachable r
    JOIN pairs own ON own.team_id = r.other
    JOIN pairs namesake ON namesake.name = own.name
), members AS (
    SELECT team_id, min(other) AS group_id FROM reachable GROUP BY team_id
), sizes AS (
    SELECT group_id, count(DISTINCT team_id) AS n_ids, count(DISTINCT name) AS n_names
    FROM members JOIN pairs USING (team_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
