-- One row per integer team id with the trimmed lowest name and the name without club suffix.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(trim(Id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(Id, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS team_id,
         trim(name, ' ' || chr(9) || chr(13) || chr(10)) AS name
  FROM teams
)
SELECT team_id, min(name) AS name, regexp_replace(min(name), ' A?FC$', '') AS short_name
FROM t WHERE team_id IS NOT NULL GROUP BY team_id
