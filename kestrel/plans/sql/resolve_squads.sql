-- Squad names of every prediction request resolved to the lowest player id with that name, with its role.
WITH pl AS (
  SELECT CASE WHEN regexp_full_match(trim(playerId, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(playerId, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS player_id,
         max(struct_pack(name := name, birtharea := birtharea, birthdate := birthdate, foot := foot, role := role,
                         height := height, passportArea := passportArea, Weight := Weight, playerId := playerId)) AS p
  FROM players GROUP BY 1 HAVING player_id IS NOT NULL
),
pc AS (
  SELECT player_id, p.name AS name, p.birtharea AS birth_area,
         CASE WHEN regexp_full_match(p.birthdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(p.birthdate AS DATE) END AS birth_date,
         p.foot AS foot, p.role AS role,
         CASE WHEN regexp_full_match(trim(p.height, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(p.height, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS height,
         p.passportArea AS passport_area,
         CASE WHEN regexp_full_match(trim(p.Weight, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(p.Weight, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS weight
  FROM pl
),
idx AS (SELECT name, min(player_id) AS player_id FROM pc GROUP BY name),
r AS (SELECT request_id, trim(body, ' ' || chr(9) || chr(13) || chr(10)) AS b FROM requests),
ok AS (SELECT request_id, b FROM r WHERE json_valid(b) AND json_type(b) = 'OBJECT'),
pred AS (
  SELECT request_id, b FROM ok
  WHERE list_contains(json_keys(b), 'req_type')
    AND NOT coalesce(json_type(b, '$.req_type') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_extract(b, '$.req_type')::DOUBLE = 2, false)
),
sides AS (
  SELECT request_id, 1 AS side, b, '$.team1' AS path FROM pred WHERE json_type(b, '$.team1') = 'OBJECT'
  UNION ALL SELECT request_id, 2, b, '$.team2' FROM pred WHERE json_type(b, '$.team2') = 'OBJECT'
),
entries AS (
  SELECT request_id, side, b, path, unnest(json_keys(b, path)) AS entry FROM sides
),
named AS (
  SELECT request_id, side, entry, json_extract_string(b, path || '."' || entry || '"') AS player_name
  FROM entries WHERE entry <> 'name'
),
squads AS (
  SELECT n.request_id, n.side::INTEGER AS side, n.entry, idx.player_id, pc.role
  FROM named n JOIN idx ON idx.name = n.player_name LEFT JOIN pc ON pc.player_id = idx.player_id
)
SELECT request_id, side, entry, player_id, role FROM squads
