-- Each player name with its lowest id and whether several ids share it.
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
)
SELECT name, min(player_id) AS player_id, count(*) > 1 AS shared FROM pc GROUP BY name
