-- Starters of each match with player name and club short name.
WITH l AS (SELECT feed_offset, arrived_at, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS v FROM match_feed),
o AS (SELECT feed_offset, arrived_at, v FROM l WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
mr AS (
  SELECT feed_offset, v FROM o
  WHERE list_contains(json_keys(v), 'wyId') AND json_type(v, '$.wyId') IN ('BIGINT', 'UBIGINT')
),
fm AS (SELECT json_extract(v, '$.wyId')::BIGINT AS match_id, arg_min(v, feed_offset) AS v FROM mr GROUP BY 1),
sides AS (
  SELECT match_id, v, unnest(json_keys(v, '$.teamsData')) AS team_key,
         unnest(range(len(json_keys(v, '$.teamsData')))) AS side_pos
  FROM fm
),
side AS (
  SELECT match_id, side_pos, team_key,
         CASE WHEN regexp_full_match(trim(team_key, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(team_key, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS team_id,
         json_extract(v, '$.teamsData."' || team_key || '"') AS e
  FROM sides
),
pl AS (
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
tt AS (
  SELECT CASE WHEN regexp_full_match(trim(Id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(Id, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS team_id,
         trim(name, ' ' || chr(9) || chr(13) || chr(10)) AS name
  FROM teams
),
tc AS (SELECT team_id, regexp_replace(min(name), ' A?FC$', '') AS short_name FROM tt WHERE team_id IS NOT NULL GROUP BY team_id),
ll AS (SELECT match_id, team_id, side_pos, json_extract(e, '$.formation.lineup[*]') AS l FROM side),
lu AS (SELECT match_id, team_id, side_pos, unnest(l) AS p, unnest(range(len(l))) AS lineup_pos FROM ll),
named AS (
  SELECT lu.match_id, lu.team_id, lu.side_pos, lu.lineup_pos,
         CASE WHEN json_type(p, '$.playerId') IN ('BIGINT', 'UBIGINT') THEN json_extract(p, '$.playerId')::BIGINT END AS player_id,
         CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.goals'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(p, '$.goals'), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS goals, CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.ownGoals'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(p, '$.ownGoals'), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS own_goals, CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.yellowCards'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(p, '$.yellowCards'), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS yellow_cards, CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.redCards'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(p, '$.redCards'), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS red_cards
  FROM lu
),
nl AS (
  SELECT named.*, pc.name AS player_name, tc.short_name AS team_name
  FROM named LEFT JOIN pc USING (player_id) LEFT JOIN tc USING (team_id)
)
SELECT match_id, team_id, team_name, player_id, player_name FROM nl
