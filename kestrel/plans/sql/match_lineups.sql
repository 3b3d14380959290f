-- One row per starting player with the lineup counters as integers.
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
lu AS (
  SELECT match_id, team_id, side_pos, unnest(json_extract(e, '$.formation.lineup[*]')) AS p FROM side
)
SELECT match_id, team_id,
       CASE WHEN json_type(p, '$.playerId') IN ('BIGINT', 'UBIGINT') THEN json_extract(p, '$.playerId')::BIGINT END AS player_id,
       CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.goals'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(p, '$.goals'), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS goals, CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.ownGoals'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(p, '$.ownGoals'), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS own_goals, CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.yellowCards'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(p, '$.yellowCards'), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS yellow_cards, CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.redCards'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(p, '$.redCards'), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS red_cards
FROM lu
