-- One row per player who took the field, with substitution code sum and minutes.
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
),
su AS (
  SELECT match_id, team_id, unnest(json_extract(e, '$.formation.substitutions[*]')) AS p FROM side
  WHERE json_type(e, '$.formation.substitutions') = 'ARRAY'
),
subrows AS (
  SELECT match_id, team_id,
         CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.playerIn'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(p, '$.playerIn'), ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS pin,
         CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.playerOut'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(p, '$.playerOut'), ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS pout,
         CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.minute'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(p, '$.minute'), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS minute
  FROM su
),
subs AS (
  SELECT match_id, team_id, pin AS player_id, 1 AS code, minute FROM subrows WHERE pin IS NOT NULL AND minute IS NOT NULL
  UNION ALL
  SELECT match_id, team_id, pout, 2, minute FROM subrows WHERE pout IS NOT NULL AND minute IS NOT NULL
),
rost AS (
  SELECT match_id, team_id,
         CASE WHEN json_type(p, '$.playerId') IN ('BIGINT', 'UBIGINT') THEN json_extract(p, '$.playerId')::BIGINT END AS player_id,
         0 AS code, 0 AS minute FROM lu
  UNION ALL SELECT match_id, team_id, player_id, code, minute FROM subs
),
app AS (
  SELECT match_id, player_id, min(team_id) AS team_id, sum(code)::INTEGER AS subst, sum(minute)::INTEGER AS minutes,
         greatest(0, coalesce(max(minute) FILTER (WHERE code = 2), 90) - coalesce(max(minute) FILTER (WHERE code = 1), 0))::INTEGER AS minutes_played
  FROM rost WHERE player_id IS NOT NULL GROUP BY match_id, player_id
)
SELECT match_id, player_id, team_id, subst, minutes, minutes_played FROM app
