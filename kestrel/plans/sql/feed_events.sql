-- One typed row per event id of the feed; the earliest line of an id wins.
WITH l AS (SELECT feed_offset, arrived_at, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS v FROM match_feed),
o AS (SELECT feed_offset, arrived_at, v FROM l WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
ev AS (
  SELECT feed_offset, arrived_at, v FROM o
  WHERE list_contains(json_keys(v), 'matchId') AND NOT list_contains(json_keys(v), 'wyId')
    AND json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')
),
fe AS (SELECT json_extract(v, '$.id')::BIGINT AS event_id, arg_min(v, feed_offset) AS v,
              min(feed_offset) AS feed_offset, arg_min(arrived_at, feed_offset) AS arrived_at FROM ev GROUP BY 1),
events AS (
  SELECT event_id,
         CASE WHEN json_type(v, '$.matchId') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.matchId')::BIGINT END AS match_id,
         CASE WHEN json_type(v, '$.playerId') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.playerId')::BIGINT END AS player_id,
         CASE WHEN json_type(v, '$.teamId') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.teamId')::BIGINT END AS team_id,
         CASE WHEN json_type(v, '$.eventId') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.eventId')::INTEGER END AS event_type,
         CASE WHEN regexp_full_match(trim(json_extract_string(v, '$.subEventId'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+') THEN try_cast(trim(json_extract_string(v, '$.subEventId'), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS sub_type,
         coalesce(list_transform(json_extract(v, '$.tags[*].id'), lambda t: t::INTEGER), []::INTEGER[]) AS tags,
         CASE WHEN json_type(v, '$.seq') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.seq')::BIGINT END AS seq,
         json_extract_string(v, '$.matchPeriod') AS period,
         CASE WHEN json_type(v, '$.eventSec') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(v, '$.eventSec')::DOUBLE END AS event_sec,
         feed_offset, arrived_at
  FROM fe
)
SELECT * FROM events
