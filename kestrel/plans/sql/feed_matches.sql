-- One typed row per match record of the feed; the earliest line of a match id wins.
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
hs AS (
  SELECT match_id,
         max(CASE WHEN side_pos = 0 THEN team_id END) AS home_team_id,
         max(CASE WHEN side_pos = 1 THEN team_id END) AS away_team_id,
         max(CASE WHEN side_pos = 0 THEN (CASE WHEN json_type(e, '$.score') IN ('BIGINT', 'UBIGINT') THEN json_extract(e, '$.score')::INTEGER END)
                                      + (CASE WHEN json_type(e, '$.scoreP') IN ('BIGINT', 'UBIGINT') THEN json_extract(e, '$.scoreP')::INTEGER END) END) AS home_score,
         max(CASE WHEN side_pos = 1 THEN (CASE WHEN json_type(e, '$.score') IN ('BIGINT', 'UBIGINT') THEN json_extract(e, '$.score')::INTEGER END)
                                      + (CASE WHEN json_type(e, '$.scoreP') IN ('BIGINT', 'UBIGINT') THEN json_extract(e, '$.scoreP')::INTEGER END) END) AS away_score
  FROM side GROUP BY match_id
)
SELECT fm.match_id,
       try_strptime(json_extract_string(v, '$.dateutc'), '%Y-%m-%d %H:%M:%S') AS kickoff,
       CAST(try_strptime(json_extract_string(v, '$.dateutc'), '%Y-%m-%d %H:%M:%S') AS DATE) AS match_date,
       json_extract_string(v, '$.duration') AS duration,
       CASE WHEN json_type(v, '$.winner') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.winner')::BIGINT END AS winner,
       json_extract_string(v, '$.venue') AS venue,
       CASE WHEN json_type(v, '$.gameweek') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.gameweek')::INTEGER END AS gameweek,
       json_extract_string(v, '$.label') AS label,
       hs.home_team_id, hs.away_team_id, hs.home_score, hs.away_score
FROM fm LEFT JOIN hs USING (match_id)
