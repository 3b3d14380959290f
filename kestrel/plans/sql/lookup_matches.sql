-- Match id of the report matching each match lookup's date and label (lowest id), or null.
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
),
fmt AS (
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
),
lists AS (
  SELECT match_id,
         list(struct_pack(name := player_name, team := team_name, number_of_goals := goals) ORDER BY side_pos, lineup_pos) FILTER (WHERE goals > 0) AS goals,
         list(struct_pack(name := player_name, team := team_name, number_of_goals := own_goals) ORDER BY side_pos, lineup_pos) FILTER (WHERE own_goals > 0) AS own_goals,
         list(player_name ORDER BY side_pos, lineup_pos) FILTER (WHERE yellow_cards > 0) AS yellow_cards,
         list(player_name ORDER BY side_pos, lineup_pos) FILTER (WHERE red_cards > 0) AS red_cards
  FROM nl GROUP BY match_id
),
reports AS (
  SELECT m.match_id, m.match_date, h.short_name AS home_team, a.short_name AS away_team, m.home_score, m.away_score,
         m.duration, m.winner, m.venue, m.gameweek,
         coalesce(lists.goals, []) AS goals, coalesce(lists.own_goals, []) AS own_goals,
         coalesce(lists.yellow_cards, []) AS yellow_cards, coalesce(lists.red_cards, []) AS red_cards
  FROM fmt m LEFT JOIN tc h ON h.team_id = m.home_team_id LEFT JOIN tc a ON a.team_id = m.away_team_id
         LEFT JOIN lists USING (match_id)
),
req AS (SELECT request_id, trim(body, ' ' || chr(9) || chr(13) || chr(10)) AS b FROM requests),
rok AS (SELECT request_id, b FROM req WHERE json_valid(b) AND json_type(b) = 'OBJECT'),
ml AS (
  SELECT request_id, json_extract_string(b, '$.date') AS d, json_extract_string(b, '$.label') AS label FROM rok
  WHERE NOT list_contains(json_keys(b), 'req_type')
    AND json_extract_string(b, '$.date') IS NOT NULL AND json_extract_string(b, '$.label') IS NOT NULL
),
parts AS (
  SELECT request_id, d,
         CASE WHEN strpos(label, ',') > 0 THEN substr(label, 1, strpos(label, ',') - 1) END AS lft,
         CASE WHEN strpos(label, ',') > 0 THEN substr(label, strpos(label, ',') + 1) END AS rgt
  FROM ml
),
keyed AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(trim(d, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(d, ' ' || chr(9) || chr(13) || chr(10)) AS DATE) END AS match_date,
         regexp_replace(CASE WHEN strpos(lft, '-') > 0 THEN trim(substr(lft, 1, strpos(lft, '-') - 1), ' ' || chr(9) || chr(13) || chr(10)) END, ' A?FC$', '') AS home_team,
         regexp_replace(CASE WHEN strpos(lft, '-') > 0 THEN trim(substr(lft, strpos(lft, '-') + 1), ' ' || chr(9) || chr(13) || chr(10)) END, ' A?FC$', '') AS away_team,
         CASE WHEN strpos(rgt, '-') > 0 AND regexp_full_match(trim(substr(rgt, 1, strpos(rgt, '-') - 1), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
              THEN try_cast(trim(substr(rgt, 1, strpos(rgt, '-') - 1), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS home_score,
         CASE WHEN strpos(rgt, '-') > 0 AND regexp_full_match(trim(substr(rgt, strpos(rgt, '-') + 1), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
              THEN try_cast(trim(substr(rgt, strpos(rgt, '-') + 1), ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS away_score
  FROM parts
)
SELECT k.request_id,
       (SELECT min(r.match_id) FROM reports r
        WHERE r.match_date = k.match_date AND r.home_team = k.home_team AND r.away_team = k.away_team
          AND r.home_score = k.home_score AND r.away_score = k.away_score) AS match_id
FROM keyed k
