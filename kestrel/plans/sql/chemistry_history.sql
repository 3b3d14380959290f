-- Chemistry of each pair right after each shared match, in kickoff order.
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
),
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
),
pe AS (
  SELECT e.event_id, e.match_id, e.player_id, a.team_id,
         CASE e.event_type WHEN 8 THEN 'pass' WHEN 1 THEN 'duel' WHEN 3 THEN 'free_kick' WHEN 10 THEN 'shot'
                           WHEN 2 THEN 'foul' WHEN 102 THEN 'own_goal' ELSE 'other' END AS kind,
         e.event_type, e.sub_type, e.tags, e.seq
  FROM events e JOIN app a ON a.match_id = e.match_id AND a.player_id = e.player_id
  WHERE e.player_id <> 0
),
tg AS (
  SELECT *, struct_pack(s := seq, e := event_id) AS pos,
         len(list_filter(tags, lambda t: t = 1801)) AS n1801, len(list_filter(tags, lambda t: t = 1802)) AS n1802,
         len(list_filter(tags, lambda t: t = 101)) AS n101, len(list_filter(tags, lambda t: t = 302)) AS n302,
         len(list_filter(tags, lambda t: t = 702)) AS n702, len(list_filter(tags, lambda t: t = 703)) AS n703
  FROM pe
),
lt AS (SELECT match_id, player_id, max(pos) AS last_tagged FROM tg WHERE kind = 'free_kick' AND len(tags) > 0 GROUP BY 1, 2),
agg AS (
  SELECT tg.match_id, tg.player_id,
         sum(CASE WHEN kind = 'pass' AND sub_type = 85 THEN len(tags) ELSE 0 END) AS pn,
         sum(CASE WHEN kind = 'pass' AND sub_type = 85 THEN n1801 ELSE 0 END) AS pa,
         sum(CASE WHEN kind = 'pass' THEN n302 ELSE 0 END) AS pk,
         count(*) FILTER (WHERE kind = 'duel') AS dn,
         sum(CASE WHEN kind = 'duel' THEN n703 + 0.5 * n702 ELSE 0 END) AS dv,
         sum(CASE WHEN kind = 'free_kick' AND (len(tags) > 0 OR pos < lt.last_tagged) THEN n1801 ELSE 0 END) AS fg,
         sum(CASE WHEN kind = 'free_kick' AND (len(tags) > 0 OR pos < lt.last_tagged) AND sub_type = 35 THEN n101 ELSE 0 END) AS fb,
         sum(CASE WHEN kind = 'free_kick' AND (len(tags) > 0 OR pos < lt.last_tagged) THEN n1802 + (CASE WHEN len(tags) = 0 THEN 1 ELSE 0 END) ELSE 0 END) AS fx,
         count(*) FILTER (WHERE kind = 'shot') AS sn,
         sum(CASE WHEN kind = 'shot' THEN n1801 ELSE 0 END) AS sa,
         count(*) FILTER (WHERE kind = 'foul') AS fouls,
         count(*) FILTER (WHERE event_type = 102) AS own_goals
  FROM tg LEFT JOIN lt USING (match_id, player_id)
  GROUP BY 1, 2
),
m AS (
  SELECT a.match_id, a.player_id, a.team_id, a.subst, a.minutes,
         CASE WHEN coalesce(g.pn + 2 * g.pk, 0) = 0 THEN 0.0 ELSE g.pa / (g.pn + 2 * g.pk) END AS pass_acc,
         CASE WHEN coalesce(g.dn, 0) > 0 THEN g.dv / g.dn ELSE -1.0 END AS duel_eff,
         CASE WHEN coalesce(g.fg + g.fb + g.fx, 0) = 0 THEN 0.0 ELSE (g.fg + g.fb) / (g.fg + g.fb + g.fx) END AS fk_eff,
         CASE WHEN coalesce(g.sn, 0) = 0 THEN 0.0 ELSE 0.5 * g.sa / g.sn END AS shot_eff,
         coalesce(g.fouls, 0) AS fouls, coalesce(g.own_goals, 0) AS own_goals
  FROM app a LEFT JOIN agg g USING (match_id, player_id)
),
c AS (
  SELECT *, CASE WHEN subst = 0 THEN (pass_acc + duel_eff + fk_eff + shot_eff) / 4 * 1.05
                 ELSE (pass_acc + duel_eff + fk_eff + shot_eff) / 4 * minutes / 90.0 END AS contribution
  FROM m
),
facts AS (
  SELECT *, contribution - 0.005 * fouls - 0.05 * own_goals AS performance,
         (contribution - 0.005 * fouls - 0.05 * own_goals + 0.5) / 2 AS rating,
         (contribution - 0.005 * fouls - 0.05 * own_goals + 0.5) / 2 - 0.5 AS delta
  FROM c
),
kick AS (SELECT match_id, try_strptime(json_extract_string(v, '$.dateutc'), '%Y-%m-%d %H:%M:%S') AS kickoff FROM fm),
pairs AS (
  SELECT a.match_id, a.player_id AS p, b.player_id AS q, coalesce(a.team_id = b.team_id, false) AS teammate,
         CASE WHEN (coalesce(a.team_id = b.team_id, false) AND a.delta > 0 AND b.delta > 0)
                OR (NOT coalesce(a.team_id = b.team_id, false) AND NOT (a.delta > 0 AND b.delta > 0))
              THEN abs(a.delta + b.delta) / 2 ELSE -abs(a.delta + b.delta) / 2 END AS step
  FROM facts a JOIN facts b ON a.match_id = b.match_id AND a.player_id <= b.player_id
)
SELECT p, q, match_id,
       0.5 + sum(step) OVER (PARTITION BY p, q ORDER BY k.kickoff NULLS FIRST, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chemistry
FROM pairs LEFT JOIN kick k USING (match_id)
