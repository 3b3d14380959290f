-- One damped step from the stored rank vector, rounded half up to 5 places.
WITH t AS (SELECT line_no, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM link_lines),
edges AS (
  SELECT line_no, substr(t, 1, strpos(t, chr(9)) - 1) AS src, substr(t, strpos(t, chr(9)) + 1) AS dst
  FROM t WHERE strpos(t, '#') = 0 AND strpos(t, chr(9)) > 0
),
ranks AS (
  SELECT trim(node, ' ' || chr(9) || chr(13) || chr(10)) AS node, max(r) AS rank
  FROM (SELECT node, CASE WHEN regexp_full_match(trim(rank, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          THEN try_cast(trim(rank, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS r FROM link_ranks)
  WHERE r IS NOT NULL AND isfinite(r)
  GROUP BY 1
),
deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src),
got AS (
  SELECT e.dst AS node, sum(r.rank / deg.d) AS received
  FROM edges e JOIN ranks r ON r.node = e.src JOIN deg ON deg.src = e.src
  WHERE e.dst IN (SELECT node FROM ranks)
  GROUP BY e.dst
)
SELECT ranks.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(got.received, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
FROM ranks LEFT JOIN got USING (node)
