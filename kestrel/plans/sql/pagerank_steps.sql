-- Twenty damped steps from rank 1, each from the previous step's rounded ranks.
WITH t AS (SELECT line_no, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM link_lines),
edges AS (
  SELECT line_no, substr(t, 1, strpos(t, chr(9)) - 1) AS src, substr(t, strpos(t, chr(9)) + 1) AS dst
  FROM t WHERE strpos(t, '#') = 0 AND strpos(t, chr(9)) > 0
),
deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src),
w AS (SELECT src, dst, count(*)::DOUBLE / any_value(deg.d) AS weight FROM edges JOIN deg USING (src)
       WHERE dst IN (SELECT src FROM deg) GROUP BY src, dst),
r0 AS (SELECT src AS node, 1.0::DOUBLE AS rank FROM deg),
r1 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r0 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r0 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r2 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r1 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r1 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r3 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r2 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r2 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r4 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r3 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r3 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r5 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r4 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r4 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r6 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r5 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r5 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r7 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r6 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r6 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r8 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r7 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r7 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r9 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r8 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r8 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r10 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r9 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r9 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r11 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r10 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r10 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r12 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r11 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r11 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r13 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r12 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r12 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r14 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r13 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r13 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r15 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r14 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r14 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r16 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r15 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r15 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r17 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r16 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r16 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r18 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r17 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r17 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r19 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r18 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r18 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node),
r20 AS (SELECT p.node, CAST(round(CAST(CAST(0.15 + 0.85 * coalesce(g.x, 0) AS VARCHAR) AS DECIMAL(38, 20)), 5) AS DOUBLE) AS rank
  FROM r19 p LEFT JOIN (SELECT w.dst, sum(w.weight * q.rank) AS x FROM w JOIN r19 q ON q.node = w.src GROUP BY w.dst) g ON g.dst = p.node)
SELECT node, rank FROM r20
