-- Out- and in-degree of every node.
WITH t AS (SELECT line_no, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM link_lines),
edges AS (
  SELECT line_no, substr(t, 1, strpos(t, chr(9)) - 1) AS src, substr(t, strpos(t, chr(9)) + 1) AS dst
  FROM t WHERE strpos(t, '#') = 0 AND strpos(t, chr(9)) > 0
),
ends AS (SELECT src AS node, 1 AS o, 0 AS i FROM edges UNION ALL SELECT dst, 0, 1 FROM edges)
SELECT node, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree, sum(o) > 0 AS ranked FROM ends GROUP BY node
